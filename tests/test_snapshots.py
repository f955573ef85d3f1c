"""States read from snapshots against states searched for in the whole history."""

import datetime as dt
import random

from chronofeat.plans.snapshots import last_snapshot, state_from_snapshots, take_snapshot
from chronofeat.plans.states import ORDER_COUNTS, feature_state_as_of
from chronofeat.session import fresh_folder

FIRST = dt.datetime(2024, 1, 1)


def test_states_equal_those_of_the_whole_history(spark):
    draw = random.Random(3)
    rows = []
    for _ in range(300):  # repeated times, and times within a day
        at = FIRST + dt.timedelta(days=draw.randrange(60), hours=draw.choice([0, 0, 12]))
        counts = [draw.choice([None, 0, 1, 2]) for _ in ORDER_COUNTS]
        rows.append((f"u{draw.randrange(40)}", at, *counts, at.year, at.month, at.day))
    names = ", ".join(f"{c} int" for c in [*ORDER_COUNTS, "year", "month", "day"])
    history, root = spark.createDataFrame(rows, f"cpf string, timestamp timestamp, {names}").cache(), fresh_folder(spark, "snapshots")
    for n in (20, 40):
        take_snapshot(history, ORDER_COUNTS, root, (FIRST + dt.timedelta(days=n)).date())
    for n in (5, 20, 20.5, 21, 39.5, 41, 59.5):
        at = FIRST + dt.timedelta(days=n)
        got = state_from_snapshots(history, ORDER_COUNTS, root, at).collect()
        assert sorted(got, key=str) == sorted(feature_state_as_of(history, ORDER_COUNTS, at).collect(), key=str)
    # After the 20th day, its rows come from the snapshot alone.
    later = history.where("timestamp >= '2024-01-22'")
    at = FIRST + dt.timedelta(days=30)
    assert last_snapshot(spark, root, at.date())[0] == dt.date(2024, 1, 21)
    assert set(state_from_snapshots(later, ORDER_COUNTS, root, at).collect()) == set(feature_state_as_of(history, ORDER_COUNTS, at).collect())
