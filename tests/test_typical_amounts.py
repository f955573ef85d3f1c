import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from chronofeat.operators.rolling import MergeableFunction, RollingAggregate, history_of_partials
from chronofeat.plans.feature_jobs import to_day
from chronofeat.plans.typical_amounts import USER_TYPICAL_AMOUNTS, SketchedStore
from chronofeat.session import fresh_folder
from tests.conftest import raw_frame

FIRST = dt.datetime(2024, 1, 1)


def made_up_orders():
    """Three users of very different sizes over 50 days; a tenth of the rows is delivered twice."""
    draw, rows = random.Random(3), []
    for user, n in (("busy", 30_000), ("usual", 40), ("once", 1)):
        for order in range(n):
            at = FIRST + dt.timedelta(seconds=draw.randrange(50 * 86_400))
            amount = None if draw.random() < 0.05 else f"{draw.lognormvariate(4, 1):.2f}"
            rows += [(f"{user}-{order}", f"{at:%Y-%m-%d %H:%M:%S}", user, None, amount)] * (1 + (draw.random() < 0.1))
    return rows


def check(stored, rows, start, end):
    events = defaultdict(list)
    for order, at, user, _, amount in rows:
        events[user].append((to_day(dt.date.fromisoformat(at[:10])), order, amount and float(amount)))
    due = {
        (user, p) for user, own in events.items() for d, *_ in own for p in (start, d + 1, d + 8, d + 31) if start <= p <= end
    }
    got = {(r["cpf"], to_day(r["timestamp"].date())): r for r in stored.collect()}
    assert set(got) == due
    for (user, p), row in got.items():
        for days in (7, 30):
            own = [event for event in events[user] if p - days <= event[0] < p]
            distinct = len({order for _, order, _ in own})
            found = row[f"cpf_orders__count_distinct_over_{days}_days_rolling_windows"]
            assert found == distinct if distinct <= 100 else abs(found - distinct) <= 0.05 * distinct
            amounts = sorted(amount for *_, amount in own if amount is not None)
            for name, q in (("p50", 0.5), ("p90", 0.9)):
                value = row[f"cpf_amount__{name}_over_{days}_days_rolling_windows"]
                if not amounts:
                    assert value is None
                    continue
                ranks = [n + 1 for n, amount in enumerate(amounts) if amount == float(value)]
                aim = math.ceil(q * len(amounts))
                assert ranks and max(ranks[0] - aim, aim - ranks[-1], 0) <= 0.02 * len(amounts)


def test_windows_of_sketches_and_daily_runs(spark):
    rows = made_up_orders()
    raw, first = raw_frame(spark, rows), to_day(FIRST.date())
    store = SketchedStore(spark, USER_TYPICAL_AMOUNTS, fresh_folder(spark, "typical"))
    store.take_in(raw, last_day=first + 39)
    store.run("2024-02-10")
    early = [row for row in rows if row[1] < "2024-02-10"]
    check(store.rows(), early, first, first + 40)

    # The next run sees the orders of one day alone and makes the same states as one over all orders.
    store.daily_run(raw_frame(spark, [row for row in rows if row[1][:10] == "2024-02-10"]), "2024-02-11")
    newest = store.rows().where("timestamp = timestamp '2024-02-11'")
    check(newest, [row for row in rows if row[1] < "2024-02-11"], first + 41, first + 41)


def test_no_orders(spark):
    store = SketchedStore(spark, USER_TYPICAL_AMOUNTS, fresh_folder(spark, "typical"))
    store.run("2024-02-10")
    store.take_in(raw_frame(spark, [("a", "n/a", "x", None)]))
    store.run("2024-02-10")
    assert store.rows().count() == 0 and store.rows().columns[:2] == ["cpf", "timestamp"]


def test_parts_are_merged_only_where_a_window_holds_several(spark):
    def merged(one, other):
        return F.when(one + other == 30, F.raise_error(F.lit("merged")).cast("long")).otherwise(one + other)

    total = MergeableFunction("total", "total", of_rows=F.sum, merged=merged, value=lambda part: F.coalesce(part, F.lit(0)))
    aggs = [RollingAggregate("n", total, "v")]
    partials = spark.createDataFrame([("x", 1, 10), ("x", 5, 20), ("y", 1, 1), ("y", 1, 2), ("y", 2, 4)], "cpf string, d int, _total_v long")
    rows = history_of_partials(partials, ["cpf"], aggs, [3], 1, 9).orderBy("cpf", "timestamp").collect()
    assert [(r["cpf"], r["day"], r["n__total_over_3_days_rolling_windows"]) for r in rows] == [
        ("x", 2, 0), ("x", 3, 10), ("x", 6, 0), ("x", 7, 20), ("x", 10, 0), ("y", 2, 0), ("y", 3, 3), ("y", 4, 7), ("y", 6, 4), ("y", 7, 0)
    ]
