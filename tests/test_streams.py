"""Streams over made-up orders that land step by step; each step is a new run from the checkpoint."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from chronofeat.plans.states import ORDER_COUNTS
from chronofeat.session import fresh_folder
from chronofeat.streaming import outcomes
from tests.conftest import raw_frame


def day(n, hour=0):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n, hours=hour)


def row(order, user, placed, received, back=None):
    return order, f"{placed}", user, back and f"{back}", "10.00", received


@pytest.fixture
def land(spark):
    """Lands rows and returns the folder."""
    landing = fresh_folder(spark, "landing")

    def write(rows):
        raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        return landing

    return write


STEPS = [
    [
        row("back", "x", day(0), day(0, 1)),
        row("clean", "x", day(0), day(0, 2)),
        row("twice", "y", day(0), day(0, 3), day(0, 2)),
        row("twice", "y", day(0), day(0, 4), day(0, 1)),
        row(None, "y", day(0), day(0, 5)),
    ],
    [row("back", "x", day(0), day(30), day(29)), row("clean", "x", day(0), day(31)), row("twice", "y", day(0), day(32), day(31))],
    [row("clean", "x", day(0), day(91), day(3)), row("late", "z", day(90), day(92)), row("open", "z", day(90), day(100))],
    [row("clean", "x", day(0), day(120)), row("back", "x", day(0), day(121)), row(None, None, day(0), day(182, 1))],
]


def test_each_order_has_one_outcome(spark, land):
    root = fresh_folder(spark, "outcomes")
    seen = []
    for rows in STEPS:
        outcomes.outcomes_stream(spark, land(rows), f"{root}/out", f"{root}/checkpoint")
        seen.append(spark.read.parquet(f"{root}/out").count())
    got = {r["order_id"]: tuple(r)[1:] for r in spark.read.parquet(f"{root}/out").collect()}
    assert seen == [1, 2, 3, 4] and len(got) == 4
    assert got == {
        "twice": (day(0, 3), True, day(0, 2), day(0, 3)),
        "back": (day(0, 1), True, day(29), day(30)),
        "clean": (day(0, 2), False, None, day(90, 2)),
        "late": (day(92), False, None, day(182)),
    }


def test_orders_keep_the_state_they_arrived_with(spark, land):
    root = fresh_folder(spark, "labelled")
    names = ["cpf", "timestamp", *ORDER_COUNTS]
    for n, rows in enumerate(STEPS):
        online = spark.createDataFrame([("x", day(-1), 1 + n, 2, None), ("y", day(5), 7, 7, 7)], f"cpf string, timestamp timestamp, {', '.join(c + ' int' for c in names[2:])}")
        outcomes.labelled_orders_stream(spark, land(rows), online, f"{root}/out", f"{root}/checkpoint")
    got = {r["order_id"]: r for r in spark.read.parquet(f"{root}/out").collect()}
    assert {key: (r["charged_back"], r["cpf"], r["state_timestamp"], *(r[c] for c in ORDER_COUNTS)) for key, r in got.items()} == {
        "twice": (True, "y", None, 0, 0, 0),
        "back": (True, "x", day(-1), 1, 2, 0),
        "clean": (False, "x", day(-1), 1, 2, 0),
        "late": (False, "z", None, 0, 0, 0),
    }


def test_a_replayed_batch_decides_the_same_orders(spark):
    facts = None
    for n, rows in enumerate(STEPS[:3]):
        part = outcomes.order_facts(raw_frame(spark, rows)).withColumn("batch_id", F.lit(n))
        facts = part if facts is None else facts.unionByName(part)
    found = [{r["order_id"] for r in outcomes.newly_decided(facts.where(F.col("batch_id") <= n), n).collect()} for n in (0, 1, 2, 2)]
    assert found == [{"twice"}, {"back"}, {"clean"}, {"clean"}]


def test_the_most_complete_of_simultaneous_rows_counts_as_first(spark):
    rows = [row("a", user, day(0), day(1)) for user in (None, "x", None)]
    facts = outcomes.order_facts(raw_frame(spark, rows), ["cpf", "amount"]).first()
    assert (facts["first"]["received_at"], facts["first"]["cpf"], facts["first"]["amount"]) == (day(1), "x", "10.00")
