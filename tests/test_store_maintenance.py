import datetime as dt

from pyspark.sql import functions as F

from chronofeat.functions.parsing import parse_amount
from chronofeat.plans.feature_jobs import USER_ORDER_AMOUNTS, USER_ORDERS, build_history, run_feature_job
from chronofeat.plans.store_runs import catch_up, late_event_repair, rerun_replace_range
from chronofeat.session import fresh_folder
from tests.conftest import FIXTURE_ORDERS, raw_frame


def rows_by_day(spark, store):
    counts = spark.read.parquet(store).groupBy(F.to_date("timestamp").alias("day")).count()
    return {row["day"]: row["count"] for row in counts.collect()}


def test_rerun_empties_days_and_leaves_others_alone(spark, fixture_raw):
    store = fresh_folder(spark, "rerun")
    run_feature_job(fixture_raw, USER_ORDERS, store, "2020-05-20", "2020-05-10")
    before = rows_by_day(spark, store)
    files = {r["f"] for r in spark.read.parquet(store).where("day < 12").select(F.input_file_name().alias("f")).collect()}
    fewer = fixture_raw.where("order_id not in ('d', 'e', 'f', 'g')")
    rerun_replace_range(fewer, USER_ORDERS, store, "2020-05-12", "2020-05-20")
    after = rows_by_day(spark, store)
    assert {d: n for d, n in after.items() if d < dt.date(2020, 5, 12)} == {d: n for d, n in before.items() if d < dt.date(2020, 5, 12)}
    assert set(before) - set(after)
    kept = spark.read.parquet(store).where("day < 12").select(F.input_file_name().alias("f"))
    assert {r["f"] for r in kept.collect()} == files


def test_repair_leaves_a_readable_view(spark, fixture_raw):
    """The late row (made up) moves a change of state, so a day loses its rows."""
    store = fresh_folder(spark, "repair")
    late = raw_frame(spark, [("l", "2020-05-11 13:00:00", "z", None, "1.00", dt.datetime(2021, 2, 1))])
    raw = fixture_raw.union(late)
    run_feature_job(fixture_raw, USER_ORDERS, store, "2020-05-20", "2020-05-10")
    late_event_repair(raw, USER_ORDERS, dt.datetime(2021, 1, 15), "2020-05-10", "2020-05-20", store)
    assert spark.table("online_feature_store__user_orders").count() == 3
    fresh = fresh_folder(spark, "fresh")
    run_feature_job(raw, USER_ORDERS, fresh, "2020-05-20", "2020-05-10")
    assert rows_by_day(spark, store) == rows_by_day(spark, fresh)


def test_catch_up_ends_without_events(spark, fixture_raw):
    store = fresh_folder(spark, "catch-up")
    run_feature_job(fixture_raw, USER_ORDERS, store, "2020-05-12", "2020-05-10")
    assert catch_up(fixture_raw.limit(0), USER_ORDERS, store, "2020-05-15").count() == 0


def test_amounts_end_with_the_text(spark):
    frame = spark.createDataFrame([("12.50",), ("12.50\n",), ("-3",), ("1.234",)], "amount string")
    assert [str(r[0]) for r in frame.select(parse_amount("amount")).collect()] == ["12.50", "None", "-3.00", "None"]


def test_job_without_a_start_reads_the_export_once(spark):
    """Made up for the test: a repeated order, one after the end, one without a user and one without a usable time."""
    odd = [FIXTURE_ORDERS[0], ("late", "2020-09-01 10:00:00", "w", None), ("keyless", "2020-05-11 13:00:00", None, None), ("timeless", "n/a", "x", None)]
    rows, read = raw_frame(spark, [*FIXTURE_ORDERS, *odd]), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    store = fresh_folder(spark, "read-once")
    run_feature_job(spark.createDataFrame(rows.rdd.map(counted), rows.schema), USER_ORDER_AMOUNTS, store, "2020-07-17")
    assert read.value == len(FIXTURE_ORDERS) + len(odd)
    want = build_history(rows, USER_ORDER_AMOUNTS, "2020-07-17")
    assert sorted(map(tuple, spark.read.parquet(store).select(*want.columns).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert want.where("cpf = 'w'").count() == 1
