"""Maintenance runs of a feature set's historical store.

A store is Parquet partitioned by year/month/day. Runs write with dynamic
partition overwrite, so each run replaces exactly the day partitions it writes
and leaves every other day alone; a rerun of the same dates is idempotent.
Reruns and repairs also empty the days of their range that no longer have rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.plans.feature_jobs import (
    RollingFeatureSet,
    as_date,
    build_history,
    publish_latest,
    run_feature_job,
    stored_partials,
)
from chronofeat.session import settled
from chronofeat.sinks.history_writer import replace_days
from chronofeat.sources.history import PARTITION_COLUMNS, partition_range_filter


def backfill_range(
    raw: DataFrame,
    feature_set: RollingFeatureSet,
    store: str,
    start_date: dt.date | str | None,
    end_date: dt.date | str,
) -> DataFrame:
    """Rebuild [start_date, end_date] into the store (interval overwrite) and
    return the stored table after the run."""
    run_feature_job(raw, feature_set, store, end_date, start_date)
    return raw.sparkSession.read.parquet(store)


def daily_run(raw: DataFrame, feature_set: RollingFeatureSet, store: str, run_date: dt.date | str) -> DataFrame:
    """Incremental run for one date: one state per key, stamped at that UTC
    midnight, overwriting only that day's partition. Returns the day's rows."""
    run_date = as_date(run_date)
    run_feature_job(raw, feature_set, store, run_date, run_date)
    return (
        raw.sparkSession.read.parquet(store)
        .where(partition_range_filter(run_date, run_date))
    )


def scheduled_runs(schedule: DataFrame, feature_set: str) -> list[tuple[dt.date | None, dt.date]]:
    """The requested (start_date, end_date) runs of one feature set, in submission order.

    The schedule is a small control table (one row per requested run), so it
    is read on the driver to sequence the Spark jobs.
    """
    rows = (
        schedule.where(F.col("feature_set") == feature_set)
        .orderBy("submitted_at", "run_id")
        .select("start_date", "end_date")
        .collect()
    )
    return [(r["start_date"], r["end_date"]) for r in rows]


def replay_schedule(
    raw: DataFrame, schedule: DataFrame, feature_set: RollingFeatureSet, store: str
) -> DataFrame:
    """Apply a feature set's requested runs one after another, in submission
    order, each replacing only the day partitions it writes; return the store.
    The export is read once for all runs."""
    partials = stored_partials(raw, feature_set)
    for start, end in scheduled_runs(schedule, feature_set.name):
        run_feature_job(raw, feature_set, store, end, start, partials=partials)
    return raw.sparkSession.read.parquet(store)


def latest_stored_day(spark: SparkSession, store: str) -> dt.date | None:
    """UTC date of the newest timestamp in the store (None when empty)."""
    row = spark.read.parquet(store).agg(F.max(F.to_date("timestamp")).alias("d")).first()
    return None if row is None else row["d"]


def catch_up(
    raw: DataFrame, feature_set: RollingFeatureSet, store: str, end_date: dt.date | str
) -> DataFrame:
    """One daily run per missing day after the store's newest day through
    ``end_date``, in order, each partition written as its run finishes.

    A stopped catch-up resumes where it left off. Days without any event are run
    too and add no rows. An empty store gets the last day alone. Returns the
    rows added.
    """
    spark, end = raw.sparkSession, as_date(end_date)
    latest = latest_stored_day(spark, store)
    first = end if latest is None else latest + dt.timedelta(days=1)
    partials = stored_partials(raw, feature_set)
    for n in range((end - first).days + 1):
        day = first + dt.timedelta(days=n)
        run_feature_job(raw, feature_set, store, day, day, partials=partials)
    if first > end:
        return spark.read.parquet(store).limit(0)
    return spark.read.parquet(store).where(partition_range_filter(first, end))


def _day_in_range(start: dt.date, end: dt.date):
    return F.to_date("timestamp").between(F.lit(start), F.lit(end))


def rerun_replace_range(
    raw: DataFrame,
    feature_set: RollingFeatureSet,
    store: str,
    start_date: dt.date | str,
    end_date: dt.date | str,
) -> DataFrame:
    """Rerun [start_date, end_date] in place so that every day of the range holds
    exactly the new run's rows; days the run does not write become empty, and
    days outside the range keep their files. Publishes the online view and
    returns the store."""
    start, end = as_date(start_date), as_date(end_date)
    spark = raw.sparkSession
    held = spark.read.parquet(store).where(partition_range_filter(start, end)).select(*PARTITION_COLUMNS).distinct()
    run = build_history(raw, feature_set, end, start).persist()
    try:
        replace_days(run, store, [dt.date(*row) for row in held.collect()], list(feature_set.keys))
    finally:
        run.unpersist()
    publish_latest(spark, store, feature_set)
    return spark.read.parquet(store)


def reconcile(
    raw: DataFrame,
    feature_set: RollingFeatureSet,
    stored: DataFrame,
    start_date: dt.date | str,
    end_date: dt.date | str,
) -> DataFrame:
    """Compare the stored history with a fresh computation, day by day.

    Per day with rows on either side: stored_rows (with repeats),
    computed_rows, missing (computed rows absent from the stored distinct
    rows) and extra (distinct stored rows not computed). All columns are
    compared, NULL equal to NULL.
    """
    start, end = as_date(start_date), as_date(end_date)
    computed = build_history(raw, feature_set, end, start)
    cols = computed.columns
    stored_in = stored.where(_day_in_range(start, end)).select(*cols)
    tagged = computed.select(*cols, F.lit(1).alias("_c"), F.lit(0).alias("_s")).unionByName(
        stored_in.select(*cols, F.lit(0).alias("_c"), F.lit(1).alias("_s"))
    )
    per_row = tagged.groupBy(*cols).agg(
        F.sum("_c").alias("_nc"), F.sum("_s").alias("_ns")
    )
    per_day = per_row.groupBy(F.to_date("timestamp").alias("day_date")).agg(
        F.sum("_ns").alias("stored_rows"),
        F.sum("_nc").alias("computed_rows"),
        F.count(F.when((F.col("_nc") > 0) & (F.col("_ns") == 0), 1)).alias("missing"),
        F.count(F.when((F.col("_ns") > 0) & (F.col("_nc") == 0), 1)).alias("extra"),
    )
    return per_day.select(
        "day_date",
        *[F.col(c).cast("long") for c in ["stored_rows", "computed_rows", "missing", "extra"]],
    )


def history_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` not in ``old`` as 'added', rows of ``old`` not in ``new`` as
    'removed' (all columns compared, NULL equal to NULL)."""
    cols = new.columns
    tagged = new.select(*cols, F.lit(1).alias("_n"), F.lit(0).alias("_o")).unionByName(
        old.select(*cols, F.lit(0).alias("_n"), F.lit(1).alias("_o"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_n").alias("_n"), F.sum("_o").alias("_o"))
    change = F.when((F.col("_n") > 0) & (F.col("_o") == 0), "added").when(
        (F.col("_o") > 0) & (F.col("_n") == 0), "removed"
    )
    return per_row.select(*cols, change.alias("change")).where(F.col("change").isNotNull())


def late_event_repair(
    raw: DataFrame,
    feature_set: RollingFeatureSet,
    cutoff: dt.datetime,
    start_date: dt.date | str,
    end_date: dt.date | str,
    store: str | None = None,
) -> DataFrame:
    """Which stored states change once rows that arrived after ``cutoff`` are
    included. Only the histories of the users that these rows name are built.

    ``store`` is taken to hold the history without the late rows. With it, the
    changed days are rewritten: the users' new rows take the place of their old
    ones, all others stay, and the online view is published again."""
    start, end, keys = as_date(start_date), as_date(end_date), list(feature_set.keys)
    is_late = F.col("received_at") > F.lit(cutoff)
    late_users = settled(feature_set.events(raw.where(is_late)).select(*keys).distinct(), "late_users")
    of_late_users = feature_set.with_events(lambda rows: feature_set.events(rows).join(late_users, keys, "left_semi"))
    old = build_history(raw.where(~is_late), of_late_users, end, start)
    new = settled(build_history(raw, of_late_users, end, start), "late_histories")
    diff = settled(history_diff(old, new), "late_changes")
    if store is not None:
        spark, changed_days = raw.sparkSession, diff.select(*PARTITION_COLUMNS).distinct()
        held = spark.read.schema(new.schema).parquet(store).join(late_users, keys, "left_anti")
        repaired = new.unionByName(held).join(F.broadcast(changed_days), on=PARTITION_COLUMNS, how="left_semi")  # a row for each day
        days = [dt.date(*row) for row in changed_days.collect()]
        replace_days(settled(repaired, "late_days"), store, days, keys)
        publish_latest(spark, store, feature_set)
    return diff


# ---------------------------------------------------------------- entry points

DAILY_RUN_DATE = dt.date(2024, 7, 1)
RECONCILE_RANGE = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))
LATE_REPAIR = (dt.datetime(2024, 6, 15), dt.date(2024, 6, 1), dt.date(2024, 6, 30))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    from chronofeat.sources.tables import load_table

    return load_table(spark, tables_dir, "order_events")


def user_orders_daily_run(spark: SparkSession, tables_dir: str, run_date=DAILY_RUN_DATE) -> DataFrame:
    """Daily user_orders run for one date into a fresh store; returns that day's rows."""
    from chronofeat.plans.feature_jobs import USER_ORDERS
    from chronofeat.session import fresh_folder

    return daily_run(_raw(spark, tables_dir), USER_ORDERS, fresh_folder(spark, "user_orders_daily"), run_date)


def user_chargebacks_daily_run(spark: SparkSession, tables_dir: str, run_date=DAILY_RUN_DATE) -> DataFrame:
    """Daily user_chargebacks run for one date into a fresh store; returns that day's rows."""
    from chronofeat.plans.feature_jobs import USER_CHARGEBACKS
    from chronofeat.session import fresh_folder

    return daily_run(
        _raw(spark, tables_dir), USER_CHARGEBACKS, fresh_folder(spark, "user_chargebacks_daily"), run_date
    )


def _replay(spark: SparkSession, tables_dir: str, feature_set) -> DataFrame:
    from chronofeat.session import fresh_folder
    from chronofeat.sources.tables import load_table

    schedule = load_table(spark, tables_dir, "run_schedule")
    store = fresh_folder(spark, f"{feature_set.name}_replay")
    return replay_schedule(_raw(spark, tables_dir), schedule, feature_set, store)


def feature_history_schedule_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the user_orders run schedule against an empty store; return the store."""
    from chronofeat.plans.feature_jobs import USER_ORDERS

    return _replay(spark, tables_dir, USER_ORDERS)


def chargeback_history_schedule_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the user_chargebacks run schedule against an empty store; return the store."""
    from chronofeat.plans.feature_jobs import USER_CHARGEBACKS

    return _replay(spark, tables_dir, USER_CHARGEBACKS)


def history_write_reconciliation(
    spark: SparkSession, tables_dir: str, start_date=RECONCILE_RANGE[0], end_date=RECONCILE_RANGE[1]
) -> DataFrame:
    """Day-by-day comparison of the stored order history with a fresh computation."""
    from chronofeat.plans.feature_jobs import USER_ORDERS
    from chronofeat.sources.tables import load_table

    stored = load_table(spark, tables_dir, "order_count_history")
    return reconcile(_raw(spark, tables_dir), USER_ORDERS, stored, start_date, end_date)


def late_event_repair_job(
    spark: SparkSession,
    tables_dir: str,
    cutoff=LATE_REPAIR[0],
    start_date=LATE_REPAIR[1],
    end_date=LATE_REPAIR[2],
) -> DataFrame:
    """States of user_orders that change once rows arriving after ``cutoff`` are
    included; the changed days are rewritten in a store built from the early rows."""
    from chronofeat.plans.feature_jobs import USER_ORDERS
    from chronofeat.session import fresh_folder

    raw = _raw(spark, tables_dir)
    store = fresh_folder(spark, "user_orders_late_repair")
    early = raw.where(F.col("received_at") <= F.lit(cutoff))
    run_feature_job(early, USER_ORDERS, store, end_date, start_date)
    diff = late_event_repair(raw, USER_ORDERS, cutoff, start_date, end_date, store)
    return diff
