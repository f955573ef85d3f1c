"""The feature store's nightly run: take in a day's arrivals and correct only what they change.

Besides each history the store keeps what it is made of: events per user and day,
by the run that took them in. A late order or chargeback can only change the days
of its own user, so the run works out the histories of the users that the arrivals
name, compares them with the stored ones, and writes the days that differ. All
other users need only the midnights since the last run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.functions.parsing import day_number, day_start, parse_utc_timestamp
from chronofeat.operators.rolling import daily_partials, history_of_partials
from chronofeat.plans.feature_jobs import USER_CHARGEBACKS, USER_ORDERS, RollingFeatureSet, as_date, from_day, latest_state, to_day
from chronofeat.plans.store_runs import history_diff
from chronofeat.session import folder_exists, settled
from chronofeat.sinks.history_writer import replace_days, write_history
from chronofeat.sinks.online import publish_online_view, read_online_table, write_online_table
from chronofeat.sources.history import PARTITION_COLUMNS, partition_range_filter

FEATURE_SETS = (USER_ORDERS, USER_CHARGEBACKS)
EVENTS = "_count__rows"


def unused_rows(raw: DataFrame) -> DataFrame:
    """Rows that count neither as an order nor as a chargeback, with the reason."""
    timed = parse_utc_timestamp("order_timestamp").isNotNull() | parse_utc_timestamp("chargeback_timestamp").isNotNull()
    reason = F.when(F.col("order_id").isNull(), "missing_order_id").when(F.col("cpf").isNull(), "missing_cpf").when(~timed, "no_usable_time")
    return raw.withColumn("reason", reason).where("reason is not null")


class NightlyStore:
    """Histories and online tables of order and chargeback counts under ``root``."""

    def __init__(self, spark: SparkSession, root: str, feature_sets: Sequence[RollingFeatureSet] = FEATURE_SETS) -> None:
        self.spark, self.root, self.feature_sets = spark, root, feature_sets

    def history_path(self, feature_set: RollingFeatureSet) -> str:
        return f"{self.root}/{feature_set.name}/history"

    def online_path(self, feature_set: RollingFeatureSet) -> str:
        return f"{self.root}/{feature_set.name}/online"

    def _events(self, feature_set: RollingFeatureSet) -> DataFrame:
        """(keys, d, number of events, run): the events that each run took in."""
        return self.spark.read.parquet(f"{self.root}/{feature_set.name}/events")

    def refresh(self, arrivals: DataFrame, run_date: dt.date | str) -> None:
        """Take in ``arrivals``, the rows received since the last run, and bring the store to the midnight of ``run_date``.

        Afterwards the store is what the two feature jobs give for all rows taken
        in so far, with ``run_date`` as their end. The first run builds it. A run
        repeated for the same date replaces its own arrivals and, if these are the
        same, changes nothing. Unused rows go to ``quarantine``.
        """
        day, quarantine = to_day(as_date(run_date)), f"{self.root}/quarantine"
        # A night's rows are few, but picking them can take a pass over the whole export. The first run takes all rows.
        kept = arrivals.persist() if folder_exists(self.spark, quarantine) else None
        try:
            unused_rows(arrivals).write.mode("overwrite").parquet(f"{quarantine}/run={day}")
            for fs in self.feature_sets:
                taken = daily_partials(fs.events(arrivals), list(fs.keys), fs.time_col, fs.aggregates)
                taken.write.mode("overwrite").parquet(f"{self.root}/{fs.name}/events/run={day}")
                self._correct(fs, day)
        finally:
            if kept is not None:
                kept.unpersist()

    def _correct(self, fs: RollingFeatureSet, day: int) -> None:
        keys, events = list(fs.keys), self._events(fs).where(F.col("run") <= day)
        is_new = F.col("run") == day
        first, before, last_run, rows = events.agg(
            F.min("d"), F.min(F.when(~is_new, F.col("d"))), F.max(F.when(~is_new, F.col("run"))), F.count(F.lit(1))
        ).first()
        if first is None or first > day:
            return

        def states(parts: DataFrame, start: int) -> DataFrame:
            in_reach = F.when(F.col("d").between(start - max(fs.windows), day - 1), F.col("d"))
            parts = parts.drop("run").withColumn("d", in_reach)
            return history_of_partials(parts, keys, fs.aggregates, fs.windows, start, day, expected_rows=rows)

        if before is None:  # nothing to compare with
            built = settled(states(events, first), f"{fs.name}_built")
            write_history(built, self.history_path(fs), keys)
            self._upsert(fs, latest_state(built, fs), built)
            return
        # An event before all others moves the start, at which every user has a row.
        # Stored, so that Spark knows how few users they are and need not move the history to find their rows.
        touched = settled((events if first != before else events.where(is_new)).select(*keys).distinct(), f"{fs.name}_touched")
        corrected = states(events.join(touched, keys, "left_semi"), first)
        last_run = day - 1 if last_run is None else last_run
        opened = F.col("timestamp") > day_start(F.lit(last_run))  # midnights since the last run
        # Events that left all windows before could only add a row at the last run's midnight.
        recent = events.where(F.col("d").between(last_run - max(fs.windows), day - 1))
        others = states(recent, last_run).where(opened).join(touched, keys, "left_anti")
        new = settled(corrected.unionByName(others), f"{fs.name}_corrected")
        held = self.spark.read.schema(new.schema).parquet(self.history_path(fs))
        reopened = held.where(partition_range_filter(from_day(last_run + 1), dt.date.max) & opened)
        old = held.join(touched, keys, "left_semi").unionByName(reopened.join(touched, keys, "left_anti"))
        changes = settled(history_diff(old, new), f"{fs.name}_changes")
        undone = F.max((F.col("change") == "removed") & opened)
        found = changes.groupBy(*PARTITION_COLUMNS).agg(undone.alias("undone")).collect()  # one row for each day
        days = [dt.date(*row[:3]) for row in found]
        if not days:
            return
        dates = F.make_date(*PARTITION_COLUMNS).isin(days)
        kept = held.where(dates & ~opened).join(touched, keys, "left_anti")
        replace_days(settled(new.where(dates).unionByName(kept), f"{fs.name}_days"), self.history_path(fs), days, keys)
        # The new rows hold every changed user's newest one, unless a repeated run took that back.
        history = self.spark.read.parquet(self.history_path(fs)) if any(row["undone"] for row in found) else new
        changed = changes.select(*keys).distinct()
        self._upsert(fs, latest_state(history.join(changed, keys, "left_semi"), fs), changed)

    def _upsert(self, fs: RollingFeatureSet, newest: DataFrame, changed: DataFrame) -> None:
        """Replace the online states of the changed users by their ``newest`` ones."""
        keys = list(fs.keys)
        served = read_online_table(self.spark, self.online_path(fs))
        if served is not None:
            newest = newest.unionByName(served.join(changed, keys, "left_anti"))
        publish_online_view(write_online_table(newest, self.online_path(fs)), fs.name)

    def served_changes(self, run_date: dt.date | str) -> DataFrame:
        """Users whose counts at the midnight of ``run_date`` differ from those served a day earlier, with the new ones.

        Each midnight's counts rest on the events that had been taken in by then.
        Counts without any event are 0.
        """
        day = to_day(as_date(run_date))
        parts, names, keys = [], [], list(self.feature_sets[0].keys)
        for fs in self.feature_sets:
            columns = dict(zip(fs.feature_columns, fs.windows, strict=True))
            names += columns
            reached = self._events(fs).where(F.col("d").between(day - 1 - max(fs.windows), day - 1) & (F.col("run") <= day))

            def count(at: int, days: int) -> Column:
                return F.when(F.col("d").between(at - days, at - 1) & (F.col("run") <= at), F.col(EVENTS)).otherwise(0)

            now = [count(day, days).alias(name) for name, days in columns.items()]
            parts.append(reached.select(*keys, *now, *[count(day - 1, days).alias(f"{name}_before") for name, days in columns.items()]))
        both = parts[0]
        for part in parts[1:]:
            both = both.unionByName(part, allowMissingColumns=True)
        totals = both.groupBy(*keys).agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("int").alias(name) for name in both.columns if name not in keys])
        differs = F.lit(False)
        for name in names:
            differs |= F.col(name) != F.col(f"{name}_before")
        return totals.where(differs).select(*keys, day_start(F.lit(day)).alias("timestamp"), *names)


def received_between(raw: DataFrame, first: dt.date | None, until: dt.date) -> DataFrame:
    """Rows received on the UTC days from ``first`` until before ``until``."""
    day = day_number("received_at")
    rows = raw.where(day < to_day(until))
    return rows if first is None else rows.where(day >= to_day(first))
