"""Keep a feature set's stored history and online table up to date from the feed.

Each micro-batch is reduced to one partial aggregate per user and day, stored
under its batch id. The history is always rebuilt from these partials, and only
for the days that the batch can have changed, so a late row corrects the days
it belongs to and a batch that is replayed after a failure changes nothing.

A day's midnight state is written once a row has arrived on that day or later.
When the feed has ended, ``close_days`` writes the remaining days, on which
events only leave their windows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.functions.parsing import day_number
from chronofeat.operators.rolling import daily_partials, history_of_partials
from chronofeat.plans.feature_jobs import RollingFeatureSet, from_day, latest_state, publish_latest, to_day
from chronofeat.session import folder_exists
from chronofeat.sinks.history_writer import replace_days
from chronofeat.sources.history import PARTITION_COLUMNS
from chronofeat.streaming.feed import read_feed


@dataclass(frozen=True)
class FeatureFeed:
    """A feature set fed by a stream, with all its tables under ``root``.

    The history covers ``start_date`` (by default the earliest event's day)
    through ``end_date``. With ``online`` an online table is kept as well.
    """

    feature_set: RollingFeatureSet
    root: str
    end_date: dt.date
    start_date: dt.date | None = None
    online: bool = False

    @property
    def store(self) -> str:
        return f"{self.root}/history"

    def run(self, spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> None:
        """Take in all files that arrived since the last run, then stop."""
        writer = read_feed(spark, landing, files_per_trigger).writeStream.foreachBatch(self.take_batch)
        writer = writer.option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True)
        writer.start().awaitTermination()

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's partials and rebuild the days it changes."""
        arrived = batch.agg(F.max(day_number("received_at"))).first()[0]
        fs = self.feature_set
        partials = daily_partials(fs.events(batch), list(fs.keys), fs.time_col, fs.aggregates)
        partials.write.mode("overwrite").parquet(f"{self.root}/partials/batch_id={batch_id}")
        spark = batch.sparkSession
        arrivals = spark.createDataFrame([(arrived,)], "arrived int").coalesce(1)
        arrivals.write.mode("overwrite").parquet(f"{self.root}/arrivals/batch_id={batch_id}")
        self._refresh(spark, batch_id)

    def close_days(self, spark: SparkSession) -> None:
        """Write the days through ``end_date`` that no arrival has closed yet."""
        self._refresh(spark, None)

    def history(self, spark: SparkSession) -> DataFrame:
        """The stored history."""
        return spark.read.parquet(self.store)

    def online_table(self, spark: SparkSession) -> DataFrame:
        """Each user's newest state. A user's timestamp never falls: when a late row
        undoes the newest change, the corrected values keep its timestamp."""
        columns = self.feature_set.feature_columns
        newest = spark.read.parquet(f"{self.root}/online").groupBy(*self.feature_set.keys).agg(
            F.max("timestamp").alias("timestamp"), F.max_by(F.struct(*columns), "step").alias("state")
        )
        return newest.select(*self.feature_set.keys, "timestamp", *[f"state.{c}" for c in columns])

    def _refresh(self, spark: SparkSession, batch_id: int | None) -> None:
        fs, last = self.feature_set, to_day(self.end_date)
        partials = spark.read.parquet(f"{self.root}/partials")
        is_new = F.lit(False) if batch_id is None else F.col("batch_id") == batch_id
        seen = partials.agg(
            F.min("d").alias("first"),
            F.min(F.when(~is_new, F.col("d"))).alias("first_before"),
        ).first()
        arrived = spark.read.parquet(f"{self.root}/arrivals").agg(
            F.max("arrived").alias("last"),
            F.max(F.when(~is_new, F.col("arrived"))).alias("before"),
            F.max("batch_id").alias("batch"),
        ).first()
        if seen["first"] is None or arrived["last"] is None:
            return
        start = seen["first"] if self.start_date is None else to_day(self.start_date)
        closed = last if batch_id is None else min(arrived["last"], last)
        if start > closed:
            return

        # Days to rebuild: the first, which holds a row for every user; those newly
        # closed; and those whose windows reach an event of this batch.
        days = {start, seen["first_before"]}
        days |= set(range(start if arrived["before"] is None else arrived["before"] + 1, closed + 1))
        for (day,) in partials.where(is_new).select("d").distinct().collect():  # one row for each day
            days |= set(range(day + 1, day + max(fs.windows) + 2))
        days = {day for day in days if day is not None and start <= day <= closed}

        rows = self._states(partials, start, start)
        later = sorted(days - {start})
        if later:
            changes = self._states(partials, later[0] - 1, later[-1])
            rows = rows.unionByName(changes.where(day_number("timestamp").isin(later)))
        rows = rows.persist()
        try:
            replace_days(rows, self.store, self._held(spark, days), list(fs.keys))
            if self.online:
                touched = rows.where(day_number("timestamp") != start).select(*fs.keys)
                touched = touched.union(partials.where(is_new).select(*fs.keys)).distinct()
                step = 2 * arrived["batch"] + (batch_id is None)
                self._upsert(self.history(spark).join(touched, list(fs.keys), "left_semi"), step)
        finally:
            rows.unpersist()
        publish_latest(spark, self.store, fs)

    def _states(self, partials: DataFrame, first: int, last: int) -> DataFrame:
        """History rows of [first, last]; on ``first`` every user has one."""
        fs = self.feature_set
        in_reach = F.col("d").between(first - max(fs.windows), last - 1)
        partials = partials.withColumn("d", F.when(in_reach, F.col("d")))
        return history_of_partials(partials, list(fs.keys), fs.aggregates, fs.windows, first, last)

    def _held(self, spark: SparkSession, days: set[int]) -> list[dt.date]:
        """Those of ``days`` that have a folder in the store."""
        if not folder_exists(spark, self.store):
            return []
        held = self.history(spark).select(*PARTITION_COLUMNS).distinct().collect()
        return sorted({dt.date(*row) for row in held} & {from_day(day) for day in days})

    def _upsert(self, history: DataFrame, step: int) -> None:
        latest_state(history, self.feature_set).write.mode("overwrite").parquet(f"{self.root}/online/step={step}")
