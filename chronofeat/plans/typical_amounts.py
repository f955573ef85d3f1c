"""Distinct orders and usual order amounts per user over trailing days.

Neither a distinct count nor a median can be added up from daily values, so each
day is kept as small mergeable sketches, in a table beside the history. A later
run merges the stored days of its windows and reads only orders of new days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.functions.parsing import day_number, parse_amount
from chronofeat.operators.rolling import RollingAggregate, daily_partials, history_of_partials, reached_partials
from chronofeat.operators.sketches import rolling_distinct, rolling_quantile
from chronofeat.plans.feature_jobs import FEATURE_END_DATE, RollingFeatureSet, as_date, publish_latest, to_day
from chronofeat.session import folder_exists, fresh_folder
from chronofeat.sinks.history_writer import write_history
from chronofeat.sources.order_events import ORDER_EVENTS_SCHEMA, order_placed_events
from chronofeat.sources.tables import load_table


def _orders_with_amounts(raw: DataFrame) -> DataFrame:
    return order_placed_events(raw, "amount").withColumn("amount", parse_amount("amount"))


USER_TYPICAL_AMOUNTS = RollingFeatureSet(
    name="user_typical_amounts",
    description="Different orders, median and 90th percentile of order amounts per user over trailing 7 and 30 days.",
    events=_orders_with_amounts,
    aggregates=(
        RollingAggregate("cpf_orders", rolling_distinct(), "order_id", "int"),
        RollingAggregate("cpf_amount", rolling_quantile("p50", 0.5), "amount", "decimal(12,2)"),
        RollingAggregate("cpf_amount", rolling_quantile("p90", 0.9), "amount", "decimal(12,2)"),
    ),
    windows=(7, 30),
)


class SketchedStore:
    """A feature set's history and the daily parts it is made of, both under ``root``."""

    def __init__(self, spark: SparkSession, feature_set: RollingFeatureSet, root: str) -> None:
        self.spark, self.feature_set = spark, feature_set
        self.history, self.parts = f"{root}/history", f"{root}/parts"

    def _parts(self) -> DataFrame:
        fs, nothing = self.feature_set, self.spark.createDataFrame([], ORDER_EVENTS_SCHEMA)
        empty = daily_partials(fs.events(nothing), list(fs.keys), fs.time_col, fs.aggregates)
        return self.spark.read.schema(empty.schema).parquet(self.parts) if folder_exists(self.spark, self.parts) else empty

    def rows(self) -> DataFrame:
        """The stored history."""
        fs = self.feature_set
        if folder_exists(self.spark, self.history):
            return self.spark.read.parquet(self.history)
        return history_of_partials(self._parts(), list(fs.keys), fs.aggregates, fs.windows, 0, 0).limit(0)

    def take_in(self, raw: DataFrame, first_day: int | None = None, last_day: int | None = None) -> None:
        """Replace the stored parts of the days [first_day, last_day] on which ``raw`` has events."""
        fs, d = self.feature_set, F.col("d")
        events = fs.events(raw).withColumn("d", day_number(fs.time_col))
        events = events if first_day is None else events.where(d >= first_day)
        events = events if last_day is None else events.where(d <= last_day)
        parts = daily_partials(events.drop("d"), list(fs.keys), fs.time_col, fs.aggregates)
        by_day = parts.repartitionByRange("d", *fs.keys)
        by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("d").parquet(self.parts)

    def run(self, end_date: dt.date | str, start_date: dt.date | str | None = None) -> None:
        """Write the history of [start_date, end_date] from the stored parts and publish the online view.

        Every key gets a row at the start, later ones on the days on which an
        event enters or leaves one of its windows. Of days outside the windows
        only the keys are read.
        """
        fs, end_day = self.feature_set, to_day(as_date(end_date))
        parts = self._parts()
        first = parts.agg(F.min("d")).first()[0] if start_date is None else to_day(as_date(start_date))
        if first is None or first > end_day:
            return
        reached = reached_partials(parts, list(fs.keys), fs.windows, first, end_day)
        rows = history_of_partials(reached, list(fs.keys), fs.aggregates, fs.windows, first, end_day, changes_only=False).persist()
        try:  # laying rows out by day reads them twice
            write_history(rows, self.history, list(fs.keys))
        finally:
            rows.unpersist()
        publish_latest(self.spark, self.history, fs)

    def daily_run(self, raw: DataFrame, run_date: dt.date | str) -> None:
        """Extend the store by one midnight. Of ``raw`` only the orders of the day before it count."""
        day = to_day(as_date(run_date))
        self.take_in(raw, day - 1, day - 1)
        self.run(run_date, run_date)


def user_order_typical_amounts(spark: SparkSession, tables_dir: str, end_date=FEATURE_END_DATE, start_date=None) -> DataFrame:
    """Each user's different orders and usual amounts over 7 and 30 days; returns the stored history."""
    store = SketchedStore(spark, USER_TYPICAL_AMOUNTS, fresh_folder(spark, "user_typical_amounts"))
    store.take_in(load_table(spark, tables_dir, "order_events"))
    store.run(end_date, start_date)
    return store.rows()
