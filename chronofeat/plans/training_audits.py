"""Audits of training values: do they drift, and could they have been served?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronofeat.functions.parsing import day_number
from chronofeat.plans.states import CHARGEBACK_COUNTS, ORDER_COUNTS, WINDOWS
from chronofeat.plans.training import direct_orders, raw_direct_training_set
from chronofeat.sources.order_events import chargeback_events, order_placed_events
from chronofeat.sources.tables import load_table

COUNTS = [*ORDER_COUNTS, *CHARGEBACK_COUNTS]


def _by_feature(rows: DataFrame, *keys: str) -> DataFrame:
    """One row for each row and count column: keys, ``feature`` and ``v``."""
    return rows.select(*keys, F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("long").alias("v")) for name in COUNTS])))


def feature_drift(training: DataFrame) -> DataFrame:
    """Per month and count column, how far the month's values lie from those of all earlier orders.

    ``distance`` is the largest difference between the two cumulative
    distributions. Rows are first counted by month and value; months are only
    compared through these counts.
    """
    month = F.trunc(F.to_date("timestamp"), "month").alias("order_month")
    counted = _by_feature(training.select(month, *COUNTS), "order_month").groupBy("order_month", "feature", "v").agg(F.count(F.lit(1)).alias("n"))
    newest = F.max("order_month").over(Window.partitionBy("feature"))
    # Each count is one of its own month and an earlier one of all later months.
    months = F.explode(F.sequence("order_month", "newest", F.expr("interval 1 month"))).alias("month")
    spread = counted.withColumn("newest", newest).select("feature", "v", "n", "order_month", months)
    is_own = F.col("month") == F.col("order_month")
    values = spread.groupBy("feature", "month", "v").agg(
        F.sum(F.when(is_own, F.col("n")).otherwise(0)).alias("own"), F.sum(F.when(is_own, 0).otherwise(F.col("n"))).alias("earlier")
    )
    every = Window.partitionBy("feature", "month")
    so_far = every.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    compared = values.select("*", F.try_subtract(*[F.try_divide(F.sum(s).over(so_far), F.sum(s).over(every)) for s in ("own", "earlier")]).alias("apart"))
    found = compared.groupBy("month", "feature").agg(
        F.sum("own").alias("orders"),
        F.sum("earlier").alias("earlier_orders"),
        F.max(F.abs("apart")).alias("distance"),
        F.try_subtract(*[F.try_divide(F.sum(F.col("v") * F.col(s)), F.sum(s)) for s in ("own", "earlier")]).alias("mean_change"),
    )
    return found.where("orders > 0 and earlier_orders > 0").withColumnRenamed("month", "order_month")


def serving_skew(raw: DataFrame) -> DataFrame:
    """Per month and count column, how many counted events had not arrived when the order was scored.

    An event that arrives on a later day is missing from the counts of the
    midnights between, as long as its window holds it. It adds one where that
    begins and takes it away where it ends; an order's missing events are the
    sum of all such changes until its midnight.
    """
    midnight = day_number("order_time")
    orders = direct_orders(raw).select("cpf", F.trunc(F.to_date("order_time"), "month").alias("order_month"), midnight.alias("p"))
    asked = orders.groupBy("cpf", "order_month", "p").agg(F.count(F.lit(1)).alias("orders"))
    changes = None
    for events, names in ((order_placed_events, ORDER_COUNTS), (chargeback_events, CHARGEBACK_COUNTS)):
        days = events(raw, "received_at").select("cpf", day_number("event_time").alias("d"), day_number("received_at").alias("r")).where("r > d")
        entries = [F.struct((F.col("d") + 1).alias("p"), *[F.lit(1).alias(name) for name in names])]
        for window, name in zip(WINDOWS, names, strict=True):
            end = F.least(F.col("d") + window, F.col("r")) + 1
            entries.append(F.struct(end.alias("p"), *[F.lit(-int(other == name)).alias(other) for other in names]))
        part = days.select("cpf", F.inline(F.array(*entries)))
        changes = part if changes is None else changes.unionByName(part, allowMissingColumns=True)
    daily = changes.groupBy("cpf", "p").agg(*[F.sum(name).alias(name) for name in COUNTS])
    so_far = Window.partitionBy("cpf").orderBy("p").rangeBetween(Window.unboundedPreceding, 0)
    missing = daily.unionByName(asked, allowMissingColumns=True).select(
        "order_month", "orders", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in COUNTS]
    )
    found = _by_feature(missing.where("orders is not null"), "order_month", "orders")
    return found.groupBy("order_month", "feature").agg(
        F.sum("orders").alias("orders"),
        F.sum(F.when(F.col("v") > 0, F.col("orders")).otherwise(0)).alias("differing"),
        F.sum(F.col("v") * F.col("orders")).alias("missing_events"),
    )


def feature_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_drift(raw_direct_training_set(load_table(spark, tables_dir, "order_events")))


def training_serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving_skew(load_table(spark, tables_dir, "order_events"))
