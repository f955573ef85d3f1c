"""Cheap approximate profiles of the order feed, for capacity and skew planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.functions.parsing import parse_utc_timestamp
from chronofeat.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from chronofeat.plans.orders import _seconds_between, current_orders


def approx_users_per_day(raw: DataFrame) -> DataFrame:
    """Estimated distinct ordering users per UTC order day (HLL sketches)."""
    t = parse_utc_timestamp("order_timestamp")
    rows = raw.select(F.to_date(t).alias("order_date"), "cpf").where(F.col("order_date").isNotNull())
    return rows.groupBy("order_date").agg(approx_distinct("cpf").cast("long").alias("approx_users"))


def approx_amount_quantiles(raw: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per UTC order month."""
    cur = current_orders(raw).where(F.col("order_time").isNotNull() & F.col("amount_value").isNotNull())
    q = cur.groupBy(F.trunc(F.to_date("order_time"), "month").alias("order_month")).agg(
        approx_quantiles("amount_value", [0.5, 0.9, 0.99]).alias("_q")
    )
    return q.select(
        "order_month", *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_arrival_delay_quantiles(raw: DataFrame) -> DataFrame:
    """Estimated 50th, 99th and 99.9th percentile arrival delay (whole seconds) per arrival day."""
    t = parse_utc_timestamp("order_timestamp")
    rows = raw.select(
        F.to_date("received_at").alias("arrival_date"),
        _seconds_between(F.col("received_at"), t).alias("delay"),
    ).where(F.col("delay").isNotNull())
    q = rows.groupBy("arrival_date").agg(approx_quantiles("delay", [0.5, 0.99, 0.999]).alias("_q"))
    return q.select(
        "arrival_date", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p99", "p999"])]
    )


def heavy_hitter_users(raw: DataFrame) -> DataFrame:
    """Users holding at least 1% of all order rows (possibly down to 0.9%)."""
    return heavy_hitters(raw, "cpf", fraction=0.01, slack=0.001).select("cpf", "approx_rows")


# ---------------------------------------------------------------- entry points


def _raw(spark, tables_dir: str) -> DataFrame:
    from chronofeat.sources.tables import load_table

    return load_table(spark, tables_dir, "order_events")


def approx_distinct_users_per_day(spark, tables_dir: str) -> DataFrame:
    return approx_users_per_day(_raw(spark, tables_dir))


def approx_amount_quantiles_per_month(spark, tables_dir: str) -> DataFrame:
    return approx_amount_quantiles(_raw(spark, tables_dir))


def approx_arrival_delay_quantiles_job(spark, tables_dir: str) -> DataFrame:
    return approx_arrival_delay_quantiles(_raw(spark, tables_dir))


def heavy_hitter_users_approx(spark, tables_dir: str) -> DataFrame:
    return heavy_hitter_users(_raw(spark, tables_dir))
