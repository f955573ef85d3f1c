"""The raw order export: a declared all-text schema and the event views built on it.

The export delivers every business column as text, exactly as a CSV would, plus
the landing time ``received_at``. Nothing is inferred: the schema is declared,
and times and amounts are parsed strictly by ``chronofeat.functions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofeat.functions.parsing import parse_amount, parse_utc_timestamp

ORDER_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("order_timestamp", T.StringType()),
        T.StructField("cpf", T.StringType()),
        T.StructField("chargeback_timestamp", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TEXT_COLUMNS = ["order_id", "order_timestamp", "cpf", "chargeback_timestamp", "amount"]


def read_order_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the export with the declared schema (Parquet, or CSV with a header)."""
    reader = spark.read.schema(ORDER_EVENTS_SCHEMA)
    if fmt == "csv":
        return reader.options(header=True).csv(path)
    return reader.format(fmt).load(path)


def order_events_typed(raw: DataFrame) -> DataFrame:
    """Add parsed columns next to the text ones: order_time, chargeback_time, amount_value."""
    return raw.select(
        *raw.columns,
        parse_utc_timestamp("order_timestamp").alias("order_time"),
        parse_utc_timestamp("chargeback_timestamp").alias("chargeback_time"),
        parse_amount("amount").alias("amount_value"),
    )


def order_placed_events(raw: DataFrame, *extra: str) -> DataFrame:
    """Order events for the user_orders feature set: (cpf, order_id, event_time, *extra).

    An event is a row with non-NULL order_id and cpf whose order_timestamp
    parses. Repeated rows stay repeated: every delivered row counts.
    """
    t = parse_utc_timestamp("order_timestamp")
    return raw.where(F.col("order_id").isNotNull() & F.col("cpf").isNotNull()).select(
        "cpf", "order_id", t.alias("event_time"), *extra
    ).where(F.col("event_time").isNotNull())


def chargeback_events(raw: DataFrame, *extra: str) -> DataFrame:
    """Chargeback events for the user_chargebacks feature set, timed by chargeback.

    A row counts when order_id and cpf are not NULL and chargeback_timestamp
    parses; the chargeback time is used even when it precedes the order.
    """
    t = parse_utc_timestamp("chargeback_timestamp")
    return raw.where(
        F.col("order_id").isNotNull()
        & F.col("cpf").isNotNull()
        & F.col("chargeback_timestamp").isNotNull()
    ).select("cpf", "order_id", t.alias("event_time"), *extra).where(
        F.col("event_time").isNotNull()
    )


def amount_events(raw: DataFrame) -> DataFrame:
    """Order events that also carry a plain decimal amount: (cpf, order_id, event_time, amount)."""
    return order_placed_events(raw, "amount").select(
        "cpf", "order_id", "event_time", parse_amount("amount").alias("amount")
    ).where(F.col("amount").isNotNull())
