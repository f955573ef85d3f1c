"""Named input tables in a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronofeat.session import ensure_utc
from chronofeat.sources.order_events import read_order_events


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; the raw order export is read with its declared text schema."""
    ensure_utc(spark)
    if name == "order_events":
        return read_order_events(spark, table_path(tables_dir, name))
    return spark.read.parquet(table_path(tables_dir, name))
