"""Online store: the latest state per key, as a session view or a durable table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronofeat.sinks.versions import new_version, newest_version

ONLINE_VIEW_PREFIX = "online_feature_store__"


def publish_online_view(df: DataFrame, feature_set: str) -> str:
    """Register ``df`` as ``online_feature_store__<feature_set>`` for later jobs; returns the name."""
    name = f"{ONLINE_VIEW_PREFIX}{feature_set}"
    df.createOrReplaceTempView(name)
    return name


def write_online_table(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` (one row per key) as the next version of the durable online table and read it back."""
    folder = new_version(df.sparkSession, table)
    df.repartition(df.columns[0]).write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_online_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest version of the durable online table, or None if there is none."""
    folder = newest_version(spark, table)
    return None if folder is None else spark.read.parquet(folder)
