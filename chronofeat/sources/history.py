"""Stored feature histories: Parquet, partitioned (or at least columned) by year, month, day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMNS = ["year", "month", "day"]


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored history; a partitioned folder and a single file both work."""
    return spark.read.parquet(path)


def partition_range_filter(start: dt.date, end: dt.date) -> Column:
    """Rows whose (year, month, day) lie in [start, end].

    The coarse ``year`` bounds are simple comparisons that Parquet can push
    down; the exact test runs on the partition columns, so a partitioned folder
    is pruned to the days of the range. Days are compared as numbers, so a
    folder named for a day that does not exist does no harm.
    """
    coarse = F.col("year").between(start.year, end.year)
    low, high = (day.year * 10000 + day.month * 100 + day.day for day in (start, end))
    return coarse & (F.col("year") * 10000 + F.col("month") * 100 + F.col("day")).between(low, high)


def read_history_range(
    spark: SparkSession, path: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Read only the day partitions of [start, end], rows unchanged, repeats kept."""
    return read_history(spark, path).where(partition_range_filter(start, end))
