"""The historical store: Parquet partitioned by the UTC calendar day of ``timestamp``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame

PARTITION_COLUMNS = ["year", "month", "day"]


def _layout(df: DataFrame, keys: list[str]) -> DataFrame:
    # Range-partition on (day, key): each task writes a contiguous run of days,
    # so files per day stay few, and one large day is still split over tasks.
    return df.repartitionByRange(*PARTITION_COLUMNS, *keys)


def write_history(df: DataFrame, path: str, keys: list[str] | None = None) -> None:
    """Write rows into the store, replacing only the day partitions they touch.

    Dynamic partition overwrite: days the rows do not cover keep their files,
    so a daily run or a range rerun is idempotent and leaves the rest of
    history alone.
    """
    (
        _layout(df, keys or ["cpf"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def replace_days(df: DataFrame, path: str, days: Iterable[dt.date], keys: list[str] | None = None) -> None:
    """Make each of ``days`` hold exactly the rows that ``df`` has for it.

    Days without rows are overwritten with an empty file, so readers find the
    folder but no rows. Other days keep their files. ``df`` is read twice.
    """
    write_history(df, path, keys)
    filled = {tuple(row) for row in df.select(*PARTITION_COLUMNS).distinct().collect()}  # one row for each day
    plain = df.drop(*PARTITION_COLUMNS)
    nothing = df.sparkSession.createDataFrame([], plain.schema)
    for day in days:
        if (day.year, day.month, day.day) not in filled:
            nothing.write.mode("overwrite").parquet(f"{path}/year={day.year}/month={day.month}/day={day.day}")


def write_history_version(df: DataFrame, path: str, keys: list[str] | None = None) -> None:
    """Write a complete store to a new folder."""
    (
        _layout(df, keys or ["cpf"])
        .write.mode("errorifexists")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )
