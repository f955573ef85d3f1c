"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronofeat.session import fresh_folder

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` less the columns whose names an operator is about to produce."""
    return df.drop(*names)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    This cuts the lineage: whatever reads the result later survives the loss of
    executors, and columns that the plan does not need are not read.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, label)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most ``max_rows`` rows.

    Larger tables are left to an ordinary shuffled join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
