"""Change-only compaction of per-key state sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_changes(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    always: Column | None = None,
) -> DataFrame:
    """Keep each key's first row and every row whose values differ from the previous row.

    Values are compared NULL-safely: NULL equals NULL and differs from any
    number. ``always`` marks rows kept regardless (a run's anchor rows). The
    input must be unique on (keys, order_col).
    """
    w = Window.partitionBy(*keys).orderBy(order_col)
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.lag(F.lit(1)).over(w).isNull()
    keep = first | ~same
    if always is not None:
        keep = keep | always
    return df.withColumn("_keep", keep).where("_keep").drop("_keep")


def compact_history(
    history: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Drop states equal to the key's previous state (input unique on keys + time).

    Reading the state in force at any time gives the same values before and
    after, and compacting twice changes nothing. Per key the window holds one
    row per stored state, which the daily grid bounds by the number of days.
    """
    return keep_changes(history, keys, time_col, value_cols)
