"""State tie resolution and latest state per key.

Every reduction here is an aggregate with a map-side partial step, so a key
holding a large share of the rows is combined inside each task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rank_struct(priority: Sequence[str], rest: Sequence[str]) -> Column:
    """Struct ordered by ``priority`` then ``rest``; NULL fields sort lowest."""
    fields = [F.col(c).alias(f"_k{i}") for i, c in enumerate(priority)]
    fields += [F.col(c).alias(c) for c in rest]
    return F.struct(*fields)


def resolve_state_ties(
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    priority: Sequence[str],
) -> DataFrame:
    """One row per (keys, time): larger ``priority`` values win, NULL lowest.

    Exact repeats collapse to one row. Rows that tie on every priority column
    are decided by the remaining columns, so the result is deterministic.
    Rows with a NULL key or time are dropped: they cannot be matched.
    """
    cols = states.columns
    rest = [c for c in cols if c not in (*keys, time_col)]
    clean = states
    for k in (*keys, time_col):
        clean = clean.where(F.col(k).isNotNull())
    best = clean.groupBy(*keys, time_col).agg(F.max(_rank_struct(priority, rest)).alias("_best"))
    return best.select(*[F.col(c) if c in (*keys, time_col) else F.col(f"_best.{c}") for c in cols])


def latest_per_key(
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    priority: Sequence[str] = (),
) -> DataFrame:
    """Each key's row with the greatest time; ties on time decided by ``priority``.

    The state keeps its own timestamp. Values are copied as stored, NULLs included.
    """
    cols = states.columns
    rest = [c for c in cols if c not in (*keys, time_col)]
    ordered = F.struct(
        F.col(time_col).alias("_t"),
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(priority)],
        *[F.col(c).alias(c) for c in rest],
    )
    clean = states
    for k in (*keys, time_col):
        clean = clean.where(F.col(k).isNotNull())
    best = clean.groupBy(*keys).agg(F.max(ordered).alias("_best"))
    return best.select(
        *[
            F.col(c) if c in keys else (F.col("_best._t").alias(c) if c == time_col else F.col(f"_best.{c}"))
            for c in cols
        ]
    )


def state_as_of(
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    as_of: Column,
    priority: Sequence[str] = (),
) -> DataFrame:
    """Each key's state in force at ``as_of``: its latest row with time <= as_of."""
    return latest_per_key(states.where(F.col(time_col) <= as_of), keys, time_col, priority)
