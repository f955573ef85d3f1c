"""Approximate aggregates with bounded memory: distinct counts, quantiles and
heavy hitters. All are mergeable summaries: each task summarises its own rows
and only the small summaries are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronofeat.operators.rolling import MergeableFunction


def approx_distinct(col: str | Column, lg_config_k: int = 14) -> Column:
    """Distinct-count estimate from a mergeable HLL sketch.

    With ``lg_config_k = 14`` the relative standard error is about 0.8%; small
    sets are kept as exact coupon lists inside the sketch, so counts of a few
    hundred come out exact.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def approx_quantiles(col: str | Column, quantiles: Sequence[float], accuracy: int = 10000) -> Column:
    """Quantile estimates (values taken from the data) with rank error ~1/accuracy."""
    return F.percentile_approx(col, list(quantiles), accuracy)


def _misra_gries(key: str, capacity: int):
    """Per-partition Misra-Gries summary over Arrow batches.

    Counters never overcount; each undercounts by at most rows/(capacity+1)
    of the partition. Memory: ``capacity`` counters plus one batch.
    """

    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            values = pdf[key].dropna()
            if values.empty:
                continue
            counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = np.partition(counts.to_numpy(), len(counts) - capacity - 1)[
                    len(counts) - capacity - 1
                ]
                counts = counts - cut
                counts = counts[counts > 0]
        yield pd.DataFrame({key: counts.index.astype(str), "_n": counts.to_numpy(dtype="int64")})

    return summarise


def heavy_hitters(df: DataFrame, key: str, fraction: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Keys holding at least ``fraction`` of the non-NULL rows, found with bounded memory.

    Every key with >= ``fraction`` of rows is reported, none below
    ``fraction - slack``; ``approx_rows`` never overcounts and undercounts by
    less than ``slack`` of all rows. Summaries of ``ceil(1/slack)`` counters per
    partition are summed with an ordinary distributed aggregation.
    """
    capacity = math.ceil(1.0 / slack)
    rows = df.select(key).where(F.col(key).isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("_n", T.LongType())])
    summaries = rows.mapInPandas(_misra_gries(key, capacity), schema)
    merged = summaries.groupBy(key).agg(F.sum("_n").alias("approx_rows"))
    return merged.where(F.col("approx_rows") >= F.lit(fraction - slack) * total).select(
        key, F.col("approx_rows").cast("long")
    )


#: Distinct counts up to some thousands are exact; beyond, the standard error is 1.1 %.
DISTINCT_LG_ENTRIES = 13
#: Quantiles of up to a thousand values are exact; beyond, their rank is within half a per cent of the right one.
QUANTILE_ENTRIES = 2000


def rolling_distinct() -> MergeableFunction:
    """Number of different non-NULL values over days, from daily theta sketches; 0 for none."""
    return MergeableFunction(
        name="count_distinct",
        part="distinct",
        of_rows=lambda values: F.theta_sketch_agg(values, DISTINCT_LG_ENTRIES),
        merged=lambda one, other: F.theta_union(one, other, DISTINCT_LG_ENTRIES),
        value=lambda merged: F.coalesce(F.theta_sketch_estimate(merged), F.lit(0)),
    )


def rolling_quantile(name: str, quantile: float, scale: int = 2) -> MergeableFunction:
    """A quantile of decimals with ``scale`` digits over days, from daily KLL sketches; one of the values, or NULL for none."""

    def value(merged: Column) -> Column:
        found = F.when(F.kll_sketch_get_n_bigint(merged) > 0, F.kll_sketch_get_quantile_bigint(merged, F.lit(quantile)))
        return found.cast(f"decimal(20,{scale})") / 10**scale

    return MergeableFunction(
        name=name,
        part="quantiles",
        of_rows=lambda values: F.kll_sketch_agg_bigint((values * 10**scale).cast("bigint"), QUANTILE_ENTRIES),
        merged=F.kll_sketch_merge_bigint,
        value=value,
    )
