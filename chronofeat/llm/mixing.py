"""Mix sources to target weights, with a cap on how often a source repeats.

A word budget is shared among the sources by weight. A source never gives more
than ``max_epochs`` times its own size: where its share exceeds that cap it is
clamped, and the excess goes to the other sources in proportion to their
weights, until no share is above its cap. Each document is then taken a whole
number of times, and a seeded sample of the source's documents once more, so
that the words taken come within half a document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.llm.frames import free_name, small_side, stored, without, word_count

#: Documents of a source are dealt to this many hash ranges to find the sample's end.
HASH_BITS = 12
MIX_COLUMNS = ("size", "source_size", "target", "repeats", "taken")


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give sources, by code point with null last, the weights in turn."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    nth = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), nth + 1))


def source_targets(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add ``target``, the words each source gives, to (source, source_size, weight).

    Sources are clamped in the order of cap to weight: once those before it are
    clamped, a source is clamped too if its part of what is left exceeds its
    cap. The first one that is not fixes the words given for each unit of
    weight. The table has one row for each source. Null or negative weights
    count as 0 and give nothing.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("unit_cap").asc_nulls_last(), F.col("source").isNull(), "source")
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    ranked = (
        sources.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
        .withColumn("cap", F.when(F.col("weight") > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0))
        .withColumn("unit_cap", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")))
        .withColumn("budget", F.sum("source_size").over(everything) * float(budget_share))
        .withColumn("left_over", F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("unit", F.try_divide("left_over", F.sum("weight").over(onwards)))
    )
    level = F.first(F.when(F.col("unit_cap") > F.col("unit"), F.col("unit")), ignorenulls=True)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    target = F.least("cap", F.coalesce(level.over(whole) * F.col("weight"), F.col("cap")))
    return ranked.withColumn("target", target).select("source", "source_size", "weight", "target")


def _sample_ends(measured: DataFrame, targets: DataFrame, max_epochs: float) -> DataFrame:
    """For each source the whole repetitions, and where in hash order its extra sample ends.

    Sizes are summed by hash range first; only the range in which the sample
    ends is put in order, so no task ever holds a whole source.
    """
    whole = F.least(F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))), F.floor(F.lit(float(max_epochs))))
    needs = targets.withColumn("whole", whole.cast("long")).withColumn(
        "needed", F.col("target") - F.col("whole") * F.col("source_size")
    )
    ranges = measured.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    last = (
        ranges.alias("r")
        .join(needs.alias("n"), F.col("r.source").eqNullSafe(F.col("n.source")))
        .where((F.col("needed") > F.col("before")) & (F.col("needed") <= F.col("before") + F.col("range_size")))
        .select(F.col("n.source").alias("last_source"), F.col("range").alias("last_range"), "before", "needed")
    )
    running = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(running) - F.col("size") / 2
    ends = (
        measured.join(last, F.col("source").eqNullSafe(F.col("last_source")) & (F.col("range") == F.col("last_range")))
        .withColumn("in_sample", middle < F.col("needed"))
        .groupBy("source", "last_range")
        .agg(F.max(F.when(F.col("in_sample"), F.col("place"))).alias("last_place"))
    )
    return (
        needs.alias("n")
        .join(ends.alias("e"), F.col("n.source").eqNullSafe(F.col("e.source")), "left")
        .select("n.*", "last_range", "last_place")
    )


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    budget_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Return every document with how often the mix takes it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Added columns: ``size``
    (words; null text has none), ``source_size``, ``target`` (words wanted from
    the source), ``repeats`` (times the document is taken) and ``taken``
    (``size * repeats``); columns of these names in ``docs`` are replaced.
    ``budget_share`` is the mix's size as a share of all words. Documents
    without a source form a source of their own. Rows equal in id and text are
    taken or left together. The same input and seed give the same mix; an empty
    table gives an empty one.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = without(docs, MIX_COLUMNS).withColumn("size", word_count(F.col("text")))
    measured = stored(
        sized.select("source", "size", place.alias("place")).withColumn(
            "range", F.shiftrightunsigned("place", 64 - HASH_BITS)
        ),
        "mix-sizes",
    )
    sources = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(cyclic_weights(sources, weights), budget_share, max_epochs), "mix-targets")
    own = free_name(sized, "mix_plan")
    plan = stored(_sample_ends(measured, targets, max_epochs), "mix-plan").select(
        F.struct("source", "source_size", "target", "whole", "last_range", "last_place").alias(own)
    )
    at = F.shiftrightunsigned(place, 64 - HASH_BITS)
    sampled = (at < F.col(f"{own}.last_range")) | (
        (at == F.col(f"{own}.last_range")) & (place <= F.col(f"{own}.last_place"))
    )
    repeats = F.col(f"{own}.whole") + F.coalesce(sampled, F.lit(False)).cast("long")
    return (
        sized.join(small_side(plan, 100_000), F.col("source").eqNullSafe(F.col(f"{own}.source")))
        .withColumn("source_size", F.col(f"{own}.source_size"))
        .withColumn("target", F.col(f"{own}.target"))
        .withColumn("repeats", repeats)
        .withColumn("taken", F.col("repeats") * F.col("size"))
        .drop(own)
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken, without the added columns."""
    times = F.when(F.col("repeats") > 0, F.sequence(F.lit(1), F.col("repeats").cast("int")))
    return mixed.withColumn("repeats", F.explode(times)).drop(*MIX_COLUMNS)
