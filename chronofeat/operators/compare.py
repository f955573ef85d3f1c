"""Compare two copies of a large table without matching all of their rows.

Each copy is summed up by ranges: day partitions and hash ranges of a key. A
range's digest does not depend on the order of its rows. Rows are compared only in
ranges whose digests differ, and only the partitions of these are read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_RANGES = 64


class SchemasDiffer(ValueError):
    """The two copies have other columns or types."""


def _ranges(partitions: Sequence[str], key: str) -> list[Column]:
    """The partition, as one text that folders can be skipped by, and the hash range of the key."""
    partition = F.concat_ws("/", *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in partitions])
    return [partition.alias("partition"), F.pmod(F.xxhash64(key), F.lit(KEY_RANGES)).alias("key_range")]


def range_digests(table: DataFrame, partitions: Sequence[str], key: str) -> DataFrame:
    """(partition, key_range, n, low, high): the number of rows of each range and two sums of their hashes."""
    values = [item for name in sorted(table.columns) for item in (F.col(name).isNull(), F.col(name))]
    hashes = [F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)") for seed in (1, 2)]
    sums = [F.sum(value).alias(name) for name, value in zip(("low", "high"), hashes, strict=True)]
    return table.groupBy(*_ranges(partitions, key)).agg(F.count(F.lit(1)).alias("n"), *sums)


def differing_ranges(original: DataFrame, copy: DataFrame, partitions: Sequence[str], key: str) -> DataFrame:
    """(partition, key_range) of the ranges that the two tables do not hold alike."""
    both = range_digests(original, partitions, key).unionByName(range_digests(copy, partitions, key))
    alike = both.groupBy("partition", "key_range", "n", "low", "high").agg(F.count(F.lit(1)).alias("tables"))
    return alike.where("tables = 1").select("partition", "key_range").distinct()


def compare_copies(original: DataFrame, copy: DataFrame, partitions: Sequence[str], key: str) -> DataFrame:
    """Every distinct row that the tables hold a different number of times, with ``original_rows`` and ``copy_rows``.

    All columns are compared, NULL equal to NULL; the order of columns, rows and
    files does not matter. Raises ``SchemasDiffer`` before reading any rows.
    """
    wanted, found = dict(original.dtypes), dict(copy.dtypes)
    if wanted != found:
        names = sorted(name for name in wanted.keys() | found.keys() if wanted.get(name) != found.get(name))
        raise SchemasDiffer(", ".join(f"{name}: {wanted.get(name)} and {found.get(name)}" for name in names))
    ranges = differing_ranges(original, copy, partitions, key).persist()
    differing = [row["partition"] for row in ranges.select("partition").distinct().collect()]  # one row for each day
    partition, key_range = _ranges(partitions, key)
    counts, sides = ("original_rows", "copy_rows"), []
    for held, table in zip(counts, (original, copy), strict=True):
        rows = table.where(partition.isin(differing)).select(*original.columns, partition, key_range)
        rows = rows.join(ranges, ["partition", "key_range"], "left_semi").drop("partition", "key_range")
        sides.append(rows.select("*", *[F.lit(int(name == held)).alias(name) for name in counts]))
    counted = sides[0].unionByName(sides[1]).groupBy(*original.columns).agg(*[F.sum(name).alias(name) for name in counts])
    return counted.where("original_rows <> copy_rows")
