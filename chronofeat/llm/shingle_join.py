"""Exact Jaccard join of documents on their word shingles.

Two sets that are similar enough differ in few shingles. So if the universe of
shingles is cut into more segments than that, they agree on a whole segment. A
signature stands for one segment of one set, and similar sets share one. How
many segments there are depends on the sets' size, in bands; a set also signs
for the next band if larger partners may lie there.

Two ways to sign are weighed for each band by their cost. Either there are
spare segments, and a set signs for its fullest ones only: these are the least
likely to be shared by chance. Or there are half as many segments, and a set
signs for each segment both as it is and with any one shingle left out, so that
agreeing up to one shingle is enough. The second is better for short texts.

Sets that share signatures are then compared exactly. First all are compared
with one of them, which settles groups of near copies without comparing all
pairs. What is still apart is compared pair by pair, unless a bitmap of the sets
proves that they differ in too many shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.llm.components import connected_components
from chronofeat.llm.frames import free_name, small_side, stored
from chronofeat.llm.textbytes import LOWER, Words, mixed, run_hashes, slices, text_bytes

SHINGLE = 5
# Sets link when 9 * common >= 4 * (size + size), which is a Jaccard similarity of 0.8.
BITMAP_WORDS = 8
#: Buckets that each set remembers, to tell whether a pair has met before.
LOWEST = 12
#: Cost of a signature that holds fewer than two shingles, in ordinary signatures.
WEAK = 20.0


class Band(NamedTuple):
    """How sets of up to ``size`` shingles sign: in how many segments, and whether with one shingle left out."""

    size: int
    segments: int
    leave_out: bool


def _band(size: int) -> Band:
    apart = 2 * size // 9  # most shingles in which two similar sets of this band differ
    spare = apart // 4 + 1
    plain, halved = apart + 1 + spare, apart // 2 + 1
    full = size / plain
    weak = plain * exp(-full) * (1 + full)
    plain_cost = apart + 1 + WEAK * max(0.0, weak + 3 * sqrt(weak) - spare)
    return Band(size, plain, False) if plain_cost < halved + size else Band(size, halved, True)


@lru_cache(maxsize=1)
def bands() -> list[Band]:
    sizes = [1]
    while sizes[-1] < 1 << 40:
        sizes.append(max(sizes[-1] + 1, sizes[-1] * 3 // 2))
    return [_band(size) for size in sizes]


class ShingleSets(NamedTuple):
    """The distinct shingles of a batch of texts, in order of text and hash; ``first`` as in ``Words``."""

    hash: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def nodes(self) -> np.ndarray:
        """A hash of each whole set, 0 for empty ones."""
        return _sums(mixed(self.hash ^ np.uint64(0x5851F42D4C957F2D)), self.first).view(np.int64)

    def bitmaps(self) -> np.ndarray:
        """For each bit, whether an odd number of a set's shingles fall on it."""
        bits, n = 64 * BITMAP_WORDS, len(self.first) - 1
        odd = np.bincount(self.text * bits + (self.hash % np.uint64(bits)).astype(np.int64), minlength=n * bits) & 1
        return np.packbits(odd.reshape(n, bits).astype(np.uint8), axis=1).view(np.int64)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each run of values, modulo 2 ** 64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[first[1:]] - total[first[:-1]]


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> ShingleSets:
    """Five-word shingles of lower-cased texts; texts of fewer words have one, the whole sequence."""
    words = Words(LOWER[data], offsets)
    sizes = np.diff(words.first)
    runs = run_hashes(words.hash, SHINGLE)
    text = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.arange(len(runs)) + SHINGLE <= words.first[text[: len(runs)] + 1]
    hashes, owners = [runs[whole]], [text[: len(runs)][whole]]
    for length in range(1, SHINGLE):
        short = np.flatnonzero(sizes == length)
        if len(short):
            hashes.append(run_hashes(words.hash, length)[words.first[short]] + np.uint64(length))
            owners.append(short)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    return ShingleSets(hashes, owners, np.searchsorted(owners, np.arange(len(sizes) + 1)))


def signatures(sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of a batch of sets, and the set of each."""
    table = bands()
    limits = np.array([band.size for band in table])
    size = np.diff(sets.first)
    own = np.searchsorted(limits, size)
    out = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    for number in np.unique(np.concatenate([own, own + 1])):
        band = table[number]
        # Sets of this band, and smaller ones that may be similar to some of it.
        lower = limits[number - 1] if number else 0
        chosen = (size > 0) & ((own == number) | ((own == number - 1) & (5 * size >= 4 * (lower + 1))))
        if chosen.any():
            out.append(_sign(sets, size, np.flatnonzero(chosen), band, int(number)))
    return np.concatenate([a for a, _ in out]), np.concatenate([b for _, b in out])


def _sign(sets: ShingleSets, size: np.ndarray, chosen: np.ndarray, band: Band, number: int):
    inside = np.isin(sets.text, chosen)
    hashes, owner = sets.hash[inside], sets.text[inside]
    segment = ((hashes >> np.uint64(32)) * np.uint64(band.segments) >> np.uint64(32)).astype(np.int64)
    opens = np.flatnonzero(np.concatenate([[True], (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])]))
    edges = np.append(opens, len(hashes))
    values = mixed(hashes + np.uint64(0x2545F4914F6CDD1D))
    total, count = _sums(values, edges), np.diff(edges)
    text, place = owner[opens], segment[opens]
    salt = mixed(np.arange(band.segments, dtype=np.uint64) + np.uint64(number << 42))
    sign = mixed(total + salt[place])
    apart = (size + np.minimum(size * 5 // 4, band.size)) // 9
    wanted = np.minimum(apart + 1, band.segments)
    filled = np.bincount(text, minlength=len(size))
    if band.leave_out:
        wanted = np.where(size > 0, band.segments, 0)
        inner = np.repeat(np.arange(len(opens)), count)
        less = mixed(total[inner] - values + salt[place[inner]])
        signs, owners = np.concatenate([sign, less]), np.concatenate([text, text[inner]])
    else:
        order = np.lexsort((sign, -count, text))
        rank = np.arange(len(order)) - np.searchsorted(text, text)
        kept = order[rank < wanted[text]]
        signs, owners = sign[kept], text[kept]
    # Sets that have too few filled segments sign for empty ones too.
    for one in chosen[filled[chosen] < wanted[chosen]]:
        empty = np.setdiff1d(np.arange(band.segments), place[text == one])[: wanted[one] - filled[one]]
        signs = np.concatenate([signs, mixed(salt[empty])])
        owners = np.concatenate([owners, np.full(len(empty), one)])
    return signs, owners


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for low, high in slices(offsets, 1 << 22):
            part = data[offsets[low] : offsets[high]]
            yield batch.slice(low, high - low), shingle_sets(part, offsets[low : high + 1] - offsets[low])


def _nodes(sets: ShingleSets) -> tuple[pa.Array, np.ndarray]:
    size = np.diff(sets.first)
    return pa.array(sets.nodes(), mask=size == 0), size


def _measure(batches):
    for batch, sets in _sets_of(batches):
        node, size = _nodes(sets)
        columns = {"row": batch["row"], "doc_id": batch["doc_id"], "n_shingles": pa.array(size), "node": node}
        yield pa.RecordBatch.from_pydict(columns)


def _signed(batches):
    for _, sets in _sets_of(batches):
        signs, owner = signatures(sets)
        nodes = sets.nodes()
        first = np.zeros(len(nodes), bool)
        first[np.unique(nodes, return_index=True)[1]] = True  # equal sets of a batch sign once
        signs, owner = signs[first[owner]], owner[first[owner]]
        for at in range(0, len(signs), 1 << 18):
            part = slice(at, at + (1 << 18))
            yield pa.RecordBatch.from_pydict({"signature": signs[part].view(np.int64), "node": nodes[owner[part]]})


def _described(batches):
    for batch, sets in _sets_of(batches):
        node, size = _nodes(sets)
        maps = sets.bitmaps()
        bitmap = pa.ListArray.from_arrays(pa.array(np.arange(len(maps) + 1) * BITMAP_WORDS, pa.int32()), pa.array(maps.ravel()))
        yield pa.RecordBatch.from_pydict({"node": node, "size": pa.array(size), "bitmap": bitmap, "text": batch["text"]})


def _compare(batches):
    """Each set with the pivot before it."""
    pivot = np.empty(0, np.uint64)
    for batch, sets in _sets_of(batches):
        leads = batch["lead"].to_numpy(zero_copy_only=False)
        found = np.zeros(len(leads), bool)
        for n, lead in enumerate(leads.tolist()):
            own = sets.hash[sets.first[n] : sets.first[n + 1]]
            if lead:
                pivot = own
            else:
                common = len(np.intersect1d(own, pivot, assume_unique=True))
                found[n] = 9 * common >= 4 * (len(own) + len(pivot))
        yield batch.select(["a", "b"]).filter(pa.array(found))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that are similar. The texts meet at ``a``, in parts if it has many partners."""
    pairs = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(32)))
    leads = pairs.select("a", "part", F.col("a").alias("b"), F.lit(True).alias("lead")).distinct()
    rows = leads.unionByName(pairs.select("a", "part", "b", F.lit(False).alias("lead")))
    met = rows.join(texts.select(F.col("node").alias("b"), "text"), "b").select("a", "part", "b", "lead", "text")
    ordered = met.repartition("a", "part").sortWithinPartitions("a", "part", F.desc("lead"))
    return ordered.mapInArrow(_compare, "a long, b long")


def _few_differences(a: Column, b: Column) -> Column:
    """False only if the sets are sure to differ in too many shingles."""
    differ = sum((F.bit_count(a["bitmap"][n].bitwiseXOR(b["bitmap"][n])) for n in range(BITMAP_WORDS)), F.lit(0))
    sizes = a["size"] + b["size"]
    return (9 * differ <= sizes) & (5 * F.least(a["size"], b["size"]) >= 4 * F.greatest(a["size"], b["size"]))


def _linked(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n_shingles, component) of numbered documents; ``component`` is null for empty sets."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    measured = stored(docs.mapInArrow(_measure, f"row long, doc_id {id_type}, n_shingles long, node long"), "shingle-sizes")
    texts_only = docs.select("text")
    bucket = Window.partitionBy("signature")
    shared = stored(
        texts_only.mapInArrow(_signed, "signature long, node long")
        .repartition("signature")
        .withColumn("pivot", F.min("node").over(bucket))
        .withColumn("last", F.max("node").over(bucket))
        .where("pivot < last")
        .drop("last"),
        "shared-signatures",
    )
    suspects = stored(shared.select("node").distinct(), "suspects")
    texts = stored(
        texts_only.mapInArrow(_described, "node long, size long, bitmap array<long>, text string")
        .join(small_side(suspects, 1_000_000), "node", "left_semi")
        .groupBy("node")
        .agg(*[F.first(name).alias(name) for name in ("size", "bitmap", "text")]),
        "suspect-texts",
    )
    near = stored(_similar(shared.where("node <> pivot").select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct(), texts), "near")
    parts = stored(connected_components(near), "near-groups")

    # Pairs still apart in some bucket, though neither is the one that all were compared with.
    around = shared.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = around.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = around.where("node <> pivot").distinct().join(split.select("signature"), "signature")
    # Most pairs meet in many buckets. Each set carries its lowest few, so that a pair counts once.
    lowest = open_.groupBy("node").agg(F.slice(F.array_sort(F.collect_set("signature")), 1, LOWEST).alias("lowest"))
    about = texts.join(lowest, "node").select("node", F.struct("size", "bitmap", "lowest").alias("about"))
    sides = open_.join(about, "node").select("signature", "node", "component", "about")
    met_before = F.array_min(F.array_intersect("x.about.lowest", "y.about.lowest")) < F.col("signature")
    pairs = (
        sides.alias("x")
        .join(sides.alias("y"), "signature")
        .where("x.node < y.node and x.component <> y.component")
        .where(_few_differences(F.col("x.about"), F.col("y.about")) & ~F.coalesce(met_before, F.lit(False)))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        .distinct()
    )
    pairs = stored(pairs, "open-pairs")
    if not pairs.isEmpty():
        more = _similar(pairs, texts)
        stars = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
        parts = stored(connected_components(stars.unionByName(more)), "near-groups")
    return measured.join(parts, "node", "left").select(
        "row", "doc_id", "n_shingles", F.coalesce("component", "node").alias("component")
    )


def link_documents(docs: DataFrame) -> DataFrame:
    """Return every document with the group of near copies it belongs to.

    Texts are lower-cased (A-Z) and cut into white-space separated words. A
    document's set holds its distinct five-word shingles, or the whole sequence
    if there are fewer words; two documents link when their sets' Jaccard
    similarity is 0.8 or more. Columns: ``doc_id``, ``n_shingles`` (size of the
    set) and ``component_id`` (smallest ``doc_id`` reachable over links, itself
    included). Null texts and those without words link with nothing. Repeated
    rows link with each other.
    """
    linked = _linked(docs.select(F.lit(0).cast("long").alias("row"), "doc_id", "text"))
    lowest = linked.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return linked.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest ``doc_id``, with all its columns.

    Documents without words are no copies of each other and stay.
    """
    row = free_name(docs, "near_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "near-input")
    linked = _linked(numbered.select(F.col(row).alias("row"), "doc_id", "text")).where("component is not null")
    keepers = linked.groupBy("component").agg(F.min(F.struct("doc_id", "row")).alias("keeper"), F.count(F.lit(1)).alias("n"))
    copies = linked.join(keepers.where("n > 1"), "component").where("row <> keeper.row").select(F.col("row").alias(row))
    return numbered.join(small_side(stored(copies, "near-copies"), 1_000_000), row, "left_anti").select(docs.columns)
