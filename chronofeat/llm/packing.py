"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut; every other one stays whole. How many
pieces there are of each length is all that packing needs to know, and there
are at most as many lengths as a sequence has tokens. So the plan is made from
that table of counts, and the pieces then find their places by their rank among
those of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.llm.frames import small_side, stored
from chronofeat.llm.tokens import encoder


class Slot(NamedTuple):
    """``per`` pieces of one length in each of ``n`` sequences, from rank ``rank`` and sequence ``sequence`` on."""

    length: int
    rank: int
    n: int
    per: int
    sequence: int
    offset: int


class _Plan:
    def __init__(self, counts: dict[int, int]) -> None:
        self.left = dict(counts)
        self.used = dict.fromkeys(counts, 0)
        self.sequences = 0
        self.slots: list[Slot] = []

    def put(self, length: int, n: int, per: int, sequence: int, offset: int) -> None:
        self.slots.append(Slot(length, self.used[length], n, per, sequence, offset))
        self.used[length] += n * per
        self.left[length] -= n * per

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n


def _reduce(plan: _Plan, capacity: int) -> None:
    """Fix sequences that some best packing is sure to have.

    For the longest piece left, a set of others dominates every alternative if
    it fills the sequence, or if no two pieces fit beside it and it is the
    longest single one that does. Such sequences are settled for good, for all
    pieces of these lengths at once.
    """
    for longest in sorted(plan.left, reverse=True):
        while n := plan.left[longest]:
            room = capacity - longest
            short = sorted(size for size, k in plan.left.items() if k - (size == longest) > 0 and size <= room)
            if not short:
                plan.put(longest, n, 1, plan.open(n), 0)
                continue
            partner = short[-1]
            two = 2 * short[0] if plan.left[short[0]] - (short[0] == longest) > 1 else sum(short[:2]) if len(short) > 1 else room + 1
            if partner < room and two <= room:
                break
            if partner == longest:
                plan.put(longest, n // 2, 2, plan.open(n // 2), 0)
                continue
            n = min(n, plan.left[partner])
            at = plan.open(n)
            plan.put(longest, n, 1, at, 0)
            plan.put(partner, n, 1, at, longest)


def _best_fit(plan: _Plan, capacity: int) -> None:
    """Place what is left, longest first, each in the fullest sequence that has room."""
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of (first sequence, how many)
    for length in sorted(plan.left, reverse=True):
        while n := plan.left[length]:
            free = min((size for size in room if size >= length), default=None)
            if free is None:
                per = capacity // length
                many = max(1, n // per)
                free, first, have = capacity, plan.open(many), many
            else:
                first, have = room[free].pop()
                if not room[free]:
                    del room[free]
            per = min(n, free // length)
            many = min(have, n // per)
            plan.put(length, many, per, first, capacity - free)
            for size, start, count in ((free - per * length, first, many), (free, first + many, have - many)):
                if size and count:
                    room.setdefault(size, []).append((start, count))


def packing_plan(counts: dict[int, int], capacity: int) -> tuple[list[Slot], int]:
    """Places for ``counts[length]`` pieces of each length, and the number of sequences used."""
    plan = _Plan({size: n for size, n in counts.items() if n > 0})
    _reduce(plan, capacity)
    _best_fit(plan, capacity)
    return plan.slots, plan.sequences


def _pieces(content: str, end_id: int, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(content).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch.column("text").fill_null("").to_pylist()
            for low in range(0, len(texts), 1000):
                packed = [ids + end for ids in encode(texts[low : low + 1000])]
                total = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
                n = -(-total // capacity)
                doc = np.repeat(np.arange(len(packed)), n)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                first = total - (n - 1) * capacity  # the first piece takes what the whole ones leave
                start = np.where(piece > 0, first[doc] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, first[doc])
                order = np.argsort(length, kind="stable")
                ranks = np.empty(len(doc), np.int64)
                grouped = length[order]
                opens = np.searchsorted(grouped, grouped)
                ranks[order] = np.arange(len(doc)) - opens + seen[grouped]
                seen += np.bincount(length, minlength=capacity + 1)
                ids = [packed[d][4 * s : 4 * (s + k)] for d, s, k in zip(doc, start.tolist(), length.tolist(), strict=True)]
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(low, 1000).take(pa.array(doc)),
                        pa.array(piece, pa.int32()),
                        pa.array(start),
                        pa.array(length),
                        pa.array(ids, pa.binary()),
                        pa.array(np.full(len(doc), task, np.int64)),
                        pa.array(ranks),
                    ],
                    ["doc_id", "piece", "start", "length", "ids", "task", "nth"],
                )

    return cut


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Return the pieces of all documents with their places in sequences of ``capacity`` tokens.

    ``tokenizer`` is the content of a tokenizer file. Each document is its ids
    and ``end_id``; null text is empty, so such a document is ``end_id`` alone.
    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` (place in the sequence, without gaps from 0). Repeated rows are
    packed each on its own; an empty table gives no pieces.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(
        docs.select("doc_id", "text").mapInArrow(
            _pieces(tokenizer, end_id, capacity),
            f"doc_id {id_type}, piece int, start long, length long, ids binary, task long, nth long",
        ),
        "packing-pieces",
    )
    by_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(
        by_task.withColumn("base", F.coalesce(F.sum("count").over(earlier), F.lit(0))), "packing-ranks"
    )
    counts = {row["length"]: row["n"] for row in bases.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots, _ = packing_plan(counts, capacity)
    plan = spark.createDataFrame(
        [(s.length, s.rank, s.rank + s.n * s.per, s.per, s.sequence, s.offset) for s in slots],
        "length long, low long, high long, per long, sequence long, at long",
    )
    rank = F.col("base") + F.col("nth")
    inside = F.col("rank") - F.col("low")
    return (
        pieces.join(small_side(bases.drop("count"), 1_000_000), ["length", "task"])
        .withColumn("rank", rank)
        .join(F.broadcast(plan), "length")  # a few slots for each of at most ``capacity`` lengths
        .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids",
            (F.col("sequence") + F.floor(inside / F.col("per"))).alias("sequence_id"),
            (F.col("at") + inside % F.col("per") * F.col("length")).alias("offset"),
        )
    )
