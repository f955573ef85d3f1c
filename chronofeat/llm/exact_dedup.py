"""Exact duplicates among documents, found by comparing recipes of chunks.

Each text is cut where its own content says so: wherever a hash of the last 32
bytes has some bits zero. Equal texts are thus cut alike. A text's recipe is
the list of its chunks' 64-bit hashes, and texts are equal when their recipes
are. For that a hash must stand for one content: every chunk is moved once to
compare contents under each hash. Where two contents share a hash, the texts
that hold them are compared by a digest of the whole text as well. After that
only recipes move, never documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.frames import free_name, small_side, stored
from chronofeat.llm.textbytes import LOWER, slices, text_bytes

CHUNK_BITS = 11  # chunks of 2 KB on average
LONGEST_CHUNK = 1 << 16
_REACH = 32
_GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 32, 256, np.uint32)
DEDUP_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def cut_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ends of all chunks of a batch of texts; each text's end is one of them."""
    rolled, reach = _GEAR[data], 1
    while reach < _REACH:
        rolled[reach:] += rolled[:-reach].copy() << np.uint32(reach)
        reach *= 2
    cuts = np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    into = cuts - offsets[np.searchsorted(offsets, cuts, "right") - 1]
    ends = np.unique(np.concatenate([cuts[into >= _REACH], offsets[1:]]))
    sizes = np.diff(ends, prepend=offsets[0])
    if len(sizes) and sizes.max() > LONGEST_CHUNK:
        more = [np.arange(end - size + LONGEST_CHUNK, end, LONGEST_CHUNK) for end, size in zip(ends, sizes, strict=True)]
        ends = np.unique(np.concatenate([ends, *more]))
    return ends


def _chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, doc_id, text) to (row, doc_id, text_sha256, chunks)."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for low, high in slices(offsets, 1 << 22):
            own = offsets[low : high + 1] - offsets[low]
            part = LOWER[data[offsets[low] : offsets[high]]]
            ends = cut_points(part, own)
            ends = ends[ends > 0]
            chunks = pa.Array.from_buffers(
                pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(part)]
            )
            lists = pa.array(np.searchsorted(ends, own, "right"), pa.int32())
            digests = [hashlib.sha256(part[a:b]).hexdigest() for a, b in zip(own[:-1], own[1:], strict=True)]
            yield pa.record_batch(
                [
                    batch.column("row").slice(low, high - low),
                    batch.column("doc_id").slice(low, high - low),
                    pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(lists, chunks),
                ],
                ["row", "doc_id", "text_sha256", "chunks"],
            )


def _doubtful(recipes: DataFrame, chunks: DataFrame) -> DataFrame | None:
    """Rows of ``recipes`` that hold a hash under which two contents were found; None if there are none."""
    contents = chunks.groupBy("hash", "chunk").agg(F.lit(1).alias("one"))
    shared = stored(contents.groupBy("hash").count().where("count > 1").select("hash"), "dedup-shared-hashes")
    if shared.isEmpty():
        return None
    return recipes.select("row", F.explode("recipe").alias("hash")).join(shared, "hash").select("row").distinct()


def mark_duplicates(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Return every document with the copy of its text that stays.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Of equal texts the one with the largest ``doc_id`` stays; among
    repeated rows with that id, one of them. Added columns: ``keep_id``,
    ``group_size`` (equal texts, itself included), ``kept`` and ``text_sha256``
    (of the lower-cased text in UTF-8). Only ``doc_id`` and these are returned:
    join them to the documents, or use ``drop_duplicates``. ``hash_bits``
    shortens the chunk hashes, to test what happens when they collide.
    """
    return _marked(docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), hash_bits).drop("row")


def _marked(rows: DataFrame, hash_bits: int) -> DataFrame:
    id_type = rows.schema["doc_id"].dataType.simpleString()
    chunked = rows.select("row", "doc_id", "text").mapInArrow(
        _chunk_texts, f"row long, doc_id {id_type}, text_sha256 string, chunks array<binary>"
    )

    def short(chunk):
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - hash_bits)

    recipes = stored(chunked.select("row", "doc_id", "text_sha256", F.transform("chunks", short).alias("recipe")), "dedup-recipes")
    chunks = chunked.select(F.explode("chunks").alias("chunk")).select(short(F.col("chunk")).alias("hash"), "chunk")
    doubtful = _doubtful(recipes, chunks)
    if doubtful is None:
        recipes = recipes.withColumn("digest", F.lit(""))
    else:
        recipes = recipes.join(doubtful.withColumn("doubt", F.lit(True)), "row", "left").withColumn(
            "digest", F.when(F.col("doubt"), F.col("text_sha256")).otherwise("")
        )
    groups = recipes.groupBy("recipe", "digest").agg(
        F.max(F.struct("doc_id", "row")).alias("keeper"), F.count(F.lit(1)).alias("group_size")
    )
    return recipes.join(groups, ["recipe", "digest"]).select(
        "row",
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of equal texts the one with the largest ``doc_id``."""
    row = free_name(docs, "dedup_row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "dedup-input")
    rows = numbered.select(F.col(row).alias("row"), "doc_id", "text")
    copies = stored(_marked(rows, 64).where("not kept").select(F.col("row").alias(row)), "dedup-copies")
    return numbered.join(small_side(copies, 1_000_000), row, "left_anti").select(docs.columns)
