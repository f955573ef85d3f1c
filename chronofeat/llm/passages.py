"""Remove passages that an earlier document holds already.

A passage repeats if 50 consecutive words of it do. Every run of 50 words is
represented by one of the eight-word phrases in it, the one with the smallest
hash, so equal runs have the same phrase. Phrases found in several documents are
confirmed as recurring. The documents are then dealt to shards; each shard
compiles the recurring phrases of its own documents into an Aho-Corasick
automaton and streams the documents through it. Only runs whose phrase is found
there can repeat. Within a shard they are compared at once, in the order of the
documents' keys; of those equal in a shard, only the first is compared with the
other shards' runs. Texts travel compressed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.llm.frames import stored
from chronofeat.llm.textbytes import Words, run_hashes, slices, text_bytes

RUN = 50
PHRASE = 8
REACH = RUN - PHRASE + 1  # phrases in a run
SHARD_DOCS = 4000
_NONE = np.uint64(2**64 - 1)


def _sliding(pick: Callable, values: np.ndarray, length: int) -> np.ndarray:
    """Minimum or maximum of each ``length`` consecutive values."""
    part, size = values, 1
    while 2 * size <= length:
        part = pick(part[:-size], part[size:])
        size *= 2
    n = len(values) - length + 1
    return pick(part[:n], part[length - size : length - size + n])


class Runs:
    """The 50-word runs of a batch of texts, numbered by their first word."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.words = words = Words(data, offsets)
        self.sizes = np.diff(words.first)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        # One character for each word, below the surrogates.
        self.codes = (0x1000 + (words.hash >> np.uint64(33)) % np.uint64(0xC800)).astype("<u2")
        n = max(0, len(words.hash) - RUN + 1)
        self.whole = np.arange(n) + RUN <= words.first[self.text[:n] + 1]
        if n:
            self.phrases = run_hashes(words.hash, PHRASE)
            self.least = _sliding(np.minimum, self.phrases, REACH)

    def phrase_places(self) -> np.ndarray:
        """First words of the phrases that represent some run."""
        if not self.whole.any():
            return np.empty(0, np.int64)
        margin = np.zeros(REACH - 1, np.uint64)
        around = np.concatenate([margin, np.where(self.whole, self.least, 0), margin])
        return np.flatnonzero((_sliding(np.maximum, around, REACH) == self.phrases) & (self.phrases > 0))

    def repeatable(self, automaton) -> np.ndarray:
        """Runs whose phrase the automaton finds."""
        if automaton is None or not self.whole.any():
            return np.empty(0, np.int64)
        characters = self.codes.tobytes().decode("utf-16-le")
        ends = np.fromiter((end for end, _ in automaton.iter(characters)), np.int64)
        found = np.full(len(self.phrases), _NONE)
        found[ends - PHRASE + 1] = self.phrases[ends - PHRASE + 1]
        return np.flatnonzero(self.whole & (_sliding(np.minimum, found, REACH) == self.least))


def _list_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for low, high in slices(offsets, 1 << 22):
            runs = Runs(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            places = runs.phrase_places()
            codes = np.ascontiguousarray(runs.codes[places[:, None] + np.arange(PHRASE)])
            ends = np.arange(len(places) + 1, dtype=np.int32) * 2 * PHRASE
            phrases = pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(ends), pa.py_buffer(codes)])
            owner = pa.array(low + runs.text[places])
            yield pa.RecordBatch.from_pydict(
                {"phrase": phrases, "shard": batch["shard"].take(owner), "doc_id": batch["doc_id"].take(owner)}
            )


def _compiled(phrases: list[bytes]):
    if not phrases:
        return None
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases:
        automaton.add_word(phrase.decode("utf-16-le"))
    automaton.make_automaton()
    return automaton


def _joined(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        view, ends = memoryview(data), offsets.tolist()
        texts = pa.array([pack(view[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
        yield pa.RecordBatch.from_pydict({"shard": batch["shard"], "doc_id": batch["doc_id"], "text": texts})


class _Shard:
    """What is known of a shard while its documents pass in the order of their keys."""

    def __init__(self, number: int, phrases: list[bytes]) -> None:
        self.number = number
        self.automaton = _compiled(phrases)
        self.last, self.place = None, 0  # newest key, and its place among the shard's distinct keys
        self.runs = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)  # place of the first key with each run

    def places(self, keys: pa.Array) -> np.ndarray:
        """Place of each key; equal keys share one."""
        before = pa.concat_arrays([pa.array([self.last], keys.type), keys[:-1]])
        new = pc.fill_null(pc.not_equal(keys, before), True).to_numpy(zero_copy_only=False)
        places = self.place + np.cumsum(new)
        self.last, self.place = keys[-1].as_py(), int(places[-1])
        return places

    def held_before(self, runs: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Whether a document with an earlier key has each of the runs; remembers them."""
        known = len(self.runs)
        runs, places = np.concatenate([self.runs, runs]), np.concatenate([self.first, places])
        order = np.argsort(runs, kind="stable")  # equal runs stay in the order of their places
        runs, ranked = runs[order], places[order]
        opens = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]])) if len(runs) else np.empty(0, np.int64)
        held = np.empty(len(runs), bool)
        held[order] = np.repeat(ranked[opens], np.diff([*opens, len(runs)])) < ranked
        self.runs, self.first = runs[opens], ranked[opens]
        return held[known:]


def _stream_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by shard, its phrases before its documents, these by key."""
    phrases: list[bytes] = []
    phrases_of, shard = None, None
    for batch in batches:
        shards = batch["shard"].to_numpy(zero_copy_only=False)
        is_phrase = batch["phrase"].is_valid().to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((shards[1:] != shards[:-1]) | (is_phrase[1:] != is_phrase[:-1])) + 1
        for start, end in zip([0, *edges], [*edges, len(shards)], strict=True):
            part, number = batch.slice(start, end - start), shards[start] if len(shards) else None
            if not len(part):
                continue
            if is_phrase[start]:
                if phrases_of != number:
                    phrases, phrases_of = [], number
                phrases += part["phrase"].to_pylist()
                continue
            if shard is None or shard.number != number:
                shard = _Shard(number, phrases if phrases_of == number else [])
                phrases, phrases_of = [], None
            yield from _find_runs(part, shard)


def _find_runs(docs: pa.RecordBatch, shard: _Shard) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    keyless = docs["doc_id"].is_null().to_numpy(zero_copy_only=False)
    places = shard.places(docs["doc_id"])
    for low, high in slices(text_bytes(docs["text"])[1], 1 << 21):
        packed = docs["text"].slice(low, high - low).to_pylist()
        texts = list(map(unpack, packed))
        own = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        part = np.frombuffer(b"".join(texts), np.uint8)
        runs = Runs(part, own)
        found = runs.repeatable(shard.automaton)
        found = found[~keyless[low:][runs.text[found]]]
        hashes = run_hashes(runs.words.hash, RUN)[found]
        starts = (found - runs.words.first[runs.text[found]]).astype(np.int32)
        held = shard.held_before(hashes, places[low:][runs.text[found]])

        def by_text(chosen: np.ndarray, values: np.ndarray) -> pa.Array:
            first = np.searchsorted(runs.text[found[chosen]], np.arange(len(texts) + 1)).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(first), pa.array(values[chosen]))

        open_ = np.bincount(runs.text[found], minlength=len(texts)) > 0
        digests = [None if doubt else _joined(text.split()) for doubt, text in zip(open_, texts, strict=True)]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": docs["doc_id"].slice(low, high - low),
                "n_words": pa.array(runs.sizes.astype(np.int64)),
                "kept_sha256": pa.array(digests, pa.string()),
                "text": pa.array([text if doubt else None for doubt, text in zip(open_, packed, strict=True)], pa.binary()),
                "held": by_text(held, starts),
                "starts": by_text(~held, starts),
                "runs": by_text(~held, hashes.view(np.int64)),
            }
        )


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        spans, digests = [], []
        for text, *repeated in zip(*(batch[name].to_pylist() for name in ("text", "held", "repeated")), strict=True):
            words = unpack(text).split()
            starts = np.array([start for part in repeated for start in part or []], np.int64)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + RUN, -1)
            kept = np.cumsum(change[:-1]) == 0
            edges = np.flatnonzero(np.diff(np.concatenate([[True], kept, [True]]).astype(np.int8)))
            spans.append([{"first": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
            digests.append(_joined(list(compress(words, kept))))
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch["doc_id"],
                "n_words": batch["n_words"],
                "removed": pa.array(spans, _SPANS),
                "kept_sha256": pa.array(digests, pa.string()),
            }
        )


_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
_SPANS_SQL = "array<struct<first: long, end: long>>"


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """Return, for every document, the words that repeat an earlier document's passage.

    A word goes if it lies in a run of 50 consecutive words that also occurs in
    a document with a smaller ``doc_id``. All texts are compared as they came,
    whatever is removed from them. Words are separated by white space and
    compared as they are. Columns: ``doc_id``, ``n_words``, ``removed`` (spans of
    words, from ``first`` up to but not including ``end``) and ``kept_sha256`` (of
    the other words, joined by single spaces). Null texts have no words. Rows
    with the same ``doc_id`` are never earlier than each other, and those
    without one neither lose words nor cost others any.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shards = max(1, ceil(docs.count() / SHARD_DOCS))
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"), "doc_id", "text")
    listed = dealt.where("doc_id is not null").mapInArrow(_list_phrases, f"phrase binary, shard long, doc_id {id_type}")
    by_shard = listed.groupBy("phrase", "shard").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    everywhere = Window.partitionBy("phrase")  # a row for each shard
    recurring = F.min("low").over(everywhere) < F.max("high").over(everywhere)
    patterns = by_shard.withColumn("recurring", recurring).where("recurring").select("phrase", "shard")
    texts = dealt.mapInArrow(_compress, f"shard long, doc_id {id_type}, text binary")
    rows = patterns.unionByName(texts, allowMissingColumns=True).select("shard", "phrase", "doc_id", "text")
    streamed = stored(
        rows.repartition("shard")
        .sortWithinPartitions("shard", F.col("phrase").isNull(), "doc_id")
        .mapInArrow(
            _stream_shards,
            f"doc_id {id_type}, n_words long, kept_sha256 string, text binary, held array<int>, starts array<int>, runs array<long>",
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "streamed",
    )
    runs = streamed.where("text is not null").select("row", "doc_id", F.explode(F.arrays_zip("starts", "runs")).alias("at"))
    runs = runs.select("row", "doc_id", F.col("at.starts").alias("start"), F.col("at.runs").alias("run"))
    # A run has one row for each shard, or a few if a document repeats it within itself.
    earliest = F.min("doc_id").over(Window.partitionBy("run"))
    repeated = runs.withColumn("low", earliest).where("doc_id > low").groupBy("row").agg(F.collect_list("start").alias("repeated"))
    open_ = streamed.where("text is not null").select("row", "doc_id", "n_words", "text", "held").join(repeated, "row", "left")
    removed = open_.drop("row").mapInArrow(_remove, f"doc_id {id_type}, n_words long, removed {_SPANS_SQL}, kept_sha256 string")
    whole = streamed.where("text is null").select("doc_id", "n_words", F.array().cast(_SPANS_SQL).alias("removed"), "kept_sha256")
    return whole.unionByName(removed)
