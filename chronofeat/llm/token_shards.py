"""Token ids in binary shards with constant-time access by document key.

A shard file holds, one after another:

* the ids of its documents as unsigned 16-bit integers (32-bit for larger
  vocabularies), little-endian, without any separator;
* the documents' keys, and where each document's ids start (with the end), as
  64-bit integers in the same order;
* a minimal perfect hash of the distinct keys, and for each hash number the
  place of the key's first document, how many documents have the key, and a
  32-bit fingerprint that turns away keys the shard does not hold;
* a JSON footer with the sizes of these parts, its length (8 bytes) and a mark.

Documents are in ascending key order within and across shards. Files are read
and written with Arrow, which takes local paths and hdfs, s3 and gs addresses.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronofeat.llm.frames import stored
from chronofeat.llm.perfect_hash import PerfectHash, fingerprints
from chronofeat.llm.tokens import encoder, unpacked
from chronofeat.session import fresh_folder

MARK = b"TOKSHRD1"
SHARD_BYTES = 64 << 20


def _opened(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path)


class ShardWriter:
    """Writes one shard; documents come in ascending key order, those without a key first."""

    def __init__(self, folder: str, wide: bool) -> None:
        self.path = f"{folder}/{uuid.uuid4().hex}.tokens"
        system, place = _opened(self.path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(place)
        self.kind = "<u4" if wide else "<u2"
        self.keys: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self.keyless = self.written = 0

    def add(self, keys: np.ndarray, keyless: int, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.file.write(ids.astype(self.kind).tobytes())
        self.keys.append(keys)
        self.lengths.append(lengths)
        self.keyless += keyless
        self.written += len(ids)

    def close(self) -> dict:
        keys, lengths = np.concatenate(self.keys), np.concatenate(self.lengths)
        starts = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        distinct, first, repeats = np.unique(keys[self.keyless :], return_index=True, return_counts=True)
        index = PerfectHash.build(distinct)
        order = np.argsort(index.number(distinct))
        parts = {
            "keys": keys.astype("<i8").tobytes(),
            "starts": starts.tobytes(),
            "bits": index.packed(),
            "first": (first[order] + self.keyless).astype("<i8").tobytes(),
            "repeats": repeats[order].astype("<i8").tobytes(),
            "fingerprints": fingerprints(distinct[order]).tobytes(),
        }
        for part in parts.values():
            self.file.write(part)
        about = {"kind": self.kind, "ids": self.written, "keyless": self.keyless, "levels": index.sizes.tolist()}
        footer = json.dumps(about | {"parts": {name: len(part) for name, part in parts.items()}}).encode()
        self.file.write(footer + len(footer).to_bytes(8, "little") + MARK)
        self.file.close()
        return {"path": self.path, "documents": len(keys), "ids": self.written}


class ShardReader:
    """Random access to the documents of one shard."""

    def __init__(self, path: str) -> None:
        system, place = _opened(path)
        self.file = system.open_input_file(place)
        end = self.file.size()
        tail = self.file.read_at(16, end - 16)
        if tail[8:] != MARK:
            raise ValueError(f"{path} is not a token shard")
        size = int.from_bytes(tail[:8], "little")
        about = json.loads(self.file.read_at(size, end - 16 - size))
        self.kind, self.width, self.keyless = about["kind"], int(about["kind"][-1]), about["keyless"]
        at, parts = about["ids"] * self.width, {}
        for name, length in about["parts"].items():
            parts[name] = self.file.read_at(length, at)
            at += length
        self.keys, self.starts = np.frombuffer(parts["keys"], "<i8"), np.frombuffer(parts["starts"], "<i8")
        self.index = PerfectHash.unpacked(parts["bits"], np.array(about["levels"], np.int64))
        self.first, self.repeats = np.frombuffer(parts["first"], "<i8"), np.frombuffer(parts["repeats"], "<i8")
        self.fingerprints = np.frombuffer(parts["fingerprints"], "<u4")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first document with each key, and how many have it (0: none)."""
        number = self.index.number(keys)
        held = number >= 0
        held[held] = self.fingerprints[number[held]] == fingerprints(keys[held])
        number = np.where(held, number, 0)
        if not len(self.first):
            return number, number
        return np.where(held, self.first[number], 0), np.where(held, self.repeats[number], 0)

    def read(self, place: int) -> np.ndarray:
        """Ids of the document at ``place``."""
        low, high = int(self.starts[place]), int(self.starts[place + 1])
        return np.frombuffer(self.file.read_at((high - low) * self.width, low * self.width), self.kind)


def _write_shards(content: str, end_id: int, folder: str, shard_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, task = encoder(content), TaskContext.get().partitionId()
        wide = max(words.tokenizer.get_vocab_size(), end_id + 1) > 1 << 16
        end, shard, done = np.array([end_id], "<u4").tobytes(), None, []
        for batch in batches:
            column = batch.column("doc_id")
            keys = column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            keyless = column.is_null().to_numpy(zero_copy_only=False)
            texts = batch.column("text").fill_null("").to_pylist()
            for low in range(0, len(texts), 1000):
                shard = shard or ShardWriter(folder, wide)
                ids, lengths = unpacked([packed + end for packed in words.encode(texts[low : low + 1000])])
                shard.add(keys[low : low + 1000], int(keyless[low : low + 1000].sum()), ids, lengths)
                if shard.written * (4 if wide else 2) >= shard_bytes:
                    done.append(shard.close())
                    shard = None
        if shard:
            done.append(shard.close())
        yield pa.RecordBatch.from_pylist(
            [{"task": task, "nth": n} | one for n, one in enumerate(done)],
            pa.schema([("task", pa.int64()), ("nth", pa.int64()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]),
        )

    return write


def write_token_shards(docs: DataFrame, tokenizer: str, end_id: int = 0, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Encode every text, add ``end_id``, and write the ids in ascending ``doc_id`` order.

    Returns the manifest, one row for each shard: ``path``, ``documents``,
    ``ids`` and ``start`` (ids in all shards before it). Null text is empty;
    documents without a key come first and are in no index; documents that share
    a key are kept side by side. Files of tasks that failed stay unlisted. An
    empty table gives an empty manifest.
    """
    folder = fresh_folder(docs.sparkSession, "token-shards")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = stored(
        ordered.mapInArrow(
            _write_shards(tokenizer, end_id, folder, shard_bytes), "task long, nth long, path string, documents long, ids long"
        ),
        "token-manifest",
    )
    earlier = Window.orderBy("task", "nth").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    return written.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0))).drop("task", "nth")


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            shard = ShardReader(row["path"])
            keys = np.unique(shard.keys[shard.keyless :])
            first, repeats = shard.find(keys)
            places = np.repeat(first - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
            places = np.concatenate([np.arange(shard.keyless), places])
            for low in range(0, len(places), 1000):
                part = places[low : low + 1000]
                ids = [shard.read(place).astype("<u4").tobytes() for place in part.tolist()]
                yield pa.record_batch(
                    [
                        pa.array(shard.keys[part], pa.int64(), mask=part < shard.keyless),
                        pa.array(row["start"] + shard.starts[part]),
                        pa.array([len(one) // 4 for one in ids], pa.int64()),
                        pa.array([zlib.crc32(one) for one in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """Read every document back by its key.

    Columns: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` and ``ids`` (little-endian unsigned 32-bit).
    """
    # One shard at a time to each task: a row here stands for a whole file.
    shards = manifest.select("path", "start").repartition(max(1, manifest.count()), "path")
    return shards.mapInArrow(_read_shards, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
