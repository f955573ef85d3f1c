"""Cluster vectors around centroids, exactly, with dictionaries of subvectors.

Vectors are turned into integers and cut into blocks of dimensions. Chunks of
vectors are stored once as dictionaries: for each block the distinct subvectors,
and for each vector their codes. A round works out the distance of every distinct
subvector to the same block of every centroid, and a vector's distance is the sum
of those of its codes. Integers make all of it exact, so the result does not
depend on how the vectors are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.frames import stored

#: Vectors in a chunk, which shares its dictionaries; bounds a task's memory.
CHUNK = 16_384
#: Components stay below this size, so that squared distances fit 64 bits.
MOST = 2.0**26
WIDTHS = (16, 8, 4, 2, 1)
CLUSTER_COLUMNS = ("vec_id", "cluster", "distance")


def whole_vectors(vectors: DataFrame, dims: int, scale: float) -> DataFrame:
    """(vec_id, whole): ``floor(scale * x)`` of each component; vectors of another length or with unusable components are left out."""
    component = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall(component, lambda x: x.isNotNull() & (F.abs(x) < MOST))  # false for NaN, too
    return vectors.where((F.size("embedding") == dims) & usable).select(
        "vec_id", F.transform(component, lambda x: F.floor(x).cast("int")).alias("whole")
    )


def _distinct(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of a block, and the number of each row's."""
    keys = np.ascontiguousarray(block).view(f"V{4 * block.shape[1]}").ravel() if block.shape[1] > 1 else block.ravel()
    _, first, codes = np.unique(keys, return_index=True, return_inverse=True)
    return block[first], codes


def _encode(whole: np.ndarray) -> dict[str, list]:
    """One chunk. Its blocks are as wide as they can be while a subvector still recurs four times on average."""
    dims = whole.shape[1]
    width = next(w for w in WIDTHS if w == 1 or (w <= dims and 4 * len(_distinct(whole[:, :w])[0]) <= len(whole)))
    blocks = [_distinct(whole[:, at : at + width]) for at in range(0, dims, width)]
    return {
        "width": pa.array([width], pa.int32()),
        "sizes": pa.array([[len(entries) for entries, _ in blocks]], pa.list_(pa.int32())),
        "entries": [b"".join(entries.astype("<i4").tobytes() for entries, _ in blocks)],
        "codes": [np.stack([codes for _, codes in blocks]).astype("<u2").tobytes()],
    }


def _chunks(dims: int) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held = [], [], 0

        def chunk() -> pa.RecordBatch:
            held_ids = pa.ListArray.from_arrays(pa.array([0, held], pa.int32()), pa.concat_arrays(ids))
            return pa.RecordBatch.from_pydict({"ids": held_ids, **_encode(np.concatenate(parts))})

        for batch in batches:
            for low in range(0, len(batch), CHUNK):
                part = batch.slice(low, CHUNK)
                if held + len(part) > CHUNK:
                    yield chunk()
                    ids, parts, held = [], [], 0
                ids.append(part["vec_id"])
                parts.append(part["whole"].flatten().to_numpy().reshape(-1, dims))
                held += len(part)
        if held:
            yield chunk()

    return encode


def _dictionaries(chunk: dict) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(dimensions, distinct subvectors, each vector's code) for each block of a chunk."""
    width, sizes = chunk["width"], chunk["sizes"]
    entries = np.frombuffer(chunk["entries"], "<i4").astype(np.int64)
    codes = np.frombuffer(chunk["codes"], "<u2").reshape(len(sizes), -1)
    dims, at = len(entries), 0
    for number, size in enumerate(sizes):
        # The last block may be narrower than the others.
        wide = (dims - at) // size if number == len(sizes) - 1 else width
        yield slice(number * width, number * width + wide), entries[at : at + size * wide].reshape(size, wide), codes[number]
        at += size * wide


def _nearest(chunk: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equals, and its squared distance."""
    total = np.zeros((1, len(centroids)), np.int64)
    for dims, entries, codes in _dictionaries(chunk):
        near = centroids[:, dims]
        total = total + ((entries**2).sum(axis=1)[:, None] - 2 * entries @ near.T + (near**2).sum(axis=1))[codes]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _sums(centroids: np.ndarray) -> Callable:
    """Number and sum of the vectors nearest to each centroid, one row for each that has any."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, sums = len(centroids), np.zeros(centroids.shape, np.int64)
        n = np.zeros(k, np.int64)
        for batch in batches:
            for chunk in batch.drop_columns(["ids"]).to_pylist():
                cluster, _ = _nearest(chunk, centroids)
                n += np.bincount(cluster, minlength=k)
                for dims, entries, codes in _dictionaries(chunk):
                    held = np.bincount(cluster * len(entries) + codes, minlength=k * len(entries))
                    sums[:, dims] += held.reshape(k, -1) @ entries
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used.astype(np.int32)), "n": n[used], "sums": sums[used].tolist()}, _SUMS)

    return add_up


_SUMS = pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])


def _assigned(centroids: np.ndarray) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, chunk in enumerate(batch.drop_columns(["ids"]).to_pylist()):
                cluster, distance = _nearest(chunk, centroids)
                columns = [batch["ids"].slice(at, 1).flatten(), pa.array(cluster.astype(np.int32)), pa.array(distance)]
                yield pa.record_batch(columns, list(CLUSTER_COLUMNS))

    return assign


def first_centroids(whole: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose keys have the smallest SHA-256 with the seed, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    rows = whole.select(drawn.alias("drawn"), "whole").orderBy("drawn", "whole").limit(k).collect()
    return np.array([row["whole"] for row in rows], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: float = 1024.0, seed: int = 3) -> DataFrame:
    """Return (vec_id, cluster, distance, cluster_inertia, inertia, centroid) of every usable vector.

    A vector needs ``dims`` components, all of them finite and, times ``scale``,
    below 2**26; the others are left out. Components are compared as whole numbers,
    ``floor(scale * x)``. Each round assigns all vectors to the nearest centroid
    (the smaller number of equals) and moves each centroid to the floor of its
    vectors' mean; centroids without vectors stay. ``distance`` is squared;
    ``cluster_inertia`` and ``inertia`` add it up over the cluster and over all,
    and ``centroid`` is the final one. Repeated rows count each time. Fewer than
    ``k`` vectors make fewer clusters, an empty table an empty result. Of the
    data, only ``k`` sums for each round come to the driver.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dims, scale)
    ids = whole.schema["vec_id"].dataType.simpleString()
    chunks = stored(
        whole.mapInArrow(_chunks(dims), f"ids array<{ids}>, width int, sizes array<int>, entries binary, codes binary"), "subvectors"
    )
    centroids = first_centroids(whole, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {ids}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        partial = chunks.mapInArrow(_sums(centroids), "cluster int, n long, sums array<long>")
        totals = partial.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[at]) for at in range(dims)]).alias("sums"))
        for row in totals.collect():  # one for each centroid
            centroids[row["cluster"]] = np.array(row["sums"], np.int64) // row["n"]
    assigned = stored(chunks.mapInArrow(_assigned(centroids), f"vec_id {ids}, cluster int, distance long"), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame(
        [(n, held, sum(inertia.values()), centroids[n].tolist()) for n, held in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(*CLUSTER_COLUMNS, "cluster_inertia", "inertia", "centroid")
