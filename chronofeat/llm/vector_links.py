"""Near-duplicate embeddings, linked by cosine similarity within each label.

Vectors are turned by fast random rotations (sign flips and Hadamard
transforms). The two axes to which a turned vector is closest, with their signs,
name the buckets it is put into. Near vectors share a bucket in at least one of
a few rotations, nearly always. All pairs in a bucket are then compared exactly.
Equal vectors are compared once, as one vector with a count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronofeat.llm.components import connected_components, local_components
from chronofeat.llm.frames import small_side, stored

ROTATIONS = 3
PROBES = 2  # buckets for each rotation
BLOCK = 4096  # vectors of a bucket that are compared in one task


def _rotated(vectors: np.ndarray, rotation: int) -> np.ndarray:
    """Vectors padded to a power of two, and three times sign-flipped and Hadamard-transformed."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(1000 + rotation).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        out *= flips
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            half *= 2
    return out


def cross_polytope_buckets(vectors: np.ndarray) -> np.ndarray:
    """Numbers of the buckets of each vector, those of all rotations side by side."""
    codes = []
    for rotation in range(ROTATIONS):
        turned = _rotated(vectors, rotation)
        size = turned.shape[1]
        near = np.argsort(-np.abs(turned), 1, kind="stable")[:, :PROBES]
        negative = np.take_along_axis(turned, near, 1) < 0
        codes.append(near + size * negative + 2 * size * rotation)
    return np.concatenate(codes, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    return np.array(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)


def _add_buckets(batches):
    for batch in batches:
        sizes = batch.column("embedding").value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            codes = cross_polytope_buckets(_matrix(part.column("embedding")))
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(codes) + 1) * codes.shape[1], pa.int32()), pa.array(codes.ravel(), pa.int32())
            )
            yield part.append_column("buckets", lists)


def _compare(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        """Exact links among the vectors of one bucket, or between two blocks of it."""
        table = table.combine_chunks()
        n, bucket = len(table), table["bucket"][0].as_py()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        block, same = table["block"].to_numpy(), table["low"][0].as_py() == table["high"][0].as_py()
        unit = _matrix(table["embedding"].combine_chunks())
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        codes = table["buckets"].combine_chunks().flatten().to_numpy().reshape(n, -1)
        links, label = np.zeros(n, np.int64), np.arange(n)
        for low in range(0, n, 256):
            i, j = np.nonzero(unit[low : low + 256] @ unit.T >= threshold)
            i += low
            apart = (i < j) if same else (i < j) & (block[i] != block[j])
            i, j = i[apart], j[apart]
            if not len(i):
                continue
            forest = np.flatnonzero(label != np.arange(n))
            label = local_components(n, np.concatenate([i, forest]), np.concatenate([j, label[forest]]))
            # A pair may meet in several buckets; it counts in the lowest of them.
            for at in range(0, len(i), 1 << 17):
                a, b = i[at : at + (1 << 17)], j[at : at + (1 << 17)]
                lower = np.zeros(len(a), bool)
                for one in codes.T:
                    lower |= (one[a] < bucket) & (codes[b] == one[a][:, None]).any(1)
                a, b = a[~lower], b[~lower]
                links += np.bincount(a, copies[b], n).astype(np.int64) + np.bincount(b, copies[a], n).astype(np.int64)
        found = (links > 0) | (label != np.arange(n))
        return pa.table({"node": node[found], "links": links[found], "near": node[label[found]]})

    return compare


def link_vectors(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Return every vector with its links to near vectors of the same label.

    Two vectors link when their cosine in double precision is at least
    ``threshold``. Vectors that are null, zero or hold null or non-finite
    components, and those without a label, link with nothing; neither do vectors
    of different lengths. Columns: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest ``vec_id`` reachable, itself included)
    and ``kept`` (the two ids are equal). Repeated rows count as vectors of
    their own. No pair below the threshold is linked, and nearly all above it
    are found.
    """
    rows = embeddings.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    distinct = stored(
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    kinds = dict(distinct.dtypes)
    bucketed = distinct.select("node", "label", "embedding", "copies").mapInArrow(
        _add_buckets, f"node long, label {kinds['label']}, embedding {kinds['embedding']}, copies long, buckets array<int>"
    )
    spread = bucketed.withColumn("bucket", F.explode("buckets")).withColumn("length", F.size("embedding"))
    key = ["label", "length", "bucket"]
    large = stored(
        spread.groupBy(*key).count().where(F.col("count") > BLOCK).withColumn("blocks", F.ceil(F.col("count") / BLOCK)).drop("count"),
        "large-buckets",
    )
    # A large bucket is cut into blocks, and each two blocks are compared in a task of their own.
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (
        spread.join(small_side(large, 100_000), key, "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    found = stored(
        placed.groupBy(*key, "low", "high").applyInArrow(_compare(threshold), "node long, links long, near long"), "vector-links"
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    nodes = distinct.join(links, "node", "left").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = nodes.join(lowest, "component").select(
        "label", "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.join(result, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
