import hashlib
import math
import random

from chronofeat.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(rows, k, rounds, dims):
    """Every distance of every round, worked out one by one."""
    usable = [
        (key, [math.floor(1024 * x) for x in v])
        for key, v, _ in rows
        if v is not None and len(v) == dims and all(x is not None and abs(x) < 65536 for x in v)
    ]
    drawn = sorted((hashlib.sha256(f"3:{key}".encode()).hexdigest(), v) for key, v in usable)
    centroids = [v for _, v in drawn[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[v for _, v in usable if nearest(v)[1] == n] for n in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    placed = [(key, *reversed(nearest(v))) for key, v in usable]
    total = sum(row[2] for row in placed)
    return sorted((*row, sum(r[2] for r in placed if r[1] == row[1]), total, centroids[row[1]]) for row in placed)


def test_matches_every_distance_worked_out(spark):
    draw = random.Random(5)
    rows = [(n, [round(draw.gauss(n % 3, 0.5), 3) * 0.25 for _ in range(6)], "own") for n in range(300)]
    rows += [(1000 + n, [0.5] * 6, None) for n in range(400)]  # one very common vector
    odd = [None, [], [0.5] * 5, [0.5] * 5 + [None], [0.5] * 5 + [math.nan], [math.inf] * 6, [1e30] * 6]
    rows += [(2000 + n, v, None) for n, v in enumerate(odd)] + rows[:3]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    rows = [(r["vec_id"], r["embedding"], None) for r in frame.collect()]
    for k, rounds in ((5, 4), (1, 1), (3, 0)):
        got = sorted(tuple(r) for r in cluster_vectors(frame, k=k, rounds=rounds, dims=6).collect())
        assert got == expected(rows, k, rounds, 6)


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(1, [0.1, 0.2, 0.3], None), (2, [0.1, 0.2, 0.4], None)], SCHEMA)
    assert {(r["vec_id"], r["distance"]) for r in cluster_vectors(frame, dims=3).collect()} == {(1, 0), (2, 0)}
    assert cluster_vectors(frame, dims=4).count() == 0
    assert cluster_vectors(frame.limit(0), dims=3).columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
