import itertools
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chronofeat.llm.mixing import mix_sources, repeated, source_targets


def clamped_round_by_round(sizes, weights, budget, cap):
    """Plain water-filling: share what is left by weight, clamp, repeat."""
    targets, open_ = {}, set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        left = budget - sum(targets.values())
        over = {s for s in open_ if total and left * weights[s] / total >= cap * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / total if total else 0 for s in open_}
        targets |= {s: cap * sizes[s] for s in over}
        open_ -= over
    return targets


@pytest.mark.parametrize("budget", [0.4, 1.5, 2.0, 3.0])
def test_targets_match_plain_water_filling(spark, budget):
    sizes = {"a": 100, "b": 5000, "c": 70, "d": 900, "e": 0, "f": 2500}
    weights = dict(zip(sizes, itertools.cycle([5.0, 2.0, 1.0])))
    rows = [(s, sizes[s], weights[s]) for s in sizes]
    got = source_targets(spark.createDataFrame(rows, "source string, source_size long, weight double"), budget, 2.0)
    want = clamped_round_by_round(sizes, weights, budget * sum(sizes.values()), 2.0)
    assert {r["source"]: r["target"] for r in got.collect()} == pytest.approx(want)


def test_words_taken_come_near_the_target(spark, make_docs):
    rows = [(n, "w " * (n * 37 % 50 + 1), None, "hot" if n % 3 == 0 else f"s{n % 7}") for n in range(2000)]
    mixed = mix_sources(make_docs(rows), [5.0, 2.0, 1.0])
    result, taken = mixed.collect(), defaultdict(int)
    for row in result:
        taken[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 2 * row["size"] and row["taken"] == row["repeats"] * row["size"]
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", row["text"]))
    for row in result:
        assert abs(taken[row["source"]] - row["target"]) <= 50
    assert len(result) == 2000
    again = {(r["doc_id"], r["taken"]) for r in mix_sources(make_docs(rows[::-1]), [5.0, 2.0, 1.0]).collect()}
    assert again == {(r["doc_id"], r["taken"]) for r in result}
    assert repeated(mixed).count() == sum(r["repeats"] for r in result)
    assert repeated(mixed).columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_odd_rows_and_clashing_columns(odd_docs):
    named = odd_docs.withColumn("size", F.lit("x")).withColumn("Target", F.lit("y")).withColumn("range", F.lit(1))
    result = mix_sources(named, [5.0, 2.0, 1.0]).collect()
    assert len(result) == odd_docs.count()
    assert {r["size"] for r in result if r["source"] is None} == {0}
    assert mix_sources(odd_docs.limit(0), [1.0]).count() == 0
