import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronofeat.llm import vector_links
from chronofeat.llm.components import connected_components, local_components
from chronofeat.llm.passages import find_repeated_passages
from chronofeat.llm.shingle_join import drop_near_duplicates, link_documents
from chronofeat.llm.vector_links import link_vectors


def components(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_match_plain_labels(spark):
    rng = np.random.default_rng(4)
    links = [tuple(map(int, pair)) for pair in rng.integers(0, 120, (90, 2))] + [(n, n + 1) for n in range(200, 240)]
    want = components(range(241), links * 3)
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: want[n] for a, b in links if a != b for n in (a, b)}
    left, right = np.array(links).T
    assert local_components(241, left, right).tolist() == [want[n] for n in range(241)]


@pytest.mark.parametrize("block", [4096, 7])
def test_vectors_match_brute_force(spark, monkeypatch, block):
    """Small blocks cut buckets up; the links must not change."""
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 20))
    rows = [(n, (centres[n % 12] + 0.2 * rng.normal(size=20)).tolist(), n % 2) for n in range(150)]
    rows += [(200 + n, rows[3][1], 1) for n in range(9)]  # equal vectors
    odd = [(300, None, 1), (301, [0.0] * 20, 1), (302, [float("nan")] * 20, 1), (303, [None] * 20, 1), (304, rows[3][1], None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    links = []
    for (a, x, la), (b, y, lb) in combinations(rows, 2):
        if la == lb and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
            links.append((a, b))
    label = components([r[0] for r in rows + odd], links * 3)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in link_vectors(frame).collect()}
    assert got == {n: (sum(n in pair for pair in links), label[n], label[n] == n) for n in label}
    assert link_vectors(frame.limit(0)).count() == 0


def family(rng, n_words, copies):
    """Near copies of an invented text, with more and more words changed."""
    words = [f"w{n}" for n in rng.integers(0, 5000, n_words)]
    for n in range(copies):
        changed = list(words)
        for place in rng.integers(0, n_words, n * n_words // 150 + n % 2):
            changed[place] = f"x{rng.integers(0, 10**6)}"
        yield " ".join(changed)


def test_documents_match_brute_force(make_docs, odd_docs):
    rng = np.random.default_rng(8)
    texts = [text for size in (3, 5, 9, 14, 40, 90, 300, 900) for text in family(rng, size, 9)]
    docs = odd_docs.where("doc_id is not null and doc_id <> 7").union(make_docs([(100 + n, text) for n, text in enumerate(texts)]))
    sets = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row["text"] or "").lower())
        sets[row["doc_id"]] = {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = components(sets, links * 3)
    got = link_documents(docs).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {n: (len(sets[n]), label[n]) for n in sets}
    kept = drop_near_duplicates(docs.withColumn("node", F.lit(1)).withColumn("row", F.lit(1)))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label.values()))
    assert link_documents(docs.limit(0)).count() == 0


def test_passages_match_brute_force(make_docs, odd_docs):
    rng = np.random.default_rng(9)
    words = [f"w{n}" for n in range(3000)]
    shared = [list(rng.choice(words, size)) for size in (49, 50, 51, 120)]
    texts = []
    for n in range(60):
        own = list(rng.choice(words, n * 7))
        texts.append("  ".join(own + shared[n % 4] + own[: n % 30] + shared[n * n % 4]))
    docs = odd_docs.union(make_docs([(100 + n, text) for n, text in enumerate(texts)]))
    rows = [(r["doc_id"], re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in docs.collect()]
    earliest = {}
    for doc_id, text in rows:
        for n in range(len(text) - 49 if doc_id is not None else 0):
            earliest[tuple(text[n : n + 50])] = min(earliest.get(tuple(text[n : n + 50]), doc_id), doc_id)
    want = []
    for doc_id, text in rows:
        gone = {
            n + k
            for n in range(len(text) - 49 if doc_id is not None else 0)
            if earliest[tuple(text[n : n + 50])] < doc_id
            for k in range(50)
        }
        kept = " ".join(word for n, word in enumerate(text) if n not in gone)
        want.append((doc_id, len(text), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = [
        (r["doc_id"], r["n_words"], sum(s["end"] - s["first"] for s in r["removed"]), r["kept_sha256"])
        for r in find_repeated_passages(docs).collect()
    ]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(row[2] for row in want) > 1000
    assert find_repeated_passages(docs.limit(0)).count() == 0
