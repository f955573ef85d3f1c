import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chronofeat.llm.exact_dedup import drop_duplicates, mark_duplicates

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(ASCII_LOWER)].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(doc_id, keep, len(ids), digest) for doc_id in ids]
    return sorted(out, key=str), len(groups)


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_marks_equal_texts(odd_docs, make_docs, hash_bits):
    """With 3-bit hashes nearly all chunks collide; the result must not change."""
    rows = [(100 + n, f"{'Long text ' * 900}{n % 7}", None, None) for n in range(40)]
    docs = odd_docs.union(make_docs(rows))
    want, groups = expected([(r["doc_id"], r["text"]) for r in docs.collect()])
    got = mark_duplicates(docs, hash_bits).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got), key=str) == want
    assert sum(r["kept"] for r in got) == groups


def test_dropping_keeps_all_columns(odd_docs):
    docs = odd_docs.withColumn("recipe", F.lit(1)).withColumn("row", F.lit(2))
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == expected([(r["doc_id"], r["text"]) for r in docs.collect()])[1]
    assert mark_duplicates(docs.limit(0)).count() == 0
