"""The pipeline's stages on made-up documents."""

import random
from base64 import b64encode

import pytest
from pyspark.sql import functions as F

from chronofeat.llm.language_id import LANGUAGE_COLUMNS
from chronofeat.llm.mixing import MIX_COLUMNS
from corpus_pipeline import STAGES, drop_copies, drop_near_copies, keep_known_languages, mix, run

ENGLISH = "the of and to in that is was he for it with as his on be at by had not are but from or have an they which one you".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie".split()


def prose(words, seed, length=80):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + draw.choice(words) for _ in range(length))


@pytest.mark.parametrize("stage", [keep_known_languages, drop_copies, drop_near_copies, mix])
def test_stages_keep_columns_named_like_working_ones(spark, make_docs, stage):
    docs = make_docs([(n, f"some words of text {n}", "en", "a") for n in range(20)])
    clashing = ("Size", *MIX_COLUMNS[1:], *LANGUAGE_COLUMNS, "mix_plan", "language_text", "dedup_row", "near_row", "near_row_")
    named = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in clashing})
    kept = stage(spark, named, "")
    assert kept.columns == named.columns
    rows = kept.collect()
    assert rows and set(rows) <= set(named.collect())


def test_whole_run(spark, make_docs, tmp_path):
    rows = [(n, prose(GERMAN if n % 2 else ENGLISH, n), "de" if n % 2 else "en", "ab"[n % 3 == 0]) for n in range(120)]
    near = rows[4][1] + " theend"
    data = [b64encode(random.Random(n).randbytes(300)).decode() for n in range(3)]
    odd = [(200, rows[2][1].upper(), "en", "a"), (201, near, "en", "a"), (202, None, None, None), (203, "12 34!", None, "a"), (204, "No. 4566 0956 5816", "en", "a")]
    make_docs([*rows, *odd, *[(300 + n, text, None, "b") for n, text in enumerate(data)]]).write.parquet(f"{tmp_path}/documents.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        left.append({row["doc_id"] for row in docs.select("doc_id").collect()})
    everything = set(range(120)) | {200, 201, 204}
    assert left == [everything, everything - {2}, everything - {2, 201}]

    pieces = run(spark, str(tmp_path)).collect()
    filled = {}
    for piece in pieces:
        filled[piece["sequence_id"]] = filled.get(piece["sequence_id"], 0) + piece["length"]
    assert max(filled.values()) <= 1024
    assert {piece["doc_id"] for piece in pieces} <= left[-1]
