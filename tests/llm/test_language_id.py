import numpy as np
from pyspark.sql import functions as F

from chronofeat.llm.language_id import WINDOW, byte_windows, identify_languages, train_language_model

# Made-up vocabularies that differ in their letters and endings.
WORDS = {"aa": ["lorkin", "the", "vanting", "shouk"], "bb": ["éclère", "quaux", "des", "leçon"], "cc": ["schrau", "über", "keitz", "ung"]}


def text_in(lang, n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


def test_windows_cover_whole_texts():
    data = np.arange(1, 200, dtype=np.uint8).repeat(4)
    offsets = np.array([0, 0, 5, len(data)])
    windows, text = byte_windows(data, offsets)
    assert np.array_equal(windows[text == 1][0][:5], data[:5]) and not windows[text == 1][0][5:].any()
    assert np.array_equal(windows[text == 2].ravel()[: len(data) - 5], data[5:])
    assert windows.shape[1] == WINDOW and 0 not in text


def test_held_out_accuracy_and_odd_rows(make_docs, odd_docs):
    rows = [(n, text_in(lang, n % 60 + 3, n), lang) for n in range(600) for lang in [list(WORDS)[n % 3]]]
    net = train_language_model(make_docs(rows[:450]), per_language=120)
    held_out = identify_languages(make_docs(rows[450:]), net).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in held_out]) > 0.95
    odd = identify_languages(odd_docs.withColumn("score", F.lit("old")), net).collect()
    assert len(odd) == odd_docs.count()
    for row in odd:
        readable = any(c.isalpha() for c in row["text"] or "")
        assert (row["lang_pred"] != "und") == readable and 0 <= row["score"] <= 1
    assert train_language_model(make_docs(rows).withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r["lang_pred"] for r in identify_languages(odd_docs, None).collect()} == {"und"}
    assert identify_languages(odd_docs.limit(0), net).count() == 0
