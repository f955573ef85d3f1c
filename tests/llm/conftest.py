import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table from (doc_id, text[, lang[, source]]) rows."""

    def make(rows):
        full = [(*row, *(None,) * (4 - len(row)), len(row[1] or "")) for row in rows]
        return spark.createDataFrame(full, DOCS)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null, empty, blank, repeated, very long and non-ASCII texts, and keys that repeat or are null (all made up)."""
    long = " ".join(f"word{n % 977}" for n in range(30_000))
    return make_docs(
        [
            (1, "One two  three.\nFour", "en", "b"),
            (1, "One two  three.\nFour", "en", "b"),
            (2, "ONE two  three.\nfour", "en", "b"),
            (3, None, None, None),
            (4, "", "en", "a"),
            (5, " \t\n ", "en", None),
            (None, "é ß 漢字 I'll x12 y", "de", "a"),
            (6, long, "en", "é"),
            (7, long + " more ", "en", "é"),
            (7, "another text with the same key", "fr", "é"),
            (-8, "x" * 150_000, "en", "b"),
        ]
    )
