"""Turn a table of documents into packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, tables_dir) and
returns the documents it keeps, with all their columns; the last returns the
packed pieces. ``run`` writes each step's result to shared storage and reads it
back for the next, so a lost executor never costs more than one step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from chronofeat.llm.exact_dedup import drop_duplicates
from chronofeat.llm.frames import stored
from chronofeat.llm.language_id import LANGUAGE_COLUMNS, WINDOW, identify_languages, train_language_model
from chronofeat.llm.mixing import MIX_COLUMNS, mix_sources, repeated
from chronofeat.llm.packing import pack_documents
from chronofeat.llm.queries import SOURCE_WEIGHTS
from chronofeat.llm.shingle_join import drop_near_duplicates
from chronofeat.llm.tokens import read_tokenizer
from chronofeat.sources.tables import load_table


#: A text is dropped as noise from this probability on, if it is as long as the noise that was learned from.
NOISE_SCORE = 0.9
NOISE_BYTES = WINDOW // 4


def with_own_columns(docs: DataFrame, working: Iterable[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step whose working columns replace those of the same name; the documents' own ones come back after it."""
    own = {name: f"__own_{name}" for name in docs.columns if name.lower() in working}
    return step(docs.withColumnsRenamed(own)).withColumnsRenamed({hidden: name for name, hidden in own.items()})


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that look more like noise than like any language of the corpus."""
    net = train_language_model(docs.select("doc_id", "text", "lang"), noise=True)
    if net is None:  # nothing is labelled
        return docs.where(r"text rlike '\\p{L}'")
    unsure = f"score < {NOISE_SCORE} or octet_length(text) < {NOISE_BYTES}"
    language = f"lang_pred <> 'und' or (score > 0 and ({unsure}))"  # without a letter, the score is 0
    return with_own_columns(
        docs, LANGUAGE_COLUMNS, lambda own: identify_languages(own, net).where(language).drop(*LANGUAGE_COLUMNS)
    )


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts that are equal up to ASCII case, keep the one with the largest ``doc_id``."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share most of their word shingles, keep the one with the smallest ``doc_id``."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks, at most twice."""
    return with_own_columns(docs, MIX_COLUMNS, lambda own: repeated(mix_sources(own, SOURCE_WEIGHTS)))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 1024 tokens."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
