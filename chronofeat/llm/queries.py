"""Jobs over the corpus tables ``documents``, ``pages`` and ``embeddings``.

Each takes (spark, tables_dir), runs one operator with its production
parameters over the whole table and returns one row for each input row or
piece. Tokenizers are read from the folder ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronofeat.llm.centroids import cluster_vectors
from chronofeat.llm.exact_dedup import mark_duplicates
from chronofeat.llm.language_id import identify_languages, train_language_model
from chronofeat.llm.license_scan import scan_licenses
from chronofeat.llm.mixing import mix_sources
from chronofeat.llm.mixture_packing import pack_mixture
from chronofeat.llm.packing import pack_documents
from chronofeat.llm.page_text import extract_text
from chronofeat.llm.passages import find_repeated_passages
from chronofeat.llm.shingle_join import link_documents
from chronofeat.llm.token_shards import read_token_shards, write_token_shards
from chronofeat.llm.tokens import read_tokenizer
from chronofeat.llm.vector_links import link_vectors
from chronofeat.llm.word_ids import read_word_tokenizer
from chronofeat.sources.tables import load_table

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, SOURCE_WEIGHTS).select("doc_id", "source", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones.

    A document is held out of training when the CRC-32 of its id leaves 2 when
    divided by 4.
    """
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    net = train_language_model(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return identify_languages(docs.drop("lang"), net).drop("text")


def document_token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards and read each document back from them."""
    manifest = write_token_shards(load_table(spark, tables_dir, "documents"), read_tokenizer())
    return read_token_shards(manifest).drop("ids")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of another, up to ASCII case."""
    return mark_duplicates(load_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    pieces = pack_documents(load_table(spark, tables_dir, "documents"), read_tokenizer())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names."""
    return scan_licenses(load_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract_text(load_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links among embeddings of the same label with a cosine of 0.93 or more."""
    return link_vectors(load_table(spark, tables_dir, "embeddings"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return link_documents(load_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and a digest of the rest."""
    found = find_repeated_passages(load_table(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return found.select("doc_id", "n_words", n_removed.alias("n_removed"), "kept_sha256")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of eight centroids for each embedding, after ten rounds."""
    found = cluster_vectors(load_table(spark, tables_dir, "embeddings"))
    return found.withColumn("centroid", F.sha2(F.array_join("centroid", ",").cast("binary"), 256)).withColumnRenamed("centroid", "centroid_sha256")


def mixed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens that all hold the same mixture of sources."""
    pieces = pack_mixture(load_table(spark, tables_dir, "documents"), read_word_tokenizer())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
