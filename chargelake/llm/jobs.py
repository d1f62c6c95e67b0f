"""Jobs over the corpus tables, as functions of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chargelake.llm import decontamination, exact_products, lexical_search, neighbours, packing, repeated_text, secret_scan, simhash, toxicity, warc
from chargelake.llm import token_counts as counts
from chargelake.llm import personal_data as personal
from chargelake.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where each document holds secrets."""
    return secret_scan.secret_spans(read_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, base, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that repeat."""
    return repeated_text.repeat_digests(read_table(spark, base, "documents"), span=200)


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in documents, with the share of their words found."""
    return decontamination.leaked_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's number of tokens, and whether it exceeds 4,096."""
    return counts.token_counts(read_table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"), limit=4096)


def derived_web_records(spark: SparkSession, base: str) -> DataFrame:
    """Metadata and plain-text records of all captured pages."""
    return warc.derived_records(warc.responses(read_table(spark, base, "pages")))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal.personal_data(read_table(spark, base, "documents"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity score."""
    return toxicity.toxic_documents(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def best_documents(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents that fit the words of each benchmark item best."""
    return lexical_search.search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), k=20)


def greatest_products(spark: SparkSession, base: str) -> DataFrame:
    """The twenty vectors with the greatest product with every twentieth, in steps of 1/64."""
    rows = exact_products.whole_components(read_table(spark, base, "embeddings"), scale=64)
    return exact_products.greatest_products(rows, rows.where("id % 20 = 0"), k=20)
