"""Corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from parity.llm import (decontamination, exact_search, language, licenses, mixing, near_duplicates, neighbours,
                        pseudo_likelihood, secrets, toxicity)
from parity.llm.storage import read_texts
from parity.sources.tables import read_table


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    plan = mixing.mix_plan(read_texts(spark, folder))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of each."""
    docs = read_texts(spark, folder).select("doc_id", "text")
    marked = decontamination.mark_passages(docs, read_table(spark, folder, "benchmark"), "found")
    return marked.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and statements of every document."""
    docs = read_texts(spark, folder)
    found = docs.select("doc_id", licenses.license_finder()("text").alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_base", "found.first_word", "found.last_word",
        F.array_join("found.base_labels", ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"), "found.score")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: its id's checksum falls in one of ``parts`` parts."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_texts(spark, folder)
    detect = language.language_detector(docs.where(F.col("doc_id").isNotNull() & ~_held_out(5, 0)))
    found = docs.select("doc_id", _held_out(5, 0).alias("held_out"), detect("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = read_texts(spark, folder), read_table(spark, folder, "labels")
    score = toxicity.toxicity_scorer(docs.select("doc_id", "text"), labels.where(~_held_out(4, 2)).select("doc_id", "toxic"))
    found = docs.select("doc_id", _held_out(4, 2).alias("held_out"), score("text").alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per fixed kind, and where all of them are."""
    docs = read_texts(spark, folder)
    found = docs.select("doc_id", secrets.secret_finder(docs)("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*secrets.PATTERNS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def greatest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 greatest whole-number products of every twentieth vector with all others, exactly."""
    vectors = read_table(spark, folder, "embeddings")
    return exact_search.greatest_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(read_texts(spark, folder), size=4)


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable the words of each document are from their neighbours."""
    scored = pseudo_likelihood.score_documents(read_texts(spark, folder))
    return scored.withColumn("mean_log_chance", F.try_divide("log_chance", "n_words"))
