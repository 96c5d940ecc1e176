"""Prepare a corpus of documents for training: five stages, each on all rows the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parity.llm.decontamination import mark_passages
from parity.llm.language import UNDETERMINED, language_detector
from parity.llm.mixing import mix_documents
from parity.llm.near_duplicates import near_duplicate_groups
from parity.llm.secrets import secret_masker
from parity.llm.storage import small_batches, stored
from parity.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be made out; others keep their row unchanged.

    Where no labelled text is there to learn from, all texts with letters stay.
    """
    small_batches(spark)
    with_letters = F.col("text").rlike(r"\p{L}")
    labelled = docs.where("doc_id is not null and lang is not null").select("doc_id", "text", "lang")
    if labelled.where(with_letters).isEmpty():
        return docs.where(with_letters)
    detect = language_detector(labelled)
    return docs.where(detect("text")["lang"] != UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the least doc_id, null ids last."""
    small_batches(spark)
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    members = stored(groups.join(rows.select("row", "doc.doc_id"), "row"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = members.groupBy("component_id").agg(first.alias("kept"), F.count("*").alias("n")).where("n > 1")
    dropped = members.join(kept, "component_id").where("row <> kept").select("row")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.

    Null and empty texts hold none; repeated rows are judged alike.
    """
    small_batches(spark)
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    marked = mark_passages(rows, read_table(spark, folder, "benchmark"), "found")
    return marked.where("found.n_hit = 0").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in texts; ``n_chars``, if there, follows the new text.

    Null and empty texts stay as they are, and so does the number of rows.
    """
    small_batches(spark)
    cleaned = docs.withColumn("text", secret_masker(docs)("text"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents until each source has its share of the words.

    Documents without words, null texts included, weigh nothing; a null source is a source of its own.
    """
    return mix_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` of a folder after all stages, each stored before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
