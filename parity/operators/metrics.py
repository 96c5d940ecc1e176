"""Counters and ratios derived from a keyed comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from parity.operators.compare import MATCH


def summarize(compared: DataFrame) -> DataFrame:
    """Four counters of a comparison as one row.

    ``source_count`` and ``dest_count`` count input rows (repeats and NULL
    keys included); ``match_count`` and ``diff_count`` count distinct keys.
    """
    return compared.agg(
        F.coalesce(F.sum("src_n"), F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce(F.sum("dst_n"), F.lit(0)).cast("bigint").alias("dest_count"),
        F.count_if(F.col("status") == MATCH).alias("match_count"),
        F.count_if(F.col("status") != MATCH).alias("diff_count"),
    )


def fraction_exprs(match, source, dest, diff):
    """Match fractions: 1.0 on both sides when nothing differs, else matches
    over each side's own row count, NULL for a zero divisor."""
    src_frac = F.when(diff == 0, F.lit(1.0)).otherwise(F.try_divide(match.cast("double"), source.cast("double")))
    dst_frac = F.when(diff == 0, F.lit(1.0)).otherwise(F.try_divide(match.cast("double"), dest.cast("double")))
    return src_frac, dst_frac


def match_fractions(summary: DataFrame) -> DataFrame:
    """``source_match_fraction`` and ``dest_match_fraction`` from :func:`summarize`."""
    s, d = fraction_exprs(F.col("match_count"), F.col("source_count"), F.col("dest_count"), F.col("diff_count"))
    return summary.select(s.alias("source_match_fraction"), d.alias("dest_match_fraction"))


def compare_counts(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Row counts of both sides in one scan each, and 0 if equal else 1."""
    sides = src.select(F.lit(1).alias("_side")).unionByName(dst.select(F.lit(2).alias("_side")))
    counts = sides.agg(F.count_if(F.col("_side") == 1).alias("source_count"),
                       F.count_if(F.col("_side") == 2).alias("dest_count"))
    return counts.withColumn(
        "compare_result",
        F.when(F.col("source_count") == F.col("dest_count"), F.lit(0)).otherwise(F.lit(1)).cast("int"))
