"""Comparison statuses and row counts broken down by a column of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from parity.operators.compare import CHANGED, DEST_ONLY, MATCH, SOURCE_ONLY


def kept_value(column: str) -> Column:
    """A value of the source kept row, or of the copy's kept row for dest_only keys."""
    return F.when(F.col("status") == DEST_ONLY, F.col(f"dst_row.{column}")).otherwise(F.col(f"src_row.{column}"))


def status_counts(compared: DataFrame, group: Column, name: str) -> DataFrame:
    """Keys per status for each value of ``group`` (NULL is a group of its own)."""
    s = F.col("status")
    return compared.groupBy(group.alias(name)).agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(s == MATCH).alias("match"),
        F.count_if(s == CHANGED).alias("changed"),
        F.count_if(s == SOURCE_ONLY).alias("source_only"),
        F.count_if(s == DEST_ONLY).alias("dest_only"),
    )


def mismatch_by_value(compared: DataFrame, column: str, name: str) -> DataFrame:
    """Statuses per exact value of ``column``, with the share of non-matching keys."""
    out = status_counts(compared, kept_value(column), name)
    return out.withColumn("diff_share", (F.col("keys") - F.col("match")) / F.col("keys"))


def mismatch_by_month(compared: DataFrame, column: str) -> DataFrame:
    """Statuses per calendar month (first day) of a timestamp column of the kept row."""
    month = F.trunc(F.to_date(kept_value(column)), "month")
    return status_counts(compared, month, "month")


def count_compare_by_value(src: DataFrame, dst: DataFrame, column: str, name: str) -> DataFrame:
    """Rows per value of ``column`` on each side (0 when absent) and whether they agree."""
    sides = (src.select(F.col(column).alias(name), F.lit(1).alias("_side"))
             .unionByName(dst.select(F.col(column).alias(name), F.lit(2).alias("_side"))))
    counts = sides.groupBy(name).agg(F.count_if(F.col("_side") == 1).alias("src_rows"),
                                     F.count_if(F.col("_side") == 2).alias("dst_rows"))
    return counts.withColumn("count_equal", F.col("src_rows") == F.col("dst_rows"))


def mismatch_by_key_range(compared: DataFrame, key: str, width: int) -> DataFrame:
    """Statuses per contiguous key range of ``width`` keys, to see where differences cluster.

    Ranges are ``[range_start, range_start + width)``; the NULL key forms a
    group with NULL bounds.
    """
    least, most = -2 ** 63, 2 ** 63 - 1
    id_ = F.col(key).cast("bigint")
    # Integer arithmetic throughout; the first and last ranges end where the type does.
    start = F.when(id_.isNotNull(), F.coalesce(F.try_subtract(id_, F.pmod(id_, F.lit(width).cast("bigint"))), F.lit(least)))
    out = status_counts(compared, start, "range_start")
    end = (F.when(F.col("range_start") == least, F.lit(least // width * width + width - 1))
           .when(F.col("range_start").isNotNull(), F.coalesce(F.try_add("range_start", F.lit(width - 1).cast("bigint")), F.lit(most))))
    return out.select("range_start", end.alias("range_end"),
                      "keys", "match", "changed", "source_only", "dest_only")


# Texts that copies commonly use in place of a real NULL.
NULL_MARKERS = ("\\N", "null", "NULL")


def null_profile(src: DataFrame, dst: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and side: real NULLs, empty strings and NULL-marker texts.

    NULL encoding is the most common copy defect (NULL written as '' or as
    a marker text); this shows which columns and which side carry it.  One
    scan per side, all columns in the same aggregation.
    """
    def side(df: DataFrame, n: int) -> DataFrame:
        aggs = []
        for c in columns:
            text = F.col(c).cast("string")
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__n"),
                     F.count_if(text == "").alias(f"{c}__e"),
                     F.count_if(text.isin(*NULL_MARKERS)).alias(f"{c}__m")]
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                                  F.col(f"{c}__n").alias("nulls"), F.col(f"{c}__e").alias("empty_strings"),
                                  F.col(f"{c}__m").alias("null_markers")) for i, c in enumerate(columns)])
        return counts.select(F.lit(n).alias("side"), "_rows", F.inline(rows))

    out = side(src, 1).unionByName(side(dst, 2))
    return out.select("column_name", F.col("position").cast("int"), F.col("side").cast("int"),
                      F.col("_rows").alias("rows"), "nulls", "empty_strings", "null_markers")
