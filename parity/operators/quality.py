"""Key and row health: NULL keys, repeated keys, repeated rows, key discovery."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, functions as F

from parity.operators.compare import status_expr, value_columns


def _tagged_versions(src: DataFrame, dst: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct (side, key, whole row) with the number of copies of each.

    Exact repeats fold map-side before the shuffle, so repeated loads of the
    same rows cost little.
    """
    cols = value_columns(src, keys)

    def tag(df: DataFrame, side: int) -> DataFrame:
        return df.select(F.lit(side).alias("side"), *keys, F.struct(*cols).alias("row"))

    return (tag(src, 1).unionByName(tag(dst, 2))
            .groupBy("side", *keys, "row").agg(F.count(F.lit(1)).alias("copies")))


def duplicate_key_report(src: DataFrame, dst: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys carried by more than one row on either side, with distinct versions and status."""
    versions = _tagged_versions(src, dst, keys)
    s1, s2 = F.col("side") == 1, F.col("side") == 2
    per_key = versions.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(s1, F.col("copies"))), F.lit(0)).cast("bigint").alias("src_n"),
        F.coalesce(F.sum(F.when(s2, F.col("copies"))), F.lit(0)).cast("bigint").alias("dst_n"),
        F.count_if(s1).alias("src_versions"),
        F.count_if(s2).alias("dst_versions"),
        F.max(F.when(s1, F.col("row"))).alias("src_row"),
        F.max(F.when(s2, F.col("row"))).alias("dst_row"),
    )
    return (per_key.where((F.col("src_n") > 1) | (F.col("dst_n") > 1))
            .select(*keys, "src_n", "dst_n", "src_versions", "dst_versions", status_expr().alias("status")))


def key_quality_report(src: DataFrame, dst: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per side: rows, NULL keys, distinct keys, repeated keys, their rows, exact repeats."""
    spark = src.sparkSession
    versions = _tagged_versions(src, dst, keys)
    null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    per_key = versions.groupBy("side", *keys).agg(
        F.sum("copies").alias("n"), F.count(F.lit(1)).alias("versions"))
    per_key = per_key.withColumn("_null", null_key)
    repeated = (~F.col("_null")) & (F.col("n") > 1)
    per_side = per_key.groupBy("side").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count_if(~F.col("_null")).alias("distinct_keys"),
        F.count_if(repeated).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).alias("rows_in_repeated"),
        F.sum("versions").alias("_versions"),
    )
    sides = spark.createDataFrame([(1,), (2,)], "side int")
    out = sides.join(per_side, "side", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.col("side").cast("int"),
        F.coalesce(F.col("row_count").cast("bigint"), zero).alias("row_count"),
        F.coalesce(F.col("null_keys").cast("bigint"), zero).alias("null_keys"),
        F.coalesce(F.col("distinct_keys").cast("bigint"), zero).alias("distinct_keys"),
        F.coalesce(F.col("repeated_keys").cast("bigint"), zero).alias("repeated_keys"),
        F.coalesce(F.col("rows_in_repeated").cast("bigint"), zero).alias("rows_in_repeated"),
        F.coalesce((F.col("row_count") - F.col("_versions")).cast("bigint"), zero).alias("exact_repeat_rows"),
    )


def exact_duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows stored more than once, with their number of copies."""
    cols = df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _is_unique(df: DataFrame, cols: Sequence[str]) -> bool:
    dupes = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return dupes.limit(1).count() == 0


# Rows that rule out most column sets before whole-table checks.
SAMPLE_ROWS = 20_000


def discover_unique_key(df: DataFrame, max_columns: int = 3) -> tuple[list[str] | None, int]:
    """Smallest column set with no NULLs whose values identify every row.

    Sizes 1..``max_columns`` are searched in turn; within a size the set with
    the lexicographically smallest sorted positions wins.  One aggregation
    finds the columns that ever hold NULL and the single-column candidates
    that are unique; larger candidates run one distributed check each, in
    order, stopping at the first that qualifies.
    """
    cols = df.columns
    stats = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    ).first()
    usable = [c for i, c in enumerate(cols) if stats[f"_null_{i}"] == 0]
    # A set whose hashes repeat within any few rows needs no look at the whole table.
    few = df.select(*[F.xxhash64(c).alias(f"_{i}") for i, c in enumerate(usable)]).limit(SAMPLE_ROWS).toPandas() if usable else None
    for size in range(1, max_columns + 1):
        for combo in combinations(usable, size):
            if few.duplicated([f"_{usable.index(c)}" for c in combo]).any():
                continue
            if _is_unique(df.select(*combo), combo):
                return list(combo), size
    return None, 0


def discover_unique_key_frame(spark: SparkSession, df: DataFrame, max_columns: int = 3) -> DataFrame:
    """:func:`discover_unique_key` as a one-row DataFrame (``key_columns``, ``n_columns``)."""
    found, n = discover_unique_key(df, max_columns)
    return spark.createDataFrame([(found, n)], "key_columns array<string>, n_columns int")
