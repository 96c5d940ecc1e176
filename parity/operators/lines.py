"""Order-insensitive line diff of two text datasets.

Lines from both sides are stacked and counted per distinct line in one
aggregation; partial aggregation folds repeated lines (empty lines, headers)
before the shuffle, so a line that makes up a third of a dataset is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

MULTISET = "multiset"
PAIR = "pair"


def tagged_union(src: DataFrame, dst: DataFrame, column: str = "line") -> DataFrame:
    """All lines of both sides, each tagged with ``side`` 1 (source) or 2 (copy)."""
    return (src.select(F.col(column).alias("line"), F.lit(1).alias("side"))
            .unionByName(dst.select(F.col(column).alias("line"), F.lit(2).alias("side"))))


def line_counts(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Per distinct line of either side: ``src_n`` and ``dst_n`` copies (0 when absent)."""
    stacked = tagged_union(src, dst)
    return stacked.groupBy("line").agg(
        F.count_if(F.col("side") == 1).alias("src_n"),
        F.count_if(F.col("side") == 2).alias("dst_n"))


def diff_lines(counts: DataFrame, mode: str = MULTISET) -> DataFrame:
    """Lines reported by the diff, with ``side``, ``src_n`` and ``dst_n``.

    ``multiset`` reports a line whose copy counts differ, tagged with the side
    holding more copies.  ``pair`` keeps the legacy rule: report a
    line whose total count is not 2, tagged 2 when the copy has it, else 1.
    """
    src_n, dst_n = F.col("src_n"), F.col("dst_n")
    if mode == MULTISET:
        kept = counts.where(src_n != dst_n)
        side = F.when(src_n > dst_n, F.lit(1)).otherwise(F.lit(2))
    elif mode == PAIR:
        kept = counts.where(src_n + dst_n != 2)
        side = F.when(dst_n > 0, F.lit(2)).otherwise(F.lit(1))
    else:
        raise ValueError(f"unknown line diff mode {mode!r}")
    return kept.select("line", side.cast("int").alias("side"), "src_n", "dst_n")


def line_diff_summary(counts: DataFrame) -> DataFrame:
    """One row: distinct lines by agreement class, and input rows per side."""
    src_n, dst_n = F.col("src_n"), F.col("dst_n")
    return counts.agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(src_n == dst_n).alias("equal_lines"),
        F.count_if(dst_n == 0).alias("source_only_lines"),
        F.count_if(src_n == 0).alias("dest_only_lines"),
        F.count_if((src_n > 0) & (dst_n > 0) & (src_n != dst_n)).alias("count_mismatch_lines"),
        F.coalesce(F.sum(src_n), F.lit(0)).cast("bigint").alias("src_rows"),
        F.coalesce(F.sum(dst_n), F.lit(0)).cast("bigint").alias("dst_rows"),
    )


def duplicate_lines(counts: DataFrame) -> DataFrame:
    """Per side, lines held more than once there, with the other side's copies."""
    src_n, dst_n = F.col("src_n"), F.col("dst_n")
    entries = F.array(
        F.when(src_n > 1, F.struct(F.lit(1).alias("side"), src_n.alias("copies"), dst_n.alias("other_side_copies"))),
        F.when(dst_n > 1, F.struct(F.lit(2).alias("side"), dst_n.alias("copies"), src_n.alias("other_side_copies"))))
    return (counts.where((src_n > 1) | (dst_n > 1))
            .select("line", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_e"))
            .select(F.col("_e.side").cast("int").alias("side"), "line", "_e.copies", "_e.other_side_copies"))


def approx_line_diff(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Quick line-diff counts that shuffle two 64-bit hashes per line, not the line.

    Lines are grouped by a 128-bit fingerprint (two independently seeded
    xxhash64 values), so the counts are exact unless two distinct lines
    collide in all 128 bits.  Returns ``est_diff_lines``,
    ``est_distinct_src`` and ``est_distinct_dst``.
    """
    def hashed(df: DataFrame, side: int) -> DataFrame:
        return df.select(F.xxhash64(F.lit(1), "line").alias("h1"), F.xxhash64(F.lit(2), "line").alias("h2"),
                         F.lit(side).alias("side"))

    counts = (hashed(src, 1).unionByName(hashed(dst, 2))
              .groupBy("h1", "h2").agg(F.count_if(F.col("side") == 1).alias("src_n"),
                                       F.count_if(F.col("side") == 2).alias("dst_n")))
    return counts.agg(
        F.count_if(F.col("src_n") != F.col("dst_n")).alias("est_diff_lines"),
        F.count_if(F.col("src_n") > 0).alias("est_distinct_src"),
        F.count_if(F.col("dst_n") > 0).alias("est_distinct_dst"))


def unmatched_lines_by_file(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Per side and file: lines, and lines whose text the other side lacks entirely.

    Lines are first counted per (side, file, text), so a text repeated
    millions of times (an empty line, a header) becomes one row per file
    before it meets the per-text presence flags in the join.
    """
    def files(df: DataFrame, side: int) -> DataFrame:
        return df.select(F.lit(side).alias("side"), "file_name", "line")

    per_file = (files(src, 1).unionByName(files(dst, 2))
                .groupBy("side", "file_name", "line").agg(F.count(F.lit(1)).alias("copies")))
    presence = per_file.groupBy("line").agg(F.max(F.when(F.col("side") == 1, True)).alias("in_src"),
                                            F.max(F.when(F.col("side") == 2, True)).alias("in_dst"))
    joined = per_file.join(presence, "line")
    lacking = F.when(F.col("side") == 1, F.col("in_dst").isNull()).otherwise(F.col("in_src").isNull())
    return joined.groupBy("side", "file_name").agg(
        F.sum("copies").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(lacking, F.col("copies"))), F.lit(0)).cast("bigint").alias("unmatched_lines"))
