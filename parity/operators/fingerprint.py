"""Order-insensitive table fingerprints and fingerprint-guided range bisection.

A row's fingerprint is a seeded xxhash64 over every value preceded by a
NULL marker, so ``('a', NULL)`` and ``(NULL, 'a')`` hash differently.  A
multiset of rows is fingerprinted by its row count and the sums of two
independently seeded row hashes, taken as exact decimals (no overflow, and
order-insensitive).  Two different multisets agree on all three with
probability about 2^-128.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from parity import workdir
from parity.operators.compare import MATCH, align_types, compare, value_columns

log = logging.getLogger(__name__)

SEEDS = (1, 2)
# Largest set of leaf ranges (one 8-byte number each) that bisection broadcasts.
BROADCAST_RANGES = 1_000_000


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Seeded 64-bit hash of a whole row; NULL differs from every value."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(F.lit(seed), *parts)


def _fingerprint_aggs(prefix: str = "") -> list[Column]:
    return [F.count(F.lit(1)).alias(f"{prefix}n")] + [
        F.coalesce(F.sum(F.col(f"_h{s}").cast("decimal(20,0)")), F.lit(0).cast("decimal(30,0)")).alias(f"{prefix}s{s}")
        for s in SEEDS]


def hashed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with the two row hashes ``_h1`` and ``_h2`` added."""
    return df.select("*", *[row_hash(columns, s).alias(f"_h{s}") for s in SEEDS])


def table_fingerprint_compare(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Row counts and whether both tables hold the same multiset of rows.

    Each side is scanned once; partial sums are formed per task, so only
    one row per task is shuffled.
    """
    cols = src.columns
    src, dst = align_types(src, dst, cols)

    def side(df: DataFrame, n: int) -> DataFrame:
        return hashed(df.select(*cols), cols).select(F.lit(n).alias("_side"), "_h1", "_h2")

    both = side(src, 1).unionByName(side(dst, 2))
    aggs = []
    for n, p in ((1, "a_"), (2, "b_")):
        on = F.col("_side") == n
        aggs.append(F.count_if(on).alias(f"{p}n"))
        for s in SEEDS:
            aggs.append(F.coalesce(F.sum(F.when(on, F.col(f"_h{s}").cast("decimal(20,0)"))),
                                   F.lit(0).cast("decimal(30,0)")).alias(f"{p}s{s}"))
    fp = both.agg(*aggs)
    same = (F.col("a_n") == F.col("b_n")) & (F.col("a_s1") == F.col("b_s1")) & (F.col("a_s2") == F.col("b_s2"))
    return fp.select(F.col("a_n").alias("src_rows"), F.col("b_n").alias("dst_rows"), same.alias("same_rows"))


def range_number(key: Column, width: int) -> Column:
    """``floor(key / width)`` in 64-bit integer arithmetic, for any key."""
    width = F.lit(width).cast("bigint")
    below = (key < 0) & (F.pmod(key, width) != 0)
    return F.call_function("div", key, width) - F.when(below, 1).otherwise(0)


def bisect_diff_ranges(src: DataFrame, dst: DataFrame, key: str, fanout: int = 16,
                       leaf_rows: int = 4096) -> tuple[DataFrame, dict]:
    """Non-matching keys (``key``, ``status``) found by refining disagreeing key ranges.

    The first round fingerprints the key span cut into ranges expected to
    hold about ``fanout * leaf_rows`` rows (the NULL key is a range of its
    own); each later round splits every disagreeing range into ``fanout``
    children and fingerprints those.  A disagreeing range
    with at most ``leaf_rows`` rows on each side (or a single key) is
    compared row by row.  Each round shuffles only one fingerprint per
    range per task: the rows are reduced once to (key, two hashes) and
    checkpointed, and only rows of the final leaf ranges enter the keyed
    comparison.  Returns the result and ``{"rounds", "ranges_compared",
    "leaf_ranges"}``.
    """
    spark = src.sparkSession
    cols = src.columns
    vcols = value_columns(src, [key])

    def narrow(df: DataFrame, n: int) -> DataFrame:
        return hashed(df.select(*cols), cols).select(F.lit(n).alias("_side"), F.col(key).alias("_k"), "_h1", "_h2")

    rows = workdir.cut_lineage(narrow(src, 1).unionByName(narrow(dst, 2)))
    bounds = rows.agg(F.min("_k").alias("lo"), F.max("_k").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    stats = {"rounds": 0, "ranges_compared": 0, "leaf_ranges": 0}

    def fp_compare(grouped: DataFrame, group_cols: list[str]) -> DataFrame:
        per = grouped.groupBy(*group_cols, "_side").agg(*_fingerprint_aggs())
        a = per.where(F.col("_side") == 1).drop("_side").select(*group_cols, *[F.col(c).alias(f"a_{c}") for c in ("n", "s1", "s2")])
        b = per.where(F.col("_side") == 2).drop("_side").select(*group_cols, *[F.col(c).alias(f"b_{c}") for c in ("n", "s1", "s2")])
        j = a.join(b, group_cols, "full")
        differs = ~(F.col("a_n").eqNullSafe(F.col("b_n")) & F.col("a_s1").eqNullSafe(F.col("b_s1"))
                    & F.col("a_s2").eqNullSafe(F.col("b_s2")))
        return j.withColumn("_differs", differs).withColumn(
            "_rows", F.greatest(F.coalesce("a_n", F.lit(0)), F.coalesce("b_n", F.lit(0))))

    # The NULL key is a range of its own.
    null_fp = fp_compare(rows.where(F.col("_k").isNull()).withColumn("_g", F.lit(0)), ["_g"])
    null_differs = null_fp.where("_differs").limit(1).count() > 0
    stats["ranges_compared"] += 1

    leaf_ranges: list[tuple[int, DataFrame, int]] = []
    lo = None
    if bounds["lo"] is not None:
        lo, hi = int(bounds["lo"]), int(bounds["hi"])
        span = hi - lo + 1
        top = 0
        while fanout ** top < span and fanout ** (top + 1) < 2 ** 62:
            top += 1
        # Level r cuts the keys into ranges of width fanout**(top - r), counted
        # from 0.  The first round uses the coarsest level whose ranges are
        # expected to hold at most fanout * leaf_rows rows, so the number of
        # rounds stays small at any scale while agreeing ranges are skipped early.
        per_key = max(bounds["n"], 1) / span
        first = 0
        while first < top and fanout ** (top - first) * per_key > fanout * leaf_rows:
            first += 1
        open_ranges = None
        for level in range(first, top + 1):
            width = fanout ** (top - level)
            bucket = range_number(F.col("_k"), width)
            cur = rows.where(F.col("_k").isNotNull()).withColumn("_b", bucket)
            if open_ranges is not None:
                parent = range_number(F.col("_b"), fanout)
                cur = cur.withColumn("_p", parent).join(open_ranges, "_p", "left_semi")
            is_leaf = (F.col("_rows") <= leaf_rows) | F.lit(width == 1)
            result = workdir.cut_lineage(fp_compare(cur, ["_b"]).select("_b", "_differs", is_leaf.alias("_leaf")))
            counts = result.agg(F.count(F.lit(1)).alias("ranges"),
                                F.count_if(F.col("_differs") & F.col("_leaf")).alias("leaves"),
                                F.count_if(F.col("_differs") & ~F.col("_leaf")).alias("open")).first()
            stats["rounds"] += 1
            stats["ranges_compared"] += counts["ranges"]
            stats["leaf_ranges"] += counts["leaves"]
            if counts["leaves"]:
                leaves = result.where(F.col("_differs") & F.col("_leaf")).select("_b")
                leaf_ranges.append((width, leaves, counts["leaves"]))
            open_ranges = result.where(F.col("_differs") & ~F.col("_leaf")).select(F.col("_b").alias("_p"))
            if counts["open"] == 0:
                break

    log.info("bisect: %s", stats)

    def restrict(df: DataFrame) -> DataFrame | None:
        # One scan: each row's range number at every leaf level is looked up in
        # that level's leaf ranges, and a row stays if any of them holds it.
        # The number of leaf ranges is counted exactly, so a set under
        # BROADCAST_RANGES (8 bytes each) is broadcast; a larger one is joined
        # with a shuffle.
        if not leaf_ranges and not null_differs:
            return None
        hits = [F.col(key).isNull()] if null_differs else []
        for i, (width, leaves, n_leaves) in enumerate(leaf_ranges):
            side = leaves.select(F.col("_b").alias(f"_b{i}"), F.lit(True).alias(f"_hit{i}"))
            df = (df.withColumn(f"_b{i}", range_number(F.col(key), width))
                  .join(F.broadcast(side) if n_leaves <= BROADCAST_RANGES else side, f"_b{i}", "left"))
            hits.append(F.coalesce(F.col(f"_hit{i}"), F.lit(False)))
        return df.where(reduce(or_, hits)).select(*cols)

    src_part, dst_part = restrict(src.select(*cols)), restrict(dst.select(*cols))
    if src_part is None:
        return spark.createDataFrame([], f"{key} {src.schema[key].dataType.simpleString()}, status string"), stats
    compared = compare(src_part, dst_part, [key], vcols)
    return compared.where(F.col("status") != MATCH).select(key, "status"), stats
