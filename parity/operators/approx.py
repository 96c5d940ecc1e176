"""Approximate distinct key counts for very large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from parity.functions.keys import key_text

# log2 of the number of HLL buckets: 2^16 buckets give a relative standard
# error of about 0.4 percent, so a 2 percent error is five standard errors.
DEFAULT_LG_K = 16


def _sketchable(df: DataFrame, keys: list[str]) -> Column:
    if len(keys) == 1:
        dtype = df.schema[keys[0]].dataType
        if isinstance(dtype, (T.IntegralType, T.StringType, T.BinaryType)):
            return F.col(keys[0])
    return key_text([F.col(k) for k in keys])


def approx_distinct_keys(src: DataFrame, dst: DataFrame, keys: Sequence[str], lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct non-NULL keys of each side and of both together.

    One scan of each side feeds one HyperLogLog sketch per side (compact,
    mergeable sketches of a few tens of kilobytes); the estimate for both
    sides together comes from the union of the two sketches, so only one
    small sketch per task and side is shuffled.
    """
    keys = list(keys)
    not_null = F.least(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNotNull()

    def side(df: DataFrame, n: int) -> DataFrame:
        return df.where(not_null).select(_sketchable(df, keys).alias("_k"), F.lit(n).alias("_side"))

    both = side(src, 1).unionByName(side(dst, 2))
    sketches = both.agg(F.hll_sketch_agg(F.when(F.col("_side") == 1, F.col("_k")), lg_k).alias("_a"),
                        F.hll_sketch_agg(F.when(F.col("_side") == 2, F.col("_k")), lg_k).alias("_b"))
    return sketches.select(
        F.hll_sketch_estimate("_a").cast("bigint").alias("src_keys"),
        F.hll_sketch_estimate("_b").cast("bigint").alias("dst_keys"),
        F.hll_sketch_estimate(F.hll_union("_a", "_b")).cast("bigint").alias("union_keys"))
