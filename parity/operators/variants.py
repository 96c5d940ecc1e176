"""Keyed comparisons under other equality rules: normalised and text mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from parity.functions.keys import key_text
from parity.functions.normalize import normalized_value
from parity.functions.render import legacy_row_text
from parity.operators.compare import MATCH, status_expr, value_columns


def normalized_compare(src: DataFrame, dst: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that still differ once cosmetic differences are normalised away.

    Both the raw and the normalised kept rows come from the same single
    aggregation, so ``raw_status`` costs no second shuffle.
    """
    keys = list(keys)
    cols = value_columns(src, keys)
    types = {f.name: f.dataType for f in src.schema.fields}

    def tag(df: DataFrame, side: int) -> DataFrame:
        return df.select(*keys, F.lit(side).alias("_side"),
                         F.struct(*cols).alias("_raw"),
                         F.struct(*[normalized_value(F.col(c), types[c]).alias(c) for c in cols]).alias("_norm"))

    stacked = tag(src, 1).unionByName(tag(dst, 2))
    s1, s2 = F.col("_side") == 1, F.col("_side") == 2
    per_key = stacked.groupBy(*keys).agg(
        F.count_if(s1).alias("src_n"), F.count_if(s2).alias("dst_n"),
        F.max(F.when(s1, F.col("_raw"))).alias("raw_src"), F.max(F.when(s2, F.col("_raw"))).alias("raw_dst"),
        F.max(F.when(s1, F.col("_norm"))).alias("src_row"), F.max(F.when(s2, F.col("_norm"))).alias("dst_row"),
    )
    raw = per_key.select(*keys, "src_n", "dst_n",
                         F.col("raw_src").alias("src_row"), F.col("raw_dst").alias("dst_row"),
                         F.col("src_row").alias("_nsrc"), F.col("dst_row").alias("_ndst"))
    raw = raw.withColumn("raw_status", status_expr())
    norm = raw.select(*keys, "src_n", "dst_n", "raw_status",
                      F.col("_nsrc").alias("src_row"), F.col("_ndst").alias("dst_row"))
    return (norm.withColumn("status", status_expr()).where(F.col("status") != MATCH)
            .select(*keys, "status", "raw_status"))


def text_mode_compare(src: DataFrame, dst: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare rows as legacy text-based verification did: as text, NULL and '' alike.

    Each row is rendered as one U+0001-joined line; per key text the greatest
    line of each side is kept.  Returns non-matching key texts only.
    """
    keys = list(keys)

    def tag(df: DataFrame, side: int) -> DataFrame:
        types = [f.dataType for f in df.schema.fields]
        text = legacy_row_text([F.col(c) for c in df.columns], types)
        ordered = [c for c in df.columns if c in set(keys)]
        return df.select(key_text([F.col(k) for k in ordered]).alias("key_text"),
                         text.alias("_text"), F.lit(side).alias("_side"))

    stacked = tag(src, 1).unionByName(tag(dst, 2))
    s1, s2 = F.col("_side") == 1, F.col("_side") == 2
    per_key = stacked.groupBy("key_text").agg(
        F.count_if(s1).alias("src_n"), F.count_if(s2).alias("dst_n"),
        F.max(F.when(s1, F.col("_text"))).alias("src_row"),
        F.max(F.when(s2, F.col("_text"))).alias("dst_row"))
    return (per_key.withColumn("status", status_expr()).where(F.col("status") != MATCH)
            .select("key_text", "status", "src_n", "dst_n"))
