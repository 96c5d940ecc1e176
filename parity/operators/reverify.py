"""Verify a table again, comparing rows only where something changed since the last time."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, functions as F

from parity.functions.joins import restrict_to_keys, small_side
from parity.operators.compare import MATCH, align_types, compare
from parity.operators.fingerprint import SEEDS, hashed, range_number
from parity.sinks.snapshots import write_snapshot

RANGE_ROWS = 4096


def verify_ranges(src: DataFrame, dst: DataFrame, key: str, store: str, earlier: str | None = None,
                  range_rows: int = RANGE_ROWS) -> DataFrame:
    """Keys that don't match, with their ``status``, as a complete comparison by ``key`` gives them.

    The run leaves in the folder ``store`` a fingerprint of each range of keys on both
    sides, the differences, and a ``summary`` with the number of ranges and of those
    compared.  A run that gets the folder of an ``earlier`` one reads all rows once to
    fingerprint them, but compares only ranges in which a fingerprint changed; of
    the others it takes over the differences.  NULL keys are a range of their own.  A change
    goes unseen with a probability of about 2^-128 a range.
    """
    spark, columns = src.sparkSession, src.columns
    src, dst = align_types(src, dst, columns)
    if earlier:
        width = spark.read.parquet(f"{earlier}/summary").first()["width"]
    else:
        span = src.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(key).alias("n")).first()
        width = ceil((span["hi"] - span["lo"] + 1) * range_rows / span["n"]) if span["n"] else range_rows
    ranged = [df.withColumn("_range", range_number(F.col(key), width)) for df in (src, dst)]

    total = lambda side, seed: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(f"_h{seed}").cast("decimal(20,0)"))), F.lit(0)).cast("decimal(38,0)")
    rows = [hashed(df, columns).select("_range", F.lit(n).alias("side"), "_h1", "_h2") for n, df in enumerate(ranged, 1)]
    marks = [m for side in (1, 2) for m in (F.count_if(F.col("side") == side), *[total(side, seed) for seed in SEEDS])]
    prints = write_snapshot(rows[0].unionByName(rows[1]).groupBy("_range").agg(F.struct(*[m.alias(f"m{i}") for i, m in enumerate(marks)]).alias("mark")),
                            f"{store}/fingerprints")
    same_range = F.struct("_range").alias("_k")
    changed = prints.select(same_range, "mark")
    if earlier:
        known = spark.read.parquet(f"{earlier}/fingerprints").select(same_range, F.col("mark").alias("known"))
        changed = changed.join(known, "_k", "full").where(~F.col("mark").eqNullSafe(F.col("known")))
    changed = write_snapshot(changed.select("_k"), f"{store}/changed-ranges")

    wanted = small_side(changed)
    parts = [restrict_to_keys(df, wanted, ["_range"]).drop("_range") for df in ranged]
    differing = compare(*parts, [key]).where(F.col("status") != MATCH).select(key, "status")
    if earlier:
        kept = spark.read.parquet(f"{earlier}/differences").withColumn("_k", F.struct(range_number(F.col(key), width).alias("_range")))
        differing = differing.unionByName(kept.join(wanted, "_k", "left_anti").select(key, "status"))
    differing = write_snapshot(differing, f"{store}/differences")
    summary = [(width, prints.count(), changed.count())]
    spark.createDataFrame(summary, "width long, ranges long, compared_ranges long").coalesce(1).write.mode("overwrite").parquet(f"{store}/summary")
    return differing
