"""Whole-table snapshots: write a new version of a table instead of updating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a parquet snapshot at ``path`` (replacing it) and read it back.

    Readers of the returned DataFrame see exactly the committed files, so
    later steps do not recompute ``df``.
    """
    spark: SparkSession = df.sparkSession
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
