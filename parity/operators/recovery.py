"""Find rows whose key was damaged in copying by their unchanged content."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from parity.operators.compare import rows_without_partner, value_columns


def recover_keys(src: DataFrame, dst: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Copy rows whose key the source lacks, with the missing source row of the same content.

    One row per key and content among such copy rows, if the content occurs in
    a source row whose key the copy lacks: the key as the copy has it (``copy_``
    columns), ``copy_rows`` with it, ``candidates`` (such source rows), and the source's key if
    there is one candidate only.  NULL equals NULL.  Columns that only the copy has
    play no part.

    Missing rows are counted by content before they meet the copy's rows, so
    content shared by many rows on both sides never makes pairs of them.
    """
    keys = list(keys)
    content = F.struct(*value_columns(src, keys)).alias("content")
    stray = rows_without_partner(dst.select(*src.columns), src, keys).groupBy(*keys, content).agg(F.count("*").alias("copy_rows"))
    missing = rows_without_partner(src, dst, keys).groupBy(content).agg(
        F.count("*").alias("candidates"), F.min(F.struct(*keys)).alias("key"))
    found = stray.select(*[F.col(k).alias(f"copy_{k}") for k in keys], "copy_rows", "content").join(missing, "content")
    only = F.when(F.col("candidates") == 1, F.col("key"))
    return found.select(*[f"copy_{k}" for k in keys], "copy_rows", "candidates", *[only[k].alias(k) for k in keys])
