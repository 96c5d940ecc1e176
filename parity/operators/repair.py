"""Repair: the changeset that makes the copy equal to the source, and its keyed merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from parity.operators.compare import CHANGED, DEST_ONLY, MATCH, SOURCE_ONLY

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def repair_changeset(compared: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One action per key that needs one.

    ``insert`` for keys only in the source, ``delete`` for keys only in the
    copy, ``update`` for changed keys and for matching keys held by more
    than one copy row.  Insert and update rows carry the source's kept row.
    """
    s = F.col("status")
    action = (F.when(s == SOURCE_ONLY, F.lit(INSERT))
              .when(s == DEST_ONLY, F.lit(DELETE))
              .when(s == CHANGED, F.lit(UPDATE))
              .when((s == MATCH) & (F.col("dst_n") != 1), F.lit(UPDATE)))
    out = compared.withColumn("action", action).where(F.col("action").isNotNull())
    return out.select("action", *keys, *[F.when(F.col("action") != DELETE, F.col(f"src_row.{c}")).alias(c)
                                         for c in columns])
