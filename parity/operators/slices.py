"""Explain where defects come from: attribute values, alone or in pairs, that hold far more than their share."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from parity import workdir

LEAST_ROWS = 50
LEAST_LIFT = 2


def _far_above(bad: str, rows: str, other_bad: Column, other_rows: Column) -> Column:
    """Whether ``bad / rows`` is at least ``LEAST_LIFT`` times the other share, in whole numbers."""
    exact = lambda c, digits: c.cast(f"decimal({digits},0)")
    return exact(F.col(bad), 18) * exact(other_rows, 18) >= exact(other_bad * LEAST_LIFT, 19) * exact(F.col(rows), 18)


def defect_slices(rows: DataFrame, attributes: Sequence[str], bad: str) -> DataFrame:
    """Slices of ``rows`` in which the flag ``bad`` is far more frequent than elsewhere.

    A slice is all rows with one value of one attribute, or with one value each of two; NULL is a
    value like any other.  It is reported with ``row_count`` and ``bad_rows`` if it has at least
    ``LEAST_ROWS`` rows and its share of bad ones is ``LEAST_LIFT`` times that of all rows and,
    for two attributes, of each value alone.  One pass counts all slices; each task folds its
    rows before the shuffle.
    """
    sets = [[], *([a] for a in attributes), *map(list, combinations(attributes, 2))]
    used = [F.when(F.grouping(a) == 0, F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))) for a in attributes]
    counted = rows.groupingSets(sets, *attributes).agg(
        F.filter(F.array(*used), lambda u: u.isNotNull()).alias("slice"),
        F.count("*").alias("row_count"), F.count_if(bad).alias("bad_rows"))
    slices = workdir.cut_lineage(counted.where("bad_rows > 0").select("slice", "row_count", "bad_rows"))
    whole = slices.where(F.size("slice") == 0).first()
    total = [F.lit(whole[c] if whole else 0).cast("long") for c in ("bad_rows", "row_count")]
    found = slices.where((F.size("slice") > 0) & (F.col("row_count") >= LEAST_ROWS) & _far_above("bad_rows", "row_count", *total))
    # A value of a bad pair has bad rows itself, so every pair finds both of its values here.
    alone = slices.where(F.size("slice") == 1).select(F.col("slice")[0].alias("part"), F.struct("bad_rows", "row_count").alias("alone"))
    pairs = found.where(F.size("slice") == 2)
    for n in (0, 1):
        pairs = (pairs.withColumn("part", F.col("slice")[n]).join(alone, "part")
                 .where(_far_above("bad_rows", "row_count", F.col("alone.bad_rows"), F.col("alone.row_count"))).drop("part", "alone"))
    part = lambda n, field: F.get("slice", n)[field].alias(f"{field}_{n + 1}")
    return found.where(F.size("slice") == 1).unionByName(pairs).select(
        part(0, "attribute"), part(0, "value"), part(1, "attribute"), part(1, "value"), "row_count", "bad_rows")
