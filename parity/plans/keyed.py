"""Keyed comparison reports of the verified table against its copy.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame over the
whole of both tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from parity.operators import breakdown, cells, compare as cmp, metrics, quality, variants
from parity.plans import workspace as ws


def _pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return ws.source(spark, folder), ws.copy(spark, folder)


def _compared(spark: SparkSession, folder: str) -> DataFrame:
    src, dst = _pair(spark, folder)
    return cmp.compare(src, dst, ws.KEYS, ws.VALUE_COLUMNS)


def compare_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct key of either side with its status and per-side row counts."""
    src, dst = _pair(spark, folder)
    return cmp.compare_rows(src, dst, ws.KEYS, ws.VALUE_COLUMNS)


def changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose kept rows differ, source and copy versions side by side."""
    src, dst = _pair(spark, folder)
    return cmp.changed_rows(src, dst, ws.KEYS, ws.VALUE_COLUMNS)


def source_only_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows whose key the copy lacks."""
    src, dst = _pair(spark, folder)
    return cmp.source_only_rows(src, dst, ws.KEYS)


def dest_only_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Copy rows whose key the source lacks (NULL keys included)."""
    src, dst = _pair(spark, folder)
    return cmp.dest_only_rows(src, dst, ws.KEYS)


def with_key(spark: SparkSession, folder: str) -> DataFrame:
    """Copy rows with their key text in front."""
    return cmp.with_key(ws.copy(spark, folder), ws.KEYS)


def collapse_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One kept row per key of the copy with the number of rows carrying it."""
    return cmp.collapse_by_key(ws.copy(spark, folder), ws.KEYS)


def summarize_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows, copy rows, matching keys and differing keys."""
    return metrics.summarize(_compared(spark, folder))


def match_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each side's rows whose key matched."""
    return metrics.match_fractions(summarize_compare(spark, folder))


def compare_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of both sides and whether they are equal."""
    src, dst = _pair(spark, folder)
    return metrics.compare_counts(src, dst)


def changed_columns_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per changed key, which columns differ."""
    return cells.changed_columns_per_key(_compared(spark, folder), ws.KEYS, ws.VALUE_COLUMNS)


def changed_cell_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Per differing cell, both values as text."""
    src = ws.source(spark, folder)
    return cells.changed_cell_detail(_compared(spark, folder), ws.KEYS, ws.VALUE_COLUMNS, src.schema)


def column_mismatch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per column, how many changed keys differ in it and how many by NULL vs value."""
    return cells.column_mismatch_counts(_compared(spark, folder), ws.VALUE_COLUMNS, first_position=2)


def mismatch_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses per branch code (``nam1``)."""
    return breakdown.mismatch_by_value(_compared(spark, folder), "nam1", "branch")


def mismatch_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses per calendar month of the row timestamp."""
    return breakdown.mismatch_by_month(_compared(spark, folder), "datetime")


def count_compare_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per branch code on both sides."""
    src, dst = _pair(spark, folder)
    return breakdown.count_compare_by_value(src, dst, "nam1", "branch")


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by more than one row on either side."""
    src, dst = _pair(spark, folder)
    return quality.duplicate_key_report(src, dst, ws.KEYS)


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Copy rows stored more than once."""
    return quality.exact_duplicate_rows(ws.copy(spark, folder))


def key_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per side: NULL keys, repeated keys and exact repeats."""
    src, dst = _pair(spark, folder)
    return quality.key_quality_report(src, dst, ws.KEYS)


def discover_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest column set of the source that identifies every row."""
    return quality.discover_unique_key_frame(spark, ws.source(spark, folder))


def normalized_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that differ in substance once case, spaces, Unicode form and null markers are ignored."""
    src, dst = _pair(spark, folder)
    return variants.normalized_compare(src, dst, ws.KEYS)


def text_mode_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that differ when every value is compared as text."""
    src, dst = _pair(spark, folder)
    return variants.text_mode_compare(src, dst, ws.KEYS)


DEFAULT_WINDOW = (dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1))


def verify_time_window(spark: SparkSession, folder: str,
                       t_from: dt.datetime = DEFAULT_WINDOW[0], t_to: dt.datetime = DEFAULT_WINDOW[1]) -> DataFrame:
    """Statuses of the keys whose kept row on either side falls in ``[t_from, t_to)``."""
    from parity.operators.window import verify_time_window as run

    src, dst = _pair(spark, folder)
    return run(src, dst, ws.KEYS, "datetime", t_from, t_to)


DEFAULT_RANGE_WIDTH = 1000


def mismatch_by_key_range(spark: SparkSession, folder: str, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Statuses per range of ``width`` ids, to see where copy defects cluster."""
    return breakdown.mismatch_by_key_range(_compared(spark, folder), "id", width)


def null_encoding_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column and side: NULLs, empty strings and NULL-marker texts."""
    src, dst = _pair(spark, folder)
    return breakdown.null_profile(src, dst, ws.COLUMNS)


def change_kinds_per_column(spark: SparkSession, folder: str) -> DataFrame:
    """Per column, how the changed cells differ: NULL encoding, case, spaces, number format, time."""
    src = ws.source(spark, folder)
    return cells.change_kinds(_compared(spark, folder), ws.VALUE_COLUMNS, src.schema)
