"""Reports over the audit history of verification runs.

The history records one row per run: table identity, mode
(``compare_type`` 1 full, 2 sample, 3 count), outcome (``compare_result``
0 equal, 1 different, 2 schema mismatch), counts, fractions and times.
Rows written by legacy verification jobs carry known defects (equal result
despite differences, a copy fraction divided by the source count, 32-bit
count caps); the reports below find and correct them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from parity.functions.time import ntz
from parity.operators.metrics import fraction_exprs
from parity.sources.catalog import TABLE_COLUMNS

FULL, SAMPLE, COUNT = 1, 2, 3
EQUAL, DIFFERENT, SCHEMA_MISMATCH = 0, 1, 2
INT_CAP = 2147483647  # largest 32-bit count, where the old count mode saturated

AUDIT_SCHEMA = (
    "id bigint, instance_name string, schema_name string, table_name string, compare_type int, "
    "compare_result int, source_record_count bigint, dest_record_count bigint, match_record_count bigint, "
    "source_match_fraction double, dest_match_fraction double, compare_start_time timestamp_ntz, "
    "compare_end_time timestamp_ntz, diff_file_path string, comment string")


def latest_per_table(audit: DataFrame) -> DataFrame:
    """The latest run of each table (by start time, then larger id).

    A ``max`` over a struct keyed by (start, id) is a plain aggregation with
    map-side partial results, so a table with most of the history costs the
    same as any other (a window would sort all its rows in one task).
    """
    latest = audit.groupBy(*TABLE_COLUMNS).agg(
        F.max(F.struct("compare_start_time", "id", "compare_type", "compare_result")).alias("_l"))
    return latest.select(*TABLE_COLUMNS, "_l.id", "_l.compare_type", "_l.compare_result", "_l.compare_start_time")


def result_history(audit: DataFrame) -> DataFrame:
    """Per table: runs by mode and by outcome, first and last start."""
    t, r = F.col("compare_type"), F.col("compare_result")
    return audit.groupBy(*TABLE_COLUMNS).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(t == FULL).alias("full_runs"),
        F.count_if(t == SAMPLE).alias("sample_runs"),
        F.count_if(t == COUNT).alias("count_runs"),
        F.count_if(r == EQUAL).alias("equal_runs"),
        F.count_if(r == DIFFERENT).alias("different_runs"),
        F.count_if(r == SCHEMA_MISMATCH).alias("schema_failures"),
        F.min("compare_start_time").alias("first_start"),
        F.max("compare_start_time").alias("last_start"))


def catalogued_tables(catalog: DataFrame) -> DataFrame:
    """Distinct tables with source-side catalog rows, and whether a copy is catalogued."""
    return catalog.groupBy(*TABLE_COLUMNS).agg(
        F.count_if(F.col("side") == 1).alias("_src"), F.count_if(F.col("side") == 2).alias("_dst")) \
        .where(F.col("_src") > 0) \
        .select(*TABLE_COLUMNS, (F.col("_dst") > 0).alias("has_copy"))


def never_verified(catalog: DataFrame, audit: DataFrame) -> DataFrame:
    """Catalogued source tables with no audit row at all (names compared exactly)."""
    return catalogued_tables(catalog).join(audit.select(*TABLE_COLUMNS), TABLE_COLUMNS, "left_anti")


def schema_failure_lists(audit: DataFrame) -> DataFrame:
    """The two column-name lists held in each schema-mismatch comment."""
    def names(part):
        return F.when(part.isNull() | (part == ""), F.array().cast("array<string>")) \
            .otherwise(F.split(part, "\u0001", -1))

    parts = F.split(F.col("comment"), "\r\n", 2)
    rows = audit.where((F.col("compare_result") == SCHEMA_MISMATCH) & F.col("comment").isNotNull())
    return (rows.select("id", names(F.get(parts, 0)).alias("source_columns"),
                        names(F.get(parts, 1)).alias("copy_columns"))
            .withColumn("same_names", F.col("source_columns") == F.col("copy_columns")))


def run_durations(audit: DataFrame) -> DataFrame:
    """Per table: timed runs, total and longest duration in seconds, impossible intervals."""
    end, start = F.col("compare_end_time"), F.col("compare_start_time")
    seconds = F.timestamp_diff("SECOND", start, end)
    good = end.isNotNull() & (end >= start)
    return audit.groupBy(*TABLE_COLUMNS).agg(
        F.count_if(end.isNotNull()).alias("timed_runs"),
        F.sum(F.when(good, seconds)).cast("bigint").alias("total_seconds"),
        F.max(F.when(good, seconds)).cast("bigint").alias("max_seconds"),
        F.count_if(end < start).alias("bad_intervals"))


def inconsistencies(audit: DataFrame) -> DataFrame:
    """One row per (id, issue) where a record contradicts its own counts."""
    t, r = F.col("compare_type"), F.col("compare_result")
    src, dst, match = F.col("source_record_count"), F.col("dest_record_count"), F.col("match_record_count")
    sf, df_ = F.col("source_match_fraction"), F.col("dest_match_fraction")
    below = (match < src) | (match < dst)
    checks = {
        "result_zero_with_diff": (t == FULL) & (r == EQUAL) & below,
        "zero_counts": (t == FULL) & (src == 0) & (dst == 0) & (match == 0),
        "nan_fraction": F.isnan(sf) | F.isnan(df_),
        "dest_fraction": (t == FULL) & (dst > 0) & (F.abs(df_ - F.try_divide(match, dst)) > F.lit(0.00005)),
        "count_cap": (src == INT_CAP) | (dst == INT_CAP) | (match == INT_CAP),
        "end_before_start": F.col("compare_end_time") < F.col("compare_start_time"),
        "missing_report": (t == FULL) & below & F.col("diff_file_path").isNull(),
    }
    issues = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return audit.select("id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))


def corrected_full_runs(audit: DataFrame) -> DataFrame:
    """Result and fractions of recorded full runs recomputed from their counts."""
    rows = audit.where((F.col("compare_type") == FULL) & (F.col("compare_result") != SCHEMA_MISMATCH))
    src, dst, match = F.col("source_record_count"), F.col("dest_record_count"), F.col("match_record_count")
    failed = (src == 0) & (dst == 0) & (match == 0)
    result = F.when((match == src) & (match == dst), F.lit(0)).otherwise(F.lit(1))
    s_frac, d_frac = fraction_exprs(match, src, dst, result)
    null_d = F.lit(None).cast("double")
    return rows.select(
        "id",
        F.when(failed, F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        F.when(failed, F.lit(None)).otherwise(result).cast("int").alias("compare_result"),
        F.when(failed, null_d).otherwise(s_frac).alias("source_match_fraction"),
        F.when(failed, null_d).otherwise(d_frac).alias("dest_match_fraction"))


def stale_tables(catalog: DataFrame, audit: DataFrame, as_of: dt.datetime, max_age_days: int) -> DataFrame:
    """Catalogued tables whose last successful full or count run is missing or too old."""
    ok = audit.where((F.col("compare_result") == EQUAL) & F.col("compare_type").isin(FULL, COUNT))
    last_ok = ok.groupBy(*TABLE_COLUMNS).agg(F.max("compare_start_time").alias("last_ok_start"))
    tables = catalogued_tables(catalog).select(*TABLE_COLUMNS)
    cutoff = ntz(as_of) - F.make_dt_interval(F.lit(max_age_days))
    joined = tables.join(last_ok, TABLE_COLUMNS, "left")
    return joined.where(F.col("last_ok_start").isNull() | (F.col("last_ok_start") < cutoff))


def runs_by_month(audit: DataFrame) -> DataFrame:
    """Recorded runs per calendar month of their start, by mode and outcome."""
    t, r = F.col("compare_type"), F.col("compare_result")
    month = F.trunc(F.to_date("compare_start_time"), "month")
    return audit.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(t == FULL).alias("full_runs"),
        F.count_if(t == SAMPLE).alias("sample_runs"),
        F.count_if(t == COUNT).alias("count_runs"),
        F.count_if(r == EQUAL).alias("equal_runs"),
        F.count_if(r == DIFFERENT).alias("different_runs"),
        F.count_if(r == SCHEMA_MISMATCH).alias("schema_failures"),
        F.count_distinct(*TABLE_COLUMNS).alias("tables"))
