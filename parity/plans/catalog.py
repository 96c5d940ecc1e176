"""Schema gate and audit-history reports of a workspace."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from parity.operators import alignment, audit, schema
from parity.plans import workspace as ws
from parity.sources import catalog as cat

DEFAULT_MAX_AGE_DAYS = 180


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogued column with its primary-key membership."""
    return cat.describe_columns(ws.catalog(spark, folder))


def key_mask_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Key mask and key columns of every catalogued table and side."""
    return schema.key_mask_per_table(ws.catalog(spark, folder))


def compare_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Schema gate outcome of every catalogued table."""
    return schema.compare_schemas(ws.catalog(spark, folder))


def schema_drift_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Each differing column position of tables whose copy drifted."""
    return schema.schema_drift_detail(ws.catalog(spark, folder))


def align_drifted_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each difference between a table's column lists once, however many positions it shifts."""
    return alignment.column_drift(alignment.align_columns(ws.catalog(spark, folder)))


def latest_audit_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent recorded verification of each table."""
    return audit.latest_per_table(ws.audit_history(spark, folder))


def audit_result_history(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per mode and outcome for each table."""
    return audit.result_history(ws.audit_history(spark, folder))


def tables_never_verified(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogued tables without any recorded run."""
    return audit.never_verified(ws.catalog(spark, folder), ws.audit_history(spark, folder))


def schema_failure_comments(spark: SparkSession, folder: str) -> DataFrame:
    """The column lists recorded in schema-mismatch comments."""
    return audit.schema_failure_lists(ws.audit_history(spark, folder))


def audit_run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Run durations per table and impossible intervals."""
    return audit.run_durations(ws.audit_history(spark, folder))


def audit_inconsistencies(spark: SparkSession, folder: str) -> DataFrame:
    """Audit records that contradict their own counts."""
    return audit.inconsistencies(ws.audit_history(spark, folder))


def audit_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded full runs re-judged from their counts."""
    return audit.corrected_full_runs(ws.audit_history(spark, folder))


def stale_verifications(spark: SparkSession, folder: str, as_of: dt.datetime = ws.DEFAULT_NOW,
                        max_age_days: int = DEFAULT_MAX_AGE_DAYS) -> DataFrame:
    """Catalogued tables without a recent successful verification."""
    return audit.stale_tables(ws.catalog(spark, folder), ws.audit_history(spark, folder), as_of, max_age_days)


def audit_runs_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded verification runs per month, by mode and outcome."""
    return audit.runs_by_month(ws.audit_history(spark, folder))
