"""Schema gate and audit reports agree with independent DuckDB SQL."""

import os

import pytest

from parity.plans import catalog, catalog_sql
from tests.conftest import scale_folder
from tests.oracle import assert_same_rows, rows_of, sql_rows

CASES = {
    "describe_columns": (catalog.describe_columns, catalog_sql.DESCRIBE_COLUMNS_SQL),
    "key_mask_per_table": (catalog.key_mask_per_table, catalog_sql.KEY_MASK_PER_TABLE_SQL),
    "compare_schemas": (catalog.compare_schemas, catalog_sql.COMPARE_SCHEMAS_SQL),
    "schema_drift_detail": (catalog.schema_drift_detail, catalog_sql.SCHEMA_DRIFT_DETAIL_SQL),
    "latest_audit_per_table": (catalog.latest_audit_per_table, catalog_sql.LATEST_AUDIT_PER_TABLE_SQL),
    "audit_result_history": (catalog.audit_result_history, catalog_sql.AUDIT_RESULT_HISTORY_SQL),
    "tables_never_verified": (catalog.tables_never_verified, catalog_sql.TABLES_NEVER_VERIFIED_SQL),
    "schema_failure_comments": (catalog.schema_failure_comments, catalog_sql.SCHEMA_FAILURE_COMMENTS_SQL),
    "audit_run_durations": (catalog.audit_run_durations, catalog_sql.AUDIT_RUN_DURATIONS_SQL),
    "audit_inconsistencies": (catalog.audit_inconsistencies, catalog_sql.AUDIT_INCONSISTENCIES_SQL),
    "audit_corrected": (catalog.audit_corrected, catalog_sql.AUDIT_CORRECTED_SQL),
    "stale_verifications": (catalog.stale_verifications, catalog_sql.STALE_VERIFICATIONS_SQL),
    "audit_runs_by_month": (catalog.audit_runs_by_month, catalog_sql.AUDIT_RUNS_BY_MONTH_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    path = scale_folder(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_same_rows(rows_of(job(spark, path)), sql_rows(path, sql), f"{name}@{folder}")
