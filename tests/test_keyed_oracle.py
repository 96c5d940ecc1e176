"""Keyed reports agree with independent DuckDB SQL on real and odd tables."""

import os

import pytest

from parity.plans import keyed, keyed_sql
from tests.conftest import scale_folder
from tests.oracle import assert_same_rows, rows_of, sql_rows

CASES = {
    "compare_rows": (keyed.compare_rows, keyed_sql.COMPARE_ROWS_SQL),
    "changed_rows": (keyed.changed_rows, keyed_sql.CHANGED_ROWS_SQL),
    "source_only_rows": (keyed.source_only_rows, keyed_sql.SOURCE_ONLY_ROWS_SQL),
    "dest_only_rows": (keyed.dest_only_rows, keyed_sql.DEST_ONLY_ROWS_SQL),
    "with_key": (keyed.with_key, keyed_sql.WITH_KEY_SQL),
    "collapse_by_key": (keyed.collapse_by_key, keyed_sql.COLLAPSE_BY_KEY_SQL),
    "summarize_compare": (keyed.summarize_compare, keyed_sql.SUMMARIZE_COMPARE_SQL),
    "match_fractions": (keyed.match_fractions, keyed_sql.MATCH_FRACTIONS_SQL),
    "compare_counts": (keyed.compare_counts, keyed_sql.COMPARE_COUNTS_SQL),
    "changed_columns_per_key": (keyed.changed_columns_per_key, keyed_sql.CHANGED_COLUMNS_PER_KEY_SQL),
    "changed_cell_detail": (keyed.changed_cell_detail, keyed_sql.CHANGED_CELL_DETAIL_SQL),
    "column_mismatch_counts": (keyed.column_mismatch_counts, keyed_sql.COLUMN_MISMATCH_COUNTS_SQL),
    "mismatch_by_branch": (keyed.mismatch_by_branch, keyed_sql.MISMATCH_BY_BRANCH_SQL),
    "mismatch_by_month": (keyed.mismatch_by_month, keyed_sql.MISMATCH_BY_MONTH_SQL),
    "count_compare_by_branch": (keyed.count_compare_by_branch, keyed_sql.COUNT_COMPARE_BY_BRANCH_SQL),
    "duplicate_key_report": (keyed.duplicate_key_report, keyed_sql.DUPLICATE_KEY_REPORT_SQL),
    "exact_duplicate_rows": (keyed.exact_duplicate_rows, keyed_sql.EXACT_DUPLICATE_ROWS_SQL),
    "key_quality_report": (keyed.key_quality_report, keyed_sql.KEY_QUALITY_REPORT_SQL),
    "text_mode_compare": (keyed.text_mode_compare, keyed_sql.TEXT_MODE_COMPARE_SQL),
    "verify_time_window": (keyed.verify_time_window, keyed_sql.VERIFY_TIME_WINDOW_SQL),
    "mismatch_by_key_range": (keyed.mismatch_by_key_range, keyed_sql.MISMATCH_BY_KEY_RANGE_SQL),
    "null_encoding_profile": (keyed.null_encoding_profile, keyed_sql.NULL_ENCODING_PROFILE_SQL),
    "change_kinds_per_column": (keyed.change_kinds_per_column, keyed_sql.CHANGE_KINDS_PER_COLUMN_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    path = scale_folder(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_same_rows(rows_of(job(spark, path)), sql_rows(path, sql), f"{name}@{folder}")
