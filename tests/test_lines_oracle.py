"""Line diff reports agree with independent DuckDB SQL."""

import os

import pytest

from parity.plans import lines, lines_sql
from tests.conftest import scale_folder
from tests.oracle import assert_same_rows, rows_of, sql_rows

CASES = {
    "read_lines": (lines.read_lines, lines_sql.READ_LINES_SQL),
    "tagged_union": (lines.tagged_union, lines_sql.TAGGED_UNION_SQL),
    "line_counts_per_side": (lines.line_counts_per_side, lines_sql.LINE_COUNTS_PER_SIDE_SQL),
    "compare_text_files": (lines.compare_text_files, lines_sql.COMPARE_TEXT_FILES_SQL),
    "diff_lines_pair": (lines.diff_lines_pair, lines_sql.DIFF_LINES_PAIR_SQL),
    "line_diff_summary": (lines.line_diff_summary, lines_sql.LINE_DIFF_SUMMARY_SQL),
    "duplicate_lines_report": (lines.duplicate_lines_report, lines_sql.DUPLICATE_LINES_REPORT_SQL),
    "write_line_diff": (lines.write_line_diff, lines_sql.WRITE_LINE_DIFF_SQL),
    "approx_line_diff_count": (lines.approx_line_diff_count, lines_sql.APPROX_LINE_DIFF_COUNT_SQL),
    "unmatched_lines_by_file": (lines.unmatched_lines_by_file, lines_sql.UNMATCHED_LINES_BY_FILE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    path = scale_folder(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_same_rows(rows_of(job(spark, path)), sql_rows(path, sql), f"{name}@{folder}")
