"""Streaming jobs end equal to independent DuckDB SQL of their batch results."""

import os

import pytest

from parity.plans import streams, streams_sql
from tests.conftest import scale_folder
from tests.oracle import assert_same_rows, rows_of, sql_rows

CASES = {
    "streaming_verify_copy": (streams.streaming_verify_copy, streams_sql.STREAMING_VERIFY_COPY_SQL),
    "streaming_count_by_branch": (streams.streaming_count_by_branch, streams_sql.STREAMING_COUNT_BY_BRANCH_SQL),
    "streaming_line_diff": (streams.streaming_line_diff, streams_sql.STREAMING_LINE_DIFF_SQL),
    "streaming_export_validation": (streams.streaming_export_validation, streams_sql.STREAMING_EXPORT_VALIDATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    path = scale_folder(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_same_rows(rows_of(job(spark, path)), sql_rows(path, sql), f"{name}@{folder}")
