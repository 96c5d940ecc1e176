"""Sample register jobs agree with independent DuckDB SQL."""

import os

import pytest

from parity.plans import sampling, sampling_sql, verify, verify_sql
from tests.conftest import scale_folder
from tests.oracle import assert_same_rows, rows_of, sql_rows

CASES = {
    "load_sample_keys": (sampling.load_sample_keys, sampling_sql.LOAD_SAMPLE_KEYS_SQL),
    "filter_by_key_lists": (sampling.filter_by_key_lists, sampling_sql.FILTER_BY_KEY_LISTS_SQL),
    "draw_sample": (sampling.draw_sample, sampling_sql.DRAW_SAMPLE_SQL),
    "check_sample": (sampling.check_sample, sampling_sql.CHECK_SAMPLE_SQL),
    "apply_sample_results": (sampling.apply_sample_results, sampling_sql.APPLY_SAMPLE_RESULTS_SQL),
    "register_sample": (sampling.register_sample, sampling_sql.REGISTER_SAMPLE_SQL),
    "sample_verdict_summary": (sampling.sample_verdict_summary, sampling_sql.SAMPLE_VERDICT_SUMMARY_SQL),
    "stale_sample_keys": (sampling.stale_sample_keys, sampling_sql.STALE_SAMPLE_KEYS_SQL),
    "malformed_sample_keys": (sampling.malformed_sample_keys, sampling_sql.MALFORMED_SAMPLE_KEYS_SQL),
    "sample_keys_absent_both": (sampling.sample_keys_absent_both, sampling_sql.SAMPLE_KEYS_ABSENT_BOTH_SQL),
    "sample_verdict_drift": (sampling.sample_verdict_drift, sampling_sql.SAMPLE_VERDICT_DRIFT_SQL),
    "verify_sample": (verify.verify_sample_job, verify_sql.VERIFY_SAMPLE_SQL),
    "verify_count": (verify.verify_count_job, verify_sql.VERIFY_COUNT_SQL),
    "write_diff_report": (verify.write_diff_report, verify_sql.WRITE_DIFF_REPORT_SQL),
    "sample_verify_cycle": (verify.sample_verify_cycle, verify_sql.SAMPLE_VERIFY_CYCLE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    path = scale_folder(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_same_rows(rows_of(job(spark, path)), sql_rows(path, sql), f"{name}@{folder}")
