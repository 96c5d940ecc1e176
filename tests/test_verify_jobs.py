"""Verification runs: audit records, reports, restarts and the gate."""

import datetime as dt

import pytest

from parity.operators import compare as cmp
from parity.plans import verify, workspace as ws
from parity.sinks.reports import read_diff_report
from tests.conftest import scale_folder

START, END = dt.datetime(2027, 1, 1), dt.datetime(2027, 1, 1, 0, 5)


def target(spark, scratch, folder="sf0.001"):
    return verify.workspace_target(spark, scale_folder(folder), work=scratch)


def test_full_run_record(spark, scratch):
    t = target(spark, scratch)
    rec = verify.verify_full(t, 9001, START, END).collect()
    assert len(rec) == 1
    r = rec[0]
    compared = cmp.compare_rows(t.src, t.dst, ws.KEYS)
    match = compared.where("status = 'match'").count()
    assert (r.compare_type, r.compare_result, r.match_record_count) == (1, 1, match)
    assert r.source_record_count == t.src.count() and r.dest_record_count == t.dst.count()
    assert r.source_match_fraction == match / r.source_record_count
    assert r.diff_file_path.endswith("198.51.100.23_core_acct_replica_9001")
    report = read_diff_report(spark, r.diff_file_path)
    assert report.where("section = 0").count() == 1
    assert report.where("section = 1").count() == compared.where("status <> 'match'").count()


def test_report_lines_escape_separators(spark, scratch):
    src = spark.createDataFrame([(1, "a;b\nc", None)], "id bigint, x string, y string")
    dst = spark.createDataFrame([(2, "\\", "\t")], "id bigint, x string, y string")
    from parity.sinks.reports import diff_report_lines
    lines = {r.line for r in diff_report_lines(cmp.compare(src, dst, ["id"]), ["id"], src.columns, src.schema).collect()}
    assert lines == {"0;id;id\u0001x\u0001y", "1;1;1\u0001a\\;b\\nc\u0001\\N", "2;2;2\u0001\\\\\u0001\\t"}


@pytest.mark.parametrize("stage", verify.STAGES)
def test_restart_after_any_stage_leaves_one_record_and_report(spark, scratch, stage):
    t = target(spark, scratch)
    with pytest.raises(verify.StopRequested):
        verify.verify_full(t, 900077, START, END, stop_after=stage)
    again = verify.verify_full(t, 900077, START, END).collect()
    clean = verify.verify_full(target(spark, scratch + "/clean"), 900077, START, END).collect()
    assert len(again) == 1
    a, c = again[0].asDict(), clean[0].asDict()
    assert a.pop("diff_file_path").rsplit("/", 1)[1] == c.pop("diff_file_path").rsplit("/", 1)[1]
    assert a == c
    report = read_diff_report(spark, t.report_path(900077))
    expected = cmp.compare_rows(t.src, t.dst, ws.KEYS).where("status <> 'match'").count()
    assert report.count() == expected + 1
    assert t.audit.appended().count() == 1


def test_gate_failure_records_schema_mismatch(spark, scratch):
    t = target(spark, scratch, "odd")
    rec = verify.verify_full(t, 900005, START, END).first()
    assert rec.compare_result == 2 and rec.source_record_count is None and "\r\n" in rec.comment
    count = verify.verify_count(target(spark, scratch + "/c", "odd"), 900006, START, END).first()
    assert count.compare_result == 2 and count.compare_type == 3


def test_equal_tables_give_result_zero_and_no_report(spark, scratch):
    t = target(spark, scratch)
    t.dst = t.src
    r = verify.verify_full(t, 900003, START, END).first()
    assert (r.compare_result, r.source_match_fraction, r.dest_match_fraction, r.diff_file_path) == (0, 1.0, 1.0, None)


def test_run_id_of_an_earlier_run_is_refused(spark, scratch):
    t = target(spark, scratch)
    taken = t.audit.history.first().id
    with pytest.raises(ValueError):
        verify.verify_full(t, taken, START, END)


def test_wall_clock_runs_record_real_times(spark):
    before = dt.datetime.now().replace(microsecond=0)
    r = verify.verify_by_mode(spark, scale_folder("sf0.001"), 3, wall_clock=True).first()
    after = dt.datetime.now()
    assert before <= r.compare_start_time <= r.compare_end_time <= after
