"""The audit log: append per run id, replace on rerun, refuse taken ids."""

import datetime as dt

import pytest

from parity.operators.audit import AUDIT_SCHEMA
from parity.plans import verify, workspace as ws
from parity.sinks.audit import AuditLog
from tests.conftest import scale_folder

T0 = dt.datetime(2027, 1, 1)


def record(spark, run_id, result):
    row = (run_id, "i", "s", "t", 3, result, 10, 10, None, None, None, T0, T0, None, None)
    return spark.createDataFrame([row], AUDIT_SCHEMA)


def test_rerun_replaces_and_history_is_kept(spark, scratch):
    history = record(spark, 1, 0)
    log = AuditLog(spark, f"{scratch}/audit", history=history)
    run = log.next_id()
    assert run == 2
    log.append(record(spark, run, 1), run)
    log.append(record(spark, run, 0), run)
    rows = {r.id: r.compare_result for r in log.read().collect()}
    assert rows == {1: 0, 2: 0}
    with pytest.raises(ValueError):
        AuditLog(spark, f"{scratch}/other", history=history).check_new_run(1, "a run")


def test_empty_log_reads_empty(spark, scratch):
    log = AuditLog(spark, f"{scratch}/none")
    assert log.read().count() == 0 and log.next_id() == 1


def test_ids_of_several_records_are_claimed_together(spark, scratch):
    log = AuditLog(spark, f"{scratch}/audit", history=record(spark, 4, 0))
    assert [log.next_id(3), log.next_id(), log.next_id(2), log.next_id()] == [5, 8, 9, 11]


ACCT = ("198.51.100.23", "core", "acct_replica")


@pytest.mark.parametrize("mode", [1, 2, 3])
def test_every_verification_is_recorded(spark, mode):
    """A passing gate leaves the record of the verification itself; a sample verification then leaves none."""
    folder = scale_folder("sf0.001")
    history = ws.audit_history(spark, folder).collect()
    added = [r for r in verify.append_audit(spark, folder, mode=mode).collect() if r not in history]
    job = {1: verify.verify_full_job, 3: verify.verify_count_job}.get(mode)
    expected = [r.asDict() | {"diff_file_path": None} for r in job(spark, folder).collect()] if job else []
    assert [r.asDict() | {"diff_file_path": None} for r in added] == expected
    assert len(verify.append_audit(spark, folder, mode=mode).collect()) == len(history) + (mode != 2)
    if mode == 1:
        assert tuple(added[0])[:6] == (max(r.id for r in history) + 1, *ACCT, 1, 1) and added[0].diff_file_path


def test_failed_gate_is_recorded(spark):
    folder = scale_folder("odd")
    history = ws.audit_history(spark, folder).collect()
    for mode in (1, 2, 3):
        added = [r for r in verify.append_audit(spark, folder, mode=mode).collect() if r not in history]
        assert [(*r[1:9], r.compare_end_time) for r in added] == [(*ACCT, mode, 2, None, None, None, None)]
        assert "\r\n" in added[0].comment


def test_separate_runs_share_one_history(spark, scratch):
    folder = scale_folder("sf0.001")
    history = ws.audit_history(spark, folder).collect()
    rows = verify.audit_history_across_runs(spark, folder, scratch).collect()
    new = sorted((r for r in rows if r not in history), key=lambda r: r.id)
    top = max(r.id for r in history)
    assert len(rows) == len(history) + 2
    assert [(r.id, r.compare_type, r.compare_start_time, r.compare_end_time) for r in new] == [
        (top + 1, 1, T0, T0 + dt.timedelta(minutes=10)), (top + 2, 3, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1, minutes=10))]
