"""Verification jobs: schema gate, then a full, sample or count comparison, then an audit record.

Only metadata (the gate outcome) and one summary row reach the driver; the
rows themselves stay distributed.  Outputs go to folders named by the
table and run id, and the audit record is written last, per run id, so a
stopped job can simply be rerun with the same run id.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql import types as T

from parity import workdir
from parity.operators import compare as cmp, sampling as smp
from parity.operators.audit import AUDIT_SCHEMA, COUNT, DIFFERENT, EQUAL, FULL, SAMPLE, SCHEMA_MISMATCH
from parity.operators.schema import gate
from parity.plans import workspace as ws
from parity.sinks.audit import AUDIT_COLUMNS, AuditLog
from parity.sinks.reports import diff_report_lines, read_diff_report, write_diff_report as save_diff_report
from parity.sinks.snapshots import write_snapshot

STAGES = ("gate", "compare", "report", "audit")


class StopRequested(RuntimeError):
    """Raised when a job is asked to stop after a given stage."""


@dataclass
class VerifyTarget:
    """What to verify and where to keep results."""

    spark: SparkSession
    src: DataFrame
    dst: DataFrame
    catalog: DataFrame
    table: ws.TableId
    keys: list[str]
    audit: AuditLog
    work: str  # folder for run state and reports
    gate_outcome: tuple[bool, str | None] | None = None  # known gate result, if already computed

    def report_path(self, run_id: int) -> str:
        return f"{self.work}/reports/{self.table.label}_{run_id}"

    def state_path(self, run_id: int) -> str:
        return f"{self.work}/runs/{self.table.label}_{run_id}"


def _record(spark: SparkSession, **values) -> DataFrame:
    row = tuple(values.get(c) for c in AUDIT_COLUMNS)
    return spark.createDataFrame([row], AUDIT_SCHEMA)


def schema_failure_record(target: VerifyTarget, run_id: int, mode: int, start_time: dt.datetime,
                          comment: str | None) -> DataFrame:
    """The audit record of a run stopped by the schema gate."""
    t = target.table
    return _record(target.spark, id=run_id, instance_name=t.instance, schema_name=t.schema, table_name=t.table,
                   compare_type=mode, compare_result=SCHEMA_MISMATCH, compare_start_time=start_time,
                   comment=comment)


def _gate(target: VerifyTarget, run_id: int, mode: int, start_time: dt.datetime) -> DataFrame | None:
    target.audit.check_new_run(run_id, f"{target.table.label} mode {mode} started {start_time}")
    ok, comment = target.gate_outcome or gate(target.catalog, target.table.instance, target.table.schema,
                                              target.table.table)
    if ok:
        if mode != COUNT and not target.keys:
            raise ValueError(f"{target.table.label} has no key columns in the catalog; use the line diff instead")
        return None
    record = schema_failure_record(target, run_id, mode, start_time, comment)
    target.audit.append(record, run_id)
    return target.audit.record(run_id)


def _stop(stop_after: str | None, stage: str) -> None:
    if stop_after == stage:
        raise StopRequested(f"stopped after stage {stage!r}")


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def verify_full(target: VerifyTarget, run_id: int, start_time: dt.datetime, end_time: dt.datetime | None,
                stop_after: str | None = None, single_file_report: bool = False) -> DataFrame:
    """Full verification; returns the audit record of the run.

    Stages: gate, compare (written under the run's state folder and reused
    by a rerun once complete), report (replaced as a whole), audit (one
    record per run id).  ``stop_after`` names a stage after which to stop,
    for restart drills.
    """
    failed = _gate(target, run_id, FULL, start_time)
    if failed is not None:
        return failed
    _stop(stop_after, "gate")

    # Run state: the differing keys with both rows (all the report needs) and
    # the counters over every key, observed while the differences are
    # written, so the comparison is computed once and only its differences
    # are stored.  A rerun reuses both once complete.
    state = f"{target.state_path(run_id)}/differences"
    counters_path = f"{target.state_path(run_id)}/counters"
    counters = [
        F.coalesce(F.sum("src_n"), F.lit(0)).cast("bigint").alias("source"),
        F.coalesce(F.sum("dst_n"), F.lit(0)).cast("bigint").alias("dest"),
        F.count_if(F.col("status") == cmp.MATCH).alias("match"),
        F.count_if(F.col("status") != cmp.MATCH).alias("diff"),
        F.count_if(F.col("src_n") != F.col("dst_n")).alias("uneven")]
    spark = target.spark
    if not (workdir.is_complete_output(spark, state) and workdir.is_complete_output(spark, counters_path)):
        observation = Observation("verify_full")
        compared = cmp.compare(target.src, target.dst, target.keys).observe(observation, *counters)
        compared.where(F.col("status") != cmp.MATCH).write.mode("overwrite").parquet(state)
        s = dict(observation.get)
        spark.createDataFrame([s]).coalesce(1).write.mode("overwrite").parquet(counters_path)
    else:
        s = spark.read.parquet(counters_path).first().asDict()
    differences = spark.read.parquet(state)
    _stop(stop_after, "compare")
    source, dest, match, diff, uneven = s["source"], s["dest"], s["match"], s["diff"], s["uneven"]

    report = None
    if diff > 0:
        report = target.report_path(run_id)
        if not workdir.is_complete_output(target.spark, report):
            columns = target.src.columns
            lines = diff_report_lines(differences, target.keys, columns, target.src.schema)
            save_diff_report(lines, report, single_file=single_file_report)
    _stop(stop_after, "report")

    def frac(n):
        if diff == 0:
            return 1.0
        return match / n if n else None

    t = target.table
    record = _record(target.spark, id=run_id, instance_name=t.instance, schema_name=t.schema, table_name=t.table,
                     compare_type=FULL, compare_result=EQUAL if diff == 0 and uneven == 0 else DIFFERENT,
                     source_record_count=source, dest_record_count=dest, match_record_count=match,
                     source_match_fraction=frac(source), dest_match_fraction=frac(dest),
                     compare_start_time=start_time, compare_end_time=end_time or _now(),
                     diff_file_path=report)
    target.audit.append(record, run_id)
    _stop(stop_after, "audit")
    return target.audit.record(run_id)


def verify_count(target: VerifyTarget, run_id: int, start_time: dt.datetime,
                 end_time: dt.datetime | None) -> DataFrame:
    """Count verification: gate, then the row counts of both sides; returns the audit record."""
    failed = _gate(target, run_id, COUNT, start_time)
    if failed is not None:
        return failed
    counts = cmp_counts(target.src, target.dst)
    t = target.table
    record = _record(target.spark, id=run_id, instance_name=t.instance, schema_name=t.schema, table_name=t.table,
                     compare_type=COUNT, compare_result=EQUAL if counts[0] == counts[1] else DIFFERENT,
                     source_record_count=counts[0], dest_record_count=counts[1],
                     compare_start_time=start_time, compare_end_time=end_time or _now())
    target.audit.append(record, run_id)
    return target.audit.record(run_id)


def cmp_counts(src: DataFrame, dst: DataFrame) -> tuple[int, int]:
    from parity.operators.metrics import compare_counts

    row = compare_counts(src, dst).first()
    return int(row["source_count"]), int(row["dest_count"])


def verify_sample(target: VerifyTarget, register: DataFrame, key_schema: T.StructType, run_id: int,
                  now: dt.datetime, out: str) -> DataFrame:
    """Sample verification: gate, then verdicts for the registered keys stored in a new register snapshot.

    On a gate failure the register is returned unchanged and a schema
    mismatch record is appended to the audit history.
    """
    t = target.table
    if _gate(target, run_id, SAMPLE, now) is not None:
        return register
    keys = smp.load_sample_keys(register, t.instance, t.schema, t.table, key_schema)
    verdicts = smp.check_sample(target.src, target.dst, keys, now)
    updated = smp.apply_sample_results(register, verdicts, t.instance, t.schema, t.table)
    return write_snapshot(updated, out)


# --- workspace jobs -----------------------------------------------------------

DEFAULT_START = dt.datetime(2027, 1, 1, 0, 0, 0)
DEFAULT_END = dt.datetime(2027, 1, 1, 0, 5, 0)


def workspace_target(spark: SparkSession, folder: str, work: str | None = None,
                     table: ws.TableId = ws.DEFAULT_TABLE) -> VerifyTarget:
    """The workspace table pair, its catalog and audit history.

    Key columns come from the source side's key markers in the catalog, in
    column order.  A table without any can only be counted; a keyed comparison
    of it is refused once the schema gate has passed.  Runs that share a
    ``work`` folder share one audit history.
    """
    from parity.operators.schema import gate_with_keys

    work = work or workdir.new_run_folder(spark, "verify")
    audit = AuditLog(spark, f"{work}/audit", history=ws.audit_history(spark, folder))
    catalog = ws.catalog(spark, folder)
    ok, comment, keys = gate_with_keys(catalog, table.instance, table.schema, table.table)
    return VerifyTarget(spark, ws.source(spark, folder), ws.copy(spark, folder), catalog, table, keys, audit, work,
                        gate_outcome=(ok, comment))


def verify_full_job(spark: SparkSession, folder: str, run_id: int | None = None, work: str | None = None,
                    start_time: dt.datetime = DEFAULT_START, end_time: dt.datetime | None = DEFAULT_END,
                    table: ws.TableId = ws.DEFAULT_TABLE) -> DataFrame:
    """Full verification of the workspace table; the audit record of the run."""
    target = workspace_target(spark, folder, work, table)
    run_id = run_id if run_id is not None else target.audit.next_id()
    return verify_full(target, run_id, start_time, end_time)


def verify_count_job(spark: SparkSession, folder: str, run_id: int | None = None, work: str | None = None,
                     start_time: dt.datetime = DEFAULT_START, end_time: dt.datetime | None = DEFAULT_END,
                     table: ws.TableId = ws.DEFAULT_TABLE) -> DataFrame:
    """Count verification of the workspace table; the audit record of the run."""
    target = workspace_target(spark, folder, work, table)
    run_id = run_id if run_id is not None else target.audit.next_id()
    return verify_count(target, run_id, start_time, end_time)


def _key_schema(target: VerifyTarget) -> T.StructType:
    return T.StructType([T.StructField(k, target.src.schema[k].dataType) for k in target.keys])


def verify_sample_job(spark: SparkSession, folder: str, now: dt.datetime = ws.DEFAULT_NOW,
                      table: ws.TableId = ws.DEFAULT_TABLE, work: str | None = None) -> DataFrame:
    """Sample verification of the workspace table; the updated sample register."""
    target = workspace_target(spark, folder, work, table)
    return verify_sample(target, ws.sample_register(spark, folder), _key_schema(target), target.audit.next_id(),
                         now, f"{target.work}/sample-register")


def append_audit(spark: SparkSession, folder: str, run_id: int | None = None, mode: int = FULL, start_time: dt.datetime = DEFAULT_START,
                 end_time: dt.datetime | None = DEFAULT_END, work: str | None = None) -> DataFrame:
    """The audit history after one more verification of the workspace table.

    A full (1) or count (3) verification always adds its record; a sample
    verification (2) stores its verdicts elsewhere and adds one only when the
    schema gate fails.
    """
    target = workspace_target(spark, folder, work)
    run_id = run_id if run_id is not None else target.audit.next_id()
    if mode == FULL:
        verify_full(target, run_id, start_time, end_time)
    elif mode == COUNT:
        verify_count(target, run_id, start_time, end_time)
    else:
        _gate(target, run_id, mode, start_time)
    return target.audit.read()


def audit_history_across_runs(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The audit history after two separate runs, a full and a day later a count verification.

    The second run knows the first only by what it left in the ``work`` folder.
    """
    work = work or workdir.new_run_folder(spark, "lasting-audit")
    day = dt.timedelta(days=1)
    for job, start in ((verify_full_job, DEFAULT_START), (verify_count_job, DEFAULT_START + day)):
        job(spark, folder, work=work, start_time=start, end_time=start + dt.timedelta(minutes=10))
    return AuditLog(spark, f"{work}/audit", history=ws.audit_history(spark, folder)).read()


def resume_verify_full(spark: SparkSession, folder: str, run_id: int | None = None, work: str | None = None,
                       start_time: dt.datetime = DEFAULT_START, end_time: dt.datetime = DEFAULT_END) -> DataFrame:
    """Finish a full verification that stopped, or run it from the start.

    A stopped run is continued by its ``work`` folder, run id and start time;
    stages it completed are reused.  Afterwards exactly one record and one
    complete report exist for the run.
    """
    return verify_full_job(spark, folder, run_id, work, start_time, end_time)


def verify_by_mode(spark: SparkSession, folder: str, mode: int = FULL,
                   table: ws.TableId = ws.DEFAULT_TABLE, wall_clock: bool = False, work: str | None = None) -> DataFrame:
    """Run the verification of the given mode (1 full, 2 sample, 3 count) for a table.

    By default the fixed clock of the workspace reports is used, so results
    repeat; ``wall_clock`` records the real start and end times instead.
    """
    times = {"start_time": _now(), "end_time": None} if wall_clock else {}
    if mode == FULL:
        return verify_full_job(spark, folder, table=table, work=work, **times)
    if mode == SAMPLE:
        return verify_sample_job(spark, folder, table=table, work=work, **({"now": _now()} if wall_clock else {}))
    if mode == COUNT:
        return verify_count_job(spark, folder, table=table, work=work, **times)
    raise ValueError(f"unknown verification mode {mode}")


def sample_verify_cycle(spark: SparkSession, folder: str, n: int = ws.DEFAULT_SAMPLE_SIZE,
                        seed: int = ws.DEFAULT_SEED, now: dt.datetime = ws.DEFAULT_NOW) -> DataFrame:
    """Draw keys, register them, verify every registered key and store the verdicts."""
    from parity.plans.sampling import append_pending

    target = workspace_target(spark, folder)
    if not target.keys:  # nothing to draw by; the gate says what is recorded
        return verify_sample(target, ws.sample_register(spark, folder), T.StructType([]), target.audit.next_id(), now, "")
    drawn = smp.draw_sample(target.src, target.dst, target.keys, n, seed)
    registered = append_pending(spark, ws.sample_register(spark, folder), drawn, target.table, now,
                                f"{target.work}/sample-register-appended")
    return verify_sample(target, registered, _key_schema(target), target.audit.next_id(), now,
                         f"{target.work}/sample-register-verified")


def write_diff_report(spark: SparkSession, folder: str, run_id: int | None = None, work: str | None = None) -> DataFrame:
    """Write the diff report of the workspace comparison and read it back as (section, line).

    Equal tables leave no report and give no lines.  The report is named by the
    table and the run id, by default the next one of the audit history.
    """
    target = workspace_target(spark, folder, work)
    run_id = run_id if run_id is not None else target.audit.next_id()
    differing = cmp.compare(target.src, target.dst, ws.KEYS).where(F.col("status") != cmp.MATCH)
    differing = write_snapshot(differing, f"{target.state_path(run_id)}/report-differences")
    if differing.isEmpty():
        return spark.createDataFrame([], "section int, line string")
    save_diff_report(diff_report_lines(differing, ws.KEYS, target.src.columns, target.src.schema), target.report_path(run_id))
    return read_diff_report(spark, target.report_path(run_id))


def run_verification(spark: SparkSession, src: DataFrame, dst: DataFrame, catalog: DataFrame,
                     table: ws.TableId, mode: int, work: str, history: DataFrame | None = None,
                     register: DataFrame | None = None, run_id: int | None = None,
                     now: dt.datetime | None = None) -> DataFrame:
    """Verify any source/copy pair: schema gate from ``catalog``, then mode 1 (full), 2 (sample) or 3 (count).

    Keys come from the catalog's source-side key markers.  Audit records
    go to ``<work>/audit`` (on top of ``history`` when given); reports and
    run state go under ``work``.  Mode 2 needs the sample ``register`` and
    returns it with the new verdicts; modes 1 and 3 return the audit record.
    """
    from parity.operators.schema import gate_with_keys

    ok, comment, keys = gate_with_keys(catalog, table.instance, table.schema, table.table)
    audit = AuditLog(spark, f"{work}/audit", history=history)
    target = VerifyTarget(spark, src, dst, catalog, table, keys, audit, work, gate_outcome=(ok, comment))
    run_id = run_id if run_id is not None else audit.next_id()

    start = now or _now()
    if mode == FULL:
        return verify_full(target, run_id, start, now)
    if mode == COUNT:
        return verify_count(target, run_id, start, now)
    if mode == SAMPLE:
        if register is None:
            raise ValueError("sample verification needs the sample register")
        return verify_sample(target, register, _key_schema(target), run_id, start, f"{work}/sample-register-{run_id}")
    raise ValueError(f"unknown verification mode {mode}")
