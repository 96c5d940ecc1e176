"""Verification of every catalogued table in one run.

Most tables come as text lines (see ``operators.many_tables``); tables that are at
hand with their types are compared by those and join the same outcome.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from parity import workdir
from parity.functions.joins import small_side
from parity.functions.render import FIELD_SEP, KEY_SEP
from parity.functions.time import ntz
from parity.operators import compare as cmp, many_tables as many, sampling as smp
from parity.operators.alignment import EXTRA, MISSING, SHARED, align_columns
from parity.operators.audit import AUDIT_SCHEMA, COUNT, DIFFERENT, EQUAL, FULL, SAMPLE, SCHEMA_MISMATCH
from parity.operators.metrics import fraction_exprs
from parity.operators.schema import gate_with_keys, table_gates
from parity.operators.typed_text import type_losses
from parity.plans import workspace as ws
from parity.plans.verify import DEFAULT_END, DEFAULT_START
from parity.sinks.audit import AUDIT_COLUMNS, AuditLog
from parity.sinks.reports import BODY_SECTION, HEADER_SECTION, report_line
from parity.sinks.snapshots import write_snapshot
from parity.sources.catalog import TABLE_COLUMNS
from parity.sources.tables import read_table


@dataclass
class Tables:
    """Rows of all tables on both sides, and their column catalog.

    ``lines`` holds ``instance_name, schema_name, table_name, side, line``; ``typed`` gives
    source and copy of tables that have no lines.
    """

    catalog: DataFrame
    lines: DataFrame
    typed: dict[ws.TableId, tuple[DataFrame, DataFrame]] = field(default_factory=dict)

    def passing(self) -> list[tuple[ws.TableId, list[str], DataFrame, DataFrame]]:
        """The typed tables that pass their gate, with their key columns."""
        gated = [(t, gate_with_keys(self.catalog, t.instance, t.schema, t.table), src, dst) for t, (src, dst) in self.typed.items()]
        return [(t, keys or src.columns, src, dst) for t, (ok, _, keys), src, dst in gated if ok]


def _named(df: DataFrame, table: ws.TableId, *columns) -> DataFrame:
    names = (table.instance, table.schema, table.table)
    return df.select(*[F.lit(v).alias(c) for c, v in zip(TABLE_COLUMNS, names)], *columns)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def compare_all(tables: Tables, gates: DataFrame) -> DataFrame:
    """One row per table and key: ``status, src_n, dst_n`` and the line for the diff report (NULL for a match)."""
    columns = ["status", "src_n", "dst_n"]
    compared = many.compare_keyed_lines(many.keyed_lines(tables.lines, gates))
    parts = [compared.select(*TABLE_COLUMNS, *columns, many.line_report(compared).alias("report"))]
    for table, keys, src, dst in tables.passing():
        values = cmp.value_columns(src, keys) or keys[:1]
        rows = cmp.compare(src, dst, keys, values)
        parts.append(_named(rows, table, *columns, report_line(keys, src.columns, src.schema).alias("report")))
    return _union(parts)


def count_all(tables: Tables, gates: DataFrame) -> DataFrame:
    """Per table that passes its gate: its rows on each side, ``source`` and ``dest``."""
    totals = [F.count_if(F.col("side") == 1).alias("source"), F.count_if(F.col("side") == 2).alias("dest")]
    passing = small_side(gates.where("schema_ok").select(*TABLE_COLUMNS))
    counts = [tables.lines.join(passing, TABLE_COLUMNS, "left_semi").groupBy(*TABLE_COLUMNS).agg(*totals)]
    for table, _, src, dst in tables.passing():
        sides = src.select(F.lit(1).alias("side")).unionByName(dst.select(F.lit(2).alias("side")))
        counts.append(_named(sides.agg(*totals), table, "source", "dest"))
    return _union(counts)


def _label(*more: Column) -> Column:
    """A folder name for a table, safe on every file system."""
    return F.concat_ws("_", *[F.regexp_replace(c, "[^A-Za-z0-9.-]", "_") for c in TABLE_COLUMNS], *more)


# Reports, and lines of one report, that a task writes.
REPORTS_PER_TASK = 100
LINES_PER_TASK = 1_000_000


def _write_reports(outcomes: DataFrame, tables: DataFrame, root: str) -> None:
    """One folder ``report=<report>`` per row of ``tables``, header and body as in any diff report.

    Creating files takes longest where reports are many and short, so tasks are dealt reports, not bytes.
    """
    parts = F.ceil(F.col("diff") / LINES_PER_TASK).alias("parts")
    reports, total = tables.agg(F.count("*"), F.sum(parts)).first()
    reported = small_side(tables.select(*TABLE_COLUMNS, "report", "columns", "key_columns", parts))
    header = F.concat_ws(";", F.lit("0"), F.array_join("key_columns", KEY_SEP), F.array_join("columns", FIELD_SEP))
    lines = outcomes.where("report is not null").withColumnRenamed("report", "line").join(reported, TABLE_COLUMNS)
    both = (reported.select("report", F.lit(HEADER_SECTION).alias("section"), header.alias("line"), F.lit(0).cast("long").alias("part"))
            .unionByName(lines.select("report", F.lit(BODY_SECTION).alias("section"), "line", F.pmod(F.xxhash64("line"), "parts").alias("part"))))
    tasks = -(-reports // REPORTS_PER_TASK) + total - reports
    both.repartition(tasks, "report", "part").drop("part").write.mode("overwrite").partitionBy("report", "section").text(root)


def verify_all_tables(tables: Tables, audit: AuditLog, work: str, mode: int = FULL, start_time: dt.datetime = DEFAULT_START,
                      end_time: dt.datetime = DEFAULT_END, run_id: int | None = None) -> DataFrame:
    """Full (1) or count (3) verification of every catalogued table; the audit records, one per table.

    Each table passes the schema gate before its rows are read.  Records are
    numbered on from the history in order of the tables' names.  A full
    verification stores the outcome of each key under ``work`` and writes one diff
    report for each table that differs.  A stopped run is continued by giving
    its first id as ``run_id``.
    """
    spark = tables.catalog.sparkSession
    gates = table_gates(tables.catalog)
    run_id = run_id if run_id is not None else audit.next_id(max(1, gates.count()))
    audit.check_new_run(run_id, f"all tables mode {mode} started {start_time}")
    state, reports = f"{work}/runs/all_tables_{run_id}", f"{work}/reports/all_tables_{run_id}"
    if mode == FULL:
        if not workdir.is_complete_output(spark, state):
            compare_all(tables, gates).write.mode("overwrite").parquet(state)
        outcomes = spark.read.parquet(state)
        figures = many.summarize_tables(outcomes)
    else:
        figures = count_all(tables, gates).withColumns({c: F.lit(None).cast("bigint") for c in ("match", "diff", "uneven")})

    # One row per table: metadata, however many rows the tables have.
    number = F.row_number().over(Window.orderBy(*TABLE_COLUMNS)) + (run_id - 1)
    rows = gates.withColumn("id", number.cast("bigint")).join(figures, TABLE_COLUMNS, "left").fillna(0, ["source", "dest"] + ["match", "diff", "uneven"] * (mode == FULL))
    ok = F.col("schema_ok")
    figure = lambda column: F.when(ok, column)
    equal = (F.col("diff") == 0) & (F.col("uneven") == 0) if mode == FULL else F.col("source") == F.col("dest")
    fractions = fraction_exprs(F.col("match"), F.col("source"), F.col("dest"), F.col("diff")) if mode == FULL else [F.lit(None).cast("double")] * 2
    report = F.when(ok & (F.col("diff") > 0), _label(F.col("id").cast("string")))
    records = rows.select(
        "id", *TABLE_COLUMNS, F.lit(mode).alias("compare_type"),
        F.when(~ok, SCHEMA_MISMATCH).when(equal, EQUAL).otherwise(DIFFERENT).alias("compare_result"),
        figure(F.col("source")).alias("source_record_count"), figure(F.col("dest")).alias("dest_record_count"),
        figure(F.col("match")).alias("match_record_count"), figure(fractions[0]).alias("source_match_fraction"),
        figure(fractions[1]).alias("dest_match_fraction"), ntz(start_time).alias("compare_start_time"),
        figure(ntz(end_time)).alias("compare_end_time"),
        F.concat(F.lit(f"{reports}/report="), report).alias("diff_file_path"), "comment", report.alias("report"), "columns", "key_columns", "diff")
    records = write_snapshot(records, f"{state}-records")
    differing = records.where("report is not null")
    if not differing.isEmpty():
        _write_reports(outcomes, differing, reports)
    audit.append(records, run_id)
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit.path(run_id))


def verify_registered_samples(tables: Tables, register: DataFrame, audit: AuditLog, work: str, now: dt.datetime) -> DataFrame:
    """The sample register with a new verdict on every row whose key occurs on either side, in a new snapshot.

    Every registered table passes the schema gate first; one that fails, or isn't
    catalogued, keeps its rows as they are and gets an audit record.
    """
    gates = table_gates(tables.catalog)
    checked = register
    for table, keys, src, dst in tables.passing():
        types = T.StructType([src.schema[k] for k in keys])
        sampled = smp.load_sample_keys(register, table.instance, table.schema, table.table, types)
        checked = smp.apply_sample_results(checked, smp.check_sample(src, dst, sampled, now), table.instance, table.schema, table.table)
    checked = write_snapshot(many.check_registered_lines(checked, tables.lines, gates, ntz(now)), f"{work}/sample-register")

    failed = (register.select(*TABLE_COLUMNS).distinct().join(gates, TABLE_COLUMNS, "left")
              .where(~F.coalesce("schema_ok", F.lit(False))).select(*TABLE_COLUMNS, "comment"))
    failed = write_snapshot(failed, f"{work}/failed-gates")
    n = failed.count()
    if n:
        run_id = audit.next_id(n)
        audit.check_new_run(run_id, f"all samples started {now}")
        number = F.row_number().over(Window.orderBy(*TABLE_COLUMNS)) + (run_id - 1)
        known = {"id": number.cast("bigint"), "compare_type": F.lit(SAMPLE), "compare_result": F.lit(SCHEMA_MISMATCH), "compare_start_time": ntz(now)}
        kept = {c: F.col(c) for c in failed.columns}
        types = {f.name: f.dataType for f in audit.read().schema}
        audit.append(failed.select(*[(known | kept).get(c, F.lit(None).cast(types[c])).alias(c) for c in AUDIT_COLUMNS]), run_id)
    return checked


def verify_shared_columns(catalog: DataFrame, lines: DataFrame, work: str) -> DataFrame:
    """Full verification of tables that fail the schema gate, over the columns both sides still share.

    One row per table with columns on both sides: the figures of a full
    verification and the names that only one side has.  Each table that differs gets
    a diff report of its shared columns under ``work``.
    """
    spark = catalog.sparkSession
    failing = table_gates(catalog).where("not schema_ok").select(*TABLE_COLUMNS)
    aligned = write_snapshot(align_columns(catalog).join(failing, TABLE_COLUMNS, "left_semi"), f"{work}/aligned")
    compared = many.compare_keyed_lines(many.shared_cells(lines, aligned))
    compared.select(*TABLE_COLUMNS, "status", "src_n", "dst_n", many.line_report(compared).alias("report")).write.parquet(f"{work}/outcomes")
    outcomes = spark.read.parquet(f"{work}/outcomes")
    names = lambda kind, position, name: F.transform(F.array_sort(F.transform(F.filter("columns", lambda c: c["kind"] == kind),
                                                                              lambda c: F.struct(c[position], c[name]))), lambda c: c[name])
    figures = aligned.join(many.summarize_tables(outcomes), TABLE_COLUMNS, "left").fillna(0, ["source", "dest", "match", "diff", "uneven"])
    figures = write_snapshot(figures, f"{work}/figures")
    shared = F.array_sort(F.filter("columns", lambda c: c["kind"].isin(*SHARED)))
    named = lambda columns: F.transform(columns, lambda c: c["source_name"])
    differing = figures.where("diff > 0").select(*TABLE_COLUMNS, "diff", _label().alias("report"), named(shared).alias("columns"),
                                                 named(F.filter(shared, lambda c: c["is_key"])).alias("key_columns"))
    if not differing.isEmpty():
        _write_reports(outcomes, differing, f"{work}/reports")
    equal = (F.col("diff") == 0) & (F.col("uneven") == 0)
    return figures.select(
        *TABLE_COLUMNS, F.when(equal, EQUAL).otherwise(DIFFERENT).alias("compare_result"), F.col("source").alias("source_record_count"),
        F.col("dest").alias("dest_record_count"), F.col("match").alias("match_record_count"),
        names(MISSING, "source_position", "source_name").alias("source_only_columns"), names(EXTRA, "copy_position", "copy_name").alias("copy_only_columns"))


# --- workspace jobs -----------------------------------------------------------

TABLE_LINES = "table_lines"


def workspace_tables(spark: SparkSession, folder: str) -> Tables:
    """All catalogued tables of a workspace: one with typed rows, the others as lines."""
    typed = {ws.DEFAULT_TABLE: (ws.source(spark, folder), ws.copy(spark, folder))}
    return Tables(ws.catalog(spark, folder), read_table(spark, folder, TABLE_LINES), typed)


def _audit(spark: SparkSession, folder: str, work: str) -> AuditLog:
    return AuditLog(spark, f"{work}/audit", history=ws.audit_history(spark, folder))


def verify_many_tables_full(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Compare every row of every catalogued table by its own key; one row per table."""
    work = work or workdir.new_run_folder(spark, "verify-all")
    records = verify_all_tables(workspace_tables(spark, folder), _audit(spark, folder, work), work, FULL)
    return records.select(*TABLE_COLUMNS, "compare_result", "source_record_count", "dest_record_count", "match_record_count",
                          "source_match_fraction", "dest_match_fraction", "comment")


def verify_many_tables(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Count the rows of every catalogued table on both sides; one row per table."""
    work = work or workdir.new_run_folder(spark, "count-all")
    records = verify_all_tables(workspace_tables(spark, folder), _audit(spark, folder, work), work, COUNT)
    return records.select(*TABLE_COLUMNS, "compare_result", "source_record_count", "dest_record_count", "comment")


def verify_all_samples(spark: SparkSession, folder: str, work: str | None = None, now: dt.datetime = ws.DEFAULT_NOW) -> DataFrame:
    """Verify the registered keys of every table; the updated sample register."""
    work = work or workdir.new_run_folder(spark, "verify-samples")
    return verify_registered_samples(workspace_tables(spark, folder), ws.sample_register(spark, folder), _audit(spark, folder, work), work, now)


def verify_drifted_tables(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Compare tables whose copy lists other columns than the source, over the columns they share."""
    work = work or workdir.new_run_folder(spark, "verify-drifted")
    tables = workspace_tables(spark, folder)
    names = F.struct(*TABLE_COLUMNS)
    typed = [F.struct(*[F.lit(v) for v in (t.instance, t.schema, t.table)]) for t in tables.typed]
    return verify_shared_columns(tables.catalog.where(~names.isin(*typed)), tables.lines, work)


def find_type_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of all copies with text that their declared type can't represent."""
    of_copy = F.col("side") == 2
    return type_losses(read_table(spark, folder, TABLE_LINES).where(of_copy), ws.catalog(spark, folder).where(of_copy))
