"""Verification of all tables at once against plain Python versions of its rules."""

import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parity.plans import all_tables, verify, workspace as ws
from parity.plans.all_tables import _write_reports
from parity.sinks.audit import AuditLog
from parity.sinks.reports import read_diff_report
from tests.conftest import scale_folder
from tests.oracle import assert_same_rows, rows_of

ACCT = tuple(vars(ws.DEFAULT_TABLE).values())
NOW = dt.datetime(2027, 1, 1)


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def name_of(row):
    return row["instance_name"], row["schema_name"], row["table_name"]


def gates_of(folder):
    """Per table: whether its gate passes, the comment, key names and key positions."""
    sides = defaultdict(lambda: {1: [], 2: []})
    for r in rows(folder, "column_catalog"):
        key = r["column_key"] == ("PRI" if r["side"] == 1 else "primary key")
        sides[name_of(r)][r["side"]].append((r["position"], r["column_name"], key))
    gates = {}
    for table, side in sides.items():
        if side[1]:
            src, dst = sorted(side[1]), sorted(side[2])
            ok = bool(dst) and [c[1:] for c in src] == [c[1:] for c in dst]
            comment = None if ok else "\x01".join(c[1] for c in src) + "\r\n" + "\x01".join(c[1] for c in dst)
            gates[table] = ok, comment, [c[1] for c in src if c[2]], [c[0] for c in src if c[2]]
    return gates


def lines_of(folder, gates):
    """Per table and key: the lines of both sides."""
    found = {table: defaultdict(lambda: ([], [])) for table in gates}
    for r in rows(folder, "table_lines"):
        if name_of(r) in found:
            cells, positions = r["line"].split("\x01"), gates[name_of(r)][3]
            key = tuple(cells[p - 1] if p <= len(cells) else None for p in positions) or (r["line"],)
            found[name_of(r)][key][r["side"] - 1].append(r["line"])
    return found


def expected_tables(spark, folder, full):
    gates = gates_of(folder)
    for table, keys in lines_of(folder, gates).items():
        ok, comment, _, _ = gates[table]
        if not ok:
            yield (*table, 2, *[None] * (5 if full else 2), comment)
        elif table == ACCT:
            job = verify.verify_full_job if full else verify.verify_count_job
            r = job(spark, folder).first()
            figures = [r.source_record_count, r.dest_record_count]
            figures += [r.match_record_count, round(r.source_match_fraction, 9), round(r.dest_match_fraction, 9)] if full else []
            yield (*table, r.compare_result, *figures, None)
        else:
            source, dest = (sum(len(k[i]) for k in keys.values()) for i in (0, 1))
            if not full:
                yield (*table, int(source != dest), source, dest, None)
                continue
            match = sum(bool(s and d) and max(s) == max(d) for s, d in keys.values())
            uneven = any(len(s) != len(d) for s, d in keys.values())
            share = lambda n: 1.0 if match == len(keys) else round(match / n, 9) if n else None
            yield (*table, int(match < len(keys) or uneven), source, dest, match, share(source), share(dest), None)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_every_table_is_compared_by_its_own_key(spark, folder):
    folder = scale_folder(folder)
    assert_same_rows(rows_of(all_tables.verify_many_tables_full(spark, folder)), list(expected_tables(spark, folder, True)))
    assert_same_rows(rows_of(all_tables.verify_many_tables(spark, folder)), list(expected_tables(spark, folder, False)))


def test_records_and_reports(spark, scratch):
    folder, work = scale_folder("sf0.01"), f"{scratch}/work"
    found = {name_of(r): r for r in all_tables.verify_many_tables_full(spark, folder, work).collect()}
    all_tables.verify_many_tables(spark, folder, work)
    history = ws.audit_history(spark, folder)
    last = history.agg(F.max("id")).first()[0]
    log = AuditLog(spark, f"{work}/audit", history).read().where(F.col("id") > last).orderBy("id").collect()
    assert [r["id"] for r in log] == list(range(last + 1, last + 1 + 2 * len(found)))
    assert [r["compare_type"] for r in log] == [1] * len(found) + [3] * len(found)
    keys = lines_of(folder, gates_of(folder))
    written = set(os.listdir(re.sub("/report=.*", "", next(r["diff_file_path"] for r in log if r["diff_file_path"]))))
    for r in log[:len(found)]:
        if name_of(r) == ACCT:
            continue
        differing = sum(not (s and d) or max(s) != max(d) for s, d in keys[name_of(r)].values())
        if r["compare_result"] == 2 or not differing:
            assert r["diff_file_path"] is None
            continue
        assert r["diff_file_path"].split("/")[-1] in written and str(r["id"]) in r["diff_file_path"]
        report = read_diff_report(spark, r["diff_file_path"]).collect()
        assert sorted(line["section"] for line in report) == [0] + [1] * differing


def test_stopped_run_continues(spark, scratch, monkeypatch):
    tables = all_tables.workspace_tables(spark, scale_folder("sf0.001"))
    log = AuditLog(spark, f"{scratch}/audit")

    def fail(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(all_tables, "_write_reports", fail)
        all_tables.verify_all_tables(tables, log, scratch)
    assert log.read().count() == 0
    with monkeypatch.context() as stored:
        stored.setattr(all_tables, "compare_all", fail)
        done = all_tables.verify_all_tables(tables, log, scratch, run_id=1)
    assert log.read().count() == done.count() == len(gates_of(scale_folder("sf0.001")))


def expected_register(spark, folder):
    gates = gates_of(folder)
    found = lines_of(folder, gates)
    for r in verify.verify_sample_job(spark, folder, NOW).collect():
        table = name_of(r)
        values = tuple(v.strip(" ") for v in r["table_key_value"].split("\t"))
        ok, _, names, _ = gates.get(table, (False, None, [], []))
        if table != ACCT and ok and names and r["table_key_desc"] == "\t".join(names) and len(values) == len(names) and values in found[table]:
            s, d = (max(side, default=None) for side in found[table][values])
            result = 3 if s is None else 2 if d is None else int(s != d)
            told = [f" matched\n record:{s}", f" not matched\n mysql:{s}\n hive:{d}", f" not found in hive\n mysql:{s}", f" not found in mysql\n hive:{d}"]
            yield (*tuple(r)[:6], result, told[result], NOW)
        else:
            yield tuple(r)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_samples_of_every_table(spark, scratch, folder):
    folder = scale_folder(folder)
    expected = list(expected_register(spark, folder))
    assert_same_rows(rows_of(all_tables.verify_all_samples(spark, folder, scratch, NOW)), expected)
    assert folder.endswith("odd") or any(r[2] != "acct_replica" and r[8] == NOW for r in expected)
    failed = {name_of(r) for r in rows(folder, "sample_check") if not gates_of(folder).get(name_of(r), [False])[0]}
    log = AuditLog(spark, f"{scratch}/audit").read().collect()
    assert {name_of(r) for r in log} == failed and all((r["compare_type"], r["compare_result"]) == (2, 2) for r in log)


def test_many_short_reports_are_written_by_several_tasks(spark, scratch):
    names = ["'i' as instance_name", "'s' as schema_name", "concat('t', id) as table_name"]
    tables = spark.range(250).selectExpr(*names, "concat('r', id) as report", "array('a') as columns", "array('a') as key_columns", "1L as diff")
    _write_reports(spark.range(250).selectExpr(*names, "concat('1;', id) as report"), tables, f"{scratch}/reports")
    written = spark.read.text(f"{scratch}/reports")
    assert written.where("section = 1").count() == written.where("section = 0").count() == 250
    tasks = written.select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).distinct().count()
    assert tasks == 3
