"""Cases at the edges of the jobs' promises, on small tables written out here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parity.operators import compare as cmp, fingerprint, sampling
from parity.operators.breakdown import mismatch_by_key_range
from parity.plans import lines, verify, workspace as ws
from parity.sinks import delimited
from parity.sinks.reports import read_diff_report
from tests.conftest import scale_folder

START, END = dt.datetime(2027, 1, 1), dt.datetime(2027, 1, 1, 0, 5)
TABLES = (ws.SOURCE, ws.COPY, ws.LINES_SOURCE, ws.LINES_COPY)


def target(spark, work, marks):
    """A pair of equal one-column tables whose catalog marks the key on the given sides."""
    rows = [("i", "s", "t", side, 1, "id", ("PRI" if side == 1 else "primary key") if side in marks else "", "bigint") for side in (1, 2)]
    catalog = spark.createDataFrame(rows, "instance_name string, schema_name string, table_name string, side int, position int, "
                                          "column_name string, column_key string, data_type string")
    df = spark.range(5)
    return lambda mode, **more: verify.run_verification(spark, df, df, catalog, ws.TableId("i", "s", "t"), mode, work, now=START, **more)


def test_a_failed_gate_is_recorded_without_source_keys(spark, scratch):
    run = target(spark, scratch, marks={2})
    assert [run(mode).first().compare_result for mode in (1, 3)] == [2, 2]


def test_tables_without_keys_can_be_counted_only(spark, scratch):
    run = target(spark, scratch, marks=set())
    assert run(3).first().compare_result == 0
    with pytest.raises(ValueError):
        run(1)


def test_runs_share_one_history_and_ids_are_never_shared(spark, scratch):
    folder = scale_folder("sf0.001")
    first = verify.verify_count_job(spark, folder, work=scratch).first()
    second = verify.verify_count_job(spark, folder, work=scratch).first()
    assert second.id > first.id
    log = verify.workspace_target(spark, folder, scratch).audit
    assert {first.id, second.id} <= {r.id for r in log.read().collect()}
    assert log.next_id() != verify.workspace_target(spark, folder, scratch).audit.next_id()
    with pytest.raises(ValueError):
        verify.verify_full_job(spark, folder, run_id=first.id, work=scratch)


@pytest.mark.parametrize("stage", verify.STAGES)
def test_a_stopped_run_is_finished_by_a_separate_call(spark, scratch, stage):
    folder = scale_folder("sf0.001")
    with pytest.raises(verify.StopRequested):
        verify.verify_full(verify.workspace_target(spark, folder, scratch), 900_100, START, END, stop_after=stage)
    record = verify.resume_verify_full(spark, folder, run_id=900_100, work=scratch, start_time=START, end_time=END).collect()
    assert len(record) == 1 and record[0].compare_result == 1
    assert read_diff_report(spark, record[0].diff_file_path).where("section = 0").count() == 1


def test_exports_keep_every_line_break(spark, scratch):
    values = ["a\rb", "a\r\nb", "a\nb", '"', "\r", "", None, " x "]
    for first in range(4):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values[first:] + values[:first])], "id int, v string").coalesce(1)
        delimited.export_delimited(df, f"{scratch}/{first}")
        assert sorted(delimited.read_export(spark, f"{scratch}/{first}", df.schema).collect()) == sorted(df.collect())


def test_equal_tables_leave_no_report(spark, scratch):
    for name in (ws.SOURCE, ws.COPY):
        spark.read.parquet(f"{scale_folder('sf0.001')}/{ws.SOURCE}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    for name in (ws.AUDIT, ws.CATALOG):
        spark.read.parquet(f"{scale_folder('sf0.001')}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    assert verify.write_diff_report(spark, scratch, 7_000, f"{scratch}/work").count() == 0
    from parity.workdir import path_exists
    assert not path_exists(spark, f"{scratch}/work/reports")


def test_keys_at_both_ends_of_the_range(spark):
    low, high = -2 ** 63, 2 ** 63 - 1
    ids = [low, low + 1, -1, 0, 1, 1_152_921_504_606_846_999, 1_200_000_000_000_000_000, high]
    src = spark.createDataFrame([(i, "a") for i in ids], "id bigint, v string")
    dst = spark.createDataFrame([(i, "b" if i in (low, 1, high) else "a") for i in ids], "id bigint, v string")
    for rows in (1, 4096):
        found, _ = fingerprint.bisect_diff_ranges(src, dst, "id", leaf_rows=rows)
        assert {r.id for r in found.collect()} == {low, 1, high}
    for r in mismatch_by_key_range(cmp.compare(src, dst, ["id"]), "id", 1000).collect():
        assert any(r.range_start <= i <= r.range_end for i in ids) and r.range_end - r.range_start < 1000


def test_numbers_of_different_types(spark):
    src = spark.createDataFrame([(1, 9007199254740993), (2, 5), (3, None)], "id int, v bigint")
    dst = spark.createDataFrame([(1, 9007199254740992.0), (2, 5.0), (3, None)], "id int, v double")
    assert {r.id: r.status for r in cmp.compare_rows(src, dst, ["id"]).collect()} == {1: "changed", 2: "match", 3: "match"}
    ints = src.select("id", F.col("v").cast("bigint"))
    assert fingerprint.table_fingerprint_compare(ints, ints.select(F.col("id").cast("bigint"), "v")).first().same_rows


def test_samples_of_every_size_are_nested(spark):
    import hashlib
    df = spark.range(3000)
    order = sorted(range(3000), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
    for n in (0, 1, 700, 2999, 5000):
        assert {r.id for r in sampling.draw_sample(df, df, ["id"], n).collect()} == set(order[:n])
