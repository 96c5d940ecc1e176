"""Full and count verification of a made-up table with a two-column primary key."""

import datetime as dt

from parity.operators.audit import AUDIT_SCHEMA
from parity.operators.sampling import REGISTER_SCHEMA
from parity.plans import verify, workspace as ws
from parity.sinks.reports import read_diff_report

TABLE = ws.TableId("10.0.0.1", "shop", "order_lines")
CATALOG_SCHEMA = ("instance_name string, schema_name string, table_name string, side int, position int, "
                  "column_name string, column_key string, data_type string")


def build(spark, folder):
    """Write a small workspace; the order lines, catalog and identity are made up for the test."""
    t0 = dt.datetime(2026, 5, 1, 12, 0, 0, 250)
    schema = "order_id bigint, line_no int, sku string, qty int, updated timestamp_ntz"
    src = [(1, 1, "a", 2, t0), (1, 2, "b", 1, t0), (2, 1, "c", 5, t0), (3, 1, None, 1, t0)]
    dst = [(1, 1, "a", 2, t0), (1, 2, "B", 1, t0), (3, 1, None, 1, t0), (3, 1, None, 1, t0), (4, 1, "d", 1, t0)]
    spark.createDataFrame(src, schema).write.parquet(f"{folder}/{ws.SOURCE}.parquet")
    spark.createDataFrame(dst, schema).write.parquet(f"{folder}/{ws.COPY}.parquet")
    cols = ["order_id", "line_no", "sku", "qty", "updated"]
    rows = [(TABLE.instance, TABLE.schema, TABLE.table, 1, i, c, "PRI" if c in ("order_id", "line_no") else "", "x")
            for i, c in enumerate(cols, 1)]
    rows += [(TABLE.instance, TABLE.schema, TABLE.table, 2, i, c,
              "primary key" if c in ("order_id", "line_no") else None, "string") for i, c in enumerate(cols, 1)]
    spark.createDataFrame(rows, CATALOG_SCHEMA).write.parquet(f"{folder}/{ws.CATALOG}.parquet")
    spark.createDataFrame([], REGISTER_SCHEMA).write.parquet(f"{folder}/{ws.SAMPLE_REGISTER}.parquet")
    spark.createDataFrame([], AUDIT_SCHEMA).write.parquet(f"{folder}/{ws.AUDIT}.parquet")


def test_full_verification_with_composite_key(spark, scratch):
    build(spark, f"{scratch}/ws")
    rec = verify.verify_full_job(spark, f"{scratch}/ws", table=TABLE).first()
    assert (rec.id, rec.compare_result, rec.source_record_count, rec.dest_record_count,
            rec.match_record_count) == (1, 1, 4, 5, 2)
    assert rec.source_match_fraction == 0.5 and rec.dest_match_fraction == 0.4
    report = read_diff_report(spark, rec.diff_file_path)
    header = [r.line for r in report.where("section = 0").collect()]
    assert header == ["0;order_id\tline_no;order_id\u0001line_no\u0001sku\u0001qty\u0001updated"]
    lines = [r.line for r in report.where("section = 1").collect()]
    assert len(lines) == 3
    assert "0;1\t2;1\u00012\u0001b\u00011\u00012026-05-01 12:00:00.000250;1\u00012\u0001B\u00011\u00012026-05-01 12:00:00.000250" in lines
    assert any(line.startswith("1;2\t1;") for line in lines)
    assert any(line.startswith("2;4\t1;") for line in lines)


def test_count_verification_with_composite_key(spark, scratch):
    build(spark, f"{scratch}/ws")
    rec = verify.verify_count_job(spark, f"{scratch}/ws", table=TABLE).first()
    assert (rec.compare_type, rec.compare_result, rec.source_record_count, rec.dest_record_count) == (3, 1, 4, 5)


def test_run_verification_on_plain_dataframes(spark, scratch):
    build(spark, f"{scratch}/ws")
    src = spark.read.parquet(f"{scratch}/ws/{ws.SOURCE}.parquet")
    dst = spark.read.parquet(f"{scratch}/ws/{ws.COPY}.parquet")
    catalog = spark.read.parquet(f"{scratch}/ws/{ws.CATALOG}.parquet")
    now = dt.datetime(2027, 1, 2)
    full = verify.run_verification(spark, src, dst, catalog, TABLE, 1, f"{scratch}/work", now=now).first()
    count = verify.run_verification(spark, src, dst, catalog, TABLE, 3, f"{scratch}/work", now=now).first()
    assert (full.id, full.match_record_count, count.id, count.compare_result) == (1, 2, 2, 1)
    register = spark.createDataFrame(
        [(TABLE.instance, TABLE.schema, TABLE.table, "1\t2", "order_id\tline_no", now, None, None, None)],
        REGISTER_SCHEMA)
    sampled = verify.run_verification(spark, src, dst, catalog, TABLE, 2, f"{scratch}/work", register=register,
                                      now=now).first()
    assert sampled.check_result == 1 and sampled.check_result_comment.startswith(" not matched")


def test_sample_job_uses_the_tables_own_keys(spark, scratch):
    build(spark, f"{scratch}/ws")
    now = dt.datetime(2027, 1, 3)
    reg = spark.createDataFrame(
        [(TABLE.instance, TABLE.schema, TABLE.table, " 2\t1", "order_id\tline_no", now, None, None, None)],
        REGISTER_SCHEMA)
    reg.write.mode("overwrite").parquet(f"{scratch}/ws/{ws.SAMPLE_REGISTER}.parquet")
    row = verify.verify_sample_job(spark, f"{scratch}/ws", now=now, table=TABLE).first()
    assert row.check_result == 2 and row.check_time == now
