"""The command line runs the file-level line diff and a workspace report."""

import os

from parity.__main__ import main
from tests.conftest import scale_folder


def test_compare_text_command(spark, scratch, capsys):
    os.makedirs(f"{scratch}/a")
    os.makedirs(f"{scratch}/b")
    with open(f"{scratch}/a/f.txt", "w") as f:
        f.write("x\ny\ny\nz\n")
    with open(f"{scratch}/b/f.txt", "w") as f:
        f.write("x\ny\nw\n")
    main(["compare-text", f"{scratch}/a", f"{scratch}/b", f"{scratch}/out"])
    written = sorted(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert written == ["w\t2", "y\t1", "z\t1"]
    assert "3 lines differ" in capsys.readouterr().out


def test_report_command(spark, capsys):
    main(["report", scale_folder("sf0.001"), "line_diff_summary"])
    assert "distinct_lines" in capsys.readouterr().out


def test_verify_tables_command(spark, scratch, capsys):
    from tests.test_composite_workspace import TABLE, build

    build(spark, f"{scratch}/ws")
    spark.read.parquet(f"{scratch}/ws/replica_src.parquet").createOrReplaceTempView("shop_order_lines")
    spark.read.parquet(f"{scratch}/ws/replica_dst.parquet").createOrReplaceTempView(
        "wh__10_0_0_1__shop__order_lines")
    spark.read.parquet(f"{scratch}/ws/column_catalog.parquet").createOrReplaceTempView("columns_of_all")
    main(["verify-tables", "shop_order_lines", "columns_of_all", f"{scratch}/work", "--instance", TABLE.instance,
          "--schema", TABLE.schema, "--table", TABLE.table, "--prefix", "wh", "--mode", "3"])
    out = capsys.readouterr().out
    assert "order_lines" in out
    audit = spark.read.parquet(f"{scratch}/work/audit").collect()
    assert [(r.compare_type, r.compare_result, r.source_record_count, r.dest_record_count) for r in audit] == \
        [(3, 1, 4, 5)]
