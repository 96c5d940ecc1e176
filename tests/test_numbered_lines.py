"""Raw export files: true line numbers however files are split, and every record of a repeated key."""

import os

import pytest

from parity.operators.compare import compare_all_rows
from parity.sources.lines import read_numbered_lines
from tests.oracle import rows_of
from tests.test_all_tables import rows


@pytest.fixture()
def small_splits(spark):
    """Files are read in pieces of a few hundred bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "10"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_numbers_in_split_files(spark, scratch, small_splits):
    texts = {"a": "".join(f"line {i}  \u0085\x01 é\r\n" * (i % 3 > 0) + "\n" * (i % 5 == 0) for i in range(400)), "b": "\n\n", "c": "", "d": "no end", "e": "x\ry\n"}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    lines = read_numbered_lines(spark, scratch)
    assert lines.rdd.getNumPartitions() >= 8
    found = [(r["file_name"].split("/")[-1], r["line_no"], r["line"]) for r in lines.where("line_no >= 0").collect()]
    expected = [(name, i, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n") if text else [])]
    assert sorted(found) == sorted(expected)


def test_lost_second_row_of_a_key(spark):
    frame = lambda rows: spark.createDataFrame(rows, "id long, v string")
    src, dst = frame([(1, "a"), (1, "b"), (2, None), (2, None), (None, "n")]), frame([(1, "b"), (2, None), (2, "c"), (None, "n"), (3, "x")])
    assert sorted(rows_of(compare_all_rows(src, dst, ["id"]))) == [(1, 2, 1, 1, 0, 1, 0), (2, 2, 2, 1, 1, 0, 0), (3, 0, 1, 0, 0, 0, 1)]
