"""Fingerprint, bisection and repair jobs agree with independent DuckDB SQL."""

import os

import pytest

from parity.plans import integrity, integrity_sql
from tests.conftest import scale_folder
from tests.oracle import assert_same_rows, rows_of, sql_rows

CASES = {
    "table_fingerprint_compare": (integrity.table_fingerprint_compare, integrity_sql.TABLE_FINGERPRINT_COMPARE_SQL),
    "bisect_diff_ranges": (integrity.bisect_diff_ranges, integrity_sql.BISECT_DIFF_RANGES_SQL),
    "repair_changeset": (integrity.repair_changeset, integrity_sql.REPAIR_CHANGESET_SQL),
    "merge_repair_into_copy": (integrity.merge_repair_into_copy, integrity_sql.MERGE_REPAIR_INTO_COPY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    path = scale_folder(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    assert_same_rows(rows_of(job(spark, path)), sql_rows(path, sql), f"{name}@{folder}")


def test_bisect_with_small_leaves_matches(spark):
    """Many rounds (tiny leaves, fanout 2) still find exactly the non-matching keys."""
    path = scale_folder("sf0.001")
    got = rows_of(integrity.bisect_diff_ranges(spark, path, fanout=2, leaf_rows=2))
    assert_same_rows(got, sql_rows(path, integrity_sql.BISECT_DIFF_RANGES_SQL), "bisect-small-leaves")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_distinct_keys_within_two_percent(spark, folder):
    path = scale_folder(folder)
    row = integrity.approx_distinct_keys(spark, path).first()
    exact = sql_rows(path, """SELECT (SELECT count(DISTINCT id) FROM replica_src), (SELECT count(DISTINCT id) FROM replica_dst),
                                     (SELECT count(DISTINCT id) FROM (SELECT id FROM replica_src UNION ALL SELECT id FROM replica_dst))""")[0]
    for est, true in zip((row["src_keys"], row["dst_keys"], row["union_keys"]), exact):
        assert abs(est - true) <= 0.02 * true


def test_merge_twice_changes_nothing(spark, scratch):
    path = scale_folder("sf0.001")
    first = rows_of(integrity.merge_repair_into_copy(spark, path, copy_root=scratch + "/copy"))
    second = rows_of(integrity.merge_repair_into_copy(spark, path, copy_root=scratch + "/copy"))
    assert_same_rows(second, first, "second merge")
    changes = spark.read.parquet(scratch + "/copy/changesets/v=2").count()
    assert changes == 0
