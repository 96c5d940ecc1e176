"""Composite-key sampling: draw, register, check and update."""

import datetime as dt
from hashlib import md5

import pytest
from pyspark.sql import types as T

from parity.operators import sampling as smp

NOW = dt.datetime(2027, 1, 1)
KEYS = T.StructType([T.StructField("k1", T.LongType()), T.StructField("k2", T.LongType())])


def sides(spark):
    rows = [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 2, "d")]
    src = spark.createDataFrame(rows, "k1 bigint, k2 bigint, v string")
    dst = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 2, "X")], "k1 bigint, k2 bigint, v string")
    return src, dst


def register(spark):
    rows = [("i", "s", "t", "1\t1", "k1\tk2", NOW, None, None, None),
            ("i", "s", "t", "2\t2", "k1\tk2", NOW, None, None, None),
            ("i", "s", "t", "9\t9", "k1\tk2", NOW, None, None, None),
            ("i", "s", "other", "1\t1", "k1\tk2", NOW, None, None, None)]
    return spark.createDataFrame(rows, smp.REGISTER_SCHEMA)


def test_key_lists_admit_the_cross_product(spark):
    src, _ = sides(spark)
    keys = smp.load_sample_keys(register(spark), "i", "s", "t", KEYS)
    assert smp.filter_by_key_lists(src, keys).count() == 4


def test_check_and_apply_update_only_matching_rows(spark):
    src, dst = sides(spark)
    reg = register(spark)
    keys = smp.load_sample_keys(reg, "i", "s", "t", KEYS)
    verdicts = smp.check_sample(src, dst, keys, NOW)
    assert sorted((r.k1, r.k2, r.check_result) for r in verdicts.collect()) == [(1, 1, 0), (2, 2, 1)]
    updated = smp.apply_sample_results(reg, verdicts, "i", "s", "t").collect()
    assert len(updated) == 4
    got = {(r.table_name, r.table_key_value): r.check_result for r in updated}
    assert got == {("t", "1\t1"): 0, ("t", "2\t2"): 1, ("t", "9\t9"): None, ("other", "1\t1"): None}
    changed = [r for r in updated if r.check_result == 1][0]
    assert changed.check_result_comment.startswith(" not matched\n mysql:2\u00012\u0001X".replace("X", "d"))


def test_register_rejects_tab_and_null(spark):
    bad = spark.createDataFrame([("a\tb",)], "k string")
    with pytest.raises(ValueError):
        smp.pending_rows(bad, "i", "s", "t", NOW)
    with pytest.raises(ValueError):
        smp.pending_rows(spark.createDataFrame([(None,)], "k string"), "i", "s", "t", NOW)


def test_draw_sample_is_repeatable_and_nested(spark):
    src = spark.range(0, 200).withColumnRenamed("id", "k")
    dst = spark.range(100, 300).withColumnRenamed("id", "k")
    small = [r.k for r in smp.draw_sample(src, dst, ["k"], 10).collect()]
    again = [r.k for r in smp.draw_sample(src, dst, ["k"], 10).collect()]
    large = {r.k for r in smp.draw_sample(src, dst, ["k"], 50).collect()}
    assert small == again and set(small) <= large and len(large) == 50


def test_estimated_match_rate_uses_all_keys_when_few(spark):
    src, dst = sides(spark)
    row = smp.estimated_match_rate(src, dst, ["k1", "k2"], sample_keys=100).first()
    assert row.sampled_keys == 4 and row.est_match_share == 0.75 and row.est_changed_share == 0.25


def test_sample_of_both_sides_follows_the_digest_order(spark):
    src = spark.range(0, 3000).withColumnRenamed("id", "k")
    dst = spark.range(2000, 5000).withColumnRenamed("id", "k")
    order = sorted(range(5000), key=lambda k: md5(f"42:{k}".encode()).hexdigest())
    assert {r.k for r in smp.draw_sample(src, dst, ["k"], 400).collect()} == set(order[:400])
