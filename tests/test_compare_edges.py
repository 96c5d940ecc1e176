"""Keyed comparison edge cases on small hand-made tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from parity.operators import compare as cmp, metrics

SCHEMA = "id bigint, a string, b string"

SRC = [(1, "x", "y"), (2, "x", "y"), (3, "x", "y"), (5, None, "y"), (6, None, "y"), (7, "x", None),
       (8, "x", "y"), (8, "z", "y"), (9, "数据", "a;b"), (None, "x", "y")]
DST = [(1, "x", "y"), (2, "x", "Y"), (4, "x", "y"), (5, None, "y"), (6, "", "y"), (7, None, "x"),
       (8, "z", "y"), (9, "数据", "a;b"), (None, "x", "y")]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def statuses(spark, src, dst):
    return {r["id"]: (r["status"], r["src_n"], r["dst_n"])
            for r in cmp.compare_rows(frame(spark, src), frame(spark, dst), ["id"]).collect()}


def test_status_per_key(spark):
    got = statuses(spark, SRC, DST)
    assert got == {
        1: ("match", 1, 1), 2: ("changed", 1, 1), 3: ("source_only", 1, 0), 4: ("dest_only", 0, 1),
        5: ("match", 1, 1), 6: ("changed", 1, 1), 7: ("changed", 1, 1), 8: ("match", 2, 1),
        9: ("match", 1, 1), None: ("match", 1, 1)}


def test_summary_and_fractions(spark):
    compared = cmp.compare(frame(spark, SRC), frame(spark, DST), ["id"])
    s = metrics.summarize(compared).first()
    assert (s.source_count, s.dest_count, s.match_count, s.diff_count) == (10, 9, 5, 5)
    f = metrics.match_fractions(metrics.summarize(compared)).first()
    assert (f.source_match_fraction, f.dest_match_fraction) == (0.5, 5 / 9)


def test_empty_inputs(spark):
    empty = frame(spark, [])
    s = metrics.summarize(cmp.compare(empty, empty, ["id"]))
    assert tuple(s.first()) == (0, 0, 0, 0)
    assert tuple(metrics.match_fractions(s).first()) == (1.0, 1.0)
    one = frame(spark, [(1, "x", "y")])
    f = metrics.match_fractions(metrics.summarize(cmp.compare(empty, one, ["id"]))).first()
    assert f.source_match_fraction is None and f.dest_match_fraction == 0.0


def test_kept_row_is_greatest_with_null_lowest(spark):
    rows = [(1, None, "z"), (1, "", "a"), (1, "b", None)]
    kept = cmp.collapse_by_key(frame(spark, rows), ["id"]).first()
    assert (kept.a, kept.b, kept.n) == ("b", None, 3)


def test_rows_without_partner_pair_null_keys(spark):
    src = frame(spark, [(None, "x", "y"), (1, "x", "y"), (2, "x", "y"), (2, "x", "y")])
    dst = frame(spark, [(None, "q", "q"), (1, "x", "y")])
    assert sorted(r.id for r in cmp.source_only_rows(src, dst, ["id"]).collect()) == [2, 2]
    assert cmp.dest_only_rows(src, dst, ["id"]).count() == 0


def test_empty_key_list_is_rejected(spark):
    import pytest
    with pytest.raises(ValueError):
        cmp.compare_rows(frame(spark, SRC), frame(spark, DST), [])


def test_types_are_aligned_across_sides(spark):
    src = spark.createDataFrame([(1, 5), (2, 7)], "id bigint, v int")
    dst = spark.createDataFrame([(1, 5.0), (2, 7.5)], "id bigint, v double")
    got = {r.id: r.status for r in cmp.compare_rows(src, dst, ["id"]).collect()}
    assert got == {1: "match", 2: "changed"}


def test_timestamps_compare_to_the_microsecond(spark):
    t = dt.datetime(2025, 1, 1, 0, 0, 0, 1)
    src = spark.createDataFrame([(1, t)], "id bigint, ts timestamp_ntz")
    dst = spark.createDataFrame([(1, t.replace(microsecond=0))], "id bigint, ts timestamp_ntz")
    assert cmp.compare_rows(src, dst, ["id"]).first().status == "changed"


def test_map_columns_compare_by_content(spark):
    src = spark.createDataFrame([(1, {"a": 1, "b": 2})], "id bigint, m map<string,int>")
    dst = spark.sql("SELECT CAST(1 AS BIGINT) AS id, map('b', 2, 'a', 1) AS m")
    assert cmp.compare_rows(src, dst, ["id"]).first().status == "match"


VALUES = st.sampled_from([None, "", "a", "A", " a", "é"])
ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), VALUES, VALUES), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(src=ROWS, dst=ROWS)
def test_laws(spark, src, dst):
    a, b = frame(spark, src), frame(spark, dst)
    forward = statuses(spark, src, dst)
    backward = statuses(spark, dst, src)
    swap = {"source_only": "dest_only", "dest_only": "source_only"}
    assert {k: (swap.get(s, s), d, n) for k, (s, n, d) in forward.items()} == backward
    assert all(s == "match" for s, _, _ in statuses(spark, src, src).values())
    keys = {r[0] for r in src} | {r[0] for r in dst}
    summary = metrics.summarize(cmp.compare(a, b, ["id"])).first()
    assert summary.match_count + summary.diff_count == len(keys)
    assert summary.source_count == len(src) and summary.dest_count == len(dst)
    shuffled = statuses(spark, list(reversed(src)), list(reversed(dst)))
    assert shuffled == forward
