"""Line diff truth table for both rules, and its laws on generated inputs."""

from hypothesis import HealthCheck, given, settings, strategies as st

from parity.operators import lines as ops

# (copies in source, copies in copy) -> emitted side under (pair, multiset); None = not emitted.
TRUTH = {
    (1, 1): (None, None),
    (1, 0): (1, 1),
    (0, 1): (2, 2),
    (2, 0): (None, 1),
    (0, 2): (None, 2),
    (3, 0): (1, 1),
    (2, 1): (2, 1),
    (2, 2): (2, None),
}


def test_truth_table(spark):
    src_rows, dst_rows = [], []
    for (s, d) in TRUTH:
        line = f"line-{s}-{d}"
        src_rows += [(line,)] * s
        dst_rows += [(line,)] * d
    src = spark.createDataFrame(src_rows, "line string")
    dst = spark.createDataFrame(dst_rows, "line string")
    counts = ops.line_counts(src, dst)
    pair = {r.line: r.side for r in ops.diff_lines(counts, ops.PAIR).collect()}
    multi = {r.line: r.side for r in ops.diff_lines(counts, ops.MULTISET).collect()}
    for (s, d), (want_pair, want_multi) in TRUTH.items():
        line = f"line-{s}-{d}"
        assert pair.get(line) == want_pair, (s, d)
        assert multi.get(line) == want_multi, (s, d)


def test_summary_classes_add_up(spark):
    src = spark.createDataFrame([("a",), ("a",), ("b",), ("",)], "line string")
    dst = spark.createDataFrame([("a",), ("c",), ("",)], "line string")
    s = ops.line_diff_summary(ops.line_counts(src, dst)).first()
    assert s.distinct_lines == 4
    assert s.equal_lines + s.source_only_lines + s.dest_only_lines + s.count_mismatch_lines == 4
    assert (s.src_rows, s.dst_rows) == (4, 3)


def test_trailing_cr_removed_once(spark):
    from parity.sources.lines import lines_of

    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",)], "line string")
    assert [r.line for r in lines_of(df).collect()] == ["a", "a\r", "a"]

LINES = st.lists(st.sampled_from(["", "a", "A", " a", "a\r", "é", "x\ty"]), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(src=LINES, dst=LINES)
def test_line_diff_laws(spark, src, dst):
    a = spark.createDataFrame([(x,) for x in src], "line string")
    b = spark.createDataFrame([(x,) for x in dst], "line string")
    fwd = {r.line: (r.side, r.src_n, r.dst_n) for r in ops.diff_lines(ops.line_counts(a, b)).collect()}
    bwd = {r.line: (r.side, r.src_n, r.dst_n) for r in ops.diff_lines(ops.line_counts(b, a)).collect()}
    assert bwd == {k: (3 - s, d, n) for k, (s, n, d) in fwd.items()}
    counts = ops.line_counts(a, b).collect()
    assert sum(r.src_n for r in counts) == len(src) and sum(r.dst_n for r in counts) == len(dst)
    assert ops.diff_lines(ops.line_counts(a, a)).count() == 0
