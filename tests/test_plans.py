"""Physical plan checks: shuffles, pushdown and the absence of Python in hot paths."""

from parity.plans import keyed, lines
from tests.conftest import scale_folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_comparison_shuffles_once(spark):
    plan = plan_text(keyed.compare_rows(spark, scale_folder("sf0.001")))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
    assert "EvalPython" not in plan


def test_line_diff_shuffles_once_with_partial_aggregation(spark):
    plan = plan_text(lines.diff_lines_pair(spark, scale_folder("sf0.001")))
    assert plan.count("Exchange") == 1
    assert plan.count("HashAggregate") == 2


def test_counts_read_no_columns(spark):
    plan = plan_text(keyed.compare_counts(spark, scale_folder("sf0.001")))
    assert "ReadSchema: struct<>" in plan


def test_no_python_in_reports(spark):
    folder = scale_folder("sf0.001")
    for job in (keyed.changed_cell_detail, keyed.text_mode_compare, keyed.mismatch_by_branch,
                keyed.duplicate_key_report, lines.approx_line_diff_count):
        assert "EvalPython" not in plan_text(job(spark, folder)), job.__name__


def test_sampled_keys_filter_the_tables_by_broadcast(spark):
    from parity.plans import sampling

    folder = scale_folder("sf0.001")
    for job in (sampling.check_sample, keyed.verify_time_window):
        plan = plan_text(job(spark, folder))
        assert plan.count("BroadcastHashJoin") >= 2, job.__name__
        assert "SortMergeJoin" not in plan, job.__name__
