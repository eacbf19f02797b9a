"""Physical plans: pushdown, pruning, bounded top-k, group limits, no Python in the hot path."""

from __future__ import annotations

from ledgerlake.plans import jobs


def _formatted(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_filters_reach_the_scan(spark, sf001):
    plan = _formatted(jobs.recent_high_value(spark, sf001))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThan(amount,500.0)" in p and "In(country_code, [CO,MX])" in p for p in pushed)
    # The trailing-window bound is a scalar subquery that the scan also receives.
    assert "Hosting operator id = 1" in plan


def test_selective_read_prunes_columns(spark, sf001):
    plan = _formatted(jobs.select_columns(spark, sf001))
    assert "ReadSchema: struct<amount:double,category:string>" in plan


def test_top_k_avoids_a_full_sort(spark, sf001):
    plan = _formatted(jobs.top_users(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_rank_filter_is_a_group_limit(spark, sf001):
    plan = _formatted(jobs.latest_user_transactions(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_no_python_udfs(spark, sf001):
    for name in ("csv_upload_ingest", "extract_rows", "user_stats", "analytics_summary", "strict_batch_violations"):
        df = getattr(jobs, name)(spark, sf001)
        plan = _formatted(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
