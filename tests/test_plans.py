"""Physical plans: filters reach the scan, no Python in the hot path, no cartesian products."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundwatch.plans import analytics, positions, quotes, registry, returns
from tests.conftest import data_root

JOBS = [quotes.quote_changes, quotes.daily_movers, quotes.stale_funds, quotes.daily_movers_range,
        quotes.stale_funds_range, quotes.quote_revisions, registry.current_quotes,
        registry.registered_movers, positions.unified_positions,
        positions.unified_positions_by_isin, positions.client_book_counts,
        positions.held_fund_valuation, returns.annual_returns,
        analytics.approx_change_quantiles, analytics.approx_security_holders]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, job):
    text = plan_text(job(spark, data_root("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_quote_window_reaches_the_scan(spark):
    text = plan_text(quotes.quote_changes(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(index_code), IsNotNull(quote_date), " \
           "EqualTo(index_code,@VCOTA), GreaterThanOrEqual(quote_date,2024-05-27)" in text


def test_daily_movers_reads_two_days(spark):
    text = plan_text(quotes.daily_movers(spark, data_root("sf0.001")))
    assert "GreaterThanOrEqual(quote_date,2024-06-27)" in text
    assert "LessThanOrEqual(quote_date,2024-06-28)" in text


def test_extract_prunes_columns(spark):
    text = plan_text(positions.collateral_summary(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<id:bigint,cod_cli:bigint,garantia_depositada" in text
    narrow = plan_text(positions.unified_fanout(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<cod_cli:bigint>" in narrow


def test_month_ends_scan_from_min_year(spark):
    text = plan_text(returns.month_end_quotes(spark, data_root("sf0.001")))
    assert "GreaterThanOrEqual(quote_date,2020-01-01)" in text


def test_unified_output_is_spread_over_tasks(spark):
    # At sf0.1 one watched client alone yields about 40% of the unified rows.
    df = positions.unified_positions(spark, data_root("sf0.1"))
    per_task = df.groupBy(F.spark_partition_id().alias("task")).count().collect()
    total = sum(r["count"] for r in per_task)
    assert total > 1_000_000
    assert max(r["count"] for r in per_task) <= 0.25 * total
