"""Plan shapes that matter at scale: pruned scans, pushed filters, bounded shuffles, no
pairwise joins and no Python on the price paths."""

from __future__ import annotations

import os

import pytest

from tidemark.plans import forecasting, price, quotes, search, sessions


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_indicator_model_reads_only_needed_columns(spark, small):
    plan = plan_of(price.fct_stock_metrics(spark, small))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("adj_close" not in s and "open:" not in s for s in schemas)
    assert "Python" not in plan


def test_filters_reach_the_scan(spark, small):
    plan = plan_of(price.bars_as_of(spark, small))
    assert "PushedFilters: [IsNotNull(fetched_at), LessThanOrEqual(fetched_at" in plan


@pytest.mark.parametrize("job", [
    price.fct_stock_metrics, price.bar_snapshot_history, price.run_load_counts,
    price.bars_lookback, price.watchlist_metrics, price.data_test_report,
    forecasting.forecast_metrics, quotes.quote_refresh, sessions.session_summary,
    search.vector_top_k,
])
def test_no_pairwise_joins(spark, small, job):
    plan = plan_of(job(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_watchlist_join_is_keyed_by_symbol_and_date(spark, small):
    plan = plan_of(price.bars_lookback(spark, small))
    join_lines = [line for line in plan.splitlines() if "Join" in line and "symbol" in line]
    assert join_lines and all("date" in line for line in join_lines)


def test_newest_delivery_is_reduced_before_the_shuffle(spark, small):
    plan = plan_of(price.stg_stock_data(spark, small))
    assert "partial_max_by" in plan
