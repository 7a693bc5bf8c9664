"""Physical plan shape: no Python in batch plans, pushdown reaches the scan,
one shuffle for the market ranking, and the hot-market top-n is cut before
its shuffle."""

import pytest

from compare import data_dir
from tradeflow.plans import feed_jobs, history_reports, line_reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    history_reports.top_markets, history_reports.running_counts, history_reports.price_candles,
    line_reports.reject_reason_counts, feed_jobs.incremental_trades, feed_jobs.late_trade_report,
])
def test_no_python_in_batch_plans(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_market_filter_and_columns_reach_the_scan(spark):
    df = history_reports.top_price_levels(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(market), EqualTo(market,USD-QLX)" in plan
    assert "ReadSchema: struct<market:string,side:string,price:decimal(18,8)>" in plan


def test_top_markets_single_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(history_reports.top_markets(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in plan


def test_latest_trades_limited_before_shuffle(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(history_reports.latest_trades(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") == 2


def test_late_trade_report_parses_responses_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(feed_jobs.late_trade_report(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("posexplode(") == 1
    assert plan.count("min(struct(poll_id") == 2  # before and after one shuffle
    assert plan.count("FileScan") == 1
