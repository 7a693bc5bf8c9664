"""Registered jobs without a SQL statement, checked by brute force over the
real tables."""

from pyspark.sql import functions as F

from compare import data_dir
from tradeflow.operators import activity
from tradeflow.operators.validation import trades_from_lines
from tradeflow.plans import history_reports, live_jobs
from tradeflow.sources import tables


def test_distinct_levels_against_exact_counts(spark):
    folder = data_dir("sf0.01")
    got = {(r["market"], r["op"]): r["approx_levels"] for r in
           history_reports.approx_distinct_price_levels(spark, folder).collect()}
    trades = tables.trade_history(spark, folder).where("side IS NOT NULL AND price IS NOT NULL")
    exact = {(r["market"], r["side"]): r["n"] for r in
             trades.groupBy("market", "side").agg(F.count_distinct("price").alias("n")).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        assert abs(got[key] - n) <= 0.05 * n


def test_live_sketch_within_error_bound(spark):
    folder = data_dir("sf0.01")
    got = live_jobs.live_top_price_levels_sketch(spark, folder).collect()
    trades = trades_from_lines(tables.trade_lines(spark, folder))
    one = trades.where("market = 'USD-QLX' AND side IN ('BUY', 'SELL')")
    exact = {(r["op"], r["price"]): r["num_ops"] for r in activity.count_by_price_level(one).collect()}
    n_side = {}
    for (op, _), c in exact.items():
        n_side[op] = n_side.get(op, 0) + c
    for op in ("BUY", "SELL"):
        rows = [r for r in got if r["op"] == op]
        assert len(rows) == min(5, sum(1 for k in exact if k[0] == op))
        e = 0.001 * n_side[op]
        for r in rows:
            assert abs(r["num_ops"] - exact[(op, r["price"])]) <= e
        lowest = min(exact[(op, r["price"])] for r in rows)
        returned = {r["price"] for r in rows}
        for (o, price), c in exact.items():
            if o == op and c > lowest + 2 * e:
                assert price in returned


def test_snapshot_log_ends_with_the_batch_ranking(spark):
    folder = data_dir("sf0.001")
    log = live_jobs.live_snapshot_log(spark, folder)
    last = log.where(F.col("batch_id") == log.agg(F.max("batch_id")).first()[0])
    got = [(r["market"], r["num_operations"]) for r in last.orderBy("rank").collect()]
    trades = trades_from_lines(tables.trade_lines(spark, folder))
    assert got == [tuple(r) for r in activity.top_markets(trades).collect()]
