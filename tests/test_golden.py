"""Worked examples over ten hand-made trade lines (made up for the test).

Lines 1-6 fall in the first 20-second interval, lines 7-10 in the second.
"""

import datetime as dt
from decimal import Decimal

import pytest

from tradeflow.operators import activity, intervals
from tradeflow.operators.validation import trades_from_lines
from tradeflow.sources.watchlist import watchlist_scan
from tradeflow.operators.coverage import listed_trade_history

LINES = [
    "USD-BTC,BUY,3400.5,0.5,2024-01-01T00:00:01",
    "USD-BTC,BUY,3400.5,0.25,2024-01-01T00:00:05.5",
    "USD-BTC,SELL,3399.0,1.0,2024-01-01T00:00:09.123",
    "BTC-XRP,SELL,8.8e-05,1000.0,2024-01-01T00:00:12",
    "BTC-XRP,SELL,8.8e-05,1000.0,2024-01-01T00:00:12",
    "USD-ETH,BUY,90.0,2.0,2024-01-01T00:00:19.999",
    "USD-BTC,BUY,3401.0,0.25,2024-01-01T00:00:20",
    "USD-BTC,SELL,3399.0,2.0,2024-01-01T00:00:25",
    "BTC-XRP,SELL,8.5e-05,500.0,2024-01-01T00:00:30",
    "USD-ETH,SELL,91.0,1.0,2024-01-01T00:00:39",
]
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def trades(spark):
    lines = spark.createDataFrame([(v, T0) for v in LINES], "value string, received_at timestamp")
    return trades_from_lines(lines).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_top_markets(trades, spark):
    got = [tuple(r) for r in activity.top_markets(trades).collect()]
    assert got == [("USD-BTC", 5), ("BTC-XRP", 3), ("USD-ETH", 2)]
    first_batch = trades.limit(0).unionByName(
        trades.where("ts < timestamp'2024-01-01 00:00:20'"))
    assert [tuple(r) for r in activity.top_markets(first_batch).collect()] == [
        ("USD-BTC", 3), ("BTC-XRP", 2), ("USD-ETH", 1)]


def test_side_ranking(trades):
    assert [tuple(r) for r in activity.side_ranking(trades).collect()] == [("SELL", 6), ("BUY", 4)]


def test_top_price_levels(trades):
    got = [tuple(r) for r in activity.top_price_levels(trades, "USD-BTC").collect()]
    assert got == [("USD-BTC", "BUY", Decimal("3400.5"), 2), ("USD-BTC", "BUY", Decimal("3401"), 1),
                   ("USD-BTC", "SELL", Decimal("3399"), 2)]
    assert activity.top_price_levels(trades, "usd-btc").count() == 0


def test_top_market_sides(trades):
    got = [tuple(r) for r in activity.top_market_sides(trades).collect()]
    assert got == [("BTC-XRP", "SELL", 3), ("USD-BTC", "BUY", 3), ("USD-BTC", "SELL", 2),
                   ("USD-ETH", "BUY", 1), ("USD-ETH", "SELL", 1)]


def test_intervals(trades):
    trend = rows(intervals.side_trend(trades), "window_start", "buy_ops", "sell_ops", "trend")
    assert trend == [(dt.datetime(2024, 1, 1, 0, 0, 0), 3, 3, "TIE"),
                     (dt.datetime(2024, 1, 1, 0, 0, 20), 1, 3, "SELL")]
    alerts = rows(intervals.selloff_alert(trades, min_ops=2), "window_start", "market", "num_ops",
                  "sell_ops")
    assert alerts == [(dt.datetime(2024, 1, 1, 0, 0, 0), "BTC-XRP", 2, 2)]
    running = rows(intervals.running_counts(trades), "market", "window_start", "total_ops")
    assert running[-2:] == [("USD-ETH", dt.datetime(2024, 1, 1, 0, 0, 0), 1),
                            ("USD-ETH", dt.datetime(2024, 1, 1, 0, 0, 20), 2)]
    candles = rows(intervals.price_candles(trades), "market", "window_start", "open", "close")
    assert ("USD-BTC", dt.datetime(2024, 1, 1), Decimal("3400.5"), Decimal("3399")) in candles


def test_watchlist_scan_and_semi_join(spark, trades):
    raw = ["USD-BTC\r", "BTC-XRP\r", "\r", "USD-BTC\r", "ETH-ADA\r", "", "usd-btc"]
    wl = spark.createDataFrame(list(enumerate(raw, start=1)), "line_no long, line string")
    listed = watchlist_scan(wl)
    assert rows(listed, "market", "first_line") == [("BTC-XRP", 2), ("ETH-ADA", 5), ("USD-BTC", 1),
                                                    ("usd-btc", 7)]
    assert listed_trade_history(trades, listed).count() == 8


def test_key_projection_and_filters(trades):
    assert activity.project_trade_keys(trades, "market_side").columns == ["market", "side"]
    assert activity.filter_market(trades, "USD-BTC").count() == 5
    assert activity.filter_side(activity.filter_market(trades, "USD-BTC"), "SELL").count() == 2
    assert activity.filter_market(trades, "usd-btc").count() == 0


def test_watchlist_text_file_with_crlf(spark, scratch):
    from tradeflow.sources.watchlist import read_watchlist_file
    path = f"{scratch}/markets.txt"
    with open(path, "wb") as f:
        f.write(b"USD-BTC\r\nBTC-XRP\r\n\r\nUSD-BTC\r\nETH-ADA\r\n")
    listed = watchlist_scan(read_watchlist_file(spark, path))
    assert sorted(r["market"] for r in listed.collect()) == ["BTC-XRP", "ETH-ADA", "USD-BTC"]
