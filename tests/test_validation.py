"""Line validation rules, on small lines built here (all made up)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tradeflow.operators.validation import validate_lines
from tradeflow.sources.archive import encode_trade_lines

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _validate(spark, values):
    lines = spark.createDataFrame([(v, T0) for v in values], "value string, received_at timestamp")
    return {r["value"]: r for r in validate_lines(lines).collect()}


def test_reasons_follow_rule_order(spark):
    rows = _validate(spark, [
        "",
        "USD-BTC,BUY",
        ",BUY,1,1,2024-01-01T00:00:00",
        "USD-BTC,,1,1,2024-01-01T00:00:00",
        "USD-BTC,BUY,None,1,2024-01-01T00:00:00",
        "USD-BTC,BUY,1,1e+10,2024-01-01T00:00:00",
        "USD-BTC,BUY,1,1,2024",
        "USD-BTC,BUY,1,1,2024-02-30T00:00:00",
        "USD-BTC,BUY,1,1,2024-01-01T00:00:00.1234567",
        "USD-BTC,BUY, 1,1,2024-01-01T00:00:00",
        "USD-BTC,BUY,None,None,2024",
        "<html><body>junk without commas</body></html>",
    ])
    assert rows[""]["reason"] == "too_few_fields"
    assert rows["USD-BTC,BUY"]["reason"] == "too_few_fields"
    assert rows[",BUY,1,1,2024-01-01T00:00:00"]["reason"] == "missing_key"
    assert rows["USD-BTC,,1,1,2024-01-01T00:00:00"]["reason"] == "missing_key"
    assert rows["USD-BTC,BUY,None,1,2024-01-01T00:00:00"]["reason"] == "bad_price"
    assert rows["USD-BTC,BUY,1,1e+10,2024-01-01T00:00:00"]["reason"] == "bad_quantity"
    assert rows["USD-BTC,BUY,1,1,2024"]["reason"] == "bad_timestamp"
    assert rows["USD-BTC,BUY,1,1,2024-02-30T00:00:00"]["reason"] == "bad_timestamp"
    assert rows["USD-BTC,BUY,1,1,2024-01-01T00:00:00.1234567"]["reason"] == "bad_timestamp"
    assert rows["USD-BTC,BUY, 1,1,2024-01-01T00:00:00"]["reason"] == "bad_price"
    assert rows["USD-BTC,BUY,None,None,2024"]["reason"] == "bad_price"
    assert rows["<html><body>junk without commas</body></html>"]["reason"] == "too_few_fields"
    for r in rows.values():
        assert r["market"] is None and r["price"] is None and r["ts"] is None


def test_accepted_lines_are_typed(spark):
    rows = _validate(spark, [
        "USD-BTC,BUY,1,1,2024-01-01T00:00:00,x",
        "USD-BTC,BUY,1.00,1e0,2024-01-01T00:00:00.5",
        "USD-BTC,buy,1.046e-05,0.000000015,2024-01-01T00:00:04.121",
    ])
    extra = rows["USD-BTC,BUY,1,1,2024-01-01T00:00:00,x"]
    assert extra["reason"] is None and extra["price"] == Decimal("1")
    same = rows["USD-BTC,BUY,1.00,1e0,2024-01-01T00:00:00.5"]
    assert same["price"] == Decimal("1") and same["quantity"] == Decimal("1")
    assert same["ts"] == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)
    small = rows["USD-BTC,buy,1.046e-05,0.000000015,2024-01-01T00:00:04.121"]
    assert small["side"] == "buy"
    assert small["price"] == Decimal("0.00001046")
    assert small["quantity"] == Decimal("0.00000002")  # rounded half-up


def test_export_then_validate_round_trip(spark):
    trades = spark.createDataFrame([
        ("USD-BTC", "BUY", Decimal("3400.5"), Decimal("0.5"), dt.datetime(2024, 1, 1, 0, 0, 1, 123000, tzinfo=dt.timezone.utc)),
        ("BTC-XRP", "SELL", Decimal("0.00001046"), Decimal("1000"), dt.datetime(2024, 1, 1, 0, 0, 12, tzinfo=dt.timezone.utc)),
        ("BTC-XRP", "SELL", Decimal("0.00001046"), Decimal("1000"), dt.datetime(2024, 1, 1, 0, 0, 12, tzinfo=dt.timezone.utc)),
        ("USD-ETH", None, Decimal("1"), Decimal("1"), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)),
    ], "market string, side string, price decimal(18,8), quantity decimal(18,8), ts timestamp")
    lines = encode_trade_lines(trades)
    values = sorted(r["value"] for r in lines.collect())
    assert "BTC-XRP,SELL,0.00001046,1000.00000000,2024-01-01T00:00:12.000" in values
    assert len(values) == 3
    back = validate_lines(lines.withColumn("received_at", F.current_timestamp()))
    got = sorted(tuple(r) for r in back.select("market", "side", "price", "quantity", "ts").collect())
    want = sorted(tuple(r) for r in trades.dropna().collect())
    assert got == want
