"""Activity per tumbling interval of trade time.

Intervals are [start, start + length) aligned to 1970-01-01T00:00:00 UTC and
computed with integer arithmetic on epoch microseconds, so results do not
depend on the session zone. Trades without a time are left out.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.labels import side_balance
from tradeflow.functions.parsing import interval_start
from tradeflow.operators.scan import running_aggregate

INTERVAL_SECONDS = 20
SECONDS_PER_DAY = 86_400


def _timed(trades: DataFrame, seconds: int) -> DataFrame:
    return (trades.where(F.col("ts").isNotNull())
            .withColumn("window_start", interval_start(F.col("ts"), seconds)))


def interval_counts(trades: DataFrame, seconds: int = INTERVAL_SECONDS,
                    keys: tuple[str, ...] = ("market",)) -> DataFrame:
    """(window_start, *keys, num_ops) for intervals in which a key traded."""
    return (_timed(trades, seconds).groupBy("window_start", *keys)
            .agg(F.count(F.lit(1)).alias("num_ops")))


def running_counts(trades: DataFrame, seconds: int = INTERVAL_SECONDS,
                   keys: tuple[str, ...] = ("market",)) -> DataFrame:
    """(window_start, *keys, num_ops, total_ops): each interval's count and the
    key's running total up to and including it, the history form of the live
    since-start totals. The running sum is blocked by UTC day."""
    counts = interval_counts(trades, seconds, keys)
    day = F.floor(F.unix_seconds(F.col("window_start")) / SECONDS_PER_DAY)
    return (running_aggregate(counts, list(keys), "window_start", "num_ops", "total_ops",
                              block=day, how="sum", inclusive=True)
            .select("window_start", *keys, "num_ops",
                    F.col("total_ops").cast("long").alias("total_ops")))


def side_trend(trades: DataFrame, seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """(window_start, buy_ops, sell_ops, trend) over all markets; trend is BUY,
    SELL or TIE by exact side counts."""
    counts = (_timed(trades, seconds).groupBy("window_start")
              .agg(F.count_if(F.col("side") == "BUY").alias("buy_ops"),
                   F.count_if(F.col("side") == "SELL").alias("sell_ops")))
    return counts.withColumn("trend", side_balance(F.col("buy_ops"), F.col("sell_ops")))


def is_selloff(num_ops, sell_ops, min_ops: int, min_share: float):
    """At least min_ops trades of which at least min_share are sells, compared
    exactly in decimal arithmetic."""
    share = F.lit(str(min_share)).cast("decimal(10,6)")
    return (num_ops >= min_ops) & (sell_ops.cast("decimal(20,0)") >= share * num_ops)


def selloff_alert(trades: DataFrame, seconds: int = INTERVAL_SECONDS, min_ops: int = 5,
                  min_share: float = 0.7) -> DataFrame:
    """(window_start, market, num_ops, sell_ops) for market intervals where
    many start selling."""
    counts = (_timed(trades, seconds).groupBy("window_start", "market")
              .agg(F.count(F.lit(1)).alias("num_ops"),
                   F.count_if(F.col("side") == "SELL").alias("sell_ops")))
    return counts.where(is_selloff(F.col("num_ops"), F.col("sell_ops"), min_ops, min_share))


def price_candles(trades: DataFrame, seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """Open, high, low, close and trade count per market and interval.

    Open is the price of the earliest trade (least price among equal times),
    close the price of the latest (greatest price among equal times).
    """
    priced = _timed(trades.where(F.col("price").isNotNull()), seconds)
    order = F.struct(F.col("ts"), F.col("price"))
    return (priced.groupBy("window_start", "market")
            .agg(F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"),
                 F.count(F.lit(1)).alias("num_ops")))


def with_previous_close(closes: DataFrame) -> DataFrame:
    """Add prev_close to (market, window_start, close): the close of the market's
    latest earlier interval, null for its first.

    The latest earlier row is a running maximum, blocked by UTC day, so a market
    that trades all the time isn't scanned by one task.
    """
    rows = closes.withColumn("_at", F.struct("window_start", "close"))
    day = F.floor(F.unix_seconds("window_start") / SECONDS_PER_DAY)
    earlier = running_aggregate(rows, ["market"], "window_start", "_at", "_earlier", day, how="max", inclusive=False)
    return earlier.withColumn("prev_close", F.col("_earlier.close")).drop("_at", "_earlier")


def price_jumps(closes: DataFrame, min_move: Decimal = Decimal("0.02")) -> DataFrame:
    """(window_start, market, prev_close, close, change) where close is at least
    min_move of a positive prev_close above or below it, compared exactly."""
    close, before = F.col("close"), F.col("prev_close")
    moved = close - before
    return (closes.where((before > 0) & (F.abs(moved) >= before * F.lit(min_move)))
            .select("window_start", "market", "prev_close", "close",
                    (moved.cast("double") / before.cast("double")).alias("change")))
