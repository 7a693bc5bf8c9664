"""Trade counts and rankings: the four activity questions and their variants.

Counts are partial-plus-final hash aggregations: a hot market is combined
map-side before the shuffle, so no task ever holds one market's trades.
Rankings run over the (small) count tables. Identical trades each count.
Ties break by the group key ascending, in binary string order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.parsing import utc_day

SIDES = ("BUY", "SELL")


# The group keys of the four activity questions.
KEY_SETS = {
    "market": ("market",),
    "side": ("side",),
    "market_side": ("market", "side"),
    "market_side_price": ("market", "side", "price"),
}


def project_trade_keys(trades: DataFrame, keys: str) -> DataFrame:
    """Keep only the columns of one of the four group key sets."""
    return trades.select(*KEY_SETS[keys])


def filter_market(trades: DataFrame, market: str) -> DataFrame:
    """Trades of one market, matched exactly (case and spaces count)."""
    return trades.where(F.col("market") == F.lit(market))


def filter_side(df: DataFrame, side: str, column: str = "side") -> DataFrame:
    """Rows whose side is exactly the given value (BUY or SELL)."""
    return df.where(F.col(column) == F.lit(side))


def count_by_market(trades: DataFrame) -> DataFrame:
    """(market, num_operations): trades per market."""
    return trades.groupBy("market").agg(F.count(F.lit(1)).alias("num_operations"))


def top_markets(trades: DataFrame, n: int = 10) -> DataFrame:
    """The n markets with the most trades, busiest first."""
    return (count_by_market(trades)
            .orderBy(F.desc("num_operations"), F.asc("market"))
            .limit(n))


def count_by_side(trades: DataFrame) -> DataFrame:
    """(operation_type, count_operation) over all markets; any non-null side
    value, case kept, is its own group."""
    return (trades.where(F.col("side").isNotNull())
            .groupBy(F.col("side").alias("operation_type"))
            .agg(F.count(F.lit(1)).alias("count_operation")))


def side_ranking(trades: DataFrame) -> DataFrame:
    """All sides by descending trade count."""
    return count_by_side(trades).orderBy(F.desc("count_operation"), F.asc("operation_type"))


def count_by_market_side(trades: DataFrame) -> DataFrame:
    """(market, op, num_ops) for every market and non-null side."""
    return (trades.where(F.col("side").isNotNull())
            .groupBy("market", F.col("side").alias("op"))
            .agg(F.count(F.lit(1)).alias("num_ops")))


def top_market_sides(trades: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest (market, side) pairs overall; a market may appear twice."""
    return (count_by_market_side(trades)
            .orderBy(F.desc("num_ops"), F.asc("market"), F.asc("op"))
            .limit(n))


def count_by_price_level(trades: DataFrame) -> DataFrame:
    """(market, op, price, num_ops): trades per market, side and decimal price
    level, so 1 and 1.00 are one level."""
    return (trades.where(F.col("side").isNotNull() & F.col("price").isNotNull())
            .groupBy("market", F.col("side").alias("op"), "price")
            .agg(F.count(F.lit(1)).alias("num_ops")))


def _buy_sell_levels(trades: DataFrame) -> DataFrame:
    return count_by_price_level(trades.where(F.col("side").isin(*SIDES)))


def rank_levels(levels: DataFrame, n: int) -> DataFrame:
    """Keep each (market, op)'s n most frequent levels, ties by price."""
    w = Window.partitionBy("market", "op").orderBy(F.desc("num_ops"), F.asc("price"))
    return levels.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_price_levels(trades: DataFrame, market: str, n: int = 5) -> DataFrame:
    """One market's n most frequent BUY prices and n most frequent SELL prices.

    The market filter runs before the aggregation (and reaches the Parquet
    scan); ranking needs one small window per side.
    """
    return (rank_levels(_buy_sell_levels(filter_market(trades, market)), n)
            .select("market", "op", "price", "num_ops")
            .orderBy("op", F.desc("num_ops"), "price"))


def top_price_levels_all(trades: DataFrame, n: int = 5) -> DataFrame:
    """Every market's n most frequent BUY and SELL price levels, with rank."""
    return (rank_levels(_buy_sell_levels(trades), n)
            .select("market", "op", "price", "num_ops", F.col("rank").cast("int")))


def top_markets_by_day(trades: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest markets of each UTC day, rank 1..n, ties by market."""
    daily = (trades.where(F.col("ts").isNotNull())
             .groupBy(utc_day(F.col("ts")).alias("day"), "market")
             .agg(F.count(F.lit(1)).alias("num_ops")))
    w = Window.partitionBy("day").orderBy(F.desc("num_ops"), F.asc("market"))
    return (daily.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))
