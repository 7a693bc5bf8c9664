"""Watchlist coverage: which trades belong to listed markets and which not.

Listed market tables hold one row per market name; they are broadcast only
behind a size check (joins.broadcast_if_small). Trades are aggregated per
market before any join, so joins see one row per market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.joins import broadcast_if_small, exclude, restrict_to


def listed_trade_history(trades: DataFrame, listed: DataFrame) -> DataFrame:
    """Trades whose market equals a listed market exactly (left semi join)."""
    return restrict_to(trades, listed, "market")


def _per_market(trades: DataFrame) -> DataFrame:
    return trades.groupBy("market").agg(F.count(F.lit(1)).alias("num_ops"),
                                        F.max("ts").alias("last_ts"))


def watchlist_coverage(trades: DataFrame, listed: DataFrame) -> DataFrame:
    """(market, num_ops, last_ts) for every listed market, 0 / null if it
    never traded."""
    markets = broadcast_if_small(listed.select("market").distinct())
    return (_per_market(trades).join(markets, on="market", how="right")
            .select("market", F.coalesce("num_ops", F.lit(0).cast("long")).alias("num_ops"),
                    "last_ts"))


def unlisted_market_trades(trades: DataFrame, listed: DataFrame) -> DataFrame:
    """(market, num_ops) for traded markets that are not listed."""
    counts = trades.groupBy("market").agg(F.count(F.lit(1)).alias("num_ops"))
    return exclude(counts, listed, "market")
