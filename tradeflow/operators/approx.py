"""Approximate statistics with stated error bounds.

- Quantiles: Spark's Greenwald-Khanna sketch (percentile_approx) returns an
  observed value whose rank error is at most n / accuracy.
- Distinct price levels: exact, from one scan combined per price first.
- Frequent levels: Misra-Gries counters (mergeable summaries), used by the
  bounded-memory live price-level job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


QUANTILE_ACCURACY = 10_000


def approx_price_quantiles(trades: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(market, p50, p90, num_ops) over priced trades; rank error <= n/accuracy."""
    priced = trades.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (priced.groupBy("market")
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("num_ops"))
            .select("market", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    "num_ops"))


def approx_distinct_price_levels(trades: DataFrame) -> DataFrame:
    """(market, op, approx_levels): distinct decimal prices per market and side.

    Trades are first combined per price, which spreads a busy market over all
    tasks; counting what is left is exact and needs no sketch.
    """
    levels = trades.where(F.col("side").isNotNull() & F.col("price").isNotNull())
    return (levels.groupBy("market", F.col("side").alias("op"), "price").agg(F.lit(1).alias("_one"))
            .groupBy("market", "op").agg(F.count("*").alias("approx_levels")))


def misra_gries_merge(counters: DataFrame, keys: list[str], item: str, count: str,
                      k: int) -> DataFrame:
    """Merge Misra-Gries counter sets (union of rows) into at most k counters
    per key group.

    Counts of equal items are added; then the (k+1)-th largest count of the
    group is subtracted from every counter. Counters that reach 0 stay, so that
    equally frequent items still leave some.
    Each estimate undercounts the true count by at most n/(k+1), n being all
    items the group has seen, and merging keeps that bound.
    """
    summed = counters.groupBy(*keys, item).agg(F.sum(count).alias(count))
    w = Window.partitionBy(*keys).orderBy(F.desc(count), F.asc(item))
    ranked = summed.withColumn("_rk", F.row_number().over(w))
    cut = (ranked.where(F.col("_rk") == k + 1)
           .select(*keys, F.col(count).alias("_cut")))
    return (ranked.where(F.col("_rk") <= k).join(cut, on=keys, how="left")
            .select(*keys, item,
                    F.greatest(F.col(count) - F.coalesce("_cut", F.lit(0)), F.lit(0)).cast("long").alias(count)))
