"""Daily figures per market over the stored history and the live line stream.

A day's range, first and last trade, volume and count come from one summary row
per market and day. The history is summarised once, at the first start. Spark's
streaming state keeps the summaries of the stream, and each micro-batch appends
only the days that it changed, however late their trades are. The table view
merges both and compares each day with the market's day before, so a late trade
corrects its own day and the change of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.parsing import utc_day
from tradeflow.sources import store
from tradeflow.streaming.live import LiveJob, current_totals, start_totals_table
from tradeflow.streaming.ticker import merged_summaries, summaries

KEYS = ["market", "day"]
SUMMARY = ["first", "last", "high", "low", "total_qty", "num_ops"]


def day_summaries(trades: DataFrame) -> DataFrame:
    """One summary per market and UTC day of trades with time, price and quantity."""
    whole = trades.dropna(subset=["ts", "price", "quantity"])
    return summaries(whole.withColumn("day", utc_day(F.col("ts"))), *KEYS)


def figures(days: DataFrame) -> DataFrame:
    """Daily figures from one summary per market and day.

    change compares a day's close with that of the market's latest earlier day;
    it is null without one, or if that close is 0.
    """
    close = F.col("last.price")
    before = F.lag(close).over(Window.partitionBy("market").orderBy("day"))
    change = F.when(F.col("_before") != 0, (close - F.col("_before")).cast("double") / F.col("_before").cast("double"))
    return days.withColumn("_before", before).select(
        "day", "market", F.col("first.price").alias("open"), "high", "low", close.alias("close"), "total_qty", "num_ops",
        change.alias("change"))


def live_daily_figures(lines: DataFrame, out: str, history: DataFrame, **kw) -> LiveJob:
    """Keep daily figures per market that start from the history and follow the stream.

    Repeated trades count once per copy, also where history and stream overlap.
    Rejected lines go to ``out/quarantine``. ``current_figures`` reads the table.
    """
    spark = history.sparkSession
    if store.latest_version(spark, f"{out}/history") is None:
        store.replace(spark, day_summaries(history), f"{out}/history")
    return start_totals_table(lines, day_summaries, KEYS, out, **kw)


def current_figures(spark: SparkSession, out: str) -> DataFrame:
    """The table of live_daily_figures as of its newest micro-batch."""
    days = store.read_latest(spark, f"{out}/history")
    if store.read_if_there(spark, f"{out}/changes") is not None:
        days = days.unionByName(current_totals(spark, out, KEYS, *SUMMARY))
    return figures(merged_summaries(days, *KEYS))
