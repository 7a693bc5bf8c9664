"""Each market's last price, change, range and volume over a moving time span.

The span ends at the latest arrival of any line and begins a fixed time before.
Prices that leave the span can't be taken back out of a maximum, so trades are
kept by the hour of their trade time: one summary row per market and hour, and
the trades themselves in a folder per hour. A snapshot takes whole hours from the
summaries and opens only the two hours that the span cuts. Hours before the span
leave the state and are never read again. So a micro-batch costs its own trades,
at most two hours of earlier ones and a row per market and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators.validation import TRADE_COLUMNS, rejected_lines, validate_lines
from tradeflow.schemas import VOLUME
from tradeflow.sources.store import write_batch
from tradeflow.streaming.live import DEFAULT_TRIGGER, LiveJob, start_batches
from tradeflow.streaming.state import batch_time_column, read_batch, save_state, state_before

HOUR = 3600
SPAN_HOURS = 24


def _hour(ts: Column) -> Column:
    """Hours since 1970 in UTC."""
    return F.floor(F.unix_micros(ts) / (HOUR * 1_000_000)).cast("long")


def summaries(trades: DataFrame, *keys: str) -> DataFrame:
    """First and last (ts, price), range, volume and number of trades per key.

    Of trades at one time, first takes the least price and last the greatest.
    """
    point = F.struct("ts", "price")
    return trades.groupBy(*keys).agg(
        F.min(point).alias("first"), F.max(point).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.sum("quantity").cast(VOLUME).alias("total_qty"), F.count(F.lit(1)).alias("num_ops"))


def merged_summaries(parts: DataFrame, *keys: str) -> DataFrame:
    """Summaries of several sets of trades as one per key."""
    return parts.groupBy(*keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("total_qty").cast(VOLUME).alias("total_qty"), F.sum("num_ops").alias("num_ops"))


def ticker(summary: DataFrame) -> DataFrame:
    """Ticker columns from one summary row per market."""
    last, first = F.col("last.price"), F.col("first.price")
    change = F.when(first != 0, (last - first).cast("double") / first.cast("double"))
    return summary.select("market", last.alias("last_price"), first.alias("open_price"), change.alias("change"), "high", "low",
                          "total_qty", "num_ops")


def _trades_of(spark: SparkSession, out: str, hours: list[int]) -> DataFrame:
    return spark.read.option("basePath", f"{out}/hours").parquet(*[f"{out}/hours/hour={hour}" for hour in hours])


def latest_ticker(spark: SparkSession, out: str) -> DataFrame:
    """The ticker after the newest micro-batch; it may have no rows."""
    newest = spark.read.parquet(f"{out}/state").agg(F.max("batch_id")).first()[0]
    return read_batch(spark, f"{out}/snapshots", newest)


def live_market_ticker(lines: DataFrame, out: str, hours: int = SPAN_HOURS, trigger: dict | None = None) -> LiveJob:
    """Publish every market's ticker over the latest hours in ``out/snapshots``.

    Trades count while their time is later than now minus the span and not later
    than now, however late they arrive; now is the latest arrival of any line.
    Rejected lines go to ``out/quarantine``.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(rejected_lines(batch), f"{out}/quarantine", batch_id)
        saved = state_before(spark, f"{out}/state", batch_id)
        latest = [df.agg(F.max(F.unix_micros(c))).first()[0] for df, c in ((batch, "received_at"), (saved, "now")) if df is not None]
        if not any(t is not None for t in latest):
            return
        now_us = max(t for t in latest if t is not None)
        now, start = F.timestamp_micros(F.lit(now_us)), F.timestamp_micros(F.lit(now_us - hours * HOUR * 1_000_000))
        now_hour, start_hour = now_us // (HOUR * 1_000_000), now_us // (HOUR * 1_000_000) - hours

        # Only this micro-batch's own part of each hour is written, or replaced by a replay.
        fresh = batch.where(F.col("reason").isNull() & (F.col("ts") > start)).select(
            *TRADE_COLUMNS, _hour(F.col("ts")).alias("hour"), F.lit(batch_id).alias("batch"))
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch")
         .parquet(f"{out}/hours"))
        parts = summaries(fresh, "market", "hour")
        if saved is not None:
            parts = parts.unionByName(saved.where(F.col("market").isNotNull() & (F.col("hour") >= start_hour)).drop("now"))
        # A row without a market keeps the time if there are no trades.
        state = merged_summaries(parts, "market", "hour").withColumn("now", now)
        clock = spark.range(1).select(now.alias("now"))
        save_state(state.unionByName(clock, allowMissingColumns=True), f"{out}/state", batch_id)

        state = read_batch(spark, f"{out}/state", batch_id).where("market is not null").drop("now")
        within = state.where((F.col("hour") > start_hour) & (F.col("hour") < now_hour))
        cut = [r["hour"] for r in state.where(F.col("hour").isin(start_hour, now_hour)).select("hour").distinct().collect()]
        if cut:
            counted = _trades_of(spark, out, cut).where((F.col("ts") > start) & (F.col("ts") <= now))
            within = within.drop("hour").unionByName(summaries(counted, "market"))
        snapshot = ticker(merged_summaries(within, "market"))
        write_batch(snapshot.withColumn("batch_time", batch_time_column()), f"{out}/snapshots", batch_id)

    return start_batches(validate_lines(lines), out, trigger or DEFAULT_TRIGGER, run)
