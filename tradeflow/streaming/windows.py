"""Live activity per 20-second interval of trade time, emitted once closed.

Trades carry a watermark on trade time: a window is appended to the output
once the watermark (greatest trade time seen minus the allowed delay) passes
its end, and never changes afterwards. Trades that arrive after their window
closed are dropped by Spark; with a one-day delay these are trades more than
a day older than lines already received.

A stream has no end, so windows still open when the input stops stay in the
query's state. ``final_windows`` finishes a stopped job: the emitted windows
plus the open ones, read from the state store of the checkpoint (Spark's
state data source) rather than recomputed from input.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeflow.functions.labels import side_balance
from tradeflow.functions.parsing import MICROS_PER_DAY
from tradeflow.operators.intervals import is_selloff, price_jumps, with_previous_close
from tradeflow.operators.scan import running_aggregate
from tradeflow.operators.validation import accepted_trades, validate_lines
from tradeflow.sources.store import write_batch
from tradeflow.streaming.live import DEFAULT_TRIGGER, LiveJob, start_batches
from tradeflow.streaming.state import latest_batch, read_batch, save_state, state_before

INTERVAL = "20 seconds"
DEFAULT_DELAY = "1 day"


def _counts_per_window(trades: DataFrame, keys: list[str],
                       counts: dict[str, Column]) -> DataFrame:
    return (trades.groupBy(F.window("ts", INTERVAL).alias("window"), *keys)
            .agg(*[c.alias(name) for name, c in counts.items()]))


def start_windowed(lines: DataFrame, keys: list[str], counts: dict[str, Column], out: str,
                   finish: Callable[[DataFrame], DataFrame] = lambda d: d,
                   delay: str = DEFAULT_DELAY, trigger: dict | None = None) -> LiveJob:
    """Per-interval aggregates appended to ``out/windows`` once each window
    closes.

    ``counts`` maps output names to aggregates (counts, or min/max); ``finish``
    adds derived columns or filters closed windows (it must be row-wise and
    keep the aggregate columns in their declared order: the state store holds
    one aggregation buffer per output in that order, which open_windows reads
    back by position).
    """
    trigger = trigger or DEFAULT_TRIGGER
    trades = accepted_trades(validate_lines(lines)).withWatermark("ts", delay)
    agg = _counts_per_window(trades, keys, counts)
    rows = finish(agg.select(F.col("window.start").alias("window_start"), *keys, *counts))
    q = (rows.writeStream.outputMode("append").trigger(**trigger).format("parquet")
         .option("path", f"{out}/windows")
         .option("checkpointLocation", f"{out}/_checkpoints/windows").start())
    return LiveJob(out, [q])


def open_windows(spark: SparkSession, out: str, keys: list[str], counts: list[str],
                 value_type: str | None = None) -> DataFrame:
    """Windows still held in the job's state (not yet emitted).

    The state value holds one aggregation buffer per output, in order; counts
    are bigint unless ``value_type`` (a struct DDL over ``counts``) says
    otherwise.
    """
    state = spark.read.format("statestore").load(f"{out}/_checkpoints/windows")
    value_type = value_type or "struct<" + ",".join(f"{c}:bigint" for c in counts) + ">"
    expected = [f.dataType for f in T.StructType.fromDDL(value_type[len("struct<"):-1]).fields]
    stored = [f.dataType for f in state.schema["value"].dataType.fields]
    if [t.simpleString() for t in stored] != [t.simpleString() for t in expected]:
        raise ValueError(f"window state holds {stored}, expected {expected}: the aggregates "
                         "must stay in their declared order")
    values = F.col("value").cast(value_type)
    return state.select(F.col("key.window.start").alias("window_start"),
                        *[F.col(f"key.{k}").alias(k) for k in keys],
                        *[values.getField(c).alias(c) for c in counts])


def final_windows(spark: SparkSession, out: str, keys: list[str], counts: list[str],
                  finish: Callable[[DataFrame], DataFrame] = lambda d: d,
                  value_type: str | None = None) -> DataFrame:
    """Every window of a job whose input has ended: emitted plus open ones."""
    emitted = spark.read.parquet(f"{out}/windows")
    return emitted.unionByName(finish(open_windows(spark, out, keys, counts, value_type)))


def _count_all() -> Column:
    return F.count(F.lit(1))


def _count_side(side: str) -> Column:
    return F.count_if(F.col("side") == F.lit(side))


def _with_trend(df: DataFrame) -> DataFrame:
    return df.withColumn("trend", side_balance(F.col("buy_ops"), F.col("sell_ops")))


def _selloffs(min_ops: int, min_share: float) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.where(is_selloff(F.col("num_ops"), F.col("sell_ops"), min_ops, min_share))


def live_interval_counts(lines: DataFrame, out: str, **kw) -> LiveJob:
    """Trades per market per closed 20-second interval."""
    return start_windowed(lines, ["market"], {"num_ops": _count_all()}, out, **kw)


def live_side_trend(lines: DataFrame, out: str, **kw) -> LiveJob:
    """BUY, SELL or TIE per closed 20-second interval over all markets."""
    return start_windowed(lines, [], {"buy_ops": _count_side("BUY"),
                                      "sell_ops": _count_side("SELL")}, out,
                          finish=_with_trend, **kw)


def live_selloff_alert(lines: DataFrame, out: str, min_ops: int = 5, min_share: float = 0.7,
                       **kw) -> LiveJob:
    """Market intervals where many start selling, appended once closed."""
    return start_windowed(lines, ["market"], {"num_ops": _count_all(),
                                              "sell_ops": _count_side("SELL")}, out,
                          finish=_selloffs(min_ops, min_share), **kw)


def _running(counts: DataFrame, before: DataFrame | None) -> DataFrame:
    """Add total_ops, each market's count up to and including the interval,
    going on from its total before."""
    day = F.floor(F.unix_micros("window_start") / MICROS_PER_DAY)
    running = running_aggregate(counts, ["market"], "window_start", "num_ops", "total_ops", day)
    if before is None:
        return running
    earlier = before.select("market", F.col("total_ops").alias("_before"))
    return running.join(earlier, "market", "left").withColumn(
        "total_ops", F.col("total_ops") + F.coalesce("_before", F.lit(0))).drop("_before")


def live_running_counts(lines: DataFrame, out: str, delay: str = DEFAULT_DELAY, trigger: dict | None = None) -> LiveJob:
    """Running total of each market's trades per closed 20-second interval.

    Intervals close in the order of time, so each micro-batch goes on from the
    totals of the one before and its rows in ``out/windows`` never change.
    """
    trades = accepted_trades(validate_lines(lines)).withWatermark("ts", delay)
    counts = _counts_per_window(trades, ["market"], {"num_ops": _count_all()}).select(
        F.col("window.start").alias("window_start"), "market", "num_ops")

    def run(batch: DataFrame, batch_id: int) -> None:
        before = state_before(batch.sparkSession, f"{out}/totals", batch_id)
        write_batch(_running(batch, before), f"{out}/windows", batch_id)
        totals = read_batch(batch.sparkSession, f"{out}/windows", batch_id).select("market", "total_ops")
        if before is not None:
            totals = totals.unionByName(before)
        save_state(totals.groupBy("market").agg(F.max("total_ops").alias("total_ops")), f"{out}/totals", batch_id)

    return start_batches(counts, out, trigger or DEFAULT_TRIGGER, run, "windows")


def final_running_counts(spark: SparkSession, out: str) -> DataFrame:
    """Every interval of a job whose input has ended: emitted plus open ones."""
    emitted = spark.read.parquet(f"{out}/windows").drop("batch_id")
    totals = emitted.groupBy("market").agg(F.max("total_ops").alias("total_ops"))
    return emitted.unionByName(_running(open_windows(spark, out, ["market"], ["num_ops"]), totals))


def final_interval_counts(spark: SparkSession, out: str) -> DataFrame:
    return final_windows(spark, out, ["market"], ["num_ops"])


def final_side_trend(spark: SparkSession, out: str) -> DataFrame:
    return final_windows(spark, out, [], ["buy_ops", "sell_ops"], _with_trend)


def final_selloff_alerts(spark: SparkSession, out: str, min_ops: int = 5,
                         min_share: float = 0.7) -> DataFrame:
    return final_windows(spark, out, ["market"], ["num_ops", "sell_ops"],
                         _selloffs(min_ops, min_share))


_TS_PRICE = "struct<ts:timestamp,price:decimal(18,8)>"
_CANDLE_STATE = (f"struct<_first:{_TS_PRICE},_last:{_TS_PRICE},high:decimal(18,8),"
                 "low:decimal(18,8),num_ops:bigint>")


def _candle_columns(df: DataFrame) -> DataFrame:
    return df.select("window_start", "market", F.col("_first.price").alias("open"), "high",
                     "low", F.col("_last.price").alias("close"), "num_ops")


def live_price_candles(lines: DataFrame, out: str, **kw) -> LiveJob:
    """Open, high, low, close and trade count per market and closed 20-second
    interval. Open is the earliest trade (least price among equal times),
    close the latest (greatest price among equal times): the minimum and
    maximum of (ts, price). The sink keeps those raw aggregates;
    final_price_candles shapes them."""
    point = F.struct(F.col("ts"), F.col("price"))
    return start_windowed(lines, ["market"], {"_first": F.min(point), "_last": F.max(point),
                                              "high": F.max("price"), "low": F.min("price"),
                                              "num_ops": _count_all()}, out, **kw)


def final_price_candles(spark: SparkSession, out: str) -> DataFrame:
    """Every candle of a job whose input has ended."""
    return _candle_columns(final_windows(spark, out, ["market"],
                                         ["_first", "_last", "high", "low", "num_ops"],
                                         value_type=_CANDLE_STATE))


def _following(closes: DataFrame, before: DataFrame | None) -> DataFrame:
    """Add prev_close to closes, going on from each market's latest close before."""
    rows = closes.withColumn("_new", F.lit(True))
    if before is not None:
        rows = rows.unionByName(before.withColumn("_new", F.lit(False)))
    return with_previous_close(rows).where("_new").drop("_new")


def live_price_jump_alert(lines: DataFrame, out: str, min_move: Decimal = Decimal("0.02"), delay: str = DEFAULT_DELAY,
                          trigger: dict | None = None) -> LiveJob:
    """Warn when a market's price moves by min_move or more between two traded intervals.

    An interval's price is that of its latest trade, the greatest among equal
    times. Intervals close in the order of time, so an alert in ``out/alerts`` is
    appended once and never changes. ``out/closes`` keeps the closed intervals,
    ``out/latest`` each market's last one for the next micro-batch.
    """
    trades = accepted_trades(validate_lines(lines)).withWatermark("ts", delay)
    closes = _counts_per_window(trades, ["market"], {"_last": F.max(F.struct("ts", "price"))}).select(
        F.col("window.start").alias("window_start"), "market", F.col("_last.price").alias("close"))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = state_before(spark, f"{out}/latest", batch_id)
        write_batch(_following(batch, before), f"{out}/closes", batch_id)
        closed = read_batch(spark, f"{out}/closes", batch_id)
        write_batch(price_jumps(closed, min_move), f"{out}/alerts", batch_id)
        latest = closed.drop("prev_close")
        if before is not None:
            latest = latest.unionByName(before)
        newest = F.max(F.struct("window_start", "close")).alias("_at")
        save_state(latest.groupBy("market").agg(newest).select("market", "_at.*"), f"{out}/latest", batch_id)

    return start_batches(closes, out, trigger or DEFAULT_TRIGGER, run, "windows")


def final_price_jumps(spark: SparkSession, out: str, min_move: Decimal = Decimal("0.02")) -> DataFrame:
    """Every alert of a job whose input has ended: appended ones and those of open intervals."""
    emitted = spark.read.parquet(f"{out}/alerts").drop("batch_id")
    still_open = open_windows(spark, out, ["market"], ["_last"], f"struct<_last:{_TS_PRICE}>").select(
        "window_start", "market", F.col("_last.price").alias("close"))
    latest = latest_batch(spark, f"{out}/latest").drop("batch_id")
    return emitted.unionByName(price_jumps(_following(still_open, latest), min_move))
