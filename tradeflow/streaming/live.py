"""Live jobs over the trade line stream.

Every job validates lines with the batch rules, so a live result over some
lines equals the batch result over the same lines. Totals since start are
Spark streaming aggregations (state in the checkpoint, never expired):

- rankings run in complete mode; each micro-batch's full totals are ranked
  in ``foreachBatch`` and published as a snapshot labelled with the batch time
  (sort and limit on the totals, which stay small: one row per market, side
  or level);
- totals tables run in update mode; each micro-batch appends its changed
  totals, and the table view takes each key's newest total (merge on read).

State that Spark's operators cannot hold (last-n trades, a frequent-items
sketch) is a small batch-numbered table (streaming.state). Rejected lines go
to a quarantine folder. All outputs are idempotent per micro-batch, and
replayable sources with checkpoints make restarts lose and repeat nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.labels import side_balance
from tradeflow.functions.parsing import quote_of
from tradeflow.operators import activity, approx, signals
from tradeflow.operators.validation import accepted_trades, rejected_lines, validate_lines
from tradeflow.schemas import VOLUME
from tradeflow.sources.archive import TradeArchive, encode_trade_lines
from tradeflow.sources import store
from tradeflow.sources.store import write_batch, write_by_outcome
from tradeflow.streaming.state import batch_time_column, latest_batch, read_batch, save_state, state_before

# Live jobs publish every 20 seconds.
DEFAULT_TRIGGER = {"processingTime": "20 seconds"}
# Micro-batches whose changed totals are folded into the base at once.
FOLD_BATCHES = 50
# Counters per side of the frequent-levels sketch: error at most n / 1001.
SKETCH_COUNTERS = 1000


@dataclass
class LiveJob:
    """Running streaming queries of one live job and the folder it writes."""
    out: str
    queries: list[StreamingQuery] = field(default_factory=list)

    def await_termination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def process_all_available(self) -> None:
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()

    def snapshots(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out}/snapshots")

    def latest_snapshot(self, spark: SparkSession) -> DataFrame:
        return latest_batch(spark, f"{self.out}/snapshots")


def _start(df: DataFrame, name: str, out: str, trigger: dict, mode: str,
           batch_fn: Callable | None = None, path: str | None = None,
           fmt: str = "parquet") -> StreamingQuery:
    w = (df.writeStream.outputMode(mode).trigger(**trigger)
         .option("checkpointLocation", f"{out}/_checkpoints/{name}"))
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format(fmt).option("path", path).start()


def start_quarantine(validated: DataFrame, out: str, trigger: dict) -> StreamingQuery:
    """Append rejected lines with their reason to ``out/quarantine``."""
    return _start(rejected_lines(validated), "quarantine", out, trigger, "append",
                  path=f"{out}/quarantine")


def start_ranking(lines: DataFrame, aggregate: Callable[[DataFrame], DataFrame],
                  finish: Callable[[DataFrame], DataFrame], out: str,
                  trigger: dict | None = None, quarantine: bool = True) -> LiveJob:
    """Totals since start (complete mode) ranked into a snapshot per batch.

    ``aggregate`` turns valid trades into totals; ``finish`` ranks a static
    DataFrame of all totals. Snapshots go to ``out/snapshots/batch_id=N``.
    """
    trigger = trigger or DEFAULT_TRIGGER
    validated = validate_lines(lines)
    totals = aggregate(accepted_trades(validated))

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshot = finish(batch).withColumn("batch_time", batch_time_column())
        write_batch(snapshot, f"{out}/snapshots", batch_id)

    job = LiveJob(out, [_start(totals, "totals", out, trigger, "complete", batch_fn=publish)])
    if quarantine:
        job.queries.append(start_quarantine(validated, out, trigger))
    return job


def start_ranking_sql(lines: DataFrame, aggregate: Callable[[DataFrame], DataFrame],
                      view: str, sql: str, out: str, trigger: dict | None = None,
                      quarantine: bool = True) -> LiveJob:
    """Like start_ranking, with the finish step written in SQL: each batch's
    totals are exposed as the temporary view ``view`` and ``sql`` runs over
    it (for example ``SELECT * FROM totals ORDER BY n DESC LIMIT 10``)."""
    def finish(totals: DataFrame) -> DataFrame:
        totals.createOrReplaceTempView(view)
        return totals.sparkSession.sql(sql)
    return start_ranking(lines, aggregate, finish, out, trigger, quarantine)


def live_totals_sql(lines: DataFrame, out: str, question: str, market: str,
                    trigger: dict | None = None, quarantine: bool = True) -> LiveJob:
    """Answer a SQL question about the totals since start after each micro-batch.

    The question may join four views that show the same state:
    num_operations_market (market, num_operations), operation_types
    (operation_type, count_operation), markets_operations (market, op, num_ops)
    and ops_by_market (market, op, price, num_ops), the last for one market.
    One state holds them all: a total per market and side, split by price for
    that market only. Each batch's totals stay in ``out/totals``, answers in
    ``out/snapshots``.
    """
    trigger = trigger or DEFAULT_TRIGGER
    validated = validate_lines(lines)
    level = F.when(F.col("market") == F.lit(market), F.col("price")).alias("price")
    totals = accepted_trades(validated).groupBy("market", F.col("side").alias("op"), level).agg(_count("num_ops"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/totals", batch_id)
        spark = batch.sparkSession
        saved = spark.read.schema(batch.schema).parquet(f"{out}/totals/batch_id={batch_id}")
        total = F.sum("num_ops")
        views = {
            "num_operations_market": saved.groupBy("market").agg(total.alias("num_operations")),
            "operation_types": saved.groupBy(F.col("op").alias("operation_type")).agg(total.alias("count_operation")),
            "markets_operations": saved.groupBy("market", "op").agg(total.alias("num_ops")),
            "ops_by_market": saved.where(F.col("market") == F.lit(market)),
        }
        for name, view in views.items():
            view.createOrReplaceTempView(name)
        write_batch(spark.sql(question).withColumn("batch_time", batch_time_column()), f"{out}/snapshots", batch_id)

    job = LiveJob(out, [_start(totals, "totals", out, trigger, "complete", batch_fn=publish)])
    if quarantine:
        job.queries.append(start_quarantine(validated, out, trigger))
    return job


def _count(alias: str):
    return F.count(F.lit(1)).alias(alias)


def live_top_markets(lines: DataFrame, out: str, n: int = 10, **kw) -> LiveJob:
    """The n markets with the most trades since start."""
    return start_ranking(
        lines, lambda t: t.groupBy("market").agg(_count("num_operations")),
        lambda s: _rank_rows(s, [F.desc("num_operations"), F.asc("market")], n), out, **kw)


def _rank_rows(totals: DataFrame, order: list, n: int | None) -> DataFrame:
    """Totals in ranking order; with n, only the first n, numbered 1..n.

    The limit runs as a per-partition top-n before one small merge, so the
    numbering window only ever sees n rows.
    """
    ordered = totals.orderBy(*order)
    if n is None:
        return ordered
    return ordered.limit(n).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def live_side_ranking(lines: DataFrame, out: str, **kw) -> LiveJob:
    """Trades per side value since start, all sides ranked."""
    return start_ranking(
        lines, lambda t: t.groupBy(F.col("side").alias("operation_type")).agg(_count("count_operation")),
        lambda s: _rank_rows(s, [F.desc("count_operation"), F.asc("operation_type")], None),
        out, **kw)


def live_top_market_sides(lines: DataFrame, out: str, n: int = 10, **kw) -> LiveJob:
    """The n busiest (market, side) pairs since start."""
    return start_ranking(
        lines, lambda t: t.groupBy("market", F.col("side").alias("op")).agg(_count("num_ops")),
        lambda s: _rank_rows(s, [F.desc("num_ops"), F.asc("market"), F.asc("op")], n),
        out, **kw)


def live_top_price_levels(lines: DataFrame, out: str, market: str, n: int = 5, **kw) -> LiveJob:
    """One market's n most frequent BUY and SELL price levels since start.

    Only the market's levels are state; ranking per side is a window over
    the totals in each batch.
    """
    def aggregate(t: DataFrame) -> DataFrame:
        one = t.where((F.col("market") == F.lit(market)) & F.col("side").isin("BUY", "SELL"))
        return one.groupBy("market", F.col("side").alias("op"), "price").agg(_count("num_ops"))

    return start_ranking(lines, aggregate, lambda s: activity.rank_levels(s, n), out, **kw)


def live_average_price(lines: DataFrame, out: str, **kw) -> LiveJob:
    """Unweighted average trade price per market since start."""
    def finish(s: DataFrame) -> DataFrame:
        return s.select("market", (F.col("_sum").cast("double") / F.col("num_ops")).alias("avg_price"),
                        "num_ops")
    return start_ranking(
        lines, lambda t: t.groupBy("market").agg(F.sum("price").alias("_sum"), _count("num_ops")),
        finish, out, **kw)


def live_dominant_side(lines: DataFrame, out: str, **kw) -> LiveJob:
    """Per-market dominant side since start: BUY, SELL or TIE."""
    def aggregate(t: DataFrame) -> DataFrame:
        return t.groupBy("market").agg(F.count_if(F.col("side") == "BUY").alias("buy_ops"),
                                       F.count_if(F.col("side") == "SELL").alias("sell_ops"))

    def finish(s: DataFrame) -> DataFrame:
        return s.withColumn("dominant", side_balance(F.col("buy_ops"), F.col("sell_ops")))
    return start_ranking(lines, aggregate, finish, out, **kw)


def live_side_volume(lines: DataFrame, out: str, **kw) -> LiveJob:
    """Quantity bought and sold per market since start."""
    def aggregate(t: DataFrame) -> DataFrame:
        return t.groupBy("market").agg(
            F.sum(F.when(F.col("side") == "BUY", F.col("quantity"))).alias("buy_qty"),
            F.sum(F.when(F.col("side") == "SELL", F.col("quantity"))).alias("sell_qty"))

    def finish(s: DataFrame) -> DataFrame:
        return s.select("market", *[F.coalesce(c, F.lit(0)).cast(VOLUME).alias(c)
                                    for c in ("buy_qty", "sell_qty")])
    return start_ranking(lines, aggregate, finish, out, **kw)


def live_top_turnover(lines: DataFrame, out: str, n: int = 10, **kw) -> LiveJob:
    """Markets ranked by turnover since start within each quote currency."""
    def aggregate(t: DataFrame) -> DataFrame:
        return t.groupBy("market").agg(signals.turnover_sum().alias("_t"))

    def finish(s: DataFrame) -> DataFrame:
        turnover = s.select(quote_of(F.col("market")).alias("quote"), "market",
                            F.col("_t").cast("double").alias("turnover"))
        return signals.rank_turnover(turnover, n)
    return start_ranking(lines, aggregate, finish, out, **kw)


def start_totals_table(lines: DataFrame, aggregate: Callable[[DataFrame], DataFrame], keys: Sequence[str], out: str,
                       trigger: dict | None = None, quarantine: bool = True) -> LiveJob:
    """Totals since start per key, upserted after each micro-batch.

    ``aggregate`` turns valid trades into one row per key, with any totals.

    Update mode emits only the keys whose total changed; they are appended to
    ``out/changes``. After every FOLD_BATCHES micro-batches the job folds the
    changes into a new base, so a reader never goes through more than two folds
    of them. ``current_totals`` reads the table.
    """
    trigger = trigger or DEFAULT_TRIGGER
    validated = validate_lines(lines)
    totals = aggregate(accepted_trades(validated))
    names = [c for c in totals.columns if c not in keys]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fold = batch_id // FOLD_BATCHES
        write_batch(batch, f"{out}/changes/fold={fold}", batch_id)
        if (batch_id + 1) % FOLD_BATCHES == 0:
            current = current_totals(batch.sparkSession, out, keys, *names)
            store.replace(batch.sparkSession, current.withColumn("fold", F.lit(fold).cast("long")), f"{out}/base")

    job = LiveJob(out, [_start(totals, "totals", out, trigger, "update", batch_fn=upsert)])
    if quarantine:
        job.queries.append(start_quarantine(validated, out, trigger))
    return job


def current_totals(spark: SparkSession, out: str, keys: Sequence[str], *totals: str) -> DataFrame:
    """The totals table of start_totals_table: newest totals per key, from the
    newest base and the folds of changes after it."""
    base = store.read_latest(spark, f"{out}/base")
    folded = -1 if base is None else base.agg(F.max("fold")).first()[0]
    parts = [] if base is None else [base.select(*keys, *totals, F.lit(-1).alias("batch_id"))]
    for fold in (folded + 1, folded + 2):
        changes = store.read_if_there(spark, f"{out}/changes/fold={fold}")
        if changes is not None:
            parts.append(changes.select(*keys, *totals, "batch_id"))
    newest = [F.max_by(F.col(total), F.col("batch_id")).alias(total) for total in totals]
    return reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(*newest)


def live_market_totals(lines: DataFrame, out: str, **kw) -> LiveJob:
    """Trade totals since start for every market, kept as a table."""
    return start_totals_table(lines, lambda t: t.groupBy("market").agg(_count("total_ops")), ["market"], out, **kw)


def live_price_level_counts(lines: DataFrame, out: str, **kw) -> LiveJob:
    """Totals since start per market, side and price level (all markets)."""
    keys = ["market", "op", "price"]
    return start_totals_table(lines, lambda t: t.withColumnRenamed("side", "op").groupBy(*keys).agg(_count("num_ops")),
                              keys, out, **kw)


def start_batch_state(lines: DataFrame, step: Callable[[DataFrame, DataFrame | None], DataFrame],
                      finish: Callable[[DataFrame], DataFrame], out: str,
                      trigger: dict | None = None, initial: DataFrame | None = None) -> LiveJob:
    """A live job whose state is a table rewritten per micro-batch.

    ``step(valid_trades_of_batch, previous_state)`` returns the new state;
    ``finish(state)`` the snapshot. Rejected lines are quarantined. All three
    outputs are written per batch id. ``initial`` is the state before the first
    micro-batch; it is stored at the first start and not read again at later ones.
    """
    if initial is not None and store.latest_version(initial.sparkSession, f"{out}/initial") is None:
        store.replace(initial.sparkSession, initial, f"{out}/initial")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(rejected_lines(batch), f"{out}/quarantine", batch_id)
        previous = state_before(spark, f"{out}/state", batch_id)
        if previous is None and initial is not None:
            previous = store.read_latest(spark, f"{out}/initial")
        save_state(step(accepted_trades(batch), previous), f"{out}/state", batch_id)
        snapshot = finish(read_batch(spark, f"{out}/state", batch_id))
        write_batch(snapshot.withColumn("batch_time", batch_time_column()), f"{out}/snapshots", batch_id)

    return start_batches(validate_lines(lines), out, trigger or DEFAULT_TRIGGER, run)


def market_totals(trades: DataFrame) -> DataFrame:
    """Per market: all trades, buys, sells, and the sum and number of prices."""
    return trades.groupBy("market").agg(
        _count("total_ops"), F.count_if(F.col("side") == "BUY").alias("buy_ops"), F.count_if(F.col("side") == "SELL").alias("sell_ops"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,8)").alias("price_sum"), F.count("price").alias("priced"))


def live_totals_from_history(lines: DataFrame, out: str, history: DataFrame, **kw) -> LiveJob:
    """Totals and average price per market over the stored history and all lines since.

    The history is counted once, at the first start.
    """
    def step(trades: DataFrame, previous: DataFrame) -> DataFrame:
        both = market_totals(trades).unionByName(previous)
        return both.groupBy("market").agg(*[F.sum(c).cast(t).alias(c) for c, t in previous.dtypes if c != "market"])

    def finish(state: DataFrame) -> DataFrame:
        average = F.try_divide(F.col("price_sum").cast("double"), F.col("priced"))
        return state.select("market", "total_ops", "buy_ops", "sell_ops", average.alias("avg_price"))

    return start_batch_state(lines, step, finish, out, initial=market_totals(history), **kw)


def live_watchlist_coverage(lines: DataFrame, out: str, read_listed: Callable[[], DataFrame], **kw) -> LiveJob:
    """Trades and last trade time of every listed market, quiet ones included.

    read_listed() gives the listed markets (market) and is called in every
    micro-batch, so the job follows a list that changes. A market's trades count
    while it is listed; off the list, it keeps its count for a return.
    """
    def step(trades: DataFrame, previous: DataFrame | None) -> DataFrame:
        counts = trades.groupBy("market").agg(_count("num_ops"), F.max("ts").alias("last_ts"))
        listed = read_listed().select("market").distinct().withColumn("listed", F.lit(True))
        state = listed.join(counts, "market", "left").select("market", "num_ops", "last_ts", "listed")
        if previous is not None:
            state = state.unionByName(previous.withColumn("listed", F.lit(False)))
        return state.groupBy("market").agg(F.coalesce(F.sum("num_ops"), F.lit(0)).alias("num_ops"),
                                           F.max("last_ts").alias("last_ts"), F.max("listed").alias("listed"))

    return start_batch_state(lines, step, lambda state: state.where("listed").drop("listed"), out, **kw)


def live_latest_trades(lines: DataFrame, out: str, market: str, n: int = 5, **kw) -> LiveJob:
    """One market's n latest BUY and n latest SELL trades (by trade time).

    State is at most n trades per side: each batch's own latest n per side
    (cut per partition before any shuffle) merged with the previous state.
    """
    cols = ["market", "side", "price", "quantity", "ts"]

    def step(trades: DataFrame, previous: DataFrame | None) -> DataFrame:
        new = trades.select(*cols)
        if previous is not None:
            new = new.unionByName(previous.select(*cols))
        return signals.latest_trades(new, market, n)

    return start_batch_state(lines, step, lambda s: s, out, **kw)


def live_top_price_levels_sketch(lines: DataFrame, out: str, market: str, n: int = 5,
                                 counters: int = SKETCH_COUNTERS, **kw) -> LiveJob:
    """One market's frequent BUY and SELL levels with bounded memory:
    Misra-Gries counters per side.

    State is at most ``counters`` levels per side whatever the number of
    distinct prices; each estimate is below the true count by at most
    n_side / (counters + 1).
    """
    def step(trades: DataFrame, previous: DataFrame | None) -> DataFrame:
        one = trades.where((F.col("market") == F.lit(market)) & F.col("side").isin("BUY", "SELL"))
        counts = one.groupBy(F.col("side").alias("op"), "price").agg(_count("num_ops"))
        if previous is not None:
            counts = counts.unionByName(previous.select("op", "price", "num_ops"))
        return approx.misra_gries_merge(counts, ["op"], "price", "num_ops", counters)

    def finish(state: DataFrame) -> DataFrame:
        ranked = activity.rank_levels(state.withColumn("market", F.lit(market)), n)
        return ranked.select("market", "op", "price", "num_ops")

    return start_batch_state(lines, step, finish, out, **kw)


def live_price_tape(lines: DataFrame, out: str, market: str, trigger: dict | None = None) -> LiveJob:
    """Append every trade of one market (time, side, price) to ``out/tape``;
    rows once written never change; the file sink's log makes restarts exact."""
    trigger = trigger or DEFAULT_TRIGGER
    trades = accepted_trades(validate_lines(lines))
    tape = (trades.where(F.col("market") == F.lit(market))
            .select("market", "ts", F.col("side").alias("op"), "price"))
    return LiveJob(out, [_start(tape, "tape", out, trigger, "append", path=f"{out}/tape")])


def live_line_validation(lines: DataFrame, out: str, trigger: dict | None = None) -> LiveJob:
    """Validate lines continuously, one pass and one write per micro-batch:
    ``out/lines/batch_id=N/kind=trades`` holds typed trades and
    ``kind=quarantine`` the rejects with their reason. A replayed batch
    replaces its own folder."""
    trigger = trigger or DEFAULT_TRIGGER
    validated = validate_lines(lines)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_by_outcome(batch, f"{out}/lines/batch_id={batch_id}")

    return LiveJob(out, [_start(validated, "lines", out, trigger, "append", batch_fn=run)])


def start_batches(df: DataFrame, out: str, trigger: dict, run: Callable[[DataFrame, int], None],
                  name: str = "batches") -> LiveJob:
    """A job that hands every micro-batch to run(batch, batch_id)."""
    return LiveJob(out, [_start(df, name, out, trigger, "append", batch_fn=run)])


def start_csv_archive(lines: DataFrame, archive: TradeArchive, out: str, name: str = "stream",
                      trigger: dict | None = None) -> LiveJob:
    """Add the valid trades of the stream to a CSV archive.

    Each micro-batch is one part, named by the stream and its number, so every
    accepted line is archived once across restarts. Streams that fill one
    archive need different names.
    """
    return start_batches(accepted_trades(validate_lines(lines)), out, trigger or DEFAULT_TRIGGER,
                         lambda batch, batch_id: archive.add(batch, f"{name}-{batch_id}"), "archive")


def start_line_sink(trades: DataFrame, path: str, out: str,
                    trigger: dict | None = None) -> LiveJob:
    """Encode a trade stream as ``market,side,price,quantity,ts`` lines and
    append them to a text folder (exactly once per micro-batch)."""
    trigger = trigger or DEFAULT_TRIGGER
    q = (encode_trade_lines(trades).writeStream.outputMode("append").trigger(**trigger)
         .format("text").option("path", path)
         .option("checkpointLocation", f"{out}/_checkpoints/lines").start())
    return LiveJob(out, [q])
