"""The history feed as streaming jobs over arriving response files.

A micro-batch is judged in two steps. First every response is parsed into a lean
row: its outcome and the times of its valid trades, next to the market's cursor
before it. Then only responses that hold new trades are opened again for them.

One row per market is carried between micro-batches: the cursor and the polls
used so far, as ranges. Every market is asked in every pass, so the ranges stay
few, and a micro-batch costs the same after a year as on the first day. It is
read from the micro-batch before, so a replay after a failure writes the same
rows again. Polls of one micro-batch may come in any order. A poll already used
is a copy and counts once. One that is older than its market's newest, but wasn't
used, arrived out of order and goes to the late_responses table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.functions.parsing import PRICE_SQL_TYPE
from tradeflow.operators import feed
from tradeflow.operators.joins import broadcast_if_small
from tradeflow.schemas import POLLED
from tradeflow.sources.store import write_batch
from tradeflow.sources.tables import read_responses
from tradeflow.streaming.live import DEFAULT_TRIGGER, LiveJob
from tradeflow.streaming.state import batch_time_column, read_batch, save_state, state_before

HEALTH_COUNTS = ("n_responses", *[f"n_{o}" for o in feed.OUTCOMES], "n_rejected", "n_kept")


def read_response_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Saved responses arriving as Parquet files under ``path``."""
    return read_responses(spark, path, streaming=True,
                          max_files_per_trigger=max_files_per_trigger)


def merged_ranges(polls: DataFrame) -> DataFrame:
    """(market, first, last) ranges of poll ids, joined where they touch."""
    in_order = Window.partitionBy("market").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    numbered = polls.withColumn("_begins", begins).withColumn("_range", F.sum("_begins").over(in_order))
    return numbered.groupBy("market", "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def judge_responses(batch: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Label the new responses of a micro-batch and set them against their
    markets' cursors.

    One row per response: poll_id, market, status_code, outcome, n_trades,
    n_valid, n_rejected, newest_ts, cursor_ts and n_kept, the valid trades newer
    than the cursor. They are kept in ``out/outcomes``, the markets' new state in
    ``out/cursors``.
    """
    spark = batch.sparkSession
    saved = state_before(spark, f"{out}/cursors", batch_id)
    new = feed.distinct_responses(batch)
    if saved is not None:
        placed = new.join(broadcast_if_small(saved.select("market", "poll_id", "seen").withColumnRenamed("poll_id", "_last")),
                          on="market", how="left")
        used = F.exists("seen", lambda r: F.col("poll_id").between(r["first"], r["last"]))
        placed = placed.where(~F.coalesce(used, F.lit(False))).drop("seen")
        is_late = F.coalesce(F.col("poll_id") < F.col("_last"), F.lit(False))
        write_batch(placed.where(is_late).drop("_last"), f"{out}/late_responses", batch_id)
        new = placed.where(~is_late).drop("_last")
    stats = feed.add_element_stats(feed.label_responses(new))
    write_batch(stats.select("poll_id", "market", "status_code", "outcome", "n_trades", "n_valid", "n_rejected",
                             "newest_ts", "_vts"), f"{out}/responses", batch_id)
    judged = feed.with_kept_count(feed.with_cursor(read_batch(spark, f"{out}/responses", batch_id), saved)).drop("_vts")
    write_batch(judged, f"{out}/outcomes", batch_id)
    judged = read_batch(spark, f"{out}/outcomes", batch_id)

    polls = judged.select("market", F.col("poll_id").alias("first"), F.col("poll_id").alias("last"))
    newest = judged.groupBy("market").agg(F.max("newest_ts").alias("cursor_ts"), F.max("poll_id").alias("poll_id"))
    if saved is not None:
        polls = polls.unionByName(saved.select("market", F.inline("seen")))
        late = read_batch(spark, f"{out}/late_responses", batch_id).select("market", "poll_id").distinct()
        polls = polls.unionByName(late.select("market", F.col("poll_id").alias("first"), F.col("poll_id").alias("last")))
        newest = newest.unionByName(saved.select("market", "cursor_ts", "poll_id")).groupBy("market").agg(
            F.max("cursor_ts").alias("cursor_ts"), F.max("poll_id").alias("poll_id"))
    seen = merged_ranges(polls).groupBy("market").agg(F.collect_list(F.struct("first", "last")).alias("seen"))
    save_state(newest.join(seen, "market"), f"{out}/cursors", batch_id)
    return judged


def ingest_batch(batch: DataFrame, batch_id: int, listed: DataFrame, out: str) -> None:
    """Run the feed rules over one micro-batch of responses."""
    judged = judge_responses(batch, batch_id, out)
    used = judged.join(broadcast_if_small(listed.select("market").distinct()), on="market", how="left_semi")

    def opened(wanted: DataFrame) -> DataFrame:
        """The responses of wanted, parsed again."""
        keys = broadcast_if_small(wanted.select("market", "poll_id", "cursor_ts", "n_valid", "n_rejected"))
        return feed.label_responses(feed.distinct_responses(batch.join(keys, on=["market", "poll_id"])))

    write_batch(feed.rejected_elements(opened(used.where("n_rejected > 0"))), f"{out}/quarantine", batch_id)
    write_batch(feed.kept_trades(opened(used.where("n_kept > 0"))), f"{out}/feed", batch_id)


def _start(responses: DataFrame, out: str, trigger: dict | None, run: Callable[[DataFrame, int], None]) -> LiveJob:
    query = (responses.writeStream.outputMode("append").trigger(**(trigger or DEFAULT_TRIGGER))
             .option("checkpointLocation", f"{out}/_checkpoints/responses").foreachBatch(run).start())
    return LiveJob(out, [query])


def start_history_ingest_stream(responses: DataFrame, listed: DataFrame, out: str,
                                trigger: dict | None = None) -> LiveJob:
    """Start the streaming feed; kept trades go to ``out/feed``, rejected
    elements to ``out/quarantine``, outcomes to ``out/outcomes``, responses out
    of order to ``out/late_responses`` and cursors to ``out/cursors``, all per
    micro-batch. The feed can be read before the first response arrives."""
    write_batch(responses.sparkSession.createDataFrame([], POLLED), f"{out}/feed", -1)
    return _start(responses, out, trigger, lambda batch, i: ingest_batch(batch, i, listed, out))


def read_feed(spark: SparkSession, out: str) -> DataFrame:
    """Kept trades of a streaming feed run, in the feed's columns."""
    return (spark.read.parquet(f"{out}/feed")
            .select("poll_id", "pos", "market", "side", "price", "quantity", "ts"))


def live_feed_health(responses: DataFrame, out: str, trigger: dict | None = None) -> LiveJob:
    """Per market: responses by outcome, rejected elements and trades kept.

    Counts since the first start are published after every micro-batch that
    brought responses, in ``out/snapshots``.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        judged = judge_responses(batch, batch_id, out)
        counts = judged.select("market", F.lit(1).alias("n_responses"),
                               *[(F.col("outcome") == o).cast("int").alias(f"n_{o}") for o in feed.OUTCOMES],
                               "n_rejected", "n_kept")
        saved = state_before(batch.sparkSession, f"{out}/health", batch_id)
        if saved is not None:
            counts = counts.unionByName(saved)
        total = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in HEALTH_COUNTS]
        save_state(counts.groupBy("market").agg(*total), f"{out}/health", batch_id)
        health = read_batch(batch.sparkSession, f"{out}/health", batch_id)
        write_batch(health.withColumn("batch_time", batch_time_column()), f"{out}/snapshots", batch_id)

    return _start(responses, out, trigger, run)


# Questions of the board: what they group by, and how many groups they show.
BOARD = {"markets": (("market",), 10), "sides": (("op",), None), "buy_prices": (("market", "op", "price"), 5),
         "sell_prices": (("market", "op", "price"), 5), "market_sides": (("market", "op"), 10),
         "average_prices": (("market",), None)}


def market_board(totals: DataFrame, market: str) -> DataFrame:
    """Every question's ranking from totals (market, op, price, num_ops, price_sum),
    where price is given for the one market only.

    Columns: question, rank, market, op, price, num_ops, avg_price.
    """
    levels = {q: (F.col("market") == market) & (F.col("op") == side) for q, side in (("buy_prices", "BUY"), ("sell_prices", "SELL"))}
    parts = []
    for question, (keys, _) in BOARD.items():
        average = F.sum("price_sum").cast("double") / F.sum("num_ops") if question == "average_prices" else F.lit(None)
        groups = totals.where(levels.get(question, F.lit(True))).groupBy(*keys).agg(
            F.sum("num_ops").alias("num_ops"), average.cast("double").alias("avg_price"))
        missing = {"market": "string", "op": "string", "price": PRICE_SQL_TYPE}
        parts.append(groups.select(F.lit(question).alias("question"), "num_ops", "avg_price", *[
            F.col(c) if c in keys else F.lit(None).cast(t).alias(c) for c, t in missing.items()]))
    board = parts[0]
    for part in parts[1:]:
        board = board.unionByName(part)
    order = Window.partitionBy("question").orderBy(F.desc("num_ops"), "market", "op", "price")
    shown = F.lit(True)
    for question, (_, most) in BOARD.items():
        if most:
            shown &= (F.col("question") != question) | (F.col("rank") <= most)
    return (board.withColumn("rank", F.row_number().over(order)).where(shown)
            .select("question", "rank", "market", "op", "price", "num_ops", "avg_price"))


def live_market_board(responses: DataFrame, listed: DataFrame, out: str, market: str,
                      trigger: dict | None = None) -> LiveJob:
    """From poll answers to all rankings in one job.

    Each micro-batch adds its new trades to the feed (see
    start_history_ingest_stream, whose tables this job writes too) and to totals
    since start, from which every ranking is published at once in
    ``out/snapshots``. The totals hold one row per market and side, and one per
    price for the given market.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, listed, out)
        spark = batch.sparkSession
        level = F.when(F.col("market") == market, F.col("price")).alias("price")
        added = read_batch(spark, f"{out}/feed", batch_id).select(
            "market", F.col("side").alias("op"), level, F.lit(1).cast("long").alias("num_ops"),
            F.col("price").cast("decimal(38,8)").alias("price_sum"))
        saved = state_before(spark, f"{out}/totals", batch_id)
        if saved is not None:
            added = added.unionByName(saved)
        save_state(added.groupBy("market", "op", "price").agg(
            F.sum("num_ops").alias("num_ops"), F.sum("price_sum").cast("decimal(38,8)").alias("price_sum")),
            f"{out}/totals", batch_id)
        board = market_board(read_batch(spark, f"{out}/totals", batch_id), market)
        write_batch(board.withColumn("batch_time", batch_time_column()), f"{out}/snapshots", batch_id)

    write_batch(responses.sparkSession.createDataFrame([], POLLED), f"{out}/feed", -1)
    return _start(responses, out, trigger, run)
