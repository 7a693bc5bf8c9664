"""Live jobs run over a stored line table as one replayable stream.

Each job streams the ``trade_lines`` table (as a file source, so a restart on
the checkpoint is exact), processes everything available, and returns its
final result: the last published snapshot, the totals table, or the emitted
and finally closed windows. Run folders live under the session's checkpoint
folder. Streaming queries run without adaptive execution, so each run fixes
its shuffle and state partitions to the cores available. The ``*_SQL``
constants state each final result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.plans.feed_jobs import FEED_HEALTH_BY_MARKET_SQL, HISTORY_INGEST_SQL
from tradeflow.plans.line_reports import LISTED_CTE, VALIDATED_LINES_CTE, WATCHLIST_COVERAGE_SQL
from tradeflow.session import default_stream_partitions, run_folder, stream_partitions, use_utc
from tradeflow.sources import tables
from tradeflow.sources.archive import TradeArchive
from tradeflow.sources.lines import one_file_glob, read_line_stream
from tradeflow.sources.watchlist import listed_markets
from tradeflow.streaming import daily, feed_stream, live, ticker, windows

DEFAULT_MARKET = "USD-QLX"
ONCE = {"availableNow": True}


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_stream(spark, one_file_glob(tables.table_path(data_dir, tables.TRADE_LINES)))


def _run(spark: SparkSession, data_dir: str, name: str, start) -> live.LiveJob:
    with stream_partitions(spark, default_stream_partitions(spark)):
        job = start(_lines(spark, data_dir), run_folder(spark, name), trigger=ONCE)
    job.await_termination()
    return job


def live_top_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live market ranking: final snapshot of the ten markets with the most trades."""
    job = _run(spark, data_dir, "live_top_markets", live.live_top_markets)
    return job.latest_snapshot(spark).orderBy("rank").select("market", "num_operations")


def live_snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published market-ranking snapshot with its batch id and batch time."""
    job = _run(spark, data_dir, "live_snapshot_log", live.live_top_markets)
    return (job.snapshots(spark)
            .select("batch_id", "batch_time", "rank", "market", "num_operations")
            .orderBy("batch_id", "rank"))


SIDE_SHARES_QUESTION = """
SELECT market, op, num_ops, num_operations, num_ops / num_operations AS share
FROM markets_operations JOIN num_operations_market USING (market)
"""


def live_snapshot_sql(spark: SparkSession, data_dir: str, question: str = SIDE_SHARES_QUESTION,
                      market: str = DEFAULT_MARKET) -> DataFrame:
    """Answer to a SQL question about the live totals: how each market's trades divide by side."""
    job = _run(spark, data_dir, "live_snapshot_sql",
               lambda ln, out, **kw: live.live_totals_sql(ln, out, question, market, **kw))
    return job.latest_snapshot(spark).drop("batch_id", "batch_time")


def live_side_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live side ranking: final ranking of trade counts per side."""
    job = _run(spark, data_dir, "live_side_ranking", live.live_side_ranking)
    return (job.latest_snapshot(spark).select("operation_type", "count_operation")
            .orderBy(F.desc("count_operation"), "operation_type"))


def live_top_price_levels(spark: SparkSession, data_dir: str,
                          market: str = DEFAULT_MARKET) -> DataFrame:
    """Live price levels of one market: its five most frequent BUY and SELL levels."""
    job = _run(spark, data_dir, "live_top_price_levels",
               lambda ln, out, **kw: live.live_top_price_levels(ln, out, market, **kw))
    return (job.latest_snapshot(spark).select("market", "op", "price", "num_ops")
            .orderBy("op", F.desc("num_ops"), "price"))


def live_top_market_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live pair ranking: the ten busiest market and side pairs since start."""
    job = _run(spark, data_dir, "live_top_market_sides", live.live_top_market_sides)
    return job.latest_snapshot(spark).orderBy("rank").select("market", "op", "num_ops")


def live_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trade price per market since start."""
    job = _run(spark, data_dir, "live_average_price", live.live_average_price)
    return job.latest_snapshot(spark).select("market", "avg_price", "num_ops")


def live_dominant_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant side per market since start."""
    job = _run(spark, data_dir, "live_dominant_side", live.live_dominant_side)
    return job.latest_snapshot(spark).select("market", "buy_ops", "sell_ops", "dominant")


def live_side_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity bought and sold per market since start."""
    job = _run(spark, data_dir, "live_side_volume", live.live_side_volume)
    return job.latest_snapshot(spark).select("market", "buy_qty", "sell_qty")


def live_top_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets by turnover since start within each quote currency."""
    job = _run(spark, data_dir, "live_top_turnover", live.live_top_turnover)
    return job.latest_snapshot(spark).select("quote", "market", "turnover", "rank")


def live_latest_trades(spark: SparkSession, data_dir: str,
                       market: str = DEFAULT_MARKET) -> DataFrame:
    """One market's last five buys and sells by trade time."""
    job = _run(spark, data_dir, "live_latest_trades",
               lambda ln, out, **kw: live.live_latest_trades(ln, out, market, **kw))
    return job.latest_snapshot(spark).select("market", "side", "price", "quantity", "ts")


def live_top_price_levels_sketch(spark: SparkSession, data_dir: str,
                                 market: str = DEFAULT_MARKET) -> DataFrame:
    """Live price levels with bounded state: approximate top levels per side."""
    job = _run(spark, data_dir, "live_top_price_levels_sketch",
               lambda ln, out, **kw: live.live_top_price_levels_sketch(ln, out, market, **kw))
    return job.latest_snapshot(spark).select("market", "op", "price", "num_ops")


def live_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals since start for every market, as kept in the totals table."""
    job = _run(spark, data_dir, "live_market_totals", live.live_market_totals)
    return live.current_totals(spark, job.out, ["market"], "total_ops")


def live_price_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals since start per market, side and price level."""
    job = _run(spark, data_dir, "live_price_level_counts", live.live_price_level_counts)
    return live.current_totals(spark, job.out, ["market", "op", "price"], "num_ops")


def live_price_tape(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Every trade of one market appended as it arrives."""
    job = _run(spark, data_dir, "live_price_tape",
               lambda ln, out, **kw: live.live_price_tape(ln, out, market, **kw))
    return spark.read.parquet(f"{job.out}/tape").select("market", "ts", "op", "price")


def live_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line validated once by the streaming job (trades and rejects)."""
    job = _run(spark, data_dir, "live_line_validation", live.live_line_validation)
    return spark.read.parquet(f"{job.out}/lines").select(
        "value", "received_at", "market", "side", "price", "quantity", "ts", "reason")


def live_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades per market per 20-second interval, all windows final."""
    job = _run(spark, data_dir, "live_interval_counts", windows.live_interval_counts)
    return windows.final_interval_counts(spark, job.out)


def live_side_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy or sell trend per 20-second interval, all windows final."""
    job = _run(spark, data_dir, "live_side_trend", windows.live_side_trend)
    return windows.final_side_trend(spark, job.out)


def live_selloff_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell-off warnings per market interval, all windows final."""
    job = _run(spark, data_dir, "live_selloff_alert", windows.live_selloff_alert)
    return windows.final_selloff_alerts(spark, job.out)


def live_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close per market and 20-second interval, all final."""
    job = _run(spark, data_dir, "live_price_candles", windows.live_price_candles)
    return windows.final_price_candles(spark, job.out)


def history_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polled feed computed by the streaming job over the response table."""
    out = run_folder(spark, "history_ingest_stream")
    listed = listed_markets(tables.watchlist_lines(spark, data_dir))
    with stream_partitions(spark, default_stream_partitions(spark)):
        job = feed_stream.start_history_ingest_stream(_responses(spark, data_dir), listed, out, trigger=ONCE)
    job.await_termination()
    return feed_stream.read_feed(spark, out)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_stream.read_response_stream(
        spark, one_file_glob(tables.table_path(data_dir, tables.HISTORY_RESPONSES)))


def live_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: responses by outcome, rejected elements and trades kept, counted as responses arrive."""
    with stream_partitions(spark, default_stream_partitions(spark)):
        job = feed_stream.live_feed_health(_responses(spark, data_dir), run_folder(spark, "live_feed_health"), trigger=ONCE)
    job.await_termination()
    return job.latest_snapshot(spark).select("market", *feed_stream.HEALTH_COUNTS)


def live_market_board(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """All rankings kept current from the polled feed: markets, sides, prices of one market, pairs, averages."""
    listed = listed_markets(tables.watchlist_lines(spark, data_dir))
    with stream_partitions(spark, default_stream_partitions(spark)):
        job = feed_stream.live_market_board(_responses(spark, data_dir), listed, run_folder(spark, "live_market_board"),
                                            market, trigger=ONCE)
    job.await_termination()
    return job.latest_snapshot(spark).drop("batch_id", "batch_time").orderBy("question", "rank")


def live_market_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's last price, change, range and traded quantity over the latest 24 hours."""
    job = _run(spark, data_dir, "live_market_ticker", ticker.live_market_ticker)
    return ticker.latest_ticker(spark, job.out).drop("batch_time")


def live_totals_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per market that start from the stored history and go on with the line stream."""
    history = tables.trade_history(spark, data_dir)
    job = _run(spark, data_dir, "live_totals_from_history",
               lambda ln, out, **kw: live.live_totals_from_history(ln, out, history, **kw))
    return job.latest_snapshot(spark).drop("batch_id", "batch_time")


def live_watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live trade count of every listed market, following the watchlist when it changes."""
    job = _run(spark, data_dir, "live_watchlist_coverage", lambda ln, out, **kw: live.live_watchlist_coverage(
        ln, out, lambda: listed_markets(tables.watchlist_lines(spark, data_dir)), **kw))
    return job.latest_snapshot(spark).drop("batch_id", "batch_time")


def live_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each market's trades per 20-second interval, all intervals final."""
    job = _run(spark, data_dir, "live_running_counts", windows.live_running_counts)
    return windows.final_running_counts(spark, job.out)


def live_price_jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings of markets whose price moves by 2% or more between two traded 20-second intervals."""
    job = _run(spark, data_dir, "live_price_jump_alert", windows.live_price_jump_alert)
    return windows.final_price_jumps(spark, job.out)


def daily_market_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close, volume and change per market and UTC day, from the history and the line stream."""
    history = tables.trade_history(spark, data_dir)
    job = _run(spark, data_dir, "daily_market_figures", lambda ln, out, **kw: daily.live_daily_figures(ln, out, history, **kw))
    return daily.current_figures(spark, job.out)


def full_trade_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CSV archive filled by a backfill of the history and by the line stream, read back whole."""
    use_utc(spark)
    out = run_folder(spark, "full_trade_archive")
    archive = TradeArchive(f"{out}/archive")
    archive.add(tables.trade_history(spark, data_dir), "history")
    live.start_csv_archive(_lines(spark, data_dir), archive, out, trigger=ONCE).await_termination()
    return archive.read(spark)


def _sql(body: str, listed: bool = False) -> str:
    """DuckDB SQL over the validated lines (and the listed markets)."""
    return "WITH " + VALIDATED_LINES_CTE + ("," + LISTED_CTE if listed else "") + body


LIVE_TOP_MARKETS_SQL = _sql("""
SELECT market, count(*)::BIGINT AS num_operations FROM trades GROUP BY market
ORDER BY num_operations DESC, market LIMIT 10
""")

LIVE_SNAPSHOT_SQL_SQL = _sql("""
SELECT market, side AS op, count(*)::BIGINT AS num_ops,
       (sum(count(*)) OVER (PARTITION BY market))::BIGINT AS num_operations,
       count(*) / sum(count(*)) OVER (PARTITION BY market) AS share
FROM trades GROUP BY market, side
""")

LIVE_SIDE_RANKING_SQL = _sql("""
SELECT side AS operation_type, count(*)::BIGINT AS count_operation FROM trades GROUP BY side
ORDER BY count_operation DESC, operation_type
""")

LIVE_TOP_PRICE_LEVELS_SQL = _sql(""",
l AS (SELECT market, side AS op, price, count(*)::BIGINT AS num_ops FROM trades
      WHERE market = 'USD-QLX' AND side IN ('BUY', 'SELL') GROUP BY market, side, price),
r AS (SELECT *, row_number() OVER (PARTITION BY op ORDER BY num_ops DESC, price) AS rk FROM l)
SELECT market, op, price, num_ops FROM r WHERE rk <= 5 ORDER BY op, num_ops DESC, price
""")

LIVE_TOP_MARKET_SIDES_SQL = _sql("""
SELECT market, side AS op, count(*)::BIGINT AS num_ops FROM trades GROUP BY market, side
ORDER BY num_ops DESC, market, op LIMIT 10
""")

LIVE_AVERAGE_PRICE_SQL = _sql("""
SELECT market, CAST(sum(price) AS DOUBLE) / count(*) AS avg_price, count(*)::BIGINT AS num_ops
FROM trades GROUP BY market
""")

LIVE_DOMINANT_SIDE_SQL = _sql(""",
c AS (SELECT market, count(*) FILTER (WHERE side = 'BUY')::BIGINT AS buy_ops,
             count(*) FILTER (WHERE side = 'SELL')::BIGINT AS sell_ops
      FROM trades GROUP BY market)
SELECT market, buy_ops, sell_ops,
       CASE WHEN buy_ops > sell_ops THEN 'BUY' WHEN sell_ops > buy_ops THEN 'SELL' ELSE 'TIE' END
       AS dominant
FROM c
""")

LIVE_SIDE_VOLUME_SQL = _sql("""
SELECT market,
       CAST(coalesce(sum(quantity) FILTER (WHERE side = 'BUY'), 0) AS DECIMAL(28, 8)) AS buy_qty,
       CAST(coalesce(sum(quantity) FILTER (WHERE side = 'SELL'), 0) AS DECIMAL(28, 8)) AS sell_qty
FROM trades GROUP BY market
""")

LIVE_TOP_TURNOVER_SQL = _sql(""",
t AS (SELECT split_part(market, '-', 1) AS quote, market,
             CAST(sum(CAST(price AS DECIMAL(19, 8)) * quantity) AS DOUBLE) AS turnover
      FROM trades GROUP BY market),
r AS (SELECT *, row_number() OVER (PARTITION BY quote ORDER BY turnover DESC, market)::INT AS rank
      FROM t)
SELECT quote, market, turnover, rank FROM r WHERE rank <= 10
""")

LIVE_LATEST_TRADES_SQL = _sql(""",
r AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY ts DESC, price, quantity) AS rn
      FROM trades WHERE market = 'USD-QLX' AND side IN ('BUY', 'SELL'))
SELECT market, side, price, quantity, ts FROM r WHERE rn <= 5
""")

LIVE_MARKET_TOTALS_SQL = _sql("""
SELECT market, count(*)::BIGINT AS total_ops FROM trades GROUP BY market
""")

LIVE_PRICE_LEVEL_COUNTS_SQL = _sql("""
SELECT market, side AS op, price, count(*)::BIGINT AS num_ops FROM trades
GROUP BY market, side, price
""")

LIVE_PRICE_TAPE_SQL = _sql("""
SELECT market, ts, side AS op, price FROM trades WHERE market = 'USD-QLX'
""")

LIVE_LINE_VALIDATION_SQL = _sql("SELECT * FROM validated")

_WINDOW_START = "to_timestamp((epoch_us(ts) // 20000000) * 20)"

# With the whole table in one micro-batch no trade is late, so the final
# windows equal the batch counts.
LIVE_INTERVAL_COUNTS_SQL = _sql(f"""
SELECT {_WINDOW_START} AS window_start, market, count(*)::BIGINT AS num_ops FROM trades
GROUP BY 1, 2
""")

LIVE_SIDE_TREND_SQL = _sql(f""",
c AS (SELECT {_WINDOW_START} AS window_start, count(*) FILTER (WHERE side = 'BUY')::BIGINT AS buy_ops,
             count(*) FILTER (WHERE side = 'SELL')::BIGINT AS sell_ops
      FROM trades GROUP BY 1)
SELECT window_start, buy_ops, sell_ops,
       CASE WHEN buy_ops > sell_ops THEN 'BUY' WHEN sell_ops > buy_ops THEN 'SELL' ELSE 'TIE' END
       AS trend
FROM c
""")

LIVE_SELLOFF_ALERT_SQL = _sql(f""",
c AS (SELECT {_WINDOW_START} AS window_start, market, count(*)::BIGINT AS num_ops,
             count(*) FILTER (WHERE side = 'SELL')::BIGINT AS sell_ops
      FROM trades GROUP BY 1, 2)
SELECT * FROM c WHERE num_ops >= 5 AND sell_ops * 10 >= 7 * num_ops
""")

LIVE_PRICE_CANDLES_SQL = _sql(f"""
SELECT {_WINDOW_START} AS window_start, market,
       arg_min(price, (ts, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, price)) AS close, count(*)::BIGINT AS num_ops
FROM trades GROUP BY 1, 2
""")

LIVE_FEED_HEALTH_SQL = FEED_HEALTH_BY_MARKET_SQL

LIVE_MARKET_BOARD_SQL = f"""
WITH feed AS ({HISTORY_INGEST_SQL}),
g AS (
  SELECT 'markets' AS question, market, NULL AS op, NULL AS price, count(*) AS n, NULL AS avg_price, 10 AS most
  FROM feed GROUP BY market
  UNION ALL SELECT 'sides', NULL, side, NULL, count(*), NULL, NULL FROM feed GROUP BY side
  UNION ALL SELECT 'buy_prices', market, side, price, count(*), NULL, 5 FROM feed
  WHERE market = 'USD-QLX' AND side = 'BUY' GROUP BY market, side, price
  UNION ALL SELECT 'sell_prices', market, side, price, count(*), NULL, 5 FROM feed
  WHERE market = 'USD-QLX' AND side = 'SELL' GROUP BY market, side, price
  UNION ALL SELECT 'market_sides', market, side, NULL, count(*), NULL, 10 FROM feed GROUP BY market, side
  UNION ALL SELECT 'average_prices', market, NULL, NULL, count(*), CAST(sum(price) AS DOUBLE) / count(*), NULL
  FROM feed GROUP BY market),
r AS (SELECT *, row_number() OVER (PARTITION BY question ORDER BY n DESC, market, op, price) AS rank FROM g)
SELECT question, rank::INT AS rank, market, op, CAST(price AS DECIMAL(18, 8)) AS price, n::BIGINT AS num_ops,
       CAST(avg_price AS DOUBLE) AS avg_price
FROM r WHERE most IS NULL OR rank <= most
"""

LIVE_MARKET_TICKER_SQL = _sql(""",
clock AS (SELECT max(received_at) AS now FROM trade_lines),
t AS (SELECT trades.* FROM trades, clock WHERE ts <= now AND ts > now - INTERVAL 24 HOURS),
m AS (SELECT market, arg_max(price, (ts, price)) AS last_price, arg_min(price, (ts, price)) AS open_price,
             max(price) AS high, min(price) AS low, sum(quantity) AS qty, count(*) AS n
      FROM t GROUP BY market)
SELECT market, last_price, open_price,
       CASE WHEN open_price <> 0 THEN CAST(last_price - open_price AS DOUBLE) / CAST(open_price AS DOUBLE) END AS change,
       high, low, CAST(qty AS DECIMAL(28, 8)) AS total_qty, n::BIGINT AS num_ops
FROM m
""")

LIVE_TOTALS_FROM_HISTORY_SQL = _sql(""",
a AS (SELECT market, side, price FROM trades UNION ALL SELECT market, side, price FROM trade_history)
SELECT market, count(*)::BIGINT AS total_ops, count(*) FILTER (WHERE side = 'BUY')::BIGINT AS buy_ops,
       count(*) FILTER (WHERE side = 'SELL')::BIGINT AS sell_ops, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
FROM a GROUP BY market
""")

LIVE_WATCHLIST_COVERAGE_SQL = WATCHLIST_COVERAGE_SQL

LIVE_RUNNING_COUNTS_SQL = _sql(f""",
c AS (SELECT {_WINDOW_START} AS window_start, market, count(*)::BIGINT AS num_ops FROM trades GROUP BY 1, 2)
SELECT *, (sum(num_ops) OVER (PARTITION BY market ORDER BY window_start))::BIGINT AS total_ops FROM c
""")

LIVE_PRICE_JUMP_ALERT_SQL = _sql(f""",
c AS (SELECT {_WINDOW_START} AS window_start, market, arg_max(price, (ts, price)) AS close FROM trades GROUP BY 1, 2),
l AS (SELECT *, lag(close) OVER (PARTITION BY market ORDER BY window_start) AS prev_close FROM c)
SELECT window_start, market, prev_close, close,
       CAST(CAST(close AS DECIMAL(19, 8)) - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) AS change
FROM l WHERE prev_close > 0 AND abs(CAST(close AS DECIMAL(19, 8)) - prev_close) >= 0.02 * CAST(prev_close AS DECIMAL(19, 8))
""")

DAILY_MARKET_FIGURES_SQL = _sql(""",
a AS (SELECT market, price, quantity, ts FROM trades
      UNION ALL SELECT market, price, quantity, ts FROM trade_history
      WHERE ts IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL),
d AS (SELECT timezone('UTC', ts)::DATE AS day, market, arg_min(price, (ts, price)) AS open, max(price) AS high,
             min(price) AS low, arg_max(price, (ts, price)) AS close, CAST(sum(quantity) AS DECIMAL(28, 8)) AS total_qty,
             count(*)::BIGINT AS num_ops
      FROM a GROUP BY 1, 2),
l AS (SELECT *, lag(close) OVER (PARTITION BY market ORDER BY day) AS previous FROM d)
SELECT * EXCLUDE (previous),
       CASE WHEN previous <> 0 THEN CAST(CAST(close AS DECIMAL(19, 8)) - previous AS DOUBLE) / CAST(previous AS DOUBLE)
       END AS change
FROM l
""")

FULL_TRADE_ARCHIVE_SQL = _sql("""
SELECT market, side, price, quantity, ts FROM trades
UNION ALL
SELECT market, side, price, quantity, ts FROM trade_history
WHERE market IS NOT NULL AND side IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND ts IS NOT NULL
""")
