"""Reports over the archived trade history (``trade_history``).

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame. Each ``*_SQL`` constant states the same result in DuckDB SQL
over the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators import activity, approx, coverage, intervals, signals
from tradeflow.sources import tables
from tradeflow.sources.watchlist import listed_markets

# The market that single-market reports follow by default.
DEFAULT_MARKET = "USD-QLX"


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trade_history(spark, data_dir)


def count_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count of every market."""
    return activity.count_by_market(_history(spark, data_dir))


COUNT_BY_MARKET_SQL = """
SELECT market, count(*)::BIGINT AS num_operations FROM trade_history GROUP BY market
"""


def top_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten markets with the most trades."""
    return activity.top_markets(_history(spark, data_dir), 10)


TOP_MARKETS_SQL = """
SELECT market, count(*)::BIGINT AS num_operations FROM trade_history GROUP BY market
ORDER BY num_operations DESC, market LIMIT 10
"""


def side_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade counts per side over all markets, ranked."""
    return activity.side_ranking(_history(spark, data_dir))


SIDE_RANKING_SQL = """
SELECT side AS operation_type, count(*)::BIGINT AS count_operation FROM trade_history
WHERE side IS NOT NULL GROUP BY side ORDER BY count_operation DESC, operation_type
"""


def count_by_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades per market, side and decimal price level."""
    return activity.count_by_price_level(_history(spark, data_dir))


COUNT_BY_PRICE_LEVEL_SQL = """
SELECT market, side AS op, price, count(*)::BIGINT AS num_ops FROM trade_history
WHERE side IS NOT NULL AND price IS NOT NULL GROUP BY market, side, price
"""


def top_price_levels(spark: SparkSession, data_dir: str,
                     market: str = DEFAULT_MARKET) -> DataFrame:
    """One market's five most frequent BUY and SELL price levels."""
    return activity.top_price_levels(_history(spark, data_dir), market, 5)


TOP_PRICE_LEVELS_SQL = """
WITH l AS (SELECT market, side AS op, price, count(*)::BIGINT AS num_ops FROM trade_history
           WHERE market = 'USD-QLX' AND side IN ('BUY', 'SELL') AND price IS NOT NULL
           GROUP BY market, side, price),
r AS (SELECT *, row_number() OVER (PARTITION BY op ORDER BY num_ops DESC, price) AS rk FROM l)
SELECT market, op, price, num_ops FROM r WHERE rk <= 5 ORDER BY op, num_ops DESC, price
"""


def top_price_levels_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every market's five most frequent BUY and SELL price levels."""
    return activity.top_price_levels_all(_history(spark, data_dir), 5)


TOP_PRICE_LEVELS_ALL_SQL = """
WITH l AS (SELECT market, side AS op, price, count(*)::BIGINT AS num_ops FROM trade_history
           WHERE side IN ('BUY', 'SELL') AND price IS NOT NULL GROUP BY market, side, price),
r AS (SELECT *, row_number() OVER (PARTITION BY market, op ORDER BY num_ops DESC, price)::INT AS rank
      FROM l)
SELECT market, op, price, num_ops, rank FROM r WHERE rank <= 5
"""


def count_by_market_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count of every market and side pair."""
    return activity.count_by_market_side(_history(spark, data_dir))


COUNT_BY_MARKET_SIDE_SQL = """
SELECT market, side AS op, count(*)::BIGINT AS num_ops FROM trade_history
WHERE side IS NOT NULL GROUP BY market, side
"""


def top_market_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest market and side pairs overall."""
    return activity.top_market_sides(_history(spark, data_dir), 10)


TOP_MARKET_SIDES_SQL = """
SELECT market, side AS op, count(*)::BIGINT AS num_ops FROM trade_history
WHERE side IS NOT NULL GROUP BY market, side ORDER BY num_ops DESC, market, op LIMIT 10
"""


def top_markets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest markets of each UTC day."""
    return activity.top_markets_by_day(_history(spark, data_dir), 10)


TOP_MARKETS_BY_DAY_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, market, count(*)::BIGINT AS num_ops
           FROM trade_history WHERE ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY num_ops DESC, market)::INT AS rank
      FROM d)
SELECT day, market, num_ops, rank FROM r WHERE rank <= 10
"""


def average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted average trade price per market."""
    return signals.average_price(_history(spark, data_dir))


AVERAGE_PRICE_SQL = """
SELECT market, CAST(sum(price) AS DOUBLE) / count(*) AS avg_price, count(*)::BIGINT AS num_ops
FROM trade_history WHERE price IS NOT NULL GROUP BY market
"""


def dominant_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, whether buys or sells are more frequent."""
    return signals.dominant_side(_history(spark, data_dir))


DOMINANT_SIDE_SQL = """
WITH c AS (SELECT market, count(*) FILTER (WHERE side = 'BUY')::BIGINT AS buy_ops,
                  count(*) FILTER (WHERE side = 'SELL')::BIGINT AS sell_ops
           FROM trade_history GROUP BY market)
SELECT market, buy_ops, sell_ops,
       CASE WHEN buy_ops > sell_ops THEN 'BUY' WHEN sell_ops > buy_ops THEN 'SELL' ELSE 'TIE' END
       AS dominant
FROM c
"""


def side_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity bought and sold per market."""
    return signals.side_volume(_history(spark, data_dir))


SIDE_VOLUME_SQL = """
SELECT market,
       CAST(coalesce(sum(quantity) FILTER (WHERE side = 'BUY'), 0) AS DECIMAL(28, 8)) AS buy_qty,
       CAST(coalesce(sum(quantity) FILTER (WHERE side = 'SELL'), 0) AS DECIMAL(28, 8)) AS sell_qty
FROM trade_history GROUP BY market
"""


def latest_trades(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """The last five buys and last five sells of one market."""
    return signals.latest_trades(_history(spark, data_dir), market, 5)


LATEST_TRADES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY side ORDER BY ts DESC,
                  price ASC NULLS LAST, quantity ASC NULLS LAST) AS rn
           FROM trade_history
           WHERE market = 'USD-QLX' AND side IN ('BUY', 'SELL') AND ts IS NOT NULL)
SELECT market, side, price, quantity, ts FROM r WHERE rn <= 5
"""


def price_tape(spark: SparkSession, data_dir: str, market: str = DEFAULT_MARKET) -> DataFrame:
    """Every trade price of one market in time order."""
    return signals.price_tape(_history(spark, data_dir), market)


PRICE_TAPE_SQL = """
SELECT market, ts, side AS op, price FROM trade_history
WHERE market = 'USD-QLX' AND ts IS NOT NULL AND price IS NOT NULL
ORDER BY ts, op NULLS FIRST, price
"""


def top_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets ranked by turnover within each quote currency."""
    return signals.top_turnover(_history(spark, data_dir), 10)


_TURNOVER_CTE = """
t AS (SELECT split_part(market, '-', 1) AS quote, market,
             CAST(sum(CAST(price AS DECIMAL(19, 8)) * quantity) AS DOUBLE) AS turnover
      FROM trade_history WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY market)
"""

TOP_TURNOVER_SQL = "WITH " + _TURNOVER_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY quote ORDER BY turnover DESC, market)::INT AS rank
      FROM t)
SELECT quote, market, turnover, rank FROM r WHERE rank <= 10
"""


def market_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price per market."""
    return signals.market_vwap(_history(spark, data_dir))


MARKET_VWAP_SQL = """
WITH a AS (SELECT market, sum(CAST(price AS DECIMAL(19, 8)) * quantity) AS t,
                  CAST(sum(quantity) AS DECIMAL(28, 8)) AS total_qty, count(*)::BIGINT AS num_ops
           FROM trade_history WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY market)
SELECT market, CASE WHEN total_qty <> 0 THEN CAST(t AS DOUBLE) / CAST(total_qty AS DOUBLE) END
       AS vwap, total_qty, num_ops
FROM a
"""


def market_vwap_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price per market and UTC day."""
    return signals.market_vwap_by_day(_history(spark, data_dir))


MARKET_VWAP_BY_DAY_SQL = """
WITH a AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, market,
                  sum(CAST(price AS DECIMAL(19, 8)) * quantity) AS t,
                  CAST(sum(quantity) AS DECIMAL(28, 8)) AS total_qty, count(*)::BIGINT AS num_ops
           FROM trade_history WHERE ts IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
           GROUP BY 1, 2)
SELECT day, market, CASE WHEN total_qty <> 0 THEN CAST(t AS DOUBLE) / CAST(total_qty AS DOUBLE) END
       AS vwap, total_qty, num_ops
FROM a
"""


def quote_turnover_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money moved per quote currency and UTC day."""
    return signals.quote_turnover_by_day(_history(spark, data_dir))


QUOTE_TURNOVER_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, split_part(market, '-', 1) AS quote,
       CAST(sum(CAST(price AS DECIMAL(19, 8)) * quantity) AS DOUBLE) AS turnover,
       count(*)::BIGINT AS num_ops, count(DISTINCT market)::BIGINT AS num_markets
FROM trade_history
WHERE ts IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
GROUP BY 1, 2
"""


def market_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per market."""
    return signals.market_activity_report(_history(spark, data_dir))


MARKET_ACTIVITY_REPORT_SQL = """
SELECT market, count(*)::BIGINT AS num_ops,
       count(*) FILTER (WHERE side = 'BUY')::BIGINT AS buy_ops, count(*) FILTER (WHERE side = 'SELL')::BIGINT AS sell_ops,
       CAST(coalesce(sum(quantity) FILTER (WHERE side = 'BUY'), 0) AS DECIMAL(28, 8)) AS buy_qty,
       CAST(coalesce(sum(quantity) FILTER (WHERE side = 'SELL'), 0) AS DECIMAL(28, 8)) AS sell_qty,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
       coalesce(CAST(sum(CAST(price AS DECIMAL(19, 8)) * quantity) AS DOUBLE), 0) AS turnover,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM trade_history GROUP BY market
"""


def interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades per market in each 20-second interval of trade time."""
    return intervals.interval_counts(_history(spark, data_dir))


_WINDOW_START = "to_timestamp((epoch_us(ts) // 20000000) * 20)"

INTERVAL_COUNTS_SQL = f"""
SELECT {_WINDOW_START} AS window_start, market, count(*)::BIGINT AS num_ops
FROM trade_history WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of each market's trades over 20-second intervals."""
    return intervals.running_counts(_history(spark, data_dir))


RUNNING_COUNTS_SQL = f"""
WITH c AS (SELECT {_WINDOW_START} AS window_start, market, count(*)::BIGINT AS num_ops
           FROM trade_history WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT window_start, market, num_ops,
       (sum(num_ops) OVER (PARTITION BY market ORDER BY window_start
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS total_ops
FROM c
"""


def side_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall buy or sell trend per 20-second interval."""
    return intervals.side_trend(_history(spark, data_dir))


SIDE_TREND_SQL = f"""
WITH c AS (SELECT {_WINDOW_START} AS window_start, count(*) FILTER (WHERE side = 'BUY')::BIGINT AS buy_ops,
                  count(*) FILTER (WHERE side = 'SELL')::BIGINT AS sell_ops
           FROM trade_history WHERE ts IS NOT NULL GROUP BY 1)
SELECT window_start, buy_ops, sell_ops,
       CASE WHEN buy_ops > sell_ops THEN 'BUY' WHEN sell_ops > buy_ops THEN 'SELL' ELSE 'TIE' END
       AS trend
FROM c
"""


def selloff_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market intervals with at least five trades, at least 70% of them sells."""
    return intervals.selloff_alert(_history(spark, data_dir))


SELLOFF_ALERT_SQL = f"""
WITH c AS (SELECT {_WINDOW_START} AS window_start, market, count(*)::BIGINT AS num_ops,
                  count(*) FILTER (WHERE side = 'SELL')::BIGINT AS sell_ops
           FROM trade_history WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT * FROM c WHERE num_ops >= 5 AND sell_ops * 10 >= 7 * num_ops
"""


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close and count per market and 20-second interval."""
    return intervals.price_candles(_history(spark, data_dir))


PRICE_CANDLES_SQL = f"""
SELECT {_WINDOW_START} AS window_start, market,
       arg_min(price, (ts, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, price)) AS close, count(*)::BIGINT AS num_ops
FROM trade_history WHERE ts IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile price per market."""
    return approx.approx_price_quantiles(_history(spark, data_dir))


def approx_distinct_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct price levels per market and side."""
    return approx.approx_distinct_price_levels(_history(spark, data_dir))


def listed_trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived trades of watchlist markets only."""
    listed = listed_markets(tables.watchlist_lines(spark, data_dir))
    return coverage.listed_trade_history(_history(spark, data_dir), listed)


_LISTED_CTE = """
listed AS (SELECT DISTINCT regexp_replace(line, '[\\r\\n]+$', '') AS market FROM watchlist
           WHERE regexp_replace(line, '[\\r\\n]+$', '') <> '')
"""

LISTED_TRADE_HISTORY_SQL = "WITH " + _LISTED_CTE + """
SELECT market, side, price, quantity, ts FROM trade_history
WHERE market IN (SELECT market FROM listed)
"""


def trend_signal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, whether a surplus of buys is followed by a rising price."""
    return signals.trend_check(_history(spark, data_dir))


TREND_SIGNAL_CHECK_SQL = """
WITH h AS (SELECT market, date_trunc('hour', timezone('UTC', ts)) AS hour,
                  count(*) FILTER (side = 'BUY') AS b, count(*) FILTER (side = 'SELL') AS s,
                  max(struct_pack(t := ts, p := price)).p::DOUBLE AS close
           FROM trade_history WHERE ts IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
p AS (SELECT h.market, (h.b - h.s) / (h.b + h.s) AS surplus, (n.close - h.close) / h.close AS change
      FROM h JOIN h n ON n.market = h.market AND n.hour = h.hour + INTERVAL 1 HOUR
      WHERE h.b + h.s > 0 AND h.close > 0)
SELECT market, count(*)::BIGINT AS num_pairs, count(*) FILTER (sign(surplus) * sign(change) > 0)::BIGINT AS hits,
       CASE WHEN min(surplus) < max(surplus) AND min(change) < max(change) THEN corr(surplus, change) END AS correlation
FROM p GROUP BY market HAVING count(*) >= 3
"""


def market_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of markets with one quote currency: how alike their daily price changes are."""
    return signals.market_comovement(tables.trade_history(spark, data_dir))


MARKET_COMOVEMENT_SQL = """
WITH d AS (SELECT market, CAST(timezone('UTC', ts) AS DATE) AS day, arg_max(price, (ts, price)) AS close
           FROM trade_history WHERE ts IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2),
c AS (SELECT split_part(d.market, '-', 1) AS quote, d.market, d.day,
             CAST(d.close - p.close AS DOUBLE) / CAST(p.close AS DOUBLE) AS change
      FROM d JOIN d AS p ON p.market = d.market AND p.day = d.day - 1 WHERE p.close > 0)
SELECT a.quote, a.market AS market_a, b.market AS market_b, count(*)::BIGINT AS num_days,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END
       AS correlation
FROM c AS a JOIN c AS b ON a.quote = b.quote AND a.day = b.day AND a.market < b.market
GROUP BY ALL HAVING count(*) >= 10
"""
