"""Batch jobs over the raw trade line stream (``trade_lines``) and the
watchlist: validation with quarantine, data-quality reports, coverage, and
the line and CSV encodings of trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.parsing import DECIMAL_TEXT, TIMESTAMP_TEXT
from tradeflow.operators import coverage, quality, validation
from tradeflow.session import run_folder, use_utc
from tradeflow.sources import tables
from tradeflow.sources.archive import ARCHIVE_OPTIONS, TradeArchive, encode_trade_lines
from tradeflow.sources.store import write_by_outcome
from tradeflow.sources.watchlist import listed_markets, watchlist_scan as scan_watchlist

# DuckDB form of the line rules: split at commas, then the reason chain.
VALIDATED_LINES_CTE = rf"""
s AS (SELECT value, received_at, string_split(value, ',') AS f FROM trade_lines),
p AS (SELECT value, received_at, len(f) AS n, f[1] AS m, f[2] AS sd,
             CASE WHEN regexp_full_match(f[3], '{DECIMAL_TEXT[1:-1]}')
                  THEN TRY_CAST(f[3] AS DECIMAL(18, 8)) END AS pr,
             CASE WHEN regexp_full_match(f[4], '{DECIMAL_TEXT[1:-1]}')
                  THEN TRY_CAST(f[4] AS DECIMAL(18, 8)) END AS qt,
             CASE WHEN regexp_full_match(f[5], '{TIMESTAMP_TEXT[1:-1]}')
                  THEN timezone('UTC', TRY_CAST(f[5] AS TIMESTAMP)) END AS t
      FROM s),
v AS (SELECT *, CASE WHEN n < 5 THEN 'too_few_fields'
                     WHEN m = '' OR sd = '' THEN 'missing_key'
                     WHEN pr IS NULL THEN 'bad_price'
                     WHEN qt IS NULL THEN 'bad_quantity'
                     WHEN t IS NULL THEN 'bad_timestamp' END AS reason
      FROM p),
validated AS (SELECT value, received_at,
                     CASE WHEN reason IS NULL THEN m END AS market,
                     CASE WHEN reason IS NULL THEN sd END AS side,
                     CASE WHEN reason IS NULL THEN pr END AS price,
                     CASE WHEN reason IS NULL THEN qt END AS quantity,
                     CASE WHEN reason IS NULL THEN t END AS ts, reason
              FROM v),
trades AS (SELECT market, side, price, quantity, ts, received_at, value FROM validated
           WHERE reason IS NULL)
"""

LISTED_CTE = r"""
listed AS (SELECT DISTINCT regexp_replace(line, '[\r\n]+$', '') AS market FROM watchlist
           WHERE regexp_replace(line, '[\r\n]+$', '') <> '')
"""


def validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line with its typed fields and reject reason."""
    return validation.validate_lines(tables.trade_lines(spark, data_dir))


def line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored line; write accepted trades as a typed table and
    rejected lines to a quarantine table; return all lines with reasons."""
    out = run_folder(spark, "line_validation")
    run_line_validation(validated_lines(spark, data_dir), out)
    return spark.read.parquet(f"{out}/lines").select(
        "value", "received_at", "market", "side", "price", "quantity", "ts", "reason")


def run_line_validation(validated: DataFrame, out: str, run_id: str = "1") -> None:
    """Write validated lines in one pass under ``out/lines/run_id=<id>``,
    split by outcome: ``kind=trades`` is the typed table of accepted lines and
    ``kind=quarantine`` holds rejected lines with their reason. Retrying a
    run with the same id replaces its partial output."""
    write_by_outcome(validated, f"{out}/lines/run_id={run_id}")


LINE_VALIDATION_SQL = "WITH " + VALIDATED_LINES_CTE + "SELECT * FROM validated"


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines fail validation, per reason, plus accepted lines."""
    return quality.reject_reason_counts(validated_lines(spark, data_dir))


REJECT_REASON_COUNTS_SQL = "WITH " + VALIDATED_LINES_CTE + """
SELECT coalesce(reason, 'accepted') AS reason, count(*)::BIGINT AS num_lines FROM validated
GROUP BY 1
"""


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, how late trades arrive after their trade time."""
    trades = validation.accepted_trades(validated_lines(spark, data_dir), keep_arrival=True)
    return quality.arrival_lag(trades)


ARRIVAL_LAG_SQL = "WITH " + VALIDATED_LINES_CTE + """
SELECT market, count(*)::BIGINT AS num_ops,
       max((epoch_us(received_at) - epoch_us(ts)) / 1000000.0)::DOUBLE AS max_lag_s,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 > 60)::BIGINT AS late_ops
FROM trades GROUP BY market
"""


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines occurring more than once."""
    return quality.duplicate_lines(validated_lines(spark, data_dir))


DUPLICATE_LINES_SQL = "WITH " + VALIDATED_LINES_CTE + """
SELECT value, count(*)::BIGINT AS copies, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM trades GROUP BY value HAVING count(*) >= 2
"""


def watchlist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct market names of the watchlist with their first line."""
    return scan_watchlist(tables.watchlist_lines(spark, data_dir))


WATCHLIST_SCAN_SQL = r"""
SELECT regexp_replace(line, '[\r\n]+$', '') AS market, min(line_no) AS first_line FROM watchlist
WHERE regexp_replace(line, '[\r\n]+$', '') <> '' GROUP BY 1
"""


def _listed(spark: SparkSession, data_dir: str) -> DataFrame:
    return listed_markets(tables.watchlist_lines(spark, data_dir))


def _line_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.trades_from_lines(tables.trade_lines(spark, data_dir))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed market with its trade count and last trade time."""
    return coverage.watchlist_coverage(_line_trades(spark, data_dir), _listed(spark, data_dir))


WATCHLIST_COVERAGE_SQL = "WITH " + VALIDATED_LINES_CTE + "," + LISTED_CTE + """
SELECT l.market, count(t.market)::BIGINT AS num_ops, max(t.ts) AS last_ts
FROM listed l LEFT JOIN trades t ON t.market = l.market GROUP BY l.market
"""


def unlisted_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets trading in the line stream that are not on the watchlist."""
    return coverage.unlisted_market_trades(_line_trades(spark, data_dir),
                                           _listed(spark, data_dir))


UNLISTED_MARKET_TRADES_SQL = "WITH " + VALIDATED_LINES_CTE + "," + LISTED_CTE + """
SELECT market, count(*)::BIGINT AS num_ops FROM trades
WHERE market NOT IN (SELECT market FROM listed) GROUP BY market
"""


def trade_line_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode archived trades as trade lines, write them as a text folder and
    report the rows skipped for nulls; return the lines written."""
    use_utc(spark)
    out = run_folder(spark, "trade_line_export")
    export_trade_lines(tables.trade_history(spark, data_dir), out)
    return spark.read.text(f"{out}/lines")


def export_trade_lines(trades: DataFrame, out: str) -> None:
    """Write ``lines`` (text) and ``report`` (rows skipped for nulls) under
    out; fails rather than replace an earlier export there."""
    encode_trade_lines(trades).write.mode("errorifexists").text(f"{out}/lines")
    has_null = F.col("market").isNull() | F.col("side").isNull() | F.col("price").isNull() \
        | F.col("quantity").isNull() | F.col("ts").isNull()
    (trades.agg(F.count_if(has_null).alias("skipped_for_nulls"),
                F.count(F.lit(1)).alias("rows_read"))
     .coalesce(1).write.mode("errorifexists").json(f"{out}/report"))


TRADE_LINE_EXPORT_SQL = """
SELECT market || ',' || side || ',' || CAST(price AS VARCHAR) || ',' || CAST(quantity AS VARCHAR)
       || ',' || strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%S.%g') AS value
FROM trade_history
WHERE market IS NOT NULL AND side IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  AND ts IS NOT NULL
"""


def trade_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid trades of the line table to a CSV archive and return
    what this run added, read back as typed trades."""
    use_utc(spark)
    archive = TradeArchive(run_folder(spark, "trade_csv_archive"), ARCHIVE_OPTIONS)
    archive.add(_line_trades(spark, data_dir), "lines")
    return archive.read(spark)


TRADE_CSV_ARCHIVE_SQL = "WITH " + VALIDATED_LINES_CTE + """
SELECT market, side, price, quantity, ts FROM trades
"""
