"""Readers for the stored trade tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Readers declare
nothing beyond a projection, so Catalyst prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.schemas import RESPONSES
from tradeflow.session import use_utc

TRADE_LINES = "trade_lines"
TRADE_HISTORY = "trade_history"
HISTORY_RESPONSES = "history_responses"
WATCHLIST = "watchlist"
FEED_CURSORS = "feed_cursors"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived typed trades: market, side, price, quantity, ts."""
    return read_table(spark, data_dir, TRADE_HISTORY).select(
        "market", "side", "price", "quantity", "ts")


def trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trade lines with arrival time."""
    return read_table(spark, data_dir, TRADE_LINES).select("value", "received_at")


def history_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved per-market responses: poll_id, market, status_code, body, fetched_at."""
    return read_responses(spark, table_path(data_dir, HISTORY_RESPONSES))


def read_responses(spark: SparkSession, path: str, streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Saved responses from Parquet at ``path``, as a table or as a stream of
    arriving files (parsing is operators.feed.label_responses)."""
    use_utc(spark)
    if not streaming:
        return spark.read.parquet(path).select(*RESPONSES.fieldNames())
    reader = spark.readStream.schema(RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def watchlist_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WATCHLIST).select("line_no", "line")


def feed_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_CURSORS).select("market", "cursor_ts")
