"""The market watchlist: raw CRLF lines of the market list to market names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def watchlist_scan(lines: DataFrame) -> DataFrame:
    """Distinct market names of the list, with the first line naming each.

    Trailing CR and LF characters are removed and nothing else is trimmed;
    lines left empty are dropped. Case matters: ``usd-qlx`` is its own market.
    Input: ``line_no``, ``line``. Output: ``market``, ``first_line``.
    """
    names = lines.select(
        F.regexp_replace(F.col("line"), r"[\r\n]+$", "").alias("market"),
        F.col("line_no"),
    ).where(F.col("market") != "")
    return names.groupBy("market").agg(F.min("line_no").alias("first_line"))


def read_watchlist_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a market list text file as (line_no, line) rows.

    The text reader splits lines on LF and strips the CR of CRLF endings.
    ``line_no`` is an increasing ordinal in file order (not necessarily
    contiguous), which is all that ``first_line`` needs.
    """
    return spark.read.text(path).select(
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("value").alias("line"))


def listed_markets(lines: DataFrame) -> DataFrame:
    """Just the market names of the watchlist."""
    return watchlist_scan(lines).select("market")
