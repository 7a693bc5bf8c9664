"""Headerless CSV archives of trades: market, side, price, quantity, ts.

Prices and quantities are plain decimals with 8 places (never exponent notation)
and ts is ISO-8601 UTC with microseconds. There are two formats: plain, without
quotes, for trades whose names hold no comma; and quoted, which brings every text
back as it was, line breaks and empty texts included.

An archive is filled in parts, each by one backfill run or one micro-batch. A part
is written to a folder of its own and counts once its row stands in the archive's
commit table. So a part that is added again, or was cut off before, changes
nothing, and no file is ever replaced.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.parsing import format_decimal, format_utc_millis
from tradeflow.operators.joins import broadcast_if_small
from tradeflow.sources.store import read_if_there

ARCHIVE_COLUMNS = ("market", "side", "price", "quantity", "ts")
ARCHIVE_SCHEMA = "market string, side string, price decimal(18,8), quantity decimal(18,8), ts timestamp"
ARCHIVE_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ARCHIVE_OPTIONS = {"header": "false", "quote": "", "escape": "", "timeZone": "UTC",
                   "timestampFormat": ARCHIVE_TS_FORMAT,
                   # Market names keep their spaces.
                   "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Quotes are doubled inside texts, as CSV readers expect. A file with line breaks
# in its texts is read by one task, so files are kept short.
QUOTED_OPTIONS = ARCHIVE_OPTIONS | {"quote": '"', "escape": '"', "quoteAll": "true", "multiLine": "true", "lineSep": "\n",
                                    "maxRecordsPerFile": "1000000"}


def archive_rows(trades: DataFrame) -> DataFrame:
    """The five archive fields as text: plain decimals and ISO-8601 UTC times."""
    ts_text = F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                               F.col("ts").cast("timestamp_ntz")),
                            ARCHIVE_TS_FORMAT)
    return trades.select("market", "side", format_decimal(F.col("price")).alias("price"),
                         format_decimal(F.col("quantity")).alias("quantity"),
                         ts_text.alias("ts"))


def read_csv_archive(spark: SparkSession, path: str, options: dict[str, str] = ARCHIVE_OPTIONS) -> DataFrame:
    """Read archive CSV files back as typed trades."""
    return spark.read.schema(ARCHIVE_SCHEMA).options(**options).csv(path)


@dataclass(frozen=True)
class TradeArchive:
    """An archive under a folder: ``trades/part=<name>/attempt=<id>`` and ``commits``."""

    root: str
    options: dict[str, str] = field(default_factory=lambda: QUOTED_OPTIONS)

    def parts(self, spark: SparkSession) -> DataFrame | None:
        """(part, attempt, rows, skipped_for_nulls, committed_at) of every part
        in the archive, or None if there is none. Of two runs that committed
        one part at the same time, the first counts."""
        commits = read_if_there(spark, f"{self.root}/commits")
        if commits is None:
            return None
        first = F.min_by(F.struct("attempt", "rows", "skipped_for_nulls", "committed_at"), F.struct("committed_at", "attempt"))
        return commits.groupBy("part").agg(first.alias("_first")).select("part", "_first.*")

    def add(self, trades: DataFrame, part: str) -> bool:
        """Add trades as the named part, unless the archive has it. Rows with a
        null in any column are skipped and counted in the commit table."""
        spark = trades.sparkSession
        parts = self.parts(spark)
        if parts is not None and not parts.where(F.col("part") == part).isEmpty():
            return False
        attempt, seen = uuid.uuid4().hex, Observation()
        complete = F.lit(True)
        for column in ARCHIVE_COLUMNS:
            complete &= F.col(column).isNotNull()
        observed = trades.observe(seen, F.count_if(complete).alias("rows"), F.count_if(~complete).alias("skipped"))
        archive_rows(observed.where(complete)).write.mode("errorifexists").options(**self.options).csv(
            f"{self.root}/trades/part={part}/attempt={attempt}")
        commit = spark.range(1).select(
            F.lit(part).alias("part"), F.lit(attempt).alias("attempt"), F.lit(seen.get["rows"]).cast("long").alias("rows"),
            F.lit(seen.get["skipped"]).cast("long").alias("skipped_for_nulls"), F.current_timestamp().alias("committed_at"))
        commit.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """All trades of committed parts, as they went in."""
        parts = self.parts(spark)
        if parts is None:
            return spark.createDataFrame([], ARCHIVE_SCHEMA)
        schema = f"{ARCHIVE_SCHEMA}, part string, attempt string"
        stored = spark.read.schema(schema).options(**self.options).csv(f"{self.root}/trades")
        kept = stored.join(broadcast_if_small(parts), on=["part", "attempt"], how="left_semi")
        # The reader takes empty texts for nulls, which an archive doesn't hold.
        return kept.select(*ARCHIVE_COLUMNS).na.fill("", ["market", "side"])


def encode_trade_lines(trades: DataFrame) -> DataFrame:
    """``market,side,price,quantity,ts`` lines of trades with no null column.

    Decimals keep all 8 places with no exponent; ts is UTC with milliseconds.
    Lines of trades whose market and side hold no comma validate back to the
    same trade.
    """
    complete = trades.dropna(subset=["market", "side", "price", "quantity", "ts"])
    return complete.select(F.concat_ws(
        ",", "market", "side", format_decimal(F.col("price")), format_decimal(F.col("quantity")),
        format_utc_millis(F.col("ts"))).alias("value"))
