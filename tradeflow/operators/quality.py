"""Data-quality reports over the raw trade line stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATE_SECONDS = 60


def reject_reason_counts(validated: DataFrame) -> DataFrame:
    """(reason, num_lines): lines per failing rule, plus 'accepted'."""
    return (validated.groupBy(F.coalesce("reason", F.lit("accepted")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("num_lines")))


def arrival_lag(trades_with_arrival: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """(market, num_ops, max_lag_s, late_ops): how late trades arrive after
    their trade time (seconds, may be negative), to choose watermark delays."""
    lag = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (trades_with_arrival.withColumn("_lag", lag).groupBy("market")
            .agg(F.count(F.lit(1)).alias("num_ops"),
                 F.max("_lag").alias("max_lag_s"),
                 F.count_if(F.col("_lag") > late_seconds).alias("late_ops")))


def duplicate_lines(validated: DataFrame) -> DataFrame:
    """Accepted line texts occurring at least twice, with copies and the
    first and last arrival: a check on resent trades that each still count."""
    accepted = validated.where(F.col("reason").isNull())
    return (accepted.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("copies") >= 2))
