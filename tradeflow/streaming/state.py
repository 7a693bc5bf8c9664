"""Per-micro-batch outputs and state kept as batch-numbered tables.

``foreachBatch`` may run a micro-batch again after a failure, so every write
goes to a folder named by the batch id and replaces it: a replayed batch is
stored once. State that Spark's own operators cannot keep (top-k lists,
sketches, feed cursors) is a small table written per batch; batch N reads
the newest state written by a batch before N, so a replay of N sees exactly
what the first attempt saw.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tradeflow.sources.store import write_batch


def batch_time_column() -> F.Column:
    """The wall-clock time a micro-batch is published, as a timestamp."""
    return F.lit(dt.datetime.now(dt.timezone.utc))


def _read(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return None


def state_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The newest state table written by a batch before ``batch_id``.

    Micro-batch ids are consecutive and every committed batch writes its
    state, so batch N reads batch N-1's folder directly (no listing of the
    whole history); only if that folder is missing are earlier ones searched.
    """
    if batch_id <= 0:
        return None
    previous = _read(spark, f"{root}/batch_id={batch_id - 1}")
    if previous is not None:
        return previous
    df = _read(spark, root)
    if df is None:
        return None
    earlier = df.where(F.col("batch_id") < batch_id)
    last = earlier.agg(F.max("batch_id").alias("b")).first()["b"]
    if last is None:
        return None
    return earlier.where(F.col("batch_id") == last).drop("batch_id")


def read_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """What one micro-batch wrote under root."""
    return spark.read.parquet(f"{root}/batch_id={batch_id}")


def save_state(df: DataFrame, root: str, batch_id: int) -> None:
    write_batch(df, root, batch_id)


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest batch folder under root (batch_id kept)."""
    df = spark.read.parquet(root)
    newest = df.agg(F.max("batch_id").alias("batch_id"))
    return df.join(newest, on="batch_id", how="left_semi")
