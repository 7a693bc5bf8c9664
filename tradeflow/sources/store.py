"""Output tables written by the jobs: per-batch partitions and versioned
tables with atomic replacement.

A versioned table is a folder of complete versions ``v=<n>`` plus a commit
log ``commits`` (one small Parquet file per committed version). A version is
visible only after its data is fully written and its commit row appended, so
a run that fails midway leaves the previous version in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tradeflow.session import session_setting


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if its folder doesn't exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest committed version, or None for a new table."""
    commits = read_if_there(spark, f"{root}/commits")
    if commits is None:
        return None
    row = commits.agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of a table, or None if there is none."""
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(f"{root}/v={v}")


def replace(spark: SparkSession, df: DataFrame, root: str) -> int:
    """Write df as the next version and commit it; return its number."""
    current = latest_version(spark, root)
    version = 1 if current is None else current + 1
    df.write.mode("overwrite").parquet(f"{root}/v={version}")
    (spark.range(1).select(F.lit(version).cast("long").alias("version"),
                           F.current_timestamp().alias("committed_at"))
     .coalesce(1).write.mode("append").parquet(f"{root}/commits"))
    return version


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to their own partition folder.

    Rewriting the same batch id replaces that batch's own folder (and only
    it), so a micro-batch replayed after a failure is stored once.
    """
    df.write.mode("overwrite").format(fmt).save(f"{root}/batch_id={batch_id}")


def write_by_outcome(validated: DataFrame, path: str) -> None:
    """Write validated lines in one pass, split by outcome: ``kind=trades`` is
    the typed table of accepted lines and ``kind=quarantine`` holds rejected
    lines with their reason. Replaces what is at ``path``.

    Every task keeps a file of each kind open and writes rows as they come.
    Otherwise Spark sorts a task's rows by kind first, which takes memory for
    all of them.
    """
    kind = F.when(F.col("reason").isNull(), F.lit("trades")).otherwise(F.lit("quarantine"))
    # Spark turns to sorting once this many files are open: one more than kinds.
    with session_setting(validated.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "3"):
        validated.withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(path)
