"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeflow.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage with files every executor can read, so the loss of
    an executor never repeats the work before this point.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
