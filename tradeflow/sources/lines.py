"""Streaming sources of raw trade lines.

The live jobs read ``(value, received_at)`` rows from a landing folder of
Parquet or text files (replayable, so restarts are exact), or from a TCP
socket (not replayable: a restart cannot recover lines sent while the query
was down).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.schemas import LINES
from tradeflow.session import use_utc


def one_file_glob(path: str) -> str:
    """A glob matching exactly one file path.

    The file stream source lists folders or globs, not single files; making
    the last character a one-letter class keeps the match exact.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_line_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Trade lines arriving as files under ``path`` (a folder or glob).

    Parquet files carry ``value`` and ``received_at``; text files carry one
    line per row and get the time they are processed as ``received_at``.
    Files are taken oldest first.
    """
    use_utc(spark)
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "parquet":
        return reader.schema(LINES).parquet(path)
    if fmt == "text":
        return reader.text(path).select("value", F.current_timestamp().alias("received_at"))
    raise ValueError(f"unsupported line format: {fmt}")


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Trade lines pushed over a TCP socket, stamped on arrival."""
    use_utc(spark)
    return (spark.readStream.format("socket").option("host", host).option("port", str(port))
            .load().select("value", F.current_timestamp().alias("received_at")))
