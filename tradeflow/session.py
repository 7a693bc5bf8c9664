"""Session settings and the shared working folder for streaming state."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a production session should carry; build_session applies them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tradeflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC.

    Trade times are UTC instants; day boundaries, exported text and displayed
    times must not depend on the machine's zone.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming state, snapshots and job outputs live under it, so they survive
    the loss of any executor. It comes from ``spark.checkpoint.dir`` (or a
    directory set with ``SparkContext.setCheckpointDir``).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a shared folder for job state")
        # A single-machine session has no shared storage to name; use a
        # private scratch folder for this session.
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tradeflow/{job}/run-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A Spark setting for the jobs started inside; the caller's is restored afterwards."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Shuffle and state partitions for streaming queries started inside.

    A streaming query copies the session settings when it starts and runs
    without adaptive execution, so its shuffles (and its state store, fixed
    by the first checkpoint) keep this partition count for good. The
    caller's setting is restored afterwards.
    """
    if not partitions:
        yield
        return
    with session_setting(spark, "spark.sql.shuffle.partitions", str(partitions)):
        yield


def default_stream_partitions(spark: SparkSession) -> int | None:
    """None if the session names a number of shuffle partitions, which is then
    used; else one partition per core, as Spark's own default of 200 suits few
    streams."""
    if spark.conf.get("spark.sql.shuffle.partitions") != "200":
        return None
    return max(1, spark.sparkContext.defaultParallelism)
