"""Session helpers: streaming partition settings and the checkpoint root."""

from tradeflow.session import checkpoint_root, default_stream_partitions, run_folder, stream_partitions


def test_stream_partitions_restores_the_callers_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with stream_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with stream_partitions(spark, None):
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
    # The session names 8 partitions, which streams then use.
    assert default_stream_partitions(spark) is None
    with stream_partitions(spark, 200):
        assert default_stream_partitions(spark) == spark.sparkContext.defaultParallelism


def test_run_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b
