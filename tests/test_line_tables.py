"""Validated lines go to their two tables as they are read.

The trade lines are made up for the test.
"""

import datetime as dt
import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job", ["line_validation", "live_line_validation"])
def test_no_task_holds_its_lines_in_memory(spark, scratch, job):
    good, bad = "USD-QLX,BUY,1.5,2,2024-01-01T00:00:00", "USD-QLX,BUY"
    lines = [(good if i % 3 else bad, T0) for i in range(3000)]
    (spark.createDataFrame(lines, "value string, received_at timestamp").coalesce(1)
     .write.parquet(f"{scratch}/data/trade_lines.parquet"))
    # A separate process: only a new session can keep a log of its tasks.
    os.mkdir(f"{scratch}/log")
    conf = {"spark.eventLog.enabled": "true", "spark.eventLog.dir": f"file://{scratch}/log",
            "spark.eventLog.compress": "false", "spark.checkpoint.dir": f"{scratch}/kept"}
    args = " ".join(f"--conf {k}={v}" for k, v in conf.items())
    subprocess.run([sys.executable, "-m", "tradeflow", job, f"{scratch}/data", "--out", f"{scratch}/out",
                    "--master", "local[2]"], cwd=ROOT, check=True, capture_output=True, timeout=600,
                   env=os.environ | {"PYSPARK_SUBMIT_ARGS": f"{args} pyspark-shell"})

    events = [json.loads(line) for file in Path(scratch, "log").rglob("events_*")
              for line in file.read_text().splitlines()]
    tasks = [e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    assert sum(t["Output Metrics"]["Records Written"] for t in tasks) >= 3000
    assert max(t["Peak Execution Memory"] for t in tasks) == 0
    written = spark.read.parquet(f"{scratch}/out")
    assert written.where("reason is null and price = 1.5").count() == 2000
    assert written.where("reason = 'too_few_fields' and market is null").count() == 1000
