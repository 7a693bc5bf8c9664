"""The command-line runner finds every job and runs one end to end."""

import os
import subprocess
import sys

import pytest

from compare import data_dir
from tradeflow.__main__ import follow, jobs, main
from tradeflow.sources.lines import one_file_glob


def test_every_plan_job_is_listed(capsys):
    found = jobs()
    assert {"top_markets", "history_ingest", "live_top_markets", "line_validation"} <= set(found)
    main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(found)


def test_runs_a_job_into_a_new_folder(spark, scratch):
    # A separate process: the runner builds its own session with its settings.
    out = f"{scratch}/top"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-m", "tradeflow", "top_markets", data_dir("sf0.001"),
                    "--out", out, "--master", "local[2]"], cwd=root, check=True,
                   capture_output=True, timeout=600)
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 10


def test_jobs_with_further_tables_can_be_followed(spark, scratch):
    folder = data_dir("sf0.001")
    for name, table in (("live_market_board", "history_responses"), ("live_watchlist_coverage", "trade_lines"),
                        ("live_totals_from_history", "trade_lines"), ("live_market_ticker", "trade_lines")):
        job = follow(spark, name, one_file_glob(f"{folder}/{table}.parquet"), f"{scratch}/{name}", tables_dir=folder,
                     trigger={"availableNow": True}, market="USD-QLX")
        job.await_termination()
        assert job.latest_snapshot(spark).count() > 0
    with pytest.raises(ValueError):
        follow(spark, "live_market_board", folder, f"{scratch}/none", market="USD-QLX")
