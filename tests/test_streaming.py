"""Live jobs: stream equals batch snapshot by snapshot, restarts neither lose
nor repeat, windows close once, and the sketch keeps its error bound.

Trade lines are made up for the test, spread over several landing files.
"""

import datetime as dt
import os
import random
import time

from pyspark.sql import functions as F

from tradeflow.operators import activity, intervals
from tradeflow.operators.validation import trades_from_lines
from tradeflow.sources.lines import read_line_stream
from tradeflow.streaming import live, windows

ONCE = {"availableNow": True}
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
MARKETS = ["USD-QLX"] * 6 + ["USD-AAA", "EUR-BBB", "ZQT-CCC", "WVX-DDD"]


def _file_rows(seed, n=300, start=0):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        ts = T0 + dt.timedelta(seconds=start + i * 0.7)
        market = rng.choice(MARKETS)
        side = rng.choice(["BUY", "SELL", "SELL", "buy"])
        price = rng.choice(["1.0", "1", "1.5", "2.25e0", "0.0001", "3"])
        line = f"{market},{side},{price},{rng.randint(1, 9)}.5,{ts:%Y-%m-%dT%H:%M:%S.%f}"
        if i % 37 == 0:
            line = f"{market},{side}"  # cut short, rejected
        rows.append((line, ts))
        if i % 53 == 0:
            rows.append((line, ts))  # the same line sent twice counts twice
    return rows


def _land(spark, folder, index, rows):
    df = spark.createDataFrame(rows, "value string, received_at timestamp")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{index}"))
    time.sleep(1.1)  # the file source takes files in modification-time order


def _batch_trades(spark, rows):
    return trades_from_lines(spark.createDataFrame(rows, "value string, received_at timestamp"))


def test_snapshots_equal_batch_rankings(spark, scratch):
    landing = os.path.join(scratch, "landing")
    files = [_file_rows(k, start=k * 300) for k in range(3)]
    for k, rows in enumerate(files):
        _land(spark, landing, k, rows)
    lines = read_line_stream(spark, f"{landing}/*", max_files_per_trigger=1)
    job = live.live_top_markets(lines, os.path.join(scratch, "ranking"), trigger=ONCE)
    job.await_termination()
    snaps = job.snapshots(spark)
    assert sorted(r[0] for r in snaps.select("batch_id").distinct().collect()) == [0, 1, 2]
    for k in range(3):
        seen = [row for rows in files[:k + 1] for row in rows]
        want = [tuple(r) for r in activity.top_markets(_batch_trades(spark, seen)).collect()]
        got = [(r["market"], r["num_operations"]) for r in
               snaps.where(F.col("batch_id") == k).orderBy("rank").collect()]
        assert got == want
    quarantined = spark.read.parquet(os.path.join(scratch, "ranking", "quarantine")).count()
    assert quarantined == sum(1 for rows in files for v, _ in rows if v.count(",") < 4)


def test_restart_continues_totals(spark, scratch, monkeypatch):
    monkeypatch.setattr(live, "FOLD_BATCHES", 1)  # fold after every micro-batch
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "totals")
    files = [_file_rows(10 + k, start=k * 300) for k in range(3)]
    for k in range(2):
        _land(spark, landing, k, files[k])
    lines = read_line_stream(spark, f"{landing}/*")
    live.live_market_totals(lines, out, trigger=ONCE).await_termination()
    _land(spark, landing, 2, files[2])
    lines = read_line_stream(spark, f"{landing}/*")
    live.live_market_totals(lines, out, trigger=ONCE).await_termination()
    got = {r["market"]: r["total_ops"] for r in
           live.current_totals(spark, out, ["market"], "total_ops").collect()}
    want = {r["market"]: r["num_operations"] for r in
            activity.count_by_market(_batch_trades(spark, [r for f in files for r in f])).collect()}
    assert got == want


def test_closed_windows_emitted_once_and_final_windows_complete(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "windows")
    day = 86_400
    files = [_file_rows(20, start=0), _file_rows(21, start=2 * day), _file_rows(22, start=4 * day)]
    for k, rows in enumerate(files):
        _land(spark, landing, k, rows)
    lines = read_line_stream(spark, f"{landing}/*", max_files_per_trigger=1)
    windows.live_interval_counts(lines, out, trigger=ONCE).await_termination()
    emitted = spark.read.parquet(os.path.join(out, "windows"))
    assert emitted.count() > 0
    assert emitted.count() == emitted.select("window_start", "market").distinct().count()
    final = windows.final_interval_counts(spark, out)
    want = intervals.interval_counts(_batch_trades(spark, [r for f in files for r in f]))
    assert sorted(map(tuple, final.collect())) == sorted(
        map(tuple, want.select("window_start", "market", "num_ops").collect()))


def test_snapshot_sql_line_sink_and_csv_archive(spark, scratch):
    from tradeflow.operators.validation import accepted_trades, validate_lines
    from tradeflow.sources.archive import TradeArchive

    landing = os.path.join(scratch, "landing")
    files = [_file_rows(40 + k, start=k * 300) for k in range(2)]
    _land(spark, landing, 0, files[0])
    trades = _batch_trades(spark, [r for f in files for r in f])
    archive = TradeArchive(os.path.join(scratch, "archive"))

    def run_all():
        lines = read_line_stream(spark, f"{landing}/*")
        ranked = live.start_ranking_sql(
            lines, lambda t: t.groupBy("side").agg(F.count(F.lit(1)).alias("n")), "side_totals",
            "SELECT side, n FROM side_totals ORDER BY n DESC, side", os.path.join(scratch, "sql"),
            trigger=ONCE)
        sink = live.start_line_sink(accepted_trades(validate_lines(read_line_stream(spark, f"{landing}/*"))),
                                    os.path.join(scratch, "lines"), os.path.join(scratch, "sink"),
                                    trigger=ONCE)
        archived = live.start_csv_archive(read_line_stream(spark, f"{landing}/*"), archive, os.path.join(scratch, "arch"),
                                          trigger=ONCE)
        for job in (ranked, sink, archived):
            job.await_termination()
        return ranked

    run_all()
    _land(spark, landing, 1, files[1])
    ranked = run_all()
    want = sorted((r["side"], r["count"]) for r in trades.groupBy("side").count().collect())
    assert sorted(map(tuple, ranked.latest_snapshot(spark).select("side", "n").collect())) == want
    relined = _batch_trades(spark, [(r["value"], T0) for r in
                                    spark.read.text(os.path.join(scratch, "lines")).collect()])
    cols = ["market", "side", "price", "quantity", "ts"]
    assert sorted(map(tuple, relined.select(*cols).collect())) == sorted(map(tuple, trades.select(*cols).collect()))
    assert sorted(map(tuple, archive.read(spark).collect())) == sorted(map(tuple, trades.select(*cols).collect()))


def test_followed_sql_answers_continue_after_restart(spark, scratch):
    from tradeflow.__main__ import follow

    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "answers")
    files = [_file_rows(60 + k, n=120, start=k * 300) for k in range(2)]
    question = """SELECT op, sum(num_ops) AS levels, max(count_operation) AS total
                  FROM ops_by_market JOIN operation_types ON op = operation_type GROUP BY op"""
    for k, rows in enumerate(files):
        _land(spark, landing, k, rows)
        job = follow(spark, "live_totals_sql", f"{landing}/*", out, max_files=1, trigger=ONCE,
                     market="USD-QLX", question=question)
        job.await_termination()
        trades = _batch_trades(spark, [r for f in files[:k + 1] for r in f]).collect()
        want = {(s, sum(t["side"] == s and t["market"] == "USD-QLX" for t in trades),
                 sum(t["side"] == s for t in trades)) for s in {t["side"] for t in trades}}
        assert set(map(tuple, job.latest_snapshot(spark).select("op", "levels", "total").collect())) == want
