"""The polled feed: outcomes, cursor rules, resume, streaming and restart.

Responses here are made up for the test; numbers are trade times in seconds
after 2024-01-01T00:00:00.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tradeflow.operators import feed
from tradeflow.plans import feed_jobs
from tradeflow.schemas import RESPONSES
from tradeflow.streaming import feed_stream

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _body(seconds, side="BUY"):
    result = [{"OrderType": side, "Price": 8.8e-05, "Quantity": 10.0, "FillType": "FILL",
               "TimeStamp": (T0 + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%S")}
              for s in seconds]
    return json.dumps({"success": True, "message": "", "result": result})


# (poll, market, trade seconds newest first); the kept trades are listed in
# KEPT: each poll keeps only trades newer than all earlier polls of its market.
POLLS = [
    (1, "USD-BTC", [10, 5]), (1, "USD-ETH", [8, 2]),
    (2, "USD-BTC", [30, 30, 10, 10, 5]), (2, "USD-ETH", [22, 8]),
    (3, "USD-BTC", [50, 30, 30, 25, 10]), (3, "USD-ETH", [45, 22, 8]),
]
KEPT = {(1, "USD-BTC"): [10, 5], (1, "USD-ETH"): [8, 2], (2, "USD-BTC"): [30, 30],
        (2, "USD-ETH"): [22], (3, "USD-BTC"): [50], (3, "USD-ETH"): [45]}


def _responses(spark, polls=POLLS, extra=()):
    rows = [(p, m, 200, _body(s), T0 + dt.timedelta(minutes=p)) for p, m, s in polls]
    return spark.createDataFrame(rows + list(extra), RESPONSES)


def _kept(df):
    out = {}
    for r in df.orderBy("poll_id", "market", "pos").collect():
        out.setdefault((r["poll_id"], r["market"]), []).append(int((r["ts"] - T0.replace(tzinfo=None)).total_seconds()))
    return out


def test_cursor_keeps_only_newer_trades(spark):
    assert _kept(feed.incremental_trades(_responses(spark))) == KEPT


def test_poll_order_in_rows_does_not_matter(spark):
    assert _kept(feed.incremental_trades(_responses(spark, list(reversed(POLLS))))) == KEPT


def test_outcomes_and_copies(spark):
    bad = [
        (1, "USD-AAA", 503, "<html>busy</html>", T0),
        (1, "USD-BBB", 200, json.dumps({"success": False, "result": None}), T0),
        (1, "USD-CCC", 200, "<html>", T0),
        (1, "USD-DDD", 200, json.dumps({"result": []}), T0),
        (1, "USD-EEE", 200, '{"result": [{"OrderType": "BUY", "Pri', T0),
        (1, "USD-FFF", 200, None, T0),
    ]
    copy = [(1, "USD-BTC", 200, _body([10, 5]), T0 + dt.timedelta(minutes=1))]
    responses = _responses(spark, extra=bad + copy)
    labels = {r["market"]: (r["outcome"], r["n_trades"]) for r in feed.response_outcomes(responses).collect()
              if r["poll_id"] == 1}
    assert labels["USD-AAA"] == ("http_error", None)
    assert labels["USD-BBB"] == ("no_result", None)
    assert labels["USD-CCC"] == ("no_result", None)
    assert labels["USD-DDD"] == ("empty_result", 0)
    assert labels["USD-EEE"] == ("no_result", None)
    assert labels["USD-FFF"] == ("no_result", None)
    assert labels["USD-BTC"] == ("ok", 2)
    assert feed.response_outcomes(responses).count() == len(POLLS) + len(bad)
    assert _kept(feed.incremental_trades(responses)) == KEPT


def test_rejected_elements_and_cursor_ignore_them(spark):
    body = json.dumps({"result": [
        {"OrderType": "SELL", "Price": None, "Quantity": 1.0, "TimeStamp": "2024-01-01T00:01:40"},
        {"OrderType": "", "Price": 1.0, "Quantity": 1.0, "TimeStamp": "2024-01-01T00:01:30"},
        {"OrderType": "BUY", "Price": 1.0, "Quantity": 1e10, "TimeStamp": "2024-01-01T00:01:20"},
        {"OrderType": "BUY", "Price": 1.0, "Quantity": 1.0, "TimeStamp": "2024-01-01T00:00:40"},
    ]})
    responses = _responses(spark, extra=[(4, "USD-BTC", 200, body, T0)])
    stats = feed.used_response_stats(responses)
    reasons = sorted(r["reason"] for r in feed.rejected_elements(stats).collect())
    assert reasons == ["bad_price", "bad_quantity", "missing_key"]
    kept = _kept(feed.incremental_trades(responses))
    assert (4, "USD-BTC") not in kept  # 40 s is older than the cursor (50 s)
    late = sorted((r["poll_id"], r["market"], r["pos"])
                  for r in feed.late_trade_report(responses).collect())
    # poll 3 shows 25 s for the first time after the cursor reached 30 s
    assert late == [(3, "USD-BTC", 3), (4, "USD-BTC", 3)]


def test_late_trades_count_per_place_and_at_first_sight_only(spark):
    def late(polls, extra=()):
        found = feed.late_trade_report(_responses(spark, polls, extra)).collect()
        return sorted((r["poll_id"], r["market"], r["pos"], r["ts"].second, r["cursor_ts"].second) for r in found)

    polls = [(1, "A", [30]), (2, "A", [40, 20, 30, 20]), (3, "A", [50, 20, 20, 20]), (4, "A", [10]), (1, "B", [9]), (2, "B", [])]
    odd = [(2, "A", 200, _body([40, 20, 30, 20]), T0), (3, "B", 200, None, T0), (None, "A", 200, _body([1]), T0),
           (5, None, 200, _body([1]), T0), (5, "A", 200, _body([5], side=None), T0), (5, "B", None, _body([3]), T0)]
    expected = [(2, "A", 1, 20, 30), (2, "A", 3, 20, 30), (4, "A", 0, 10, 50), (5, "B", 0, 3, 9)]
    assert late(polls, odd) == expected
    assert late([]) == []


def test_resume_and_cursor_merge(spark):
    saved = spark.createDataFrame([("USD-BTC", T0 + dt.timedelta(seconds=30)), ("USD-ETH", None),
                                   ("USD-ZZZ", T0)], "market string, cursor_ts timestamp")
    kept = _kept(feed.incremental_trades(_responses(spark), saved=saved))
    assert kept[(3, "USD-BTC")] == [50] and (1, "USD-BTC") not in kept
    assert kept[(1, "USD-ETH")] == [8, 2]
    merged = {r["market"]: r["cursor_ts"] for r in
              feed.merge_cursors(saved, feed.market_cursors(_responses(spark))).collect()}
    assert merged["USD-BTC"] == dt.datetime(2024, 1, 1, 0, 0, 50)
    assert merged["USD-ETH"] == dt.datetime(2024, 1, 1, 0, 0, 45)
    assert merged["USD-ZZZ"] == dt.datetime(2024, 1, 1)


def test_stream_equals_batch_across_batches_and_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "feed")
    listed = spark.createDataFrame([("USD-BTC",), ("USD-ETH",)], "market string")
    copy = (1, "USD-ETH", 200, _body([8, 2]), T0 + dt.timedelta(minutes=1))

    def land(poll):
        rows = [r for r in POLLS if r[0] == poll]
        df = _responses(spark, rows, extra=[copy] if poll == 1 else [])
        df.coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = feed_stream.read_response_stream(spark, landing, max_files_per_trigger=1)
        job = feed_stream.start_history_ingest_stream(stream, listed, out,
                                                      trigger={"availableNow": True})
        job.await_termination()

    land(1)
    land(2)
    run()
    land(3)
    run()
    assert _kept(feed_stream.read_feed(spark, out)) == KEPT
    outcomes = spark.read.parquet(os.path.join(out, "outcomes"))
    assert outcomes.count() == len(POLLS)
    assert outcomes.select(F.max("batch_id")).first()[0] >= 2


def test_ingest_job_writes_feed_quarantine_outcomes_and_cursors(spark, scratch):
    from tradeflow.plans.feed_jobs import ingest_responses
    from tradeflow.sources import store

    bad_body = json.dumps({"result": [{"OrderType": "BUY", "Price": None, "Quantity": 1.0,
                                       "TimeStamp": "2024-01-01T00:00:01"}]})
    extra = [(1, "USD-AAA", 503, "<html>", T0), (4, "USD-BTC", 200, bad_body, T0),
             (1, "USD-XXX", 200, _body([99]), T0)]  # USD-XXX is not listed
    responses = _responses(spark, extra=extra)
    listed = spark.createDataFrame([("USD-BTC",), ("USD-ETH",), ("USD-AAA",)], "market string")
    saved = spark.createDataFrame([("USD-ETH", T0 + dt.timedelta(seconds=60)), ("USD-ZZZ", T0)],
                                  "market string, cursor_ts timestamp")
    out = os.path.join(scratch, "ingest")
    ingest_responses(responses, listed, out, saved_cursors=saved)
    feed_rows = spark.read.parquet(os.path.join(out, "feed"))
    assert _kept(feed_rows) == {k: v for k, v in KEPT.items() if k[1] == "USD-BTC"}
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r["poll_id"], r["market"], r["reason"]) for r in quarantine] == [(4, "USD-BTC", "bad_price")]
    outcomes = {(r["poll_id"], r["market"]): r["outcome"] for r in
                spark.read.parquet(os.path.join(out, "outcomes")).collect()}
    assert outcomes[(1, "USD-AAA")] == "http_error" and outcomes[(1, "USD-XXX")] == "ok"
    cursors = {r["market"]: r["cursor_ts"] for r in store.read_latest(spark, os.path.join(out, "cursors")).collect()}
    assert cursors == {"USD-BTC": dt.datetime(2024, 1, 1, 0, 0, 50),
                       "USD-ETH": dt.datetime(2024, 1, 1, 0, 1, 0),
                       "USD-ZZZ": dt.datetime(2024, 1, 1)}


def test_retried_ingest_run_replaces_its_output(spark, scratch):
    from tradeflow.plans.feed_jobs import ingest_responses

    listed = spark.createDataFrame([("USD-BTC",), ("USD-ETH",)], "market string")
    out = os.path.join(scratch, "ingest")
    first = ingest_responses(_responses(spark), listed, out, run_id="r1")
    ingest_responses(_responses(spark), listed, out, run_id=first)
    assert _kept(spark.read.parquet(os.path.join(out, "feed"))) == KEPT
    assert spark.read.parquet(os.path.join(out, "outcomes")).count() == len(POLLS)


def test_bodies_keep_digits_and_good_elements(spark):
    good = {"OrderType": "BUY", "Price": 1.5, "Quantity": 2, "TimeStamp": "2024-01-01T00:00:05"}
    exact = json.dumps({"result": [good]}).replace("1.5", "1234567890.12345678")
    rows = [(1, "A", 200, exact, T0), (1, "B", 200, json.dumps({"result": [5, None, good]}), T0),
            (1, "C", 200, json.dumps({"result": [good]}) + " junk", T0),
            (1, "D", 200, json.dumps({"result": [good]}) + "," + json.dumps({}), T0),
            (1, "E", 200, json.dumps({"result": {"Price": 1}}), T0), (1, "F", 200, "[]", T0)]
    df = spark.createDataFrame(rows, RESPONSES)
    found = {r["market"]: (r["outcome"], r["n_trades"]) for r in feed.response_outcomes(df).collect()}
    assert found == {"A": ("ok", 1), "B": ("ok", 3), **dict.fromkeys("CDEF", ("no_result", None))}
    trades = {r["market"]: (str(r["price"]), r["pos"]) for r in feed.incremental_trades(df).collect()}
    assert trades == {"A": ("1234567890.12345678", 0), "B": ("1.50000000", 2)}


def test_stream_keeps_old_and_late_responses(spark, scratch):
    """A response fetched days earlier counts; a copy counts once; a poll that
    arrives after a newer one is set aside."""
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    listed = spark.createDataFrame([("M",), ("N",)], "market string")
    spark.createDataFrame([], RESPONSES).write.parquet(source)

    def run():
        job = feed_stream.start_history_ingest_stream(feed_stream.read_response_stream(spark, source), listed, out,
                                                      {"availableNow": True})
        job.await_termination()

    run()
    assert feed_stream.read_feed(spark, out).count() == 0
    early = T0 - dt.timedelta(days=5)
    first = [(2, "M", 200, _body([10]), T0), (4, "N", 200, _body([10]), T0)]
    second = [(2, "M", 200, _body([10]), T0), (3, "M", 200, _body([20, 10]), early), (3, "N", 200, _body([5]), early)]
    for rows in (first, second):
        spark.createDataFrame(rows, RESPONSES).coalesce(1).write.mode("append").parquet(source)
        run()
    assert _kept(feed_stream.read_feed(spark, out)) == {(2, "M"): [10], (3, "M"): [20], (4, "N"): [10]}
    late = spark.read.parquet(f"{out}/late_responses").select("market", "poll_id").collect()
    assert [tuple(r) for r in late] == [("N", 3)]


def test_runs_find_their_cursors_and_repeat_without_copies(spark, scratch):
    # Polls made up for the test: the second one repeats a trade of the first.
    def poll(poll_id, *seconds):
        trades = ",".join(f'{{"OrderType":"BUY","Price":1,"Quantity":2,"TimeStamp":"2024-01-01T00:00:{s:02d}"}}'
                          for s in seconds)
        return spark.createDataFrame([(poll_id, "USD-QLX", 200, f'{{"result":[{trades}]}}', None)],
                                     "poll_id long, market string, status_code int, body string, fetched_at timestamp")

    listed = spark.createDataFrame([("USD-QLX",)], "market string")
    for run_id, responses in [("a", poll(1, 1, 2)), ("b", poll(2, 2, 3)), ("b", poll(2, 2, 3)), ("a", poll(1, 1, 2))]:
        feed_jobs.ingest_responses(responses, listed, scratch, run_id=run_id)
    seconds = [r["ts"].second for r in spark.read.parquet(f"{scratch}/feed").collect()]
    assert sorted(seconds) == [1, 2, 3]
