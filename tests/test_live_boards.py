"""Live jobs that publish several figures at once, after every micro-batch and
across restarts, and the archive that runs share. All rows are made up."""

import datetime as dt
import json
import os
import random
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import normalized
from tradeflow.operators import feed, intervals
from tradeflow.operators.validation import trades_from_lines
from tradeflow.schemas import LINES, RESPONSES, TRADES
from tradeflow.sources.archive import TradeArchive
from tradeflow.sources.lines import read_line_stream
from tradeflow.streaming import daily, feed_stream, live, ticker, windows

ONCE = {"availableNow": True}
T0 = dt.datetime(2024, 1, 1)


def _polls(seed, first, last):
    """Overlapping answers of three markets, some bad, some stored twice."""
    draw, rows = random.Random(seed), []
    for poll in range(first, last):
        for k, market in enumerate(("USD-QLX", "EUR-BBB", "USD-OFF")):
            trades = [{"OrderType": "BUY" if t % 3 else "sell" if t % 2 else "SELL", "Price": None if t % 17 == 5 else 1 + t % 4 / 8,
                       "Quantity": 1, "TimeStamp": (T0 + dt.timedelta(seconds=t)).isoformat()}
                      for t in range(poll * 4 + k, max(poll * 4 + k - 9, 0), -1)]
            body = draw.choice([json.dumps({"result": trades})] * 6 + ["<html>", None, '{"result":[]}'])
            row = (poll, market, draw.choice([200] * 7 + [503]), body, T0 + dt.timedelta(seconds=poll))
            rows += [row] * draw.choice([1, 1, 2])
    return rows


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)  # files are taken in the order of their times


def _snapshot(spark, out):
    found = spark.read.parquet(f"{out}/snapshots")
    newest = found.agg(F.max("batch_id")).first()[0]
    return found.where(F.col("batch_id") == newest).drop("batch_id", "batch_time")


def test_board_and_health_follow_the_batch_result(spark, scratch):
    landing, board, health = (os.path.join(scratch, x) for x in ("in", "board", "health"))
    listed = spark.createDataFrame([("USD-QLX",), ("EUR-BBB",)], "market string")
    files = [_polls(1, 0, 3), _polls(2, 3, 4), _polls(3, 4, 9)]
    files[2] += files[0][:4]  # copies that arrive long after
    random.Random(4).shuffle(files[2])
    seen = []
    for rows in files:
        _land(spark, landing, rows, RESPONSES)
        seen += rows
        for start, args in ((feed_stream.live_market_board, (listed, board, "USD-QLX")), (feed_stream.live_feed_health, (health,))):
            stream = feed_stream.read_response_stream(spark, landing, max_files_per_trigger=1)
            start(stream, *args, trigger=ONCE).await_termination()
        responses = spark.createDataFrame(seen, RESPONSES)
        wanted = feed.feed_health_by_market(responses)
        assert normalized(_snapshot(spark, health).select(*wanted.columns).collect()) == normalized(wanted.collect())
        trades = feed.incremental_trades(responses, markets=listed).select("market", F.col("side").alias("op"), "price").toPandas()
        found = _snapshot(spark, board).toPandas()
        for question, keys, most in (("markets", ["market"], 10), ("sides", ["op"], None), ("market_sides", ["market", "op"], 10),
                                     ("average_prices", ["market"], None)):
            counts = trades.groupby(keys).size().reset_index(name="n").sort_values(["n", *keys], ascending=[False] + [True] * len(keys))
            own = found[found.question == question].sort_values("rank")
            assert own[[*keys, "num_ops"]].values.tolist() == counts[:most].values.tolist()
        own = found[found.question == "sell_prices"].sort_values("rank")
        sells = trades[(trades.market == "USD-QLX") & (trades.op == "SELL")].groupby("price").size().reset_index(name="n")
        assert own[["price", "num_ops"]].values.tolist() == sells.sort_values(["n", "price"], ascending=[False, True])[:5].values.tolist()
    state = spark.read.parquet(f"{board}/cursors/batch_id=2").collect()
    assert all([tuple(x) for x in r["seen"]] == [(0, 8)] for r in state)


def _lines(seed, start_hour, n=150):
    draw, rows = random.Random(seed), []
    for k in range(n):
        arrival = T0 + dt.timedelta(hours=start_hour, minutes=k)
        ts = arrival - dt.timedelta(seconds=draw.choice([0, 1, 60, 7200, 90_000, -4000]))
        rows.append((f"{draw.choice(['USD-QLX', 'EUR-BBB'])},BUY,{draw.randint(0, 9)}.5,2,{ts.isoformat()}", arrival))
    return [*rows, ("junk", arrival + dt.timedelta(minutes=7)), rows[0]]


def test_ticker_equals_a_recount_after_every_micro_batch(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "ticker")
    seen = []
    # The third part begins two days later; the last one has no trade at all.
    for rows in (_lines(1, 0), _lines(2, 22), _lines(3, 71), [("late junk", T0 + dt.timedelta(days=9))]):
        _land(spark, landing, rows, LINES)
        seen += rows
        ticker.live_market_ticker(read_line_stream(spark, landing, max_files_per_trigger=1), out, trigger=ONCE).await_termination()
        now = max(arrival for _, arrival in seen)
        trades = [t for t in trades_from_lines(spark.createDataFrame(seen, LINES)).collect()
                  if now - dt.timedelta(hours=24) < t["ts"] <= now]
        wanted = {}
        for market in {t["market"] for t in trades}:
            own = sorted((t["ts"], t["price"]) for t in trades if t["market"] == market)
            first, last, prices = own[0][1], own[-1][1], [p for _, p in own]
            wanted[market] = (last, first, pytest.approx(float((last - first) / first)) if first else None, max(prices), min(prices),
                              Decimal(2 * len(own)), len(own))
        assert {r["market"]: tuple(r)[1:] for r in ticker.latest_ticker(spark, out).drop("batch_time").collect()} == wanted
    assert spark.read.parquet(f"{out}/state/batch_id=3").where("market is not null").count() == 0
    assert spark.read.parquet(f"{out}/quarantine").count() == 4


def test_archive_brings_every_text_back_once(spark, scratch):
    texts = ["plain", "", " ", " a ", "a,b", '"', 'say "x", y', '""', "a\nb", "\n", "\r\n", "a\rb", "\\", '\\"', "a\\\nb", "ü ", "#", "null"]
    one = (Decimal("0.00000012"), Decimal("1234567890.5"), dt.datetime(2024, 1, 2, 3, 4, 5, 678901))
    rows = [(m, s, *one) for m in texts for s in texts] + [("twice", "BUY", *one)] * 2
    nulls = [(None, "BUY", *one), ("A", "BUY", None, *one[1:]), ("A", "BUY", *one[:2], None)]
    archive = TradeArchive(os.path.join(scratch, "archive"))
    assert archive.read(spark).count() == 0
    trades = spark.createDataFrame(rows + nulls, TRADES)
    assert archive.add(trades, "may") and not archive.add(trades, "may")
    assert normalized(archive.read(spark).collect()) == normalized(rows)
    # A run that was cut off left files, but no commit.
    spark.createDataFrame([("cut", "off", "1", "1", "x")]).write.csv(f"{archive.root}/trades/part=june/attempt=1")
    assert archive.add(trades.limit(0), "june") and archive.add(trades.where("market = 'twice'"), "july")
    assert archive.read(spark).count() == len(rows) + 2
    assert {r["part"]: (r["rows"], r["skipped_for_nulls"]) for r in archive.parts(spark).collect()} == {
        "may": (len(rows), 3), "june": (0, 0), "july": (2, 0)}


def test_live_counts_across_restarts(spark, scratch):
    """Totals from the history on, a watchlist that changes, running totals."""
    landing = os.path.join(scratch, "in")
    listing = [["USD-QLX", "QUIET"], ["USD-QLX", "EUR-BBB"], ["EUR-BBB"], ["USD-QLX"]]
    history = spark.createDataFrame([("USD-QLX", None, None, None, None), ("OLD", "BUY", Decimal(3), None, None)], TRADES)
    # Days apart, so that intervals close between the parts; none is late.
    files = [[r for r in _lines(k, 60 * k) if "junk" not in r[0]] for k in range(4)]
    for k, rows in enumerate(files):
        files[k] = [(line.rsplit(",", 1)[0] + "," + arrival.isoformat(), arrival) for line, arrival in rows]
    counted, last = {}, {}
    for k, rows in enumerate(files):
        _land(spark, landing, rows, LINES)
        lines = read_line_stream(spark, landing, max_files_per_trigger=1)
        outs = [os.path.join(scratch, x) for x in ("totals", "listed", "running")]
        jobs = [live.live_totals_from_history(lines, outs[0], history, trigger=ONCE),
                live.live_watchlist_coverage(lines, outs[1], lambda k=k: spark.createDataFrame([(m,) for m in listing[k]], "market string"),
                                             trigger=ONCE),
                windows.live_running_counts(lines, outs[2], trigger=ONCE)]
        for job in jobs:
            job.await_termination()
        history = history.limit(0)  # read at the first start only
        trades = trades_from_lines(spark.createDataFrame([r for f in files[:k + 1] for r in f], LINES)).collect()
        totals = {r["market"]: tuple(r)[1:4] for r in _snapshot(spark, outs[0]).collect()}
        assert totals == {"OLD": (1, 1, 0)} | {m: (n + (m == "USD-QLX"), n, 0) for m in ("USD-QLX", "EUR-BBB")
                                              if (n := sum(t["market"] == m for t in trades))}
        for t in trades_from_lines(spark.createDataFrame(rows, LINES)).collect():
            if t["market"] in listing[k]:
                counted[t["market"]] = counted.get(t["market"], 0) + 1
                last[t["market"]] = max(t["ts"], last.get(t["market"], t["ts"]))
        assert {r["market"]: (r["num_ops"], r["last_ts"]) for r in _snapshot(spark, outs[1]).collect()} == {
            m: (counted.get(m, 0), last.get(m)) for m in listing[k]}
    emitted = spark.read.parquet(f"{outs[2]}/windows")
    assert 0 < emitted.count() == emitted.select("market", "window_start").distinct().count()
    wanted = intervals.running_counts(spark.createDataFrame(trades, TRADES))
    assert normalized(windows.final_running_counts(spark, outs[2]).select("window_start", "market", "num_ops", "total_ops").collect()) \
        == normalized(wanted.select("window_start", "market", "num_ops", "total_ops").collect())


def test_price_jumps_are_appended_once_across_restarts(spark, scratch):
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "jumps")
    # Seconds since the start and price: exactly 2% up, just less up and down, from and to 0; days apart, so intervals close.
    files = [[("A", 0, "100"), ("A", 5, "1"), ("A", 5, "50"), ("A", 30, "51"), ("B", 0, "3")],
             [("A", 300_000, "52.01999999"), ("A", 300_020, "50.9796"), ("B", 300_000, "0")],
             [("A", 600_000, "50.9796"), ("A", 600_020, "49"), ("B", 600_000, "7"), ("B", 600_040, "1")]]
    for rows in files:
        lines = [(f"{m},BUY,{price},1,{(T0 + dt.timedelta(seconds=s)).isoformat()}", T0) for m, s, price in rows]
        _land(spark, landing, lines + lines[:1], LINES)
        windows.live_price_jump_alert(read_line_stream(spark, landing, max_files_per_trigger=1), out, trigger=ONCE).await_termination()
    emitted = spark.read.parquet(f"{out}/alerts")
    assert emitted.count() == 2  # the last part's intervals are still open
    found = {(r["market"], int((r["window_start"] - T0).total_seconds())): (r["prev_close"], r["close"])
             for r in windows.final_price_jumps(spark, out).collect()}
    assert found == {("A", 20): (50, 51), ("A", 600_020): (Decimal("50.9796"), 49), ("B", 300_000): (3, 0), ("B", 600_040): (7, 1)}


def test_daily_figures_follow_late_trades(spark, scratch, monkeypatch):
    monkeypatch.setattr(live, "FOLD_BATCHES", 2)
    landing, out = os.path.join(scratch, "in"), os.path.join(scratch, "daily")
    one = Decimal(1)
    past = [("USD-QLX", None, Decimal(4), one, T0 - dt.timedelta(days=2)), ("USD-QLX", "BUY", Decimal(4), one, None),
            ("USD-QLX", "BUY", None, one, T0), (None, "BUY", Decimal(2), one, T0)]
    history, seen = spark.createDataFrame(past, TRADES), []
    # The third part is older than the others, and its late trades change the days before them.
    for rows in (_lines(1, 30), _lines(2, 100), _lines(3, 0), _lines(4, 60)):
        _land(spark, landing, rows, LINES)
        seen += rows
        daily.live_daily_figures(read_line_stream(spark, landing, max_files_per_trigger=1), out, history, trigger=ONCE).await_termination()
        history = history.limit(0)  # read at the first start only
        trades = [tuple(t) for t in trades_from_lines(spark.createDataFrame(seen, LINES)).collect()] + [past[0], past[3]]
        days, before, wanted = {}, {}, {}
        for market, _, price, quantity, ts in trades:
            days.setdefault((market, ts.date()), []).append((ts, price, quantity))
        for (market, day), own in sorted(days.items(), key=lambda item: item[0][1]):
            prices, close = [p for _, p, _ in own], max(own)[1]
            last = before.get(market)
            wanted[market, day] = (min(own)[1], max(prices), min(prices), close, sum(q for *_, q in own), len(own),
                                   pytest.approx(float((close - last) / last)) if last else None)
            before[market] = close
        assert {(r["market"], r["day"]): tuple(r)[2:] for r in daily.current_figures(spark, out).collect()} == wanted
    assert spark.read.parquet(f"{out}/quarantine").count() == 4
