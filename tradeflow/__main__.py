"""Run one named job over a data folder.

    python -m tradeflow top_markets /data/trades --show 20
    python -m tradeflow history_ingest /data/trades --out /data/feed_out
    python -m tradeflow live_top_markets /landing/lines --follow --out /jobs/top
    python -m tradeflow --list

Batch reports print their first rows or write Parquet with --out. Live jobs
stream the folder's line table once (everything available) and return their
final result; their state and outputs go under spark.checkpoint.dir. With
--follow, a live job runs until stopped on a folder where files of lines (or of
poll answers, for live_market_board and live_feed_health) arrive, publishes to --out every 20 seconds, and goes on from there when started again.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tradeflow.plans import feed_jobs, history_reports, line_reports, live_jobs
from tradeflow.session import build_session, default_stream_partitions, stream_partitions
from tradeflow.sources import tables
from tradeflow.sources.lines import read_line_stream
from tradeflow.sources.watchlist import listed_markets
from tradeflow.streaming import daily, feed_stream, live, ticker, windows

_MODULES = (history_reports, line_reports, feed_jobs, live_jobs)


def jobs() -> dict:
    """Every public job function ``(spark, data_dir)`` of the plan modules."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def live_starters() -> dict:
    """Every live job function ``(lines or responses, ..., out, ...)`` that can run until stopped."""
    return {name: fn for module in (live, windows, ticker, daily, feed_stream) for name, fn in vars(module).items()
            if name.startswith("live_") and inspect.isfunction(fn)}


def follow(spark: SparkSession, name: str, landing: str, out: str, max_files: int | None = None,
           trigger: dict | None = None, tables_dir: str | None = None, **options: str) -> live.LiveJob:
    """Start a live job on arriving Parquet files of trade lines, or of poll
    answers if it takes those; options it doesn't take are ignored. tables_dir
    holds the watchlist and the trade history, for jobs that use them."""
    start = live_starters()[name]
    takes = inspect.signature(start).parameters
    taken = {k: v for k, v in options.items() if k in takes}
    if not tables_dir and takes.keys() & {"listed", "read_listed", "history"}:
        raise ValueError(f"{name} needs the folder of the watchlist and the trade history")
    if "listed" in takes:
        taken["listed"] = listed_markets(tables.watchlist_lines(spark, tables_dir))
    if "read_listed" in takes:
        taken["read_listed"] = lambda: listed_markets(tables.watchlist_lines(spark, tables_dir))
    if "history" in takes:
        taken["history"] = tables.trade_history(spark, tables_dir)
    read = feed_stream.read_response_stream if "responses" in takes else read_line_stream
    with stream_partitions(spark, default_stream_partitions(spark)):
        return start(read(spark, landing, max_files_per_trigger=max_files), out=out, trigger=trigger, **taken)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tradeflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of printing")
    parser.add_argument("--follow", action="store_true", help="run a live job on arriving files until stopped")
    parser.add_argument("--max-files", type=int, default=100, help="with --follow: most files in one micro-batch")
    parser.add_argument("--market", default=live_jobs.DEFAULT_MARKET, help="with --follow: market of one-market jobs")
    parser.add_argument("--question", default=live_jobs.SIDE_SHARES_QUESTION,
                        help="with --follow: SQL text for live_totals_sql")
    parser.add_argument("--tables", help="with --follow: folder of the watchlist and the trade history")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {summary[0] if summary else ''}")
        return
    if args.follow:
        if args.job not in live_starters() or not args.data_dir or not args.out:
            parser.error(f"--follow needs a live job, a landing folder and --out; jobs: {', '.join(live_starters())}")
        spark = build_session(master=args.master)
        follow(spark, args.job, args.data_dir, args.out, args.max_files, tables_dir=args.tables,
               market=args.market, question=args.question)
        spark.streams.awaitAnyTermination()
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    spark = build_session(master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
