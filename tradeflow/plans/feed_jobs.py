"""Jobs over saved history responses: the polled trade feed and its health.

``history_ingest`` is the full job: it labels every response, restricts to
the watchlist, quarantines rejected elements, keeps only trades newer than
each market's cursor and hands the cursors to the next run. The other jobs
expose one step each, or a report on how the polling loses or repeats trades.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import feed
from tradeflow.operators.joins import broadcast_if_small
from tradeflow.schemas import POLLED
from tradeflow.session import checkpoint_root, run_folder
from tradeflow.sources import store, tables
from tradeflow.sources.watchlist import listed_markets


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.history_responses(spark, data_dir)


def response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct response labelled ok, http_error, no_result or empty_result."""
    return feed.response_outcomes(_responses(spark, data_dir))


def incremental_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """All markets' polls with the overlap between consecutive polls removed."""
    return feed.incremental_trades(_responses(spark, data_dir))


def market_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid trade time per market in the saved responses."""
    return feed.market_cursors(_responses(spark, data_dir))


def trades_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response trades strictly newer than their market's saved cursor."""
    return feed.trades_after_cursor(_responses(spark, data_dir),
                                    tables.feed_cursors(spark, data_dir))


def feed_gap_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trades each poll probably missed since the earlier polls."""
    return feed.gap_estimates(_responses(spark, data_dir))


def late_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades the cursor rule drops on first sight."""
    return feed.late_trade_report(_responses(spark, data_dir))


def stale_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses older than what earlier polls already showed."""
    return feed.stale_responses(_responses(spark, data_dir))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls that do not reach back to the previous newest trade."""
    return feed.poll_gaps(_responses(spark, data_dir))


def feed_health_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-market outcome counts, rejected elements and kept trades."""
    return feed.feed_health_by_market(_responses(spark, data_dir))


def ingest_responses(responses: DataFrame, listed: DataFrame, out: str,
                     saved_cursors: DataFrame | None = None, run_id: str | None = None) -> str:
    """One run of the history feed over saved responses; returns the run id.

    Writes under ``out``: ``outcomes`` (every response labelled),
    ``quarantine`` (rejected elements of used responses, with reason),
    ``feed`` (kept trades) and ``cursors`` (versioned, replaced atomically:
    per market the newest of the saved and the new cursor). The first three
    get one ``run_id=`` partition per run, so the feed table grows by
    appending runs, and retrying a failed run with the same id replaces its
    partial output instead of adding to it. Cursors are committed last: the
    next run under ``out`` starts from them, but only if this one finished.
    saved_cursors add to them. Each run also keeps the cursors it started from
    in ``starts``, so a repeated run gives the same trades again, and one row
    per market in ``runs``: kept and rejected elements, cursor before and after.
    """
    run_id = run_id or uuid.uuid4().hex[:12]

    def write(df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(f"{out}/{table}/run_id={run_id}")

    spark = responses.sparkSession
    checkpoint_root(spark)
    # Four outputs read the parsed responses: materialise them once in the
    # shared checkpoint folder (survives executor loss, cuts the lineage).
    labelled = feed.responses_with_stats(responses).checkpoint()
    write(labelled.select("poll_id", "market", "status_code", "outcome", "n_trades"),
          "outcomes")
    used = labelled.join(broadcast_if_small(listed.select("market").distinct()),
                         on="market", how="left_semi")
    stats = used.where(F.col("outcome") == "ok")
    write(feed.rejected_elements(stats), "quarantine")
    start = store.read_latest(spark, f"{out}/starts/{run_id}")
    if start is None:
        store.replace(spark, _start_cursors(spark, out, saved_cursors), f"{out}/starts/{run_id}")
        start = store.read_latest(spark, f"{out}/starts/{run_id}")
    cursored = feed.with_cursor(stats, start)
    write(feed.kept_trades(cursored), "feed")
    figures = feed.with_kept_count(cursored).groupBy("market").agg(
        F.sum("n_kept").alias("n_kept"), F.sum("n_rejected").alias("n_rejected"), F.max("newest_ts").alias("newest_ts"))
    write(figures.join(start, on="market", how="left").select(
        "market", "n_kept", "n_rejected", F.col("cursor_ts").alias("cursor_before"),
        F.greatest("cursor_ts", "newest_ts").alias("cursor_after")), "runs")
    new = (stats.where(F.col("newest_ts").isNotNull()).groupBy("market")
           .agg(F.max("newest_ts").alias("cursor_ts")))
    store.replace(spark, feed.merge_cursors(_start_cursors(spark, out, start), new), f"{out}/cursors")
    return run_id


def _start_cursors(spark: SparkSession, out: str, given: DataFrame | None) -> DataFrame:
    """The newest of the cursors committed under out and those given."""
    known = store.read_latest(spark, f"{out}/cursors")
    if known is None:
        known = spark.createDataFrame([], "market string, cursor_ts timestamp")
    return known if given is None else feed.merge_cursors(known, given)


def feed_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feed run per day of saved responses, each going on where the last
    one stopped; per run and market what it kept, rejected and its cursors."""
    out = run_folder(spark, "feed_daily_runs")
    listed = listed_markets(tables.watchlist_lines(spark, data_dir))
    day = F.to_date("fetched_at")
    responses = _responses(spark, data_dir)
    days = [row[0] for row in responses.select(day.alias("day")).where("day is not null").distinct().orderBy("day")
            .collect()]
    saved = tables.feed_cursors(spark, data_dir)
    for current in days:
        ingest_responses(responses.where(day == F.lit(current)), listed, out, saved, run_id=current.isoformat())
    columns = ["market", "n_kept", "n_rejected", "cursor_before", "cursor_after"]
    if not days:
        return spark.createDataFrame([], "run_day date, market string, n_kept long, n_rejected long, "
                                         "cursor_before timestamp, cursor_after timestamp")
    return spark.read.parquet(f"{out}/runs").select(F.col("run_id").cast("date").alias("run_day"), *columns)


def history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated, overlap-free trade feed of watchlist markets."""
    out = run_folder(spark, "history_ingest")
    listed = listed_markets(tables.watchlist_lines(spark, data_dir))
    ingest_responses(_responses(spark, data_dir), listed, out)
    return spark.read.parquet(f"{out}/feed").select(*POLLED.fieldNames())


def history_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue the feed from the cursors saved by an earlier run."""
    out = run_folder(spark, "history_ingest_resume")
    listed = listed_markets(tables.watchlist_lines(spark, data_dir))
    ingest_responses(_responses(spark, data_dir), listed, out,
                     saved_cursors=tables.feed_cursors(spark, data_dir))
    return spark.read.parquet(f"{out}/feed").select(*POLLED.fieldNames())


def cursor_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this run's newest trade times into the saved cursor table and
    replace it atomically; return the committed table."""
    table = f"{run_folder(spark, 'cursor_upsert')}/cursors"
    store.replace(spark, tables.feed_cursors(spark, data_dir), table)
    upsert_cursors(spark, feed.market_cursors(_responses(spark, data_dir)), table)
    return store.read_latest(spark, table)


def upsert_cursors(spark: SparkSession, new: DataFrame, table: str) -> int:
    """Merge cursors into the versioned cursor table at ``table``."""
    saved = store.read_latest(spark, table)
    merged = new.select("market", "cursor_ts") if saved is None else feed.merge_cursors(saved, new)
    return store.replace(spark, merged, table)


# DuckDB form of the feed rules, over distinct responses.
def complete_trade_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade of all saved responses once, late ones included; writes trades, rejects and outcomes."""
    out = run_folder(spark, "complete_trade_record")
    stats = feed.responses_with_stats(tables.history_responses(spark, data_dir))
    stats.select("poll_id", "market", "status_code", "outcome", "n_trades").write.parquet(f"{out}/outcomes")
    used = stats.where("outcome = 'ok'")
    feed.rejected_elements(used).write.parquet(f"{out}/quarantine")
    feed.complete_trades(used).write.parquet(f"{out}/trades")
    return spark.read.parquet(f"{out}/trades")


_ELEMENTS_CTE = r"""
r AS (SELECT DISTINCT ON (poll_id, market) * FROM history_responses),
lab AS (SELECT *, CASE WHEN status_code <> 200 THEN 'http_error'
                       WHEN body IS NULL OR NOT regexp_matches(body, '^\s*\{')
                            OR NOT json_valid(body)
                            OR json_type(body, '$.result') IS DISTINCT FROM 'ARRAY'
                            THEN 'no_result'
                       WHEN json_array_length(body, '$.result') = 0 THEN 'empty_result'
                       ELSE 'ok' END AS outcome
        FROM r),
el AS (SELECT poll_id, market, (e.key)::INT AS pos,
              json_extract_string(e.value, '$.OrderType') AS side,
              json_extract(e.value, '$.Price') AS pj, json_extract(e.value, '$.Quantity') AS qj,
              json_extract_string(e.value, '$.TimeStamp') AS tj
       FROM lab, json_each(body, '$.result') AS e WHERE outcome = 'ok'),
typed AS (SELECT poll_id, market, pos, side,
                 CASE WHEN json_type(pj) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR')
                      THEN TRY_CAST(CASE WHEN json_type(pj) = 'VARCHAR' THEN pj ->> '$' ELSE pj::VARCHAR END
                                    AS DECIMAL(18, 8)) END AS price,
                 CASE WHEN json_type(qj) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR')
                      THEN TRY_CAST(CASE WHEN json_type(qj) = 'VARCHAR' THEN qj ->> '$' ELSE qj::VARCHAR END
                                    AS DECIMAL(18, 8)) END AS quantity,
                 CASE WHEN regexp_full_match(tj, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                      THEN timezone('UTC', TRY_CAST(tj AS TIMESTAMP)) END AS ts
          FROM el),
cand AS (SELECT * FROM typed WHERE side IS NOT NULL AND side <> '' AND market <> ''
         AND price IS NOT NULL AND quantity IS NOT NULL AND ts IS NOT NULL),
pmax AS (SELECT market, poll_id, max(ts) AS newest, min(ts) AS oldest, count(*) AS n
         FROM cand GROUP BY market, poll_id),
cur AS (SELECT p.market, p.poll_id, p.newest, p.oldest, p.n,
               (SELECT max(q.newest) FROM pmax q WHERE q.market = p.market AND q.poll_id < p.poll_id)
               AS cursor_ts
        FROM pmax p)
"""

RESPONSE_OUTCOMES_SQL = "WITH " + _ELEMENTS_CTE + """
SELECT poll_id, market, status_code, outcome,
       CASE WHEN outcome IN ('ok', 'empty_result') THEN json_array_length(body, '$.result')::INT END
       AS n_trades
FROM lab
"""

INCREMENTAL_TRADES_SQL = "WITH " + _ELEMENTS_CTE + """
SELECT c.poll_id, c.pos, c.market, c.side, c.price, c.quantity, c.ts
FROM cand c JOIN cur USING (market, poll_id)
WHERE cur.cursor_ts IS NULL OR c.ts > cur.cursor_ts
"""

MARKET_CURSORS_SQL = "WITH " + _ELEMENTS_CTE + """
SELECT market, max(ts) AS cursor_ts FROM cand GROUP BY market
"""

TRADES_AFTER_CURSOR_SQL = "WITH " + _ELEMENTS_CTE + """
SELECT c.poll_id, c.pos, c.market, c.side, c.price, c.quantity, c.ts
FROM cand c LEFT JOIN feed_cursors f ON f.market = c.market
WHERE f.cursor_ts IS NULL OR c.ts > f.cursor_ts
"""

STALE_RESPONSES_SQL = "WITH " + _ELEMENTS_CTE + """
SELECT poll_id, market, newest AS newest_ts, cursor_ts FROM cur WHERE newest < cursor_ts
"""

POLL_GAPS_SQL = "WITH " + _ELEMENTS_CTE + """
SELECT poll_id, market, oldest AS oldest_ts, cursor_ts, n::INT AS n_trades FROM cur
WHERE oldest > cursor_ts
"""

FEED_GAP_ESTIMATE_SQL = "WITH " + _ELEMENTS_CTE + """,
g AS (SELECT poll_id, market, greatest(epoch_us(oldest) - epoch_us(cursor_ts), 0) / 1e6 AS gap_s,
             CASE WHEN newest > oldest THEN (n - 1) / ((epoch_us(newest) - epoch_us(oldest)) / 1e6) END AS trade_rate
      FROM cur WHERE cursor_ts IS NOT NULL)
SELECT *, CASE WHEN gap_s = 0 THEN 0 WHEN trade_rate IS NOT NULL THEN greatest(gap_s * trade_rate - 1, 0) END
          AS lost_trades FROM g
"""

LATE_TRADE_REPORT_SQL = "WITH " + _ELEMENTS_CTE + """
SELECT c.poll_id, c.market, c.pos, c.ts, cur.cursor_ts
FROM cand c JOIN cur USING (market, poll_id)
WHERE cur.cursor_ts IS NOT NULL AND c.ts <= cur.cursor_ts
  AND NOT EXISTS (SELECT 1 FROM cand d WHERE d.market = c.market AND d.poll_id < c.poll_id
                  AND d.side = c.side AND d.price = c.price AND d.quantity = c.quantity
                  AND d.ts = c.ts)
"""

COMPLETE_TRADE_RECORD_SQL = "WITH " + _ELEMENTS_CTE + """,
p AS (SELECT market, side, price, quantity, ts, count(*) AS n FROM cand
      GROUP BY market, side, price, quantity, ts, poll_id),
m AS (SELECT market, side, price, quantity, ts, max(n) AS n FROM p GROUP BY ALL)
SELECT market, side, price, quantity, ts FROM (SELECT *, unnest(range(n)) FROM m)
"""

_LISTED = r"""
listed AS (SELECT DISTINCT regexp_replace(line, '[\r\n]+$', '') AS market FROM watchlist
           WHERE regexp_replace(line, '[\r\n]+$', '') <> '')
"""

HISTORY_INGEST_SQL = "WITH " + _ELEMENTS_CTE + "," + _LISTED + """
SELECT c.poll_id, c.pos, c.market, c.side, c.price, c.quantity, c.ts
FROM cand c JOIN cur USING (market, poll_id)
WHERE c.market IN (SELECT market FROM listed) AND (cur.cursor_ts IS NULL OR c.ts > cur.cursor_ts)
"""

HISTORY_INGEST_RESUME_SQL = "WITH " + _ELEMENTS_CTE + "," + _LISTED + """
SELECT c.poll_id, c.pos, c.market, c.side, c.price, c.quantity, c.ts
FROM cand c JOIN cur USING (market, poll_id) LEFT JOIN feed_cursors f ON f.market = c.market
WHERE c.market IN (SELECT market FROM listed)
  AND (greatest(cur.cursor_ts, f.cursor_ts) IS NULL OR c.ts > greatest(cur.cursor_ts, f.cursor_ts))
"""

FEED_DAILY_RUNS_SQL = "WITH " + _ELEMENTS_CTE + "," + _LISTED + """,
used AS (SELECT market, poll_id, timezone('UTC', fetched_at)::DATE AS run_day FROM lab
         WHERE outcome = 'ok' AND market IN (SELECT market FROM listed)),
e AS (SELECT u.*, t.pos, c.ts FROM used u JOIN typed t USING (market, poll_id)
      LEFT JOIN cand c ON c.market = t.market AND c.poll_id = t.poll_id AND c.pos = t.pos),
polls AS (SELECT run_day, market, poll_id, max(ts) AS newest FROM e GROUP BY ALL),
starts AS (SELECT p.*, greatest(f.cursor_ts, max(newest) OVER (PARTITION BY p.market ORDER BY run_day
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)) AS before,
                  max(newest) OVER (PARTITION BY p.market, run_day ORDER BY poll_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
           FROM polls p LEFT JOIN feed_cursors f ON f.market = p.market)
SELECT e.run_day, e.market,
       count(*) FILTER (e.ts IS NOT NULL AND (greatest(before, earlier) IS NULL OR e.ts > greatest(before, earlier)))
       ::BIGINT AS n_kept,
       count(*) FILTER (e.ts IS NULL)::BIGINT AS n_rejected, max(before) AS cursor_before,
       greatest(max(before), max(newest)) AS cursor_after
FROM e JOIN starts USING (run_day, market, poll_id) GROUP BY e.run_day, e.market
"""

CURSOR_UPSERT_SQL = "WITH " + _ELEMENTS_CTE + """,
new AS (SELECT market, max(ts) AS cursor_ts FROM cand GROUP BY market)
SELECT coalesce(s.market, n.market) AS market, greatest(s.cursor_ts, n.cursor_ts) AS cursor_ts
FROM feed_cursors s FULL OUTER JOIN new n ON s.market = n.market
"""

FEED_HEALTH_BY_MARKET_SQL = "WITH " + _ELEMENTS_CTE + """,
oc AS (SELECT market, count(*)::BIGINT AS n_responses,
              count(*) FILTER (WHERE outcome = 'ok')::BIGINT AS n_ok,
              count(*) FILTER (WHERE outcome = 'http_error')::BIGINT AS n_http_error,
              count(*) FILTER (WHERE outcome = 'no_result')::BIGINT AS n_no_result,
              count(*) FILTER (WHERE outcome = 'empty_result')::BIGINT AS n_empty_result
       FROM lab GROUP BY market),
nel AS (SELECT market, count(*) AS n_el FROM el GROUP BY market),
nc AS (SELECT market, count(*) AS n_cand FROM cand GROUP BY market),
nk AS (SELECT c.market, count(*) AS n_kept FROM cand c JOIN cur USING (market, poll_id)
       WHERE cur.cursor_ts IS NULL OR c.ts > cur.cursor_ts GROUP BY c.market)
SELECT oc.market, n_responses, n_ok, n_http_error, n_no_result, n_empty_result,
       (coalesce(n_el, 0) - coalesce(n_cand, 0))::BIGINT AS n_rejected,
       coalesce(n_kept, 0)::BIGINT AS n_kept
FROM oc LEFT JOIN nel USING (market) LEFT JOIN nc USING (market) LEFT JOIN nk USING (market)
"""
