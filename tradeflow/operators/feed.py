"""The polled history feed: saved per-market "recent trades" responses to one
validated trade feed without repeats.

Each response answers one market in one pass (poll) of the polling loop.
Its ``result`` lists at most the latest trades, newest first, so consecutive
polls overlap. A market's cursor before poll k is the greatest valid trade
time in its earlier polls; a poll keeps only trades strictly newer than it,
while equal trades inside one poll all count.

Plan shape: stored copies are removed with map-side pre-aggregation, which
leaves responses hash-partitioned by (market, poll_id). Per-response figures
(newest, oldest, valid and kept element counts) come from higher-order
functions over the parsed array, so trades are never shuffled for them; the
cursor is a blocked (skew-safe) running max over a lean projection, joined
back on (market, poll_id) without moving the responses again. Exploding
into trade rows is the last step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.parsing import parse_decimal, parse_utc_timestamp
from tradeflow.operators.joins import broadcast_if_small
from tradeflow.operators.scan import running_aggregate
from tradeflow.operators.validation import field_reason
from tradeflow.schemas import RESULT_ELEMENT

OUTCOMES = ("ok", "http_error", "no_result", "empty_result")
# Polls per block of the running cursor: bounds the rows one task scans for a
# hot market.
POLLS_PER_BLOCK = 1024

_POLLED_COLUMNS = ("poll_id", "pos", "market", "side", "price", "quantity", "ts")


def _poll_block(poll_id: Column) -> Column:
    return F.floor(poll_id / POLLS_PER_BLOCK)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Stored copies of a response (same poll and market) count once.

    The de-duplication combines copies inside each input partition before the
    shuffle, so even a response stored millions of times crosses the network
    about once per partition. The result is hash-partitioned by
    (market, poll_id), which later joins on that key reuse. Every response
    names its market and poll; stating that up front keeps all branches of a
    plan alike, so Spark can share their shuffles. For the same reason the first
    copy is taken by an aggregation: Spark doesn't recognise equal branches above
    ``dropDuplicates`` and would parse the responses again for each.
    """
    placed = responses.where(F.col("market").isNotNull() & F.col("poll_id").isNotNull())
    others = [F.first(c).alias(c) for c in responses.columns if c not in ("market", "poll_id")]
    return placed.groupBy("market", "poll_id").agg(*others).select(*responses.columns)


def label_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed ``result``, the ``outcome`` and ``n_trades``.

    outcome: http_error for a status other than 200; no_result when the body
    is missing, not a JSON object, or has no ``result`` array; empty_result
    for an empty array; ok otherwise. n_trades counts the elements of ok and
    empty_result responses.
    """
    body = F.col("body")
    labelled = _parsed_once(responses, result=_result_elements(body))
    outcome = (F.when(F.col("status_code") != 200, F.lit("http_error"))
               .when(body.isNull() | ~body.rlike(r"^\s*\{") | F.col("result").isNull(),
                     F.lit("no_result"))
               .when(F.size("result") == 0, F.lit("empty_result"))
               .otherwise(F.lit("ok")))
    labelled = labelled.withColumn("outcome", outcome)
    n_trades = F.when(F.col("outcome").isin("ok", "empty_result"), F.size("result"))
    return labelled.withColumn("n_trades", n_trades.cast("int"))


def _parsed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-element ``inline``: filters on them can't move
    below it, so their expressions are evaluated once per row."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def _result_elements(body: Column) -> Column:
    """The elements of a body's ``result`` as text fields; null unless the body
    is one JSON object whose ``result`` is an array.

    Numbers keep all their digits. An element that is no object has null
    fields and leaves the others alone. The body is parsed inside brackets, so
    that text after the object makes it invalid.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    alone = F.try_variant_get(whole, "$[1]", "variant").isNull()
    elements = F.try_variant_get(whole, "$[0].result", "array<variant>")
    fields = [f.name for f in RESULT_ELEMENT.fields]
    return F.when(alone, F.transform(elements, lambda e: F.struct(
        *[F.try_variant_get(e, f"$.{name}", "string").alias(name) for name in fields])))


def response_outcomes(responses: DataFrame) -> DataFrame:
    """(poll_id, market, status_code, outcome, n_trades), one per response."""
    return (label_responses(distinct_responses(responses))
            .select("poll_id", "market", "status_code", "outcome", "n_trades"))


def _element(e: Column, market: Column) -> dict[str, Column]:
    """Typed fields and reject reason of one result element."""
    price = parse_decimal(e.getField("Price"))
    quantity = parse_decimal(e.getField("Quantity"))
    ts = parse_utc_timestamp(e.getField("TimeStamp"))
    side = e.getField("OrderType")
    reason = field_reason(market, side, price, quantity, ts)
    return {"side": side, "price": price, "quantity": quantity, "ts": ts, "reason": reason}


def _valid_ts(e: Column) -> Column:
    f = _element(e, F.col("market"))
    return F.when(f["reason"].isNull(), f["ts"])


def add_element_stats(labelled: DataFrame) -> DataFrame:
    """Add per-response figures computed inside the array (null unless ok):
    ``_vts`` (valid element times, null for rejects), ``newest_ts``,
    ``oldest_ts``, ``n_valid`` and ``n_rejected``."""
    ok = F.col("outcome") == "ok"
    stats = _parsed_once(labelled, _vts=F.when(ok, F.transform("result", _valid_ts)))
    n_valid = F.size(F.filter("_vts", lambda t: t.isNotNull()))
    return (stats.withColumn("newest_ts", F.array_max("_vts"))
            .withColumn("oldest_ts", F.array_min("_vts"))
            .withColumn("n_valid", F.when(ok, n_valid).cast("int"))
            .withColumn("n_rejected", F.when(ok, F.size("result") - n_valid).cast("int")))


def responses_with_stats(responses: DataFrame) -> DataFrame:
    """Every distinct response, labelled, with element figures."""
    return add_element_stats(label_responses(distinct_responses(responses)))


def with_cursor(stats: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Add ``cursor_ts``: the greatest valid trade time in the market's polls
    before this one, raised to the saved cursor when one is given; null when
    neither exists. Saved cursors for markets without responses are unused.

    The running max runs on a lean (market, poll_id, newest_ts) projection,
    blocked by poll so a hot market is spread over tasks; the cursors then
    join back on (market, poll_id), the key the responses are already
    partitioned by, so response rows are not shuffled again.
    """
    lean = stats.select("market", "poll_id", "newest_ts")
    cursors = running_aggregate(lean, ["market"], "poll_id", "newest_ts", "cursor_ts",
                                block=_poll_block(F.col("poll_id")), how="max",
                                inclusive=False).select("market", "poll_id", "cursor_ts")
    if saved is not None:
        saved = broadcast_if_small(saved.select("market", F.col("cursor_ts").alias("_saved")))
        cursors = (cursors.join(saved, on="market", how="left")
                   .select("market", "poll_id", F.greatest("cursor_ts", "_saved").alias("cursor_ts")))
    return stats.join(cursors, on=["market", "poll_id"], how="inner")


def _newer(ts: Column, cursor: Column) -> Column:
    return cursor.isNull() | (ts > cursor)


def with_kept_count(cursored: DataFrame) -> DataFrame:
    """Add ``n_kept``: valid elements strictly newer than the cursor."""
    kept = F.size(F.filter("_vts", lambda t: t.isNotNull() & _newer(t, F.col("cursor_ts"))))
    return cursored.withColumn("n_kept", kept.cast("int"))


def explode_elements(used: DataFrame, *extra: str) -> DataFrame:
    """One row per result element: (poll_id, pos, market, side, price,
    quantity, ts, reason) plus the raw fields and any extra columns.

    Elements are parsed once into a struct expanded by a one-element
    ``inline``, so later filters on the reason test columns instead of
    repeating the parse.
    """
    exploded = used.select("poll_id", "market", *extra,
                           F.posexplode("result").alias("pos", "_e"))
    fields = _element(F.col("_e"), F.col("market"))
    parsed = F.struct(*[fields[c].alias(c) for c in ("side", "price", "quantity", "ts", "reason")],
                      F.col("_e.OrderType").alias("order_type"),
                      F.col("_e.Price").alias("price_text"),
                      F.col("_e.Quantity").alias("quantity_text"),
                      F.col("_e.TimeStamp").alias("timestamp_text"))
    return exploded.select("poll_id", F.col("pos").cast("int").alias("pos"), "market", *extra,
                           F.inline(F.array(parsed)))


def kept_trades(cursored: DataFrame) -> DataFrame:
    """Valid elements strictly newer than their poll's cursor, as feed rows."""
    elements = explode_elements(cursored.where(F.col("n_valid") > 0), "cursor_ts")
    kept = elements.where(F.col("reason").isNull() & _newer(F.col("ts"), F.col("cursor_ts")))
    return kept.select(*_POLLED_COLUMNS)


def rejected_elements(stats: DataFrame) -> DataFrame:
    """Invalid elements of used responses with their reason (quarantine)."""
    elements = explode_elements(stats.where(F.col("n_rejected") > 0))
    return elements.where(F.col("reason").isNotNull()).select(
        "poll_id", "pos", "market", "order_type", "price_text", "quantity_text",
        "timestamp_text", "reason")


def used_response_stats(responses: DataFrame, markets: DataFrame | None = None) -> DataFrame:
    """Distinct, labelled, optionally watchlist-restricted ok responses with
    their element figures."""
    if markets is not None:
        responses = responses.join(broadcast_if_small(markets.select("market").distinct()),
                                   on="market", how="left_semi")
    return responses_with_stats(responses).where(F.col("outcome") == "ok")


def incremental_trades(responses: DataFrame, saved: DataFrame | None = None,
                       markets: DataFrame | None = None) -> DataFrame:
    """Overlap removed: each poll keeps only trades newer than every earlier
    poll of its market (and than the saved cursor, if given)."""
    return kept_trades(with_cursor(used_response_stats(responses, markets), saved))


def market_cursors(responses: DataFrame) -> DataFrame:
    """(market, cursor_ts): the newest valid trade time per market."""
    stats = used_response_stats(responses)
    return (stats.where(F.col("newest_ts").isNotNull()).groupBy("market")
            .agg(F.max("newest_ts").alias("cursor_ts")))


def merge_cursors(saved: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert new cursors into saved ones; a cursor never moves backwards.

    One row per market in either; the greater time wins, nulls ignored.
    """
    s = saved.select("market", F.col("cursor_ts").alias("_s"))
    n = new.select("market", F.col("cursor_ts").alias("_n"))
    return (s.join(n, on="market", how="full_outer")
            .select("market", F.greatest("_s", "_n").alias("cursor_ts")))


def trades_after_cursor(responses: DataFrame, cursors: DataFrame) -> DataFrame:
    """Valid elements of ok responses strictly newer than their market's saved
    cursor; markets without a saved cursor keep everything. No overlap
    removal between polls."""
    stats = used_response_stats(responses).where(F.col("n_valid") > 0)
    saved = broadcast_if_small(cursors.select("market", "cursor_ts"))
    elements = explode_elements(stats.join(saved, on="market", how="left"), "cursor_ts")
    return (elements.where(F.col("reason").isNull() & _newer(F.col("ts"), F.col("cursor_ts")))
            .select(*_POLLED_COLUMNS))


def stale_responses(responses: DataFrame) -> DataFrame:
    """Responses whose newest valid trade is older than the market's cursor,
    which would move a naive cursor backwards."""
    c = with_cursor(used_response_stats(responses))
    return (c.where(F.col("cursor_ts").isNotNull() & (F.col("newest_ts") < F.col("cursor_ts")))
            .select("poll_id", "market", "newest_ts", "cursor_ts"))


def poll_gaps(responses: DataFrame) -> DataFrame:
    """Polls whose oldest valid trade is newer than the market's cursor, so
    trades in between may be missing."""
    c = with_cursor(used_response_stats(responses))
    return (c.where(F.col("cursor_ts").isNotNull() & (F.col("oldest_ts") > F.col("cursor_ts")))
            .select("poll_id", "market", "oldest_ts", "cursor_ts",
                    F.col("n_valid").alias("n_trades")))


def gap_estimates(responses: DataFrame) -> DataFrame:
    """How many trades each poll probably missed since the market's earlier polls.

    The response's own trade rate is carried over the time between the cursor
    and its oldest trade. The rate is null if all its trades share one time.
    """
    def seconds(start: str, end: str) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)

    c = with_cursor(used_response_stats(responses)).where("cursor_ts is not null and n_valid > 0")
    gap = F.when(F.col("oldest_ts") > F.col("cursor_ts"), seconds("cursor_ts", "oldest_ts")).otherwise(0.0)
    rate = F.when(F.col("newest_ts") > F.col("oldest_ts"),
                  (F.col("n_valid") - 1) / seconds("oldest_ts", "newest_ts"))
    lost = (F.when(F.col("gap_s") == 0, 0.0)
            .when(F.col("trade_rate").isNotNull(), F.greatest(F.col("gap_s") * F.col("trade_rate") - 1, F.lit(0.0))))
    return (c.select("poll_id", "market", gap.alias("gap_s"), rate.alias("trade_rate"))
            .withColumn("lost_trades", lost))


def late_trade_report(responses: DataFrame) -> DataFrame:
    """Valid elements the cursor rule drops on first sight: at or before the
    cursor, and not shown by any earlier poll of the market.

    Responses are parsed once. Each trade is then reduced to the first poll that
    shows it and its places there, before the shuffle and after it, so a trade
    that every poll repeats costs one row per task. The newest trade of all
    earlier polls was first seen in one of them, so cursors need no other rows.
    """
    stats = used_response_stats(responses).where(F.col("n_valid") > 0)
    trade = ["market", "side", "price", "quantity", "ts"]
    valid = explode_elements(stats).where(F.col("reason").isNull())
    in_poll = valid.groupBy(*trade, "poll_id").agg(F.collect_list("pos").alias("_places"))
    first_seen = (in_poll.groupBy(*trade).agg(F.min(F.struct("poll_id", "_places")).alias("_first"))
                  .select("market", "_first.poll_id", "ts", "_first._places").where("poll_id is not null"))
    # The newest time comes from the list, and the join's own filter on poll_id is
    # stated above, so that the cursors share the shuffle of the trades per poll.
    polls = (first_seen.groupBy("market", "poll_id").agg(F.collect_list(F.struct("ts", "_places")).alias("_new"))
             .withColumn("newest_ts", F.array_max("_new.ts")))
    new = with_cursor(polls).select("poll_id", "market", "cursor_ts", F.inline("_new"))
    return (new.where(F.col("ts") <= F.col("cursor_ts"))
            .select("poll_id", "market", F.explode("_places").alias("pos"), "ts", "cursor_ts"))


def complete_trades(stats: DataFrame) -> DataFrame:
    """Every market's trades from overlapping responses, late ones included.

    Trades have no identifier. Equal ones in one poll are different trades;
    those in different polls are the same ones seen again. So a trade occurs as
    often as in the poll that shows it most often. Counts are combined before
    each shuffle, so a trade that every poll repeats costs one row per task.
    """
    trade = ["market", "side", "price", "quantity", "ts"]
    valid = explode_elements(stats.where(F.col("n_valid") > 0)).where(F.col("reason").isNull())
    in_poll = valid.groupBy(*trade, "poll_id").agg(F.count(F.lit(1)).alias("_n"))
    copies = in_poll.groupBy(*trade).agg(F.max("_n").cast("int").alias("_n"))
    return copies.select(*trade, F.explode(F.array_repeat(F.lit(0), F.col("_n"))).alias("_copy")).drop("_copy")


def feed_health_by_market(responses: DataFrame) -> DataFrame:
    """Per market: responses by outcome, rejected elements of ok responses and
    trades kept after overlap removal."""
    labelled = responses_with_stats(responses)
    outcome_counts = labelled.groupBy("market").agg(
        F.count(F.lit(1)).alias("n_responses"),
        *[F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in OUTCOMES])
    used = with_kept_count(with_cursor(labelled.where(F.col("outcome") == "ok")))
    element_counts = used.groupBy("market").agg(
        F.sum("n_rejected").cast("long").alias("n_rejected"),
        F.sum("n_kept").cast("long").alias("n_kept"))
    return (outcome_counts.join(element_counts, on="market", how="left")
            .select("market", "n_responses", "n_ok", "n_http_error", "n_no_result",
                    "n_empty_result",
                    F.coalesce("n_rejected", F.lit(0).cast("long")).alias("n_rejected"),
                    F.coalesce("n_kept", F.lit(0).cast("long")).alias("n_kept")))
