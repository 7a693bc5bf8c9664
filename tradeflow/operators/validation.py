"""Trade line validation: split raw lines into typed trades and rejects.

A line is ``market,side,price,quantity,ts``, split at every comma with no
quoting or trimming; fields after the fifth are ignored. The first failing
rule names the reject reason, in this order:

- ``too_few_fields``: fewer than five fields (an empty line is one field);
- ``missing_key``: empty market or side;
- ``bad_price`` / ``bad_quantity``: not a decimal number, or too large for
  decimal(18,8) after rounding half-up to 8 places;
- ``bad_timestamp``: not ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]`` or not a real time.

The same field rules validate the elements of history responses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.parsing import parse_decimal, parse_utc_timestamp

REASONS = ("too_few_fields", "missing_key", "bad_price", "bad_quantity", "bad_timestamp")
TRADE_COLUMNS = ("market", "side", "price", "quantity", "ts")


def _is_empty(text: Column) -> Column:
    return text.isNull() | (text == F.lit(""))


def field_reason(market: Column, side: Column, price: Column, quantity: Column,
                 ts: Column) -> Column:
    """First failing field rule, given already-parsed price, quantity and ts
    (null meaning unparseable); null when the trade is valid."""
    return (F.when(_is_empty(market) | _is_empty(side), F.lit("missing_key"))
            .when(price.isNull(), F.lit("bad_price"))
            .when(quantity.isNull(), F.lit("bad_quantity"))
            .when(ts.isNull(), F.lit("bad_timestamp")))


def validate_lines(lines: DataFrame) -> DataFrame:
    """One row per input line (repeats kept) with typed fields and a reason.

    Accepted lines have a null reason; rejected lines have null typed fields.
    Works on batch and streaming DataFrames with ``value`` and ``received_at``.

    Each line is parsed once, into a struct expanded by a one-element
    ``inline`` generator. The parsed fields are then plain columns, so the
    optimizer cannot push a later filter on the reason below the parse and
    repeat the regular expressions and casts inside the filter.
    """
    split = lines.select("value", "received_at", F.split(F.col("value"), ",", -1).alias("_f"))
    fields = F.col("_f")
    parsed = F.struct(
        F.size(fields).alias("_n"),
        F.get(fields, 0).alias("_market"),
        F.get(fields, 1).alias("_side"),
        parse_decimal(F.get(fields, 2)).alias("_price"),
        parse_decimal(F.get(fields, 3)).alias("_quantity"),
        parse_utc_timestamp(F.get(fields, 4)).alias("_ts"),
    )
    expanded = split.select("value", "received_at", F.inline(F.array(parsed)))
    reason = (F.when(F.col("_n") < 5, F.lit("too_few_fields"))
              .otherwise(field_reason(F.col("_market"), F.col("_side"), F.col("_price"),
                                      F.col("_quantity"), F.col("_ts"))))
    expanded = expanded.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return expanded.select(
        "value", "received_at",
        *[F.when(ok, F.col(f"_{c}")).alias(c) for c in TRADE_COLUMNS],
        "reason",
    )


def accepted_trades(validated: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Typed trades of the accepted lines, one per line copy."""
    cols = list(TRADE_COLUMNS) + (["received_at"] if keep_arrival else [])
    return validated.where(F.col("reason").isNull()).select(*cols)


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Rejected lines with their reason, for the quarantine table."""
    return validated.where(F.col("reason").isNotNull()).select("value", "received_at", "reason")


def trades_from_lines(lines: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Valid typed trades of raw lines."""
    return accepted_trades(validate_lines(lines), keep_arrival)
