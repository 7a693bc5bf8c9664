"""Column rules for trade text: decimals, timestamps, quote currency, UTC day.

All are built-in expressions, so they stay inside whole-stage code generation
and work alike in batch, streaming and higher-order (array) functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_SQL_TYPE = "decimal(18,8)"

# A decimal number in plain or exponent notation, nothing around it
# (3400.5, 21.54000000, 1.046e-05, 8.8E-5).
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO-8601 date and time without zone, optional fraction of 1 to 6 digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

MICROS_PER_DAY = 86_400_000_000


def parse_decimal(text: Column) -> Column:
    """Text to decimal(18,8), rounded half-up to 8 places; null if not a number
    or too large for the type.

    Magnitudes that round to 0 or can't fit are decided on the double value:
    casting a text like 1e-10000000 to a decimal takes seconds.
    """
    size = F.abs(text.try_cast("double"))
    return F.when(text.rlike(DECIMAL_TEXT), F.when(size < 4e-9, F.lit(0).cast(PRICE_SQL_TYPE))
                  .when(size < 1.1e10, text.try_cast(PRICE_SQL_TYPE)))


def parse_utc_timestamp(text: Column) -> Column:
    """ISO-8601 text without zone, read as UTC whatever the session zone;
    null when the shape is wrong or the date or time does not exist."""
    return F.when(text.rlike(TIMESTAMP_TEXT),
                  F.concat(text, F.lit("Z")).try_cast("timestamp"))


def quote_of(market: Column) -> Column:
    """Quote currency: the text before the first hyphen, or the whole name."""
    return F.substring_index(market, "-", 1)


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def interval_start(ts: Column, seconds: int) -> Column:
    """Start of the tumbling interval of the given length holding ts, aligned
    to 1970-01-01T00:00:00 UTC."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def format_decimal(value: Column) -> Column:
    """Plain decimal text with all 8 fractional digits and no exponent."""
    return value.cast(PRICE_SQL_TYPE).cast("string")


def format_utc_millis(ts: Column) -> Column:
    """yyyy-MM-ddTHH:mm:ss.SSS of an instant in UTC."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                            ts.cast("timestamp_ntz")),
                         "yyyy-MM-dd'T'HH:mm:ss.SSS")
