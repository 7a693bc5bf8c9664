"""Declared shapes of every input and output; nothing is inferred."""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 8)
VOLUME = T.DecimalType(28, 8)

# Raw trade stream: one text line per trade plus its arrival time.
LINES = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# Typed trade, the unit every activity report counts.
TRADES = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("quantity", PRICE),
    T.StructField("ts", T.TimestampType()),
])

# Raw lines of the market list file.
WATCHLIST_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Saved answers to per-market "recent trades" requests.
RESPONSES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The part of a response body the feed reads. Numbers are read as their JSON
# text and validated like trade line fields.
RESULT_ELEMENT = T.StructType([
    T.StructField("OrderType", T.StringType()),
    T.StructField("Price", T.StringType()),
    T.StructField("Quantity", T.StringType()),
    T.StructField("TimeStamp", T.StringType()),
])
# Saved newest-trade time per market.
CURSORS = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("cursor_ts", T.TimestampType()),
])

# One kept trade of the polled feed.
POLLED = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("market", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("quantity", PRICE),
    T.StructField("ts", T.TimestampType()),
])
