"""Line validation against a plain-Python statement of the rules, over
randomly generated lines with odd spellings (all made up for the test)."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from tradeflow.operators.validation import validate_lines

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
LIMIT = Decimal("9999999999.99999999")


def _decimal(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    try:
        value = Decimal(text).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) <= LIMIT else None


def _stamp(text):
    if text is None or not STAMP.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def expected(value):
    f = value.split(",")
    if len(f) < 5:
        return "too_few_fields", None
    if f[0] == "" or f[1] == "":
        return "missing_key", None
    price, qty, ts = _decimal(f[2]), _decimal(f[3]), _stamp(f[4])
    if price is None:
        return "bad_price", None
    if qty is None:
        return "bad_quantity", None
    if ts is None:
        return "bad_timestamp", None
    return None, (f[0], f[1], price, qty, ts)


def _line(rng):
    markets = ["USD-QLX", "usd-qlx", "EUR-AB", "", " USD-QLX", "ZQT"]
    sides = ["BUY", "SELL", "buy", "", "None"]
    numbers = ["1", "1.00", "1e0", "3400.5", "1.046e-05", "8.8E-5", "21.54000000", "None", "",
               "1e+10", "9999999999.999999994", "9999999999.999999995", "-2.5", "+3", ".5", "7.",
               " 1", "1 ", "0x10", "1e-09", "0.000000015", "NaN", "Infinity", "1,5"]
    stamps = ["2025-06-01T00:00:04.121", "2025-06-01T00:00:04", "2025-06-01T23:59:59.999999",
              "2025-06-01T00:00:04.1234567", "2025", "2025-02-30T00:00:00", "2025-06-01 00:00:04",
              "2025-06-01T24:00:00", "", "2025-06-01T00:00:04Z", "2024-02-29T12:00:00.5"]
    fields = [rng.choice(markets), rng.choice(sides), rng.choice(numbers), rng.choice(numbers),
              rng.choice(stamps)]
    fields = fields[:rng.choice([1, 2, 3, 5, 5, 5, 5])]
    if rng.random() < 0.1:
        fields.append("extra")
    return ",".join(fields)


def test_validation_matches_plain_rules(spark):
    rng = random.Random(11)
    values = sorted({_line(rng) for _ in range(3000)})
    t0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([(v, t0) for v in values], "value string, received_at timestamp")
    got = {r["value"]: r for r in validate_lines(lines).collect()}
    assert len(got) == len(values)
    for v in values:
        reason, trade = expected(v)
        r = got[v]
        assert r["reason"] == reason, v
        if trade is not None:
            assert (r["market"], r["side"], r["price"], r["quantity"], r["ts"]) == trade, v
