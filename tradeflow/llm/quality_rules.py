"""Quality rules as a ledger of measurements and failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule. A policy is a named set of rules; applying it, or
finding out what a rule alone removes, only reads the bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
NOT_SYMBOLS = "[^#*$%&|<>]+"
REPEAT_WINDOW = 5

# Bit k of a ledger's failures is the k-th rule. Append new rules at the end:
# stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

# Policies are versioned: a published name never changes its rules.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "web-1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "short_words", "long_words"),
}


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, measurements, failures.

    Words are runs without ASCII white space. n_words, word_chars (their code
    points), n_symbols (of # * $ % & | < >), n_lines (with a word), n_dup_lines
    (equal to an earlier line), n_repeat_words (words in five-word windows that
    occur twice or more in the text, the first included); failures has a bit
    for each failed rule. Null, empty and blank texts measure 0 and fail
    few_words only. Other columns are ignored; rows with one doc_id stay apart.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    parts = docs.select("doc_id", F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
                        _bind(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                                        (F.size(x) - F.size(F.array_distinct(x))).cast("long")
                                                        .alias("n_dup_lines"))).alias("line"),
                        _bind(words, lambda x: F.struct(F.size(x).cast("long").alias("n_words"),
                                                        F.length(F.array_join(x, "")).cast("long").alias("word_chars"),
                                                        _repeated(x).alias("n_repeat_words"))).alias("word"))
    measured = parts.select("doc_id", "word.n_words", "word.word_chars", "n_symbols", "line.n_lines",
                            "line.n_dup_lines", "word.n_repeat_words")
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
            for k, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(_mask(policy))) != 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it (n_failed) and documents
    that only this rule removes (n_alone). An empty ledger gives zeros."""
    failed = F.col("failures").bitwiseAND(F.lit(_mask(policy)))
    names = POLICIES[policy]
    totals = ledger.agg(*[F.count(F.when(F.col("failures").bitwiseAND(F.lit(_bit(n))) != 0, 1)).alias(f"{n}_any")
                          for n in names],
                        *[F.count(F.when(failed == _bit(n), 1)).alias(f"{n}_only") for n in names])
    rows = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"{n}_any").alias("n_failed"),
                              F.col(f"{n}_only").alias("n_alone")) for n in names])
    return totals.select(F.inline(rows))


def _bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)


def _mask(policy: str) -> int:
    return sum(_bit(rule) for rule in POLICIES[policy])


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column) -> Column:
    """How many words lie in a window that occurs more than once in the text."""
    def windows(hashes: Column) -> Column:
        count = F.size(hashes) - REPEAT_WINDOW + 1
        return F.transform(F.sequence(F.lit(0), count - 1),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(REPEAT_WINDOW)]))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        repeats = _bind(ordered, lambda s: F.filter(
            s, lambda e, j: (e["x"] == F.get(s, j - 1)["x"]) | (e["x"] == F.get(s, j + 1)["x"])))
        places = F.sort_array(F.transform(repeats, lambda e: e["i"]))
        start = F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(places, start, lambda a, i: F.struct(
            i.alias("last"), (a["n"] + F.least(F.lit(REPEAT_WINDOW), i - a["last"])).alias("n")), lambda a: a["n"])

    counted = _bind(_bind(F.transform(words, lambda w: F.xxhash64(w)), windows),
                    lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), F.lit(0).cast("long"))
                    .otherwise(covered(x)))
    return F.when(F.size(words) > REPEAT_WINDOW, counted).otherwise(F.lit(0).cast("long"))
