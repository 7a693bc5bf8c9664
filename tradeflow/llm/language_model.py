"""Language-model scores from a weighted backoff automaton.

The model predicts a text symbol by symbol: the bytes of each word, a gap after
each word and one end. Contexts of up to five symbols are states. An arc's
weight is the discounted share of its symbol in that context plus the backed-off
weight of the next shorter context, which the state's failure arc leads to.
Failure arcs are followed once, when the table of arcs is filled; scoring is one
left-to-right walk that carries the state and adds up log-probabilities.

Every context of the training texts counts. Workers hold the most frequent ones
as states. Where the walk is in a state that a longer context might refine, the
n-gram's weight comes from a table of frequent n-grams or else from a join with
the arcs of all contexts.

Next to the model's score stands a baseline, add-one word frequencies over the
whole training corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.storage import stored
from tradeflow.llm.words import LOWER, SPACE, hash_words, slices, text_bytes

ORDER = 6  # symbols in the longest n-gram
GAP, END = 32, 10  # no word contains these bytes
DISCOUNT = 0.5
# Most frequent contexts, which every worker holds as states at under a kilobyte
# each; the others' arcs are joined.
STATES = 60_000
# N-grams outside these states whose weights every worker holds; the others' are
# joined.
FREQUENT_GRAMS = 1 << 21
# Words whose counts every worker holds; the others' are joined.
FREQUENT_WORDS = 1 << 17
# Distinct keys a task adds up before it passes them on.
PENDING = 1_500_000
LANE = 256  # symbols a lane scores
LANES = 4096

_WORDS, _GRAMS = 0, 1


def symbol_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols, each text after ORDER - 1 ends as its first context,
    and where each text starts (one more entry than texts)."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    wide = np.full(len(data) + 2 * n, GAP, np.uint8)  # room for a last gap and the end
    starts = offsets[:-1] + 2 * np.arange(n)
    if len(data):
        wide[np.arange(len(data)) + np.repeat(2 * np.arange(n), sizes)] = LOWER[data]
    inside = ~SPACE[wide]
    ends = starts + sizes + 1
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    wide[~inside] = GAP
    wide[ends] = END
    keep[ends] = True
    total = np.concatenate([[0], np.cumsum(keep)])
    lengths = total[ends + 1] - total[starts]
    bounds = np.concatenate([[0], np.cumsum(lengths + ORDER - 1)])
    out = np.full(bounds[-1], END, np.uint8)
    shift = np.repeat((ORDER - 1) * np.arange(1, n + 1), lengths)
    out[np.arange(len(shift)) + shift] = wide[keep]
    return out, bounds


def _grams(stream: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Every symbol with its ORDER - 1 predecessors as one number."""
    codes = np.zeros(max(0, len(stream) - ORDER + 1), np.int64)
    for k in range(ORDER):
        codes = codes << 8 | stream[k:k + len(codes)]
    real = np.ones(len(stream) + 1, bool)
    for k in range(ORDER - 1):  # the ends before each text are context only
        real[bounds[:-1] + k] = False
    return codes[real[ORDER - 1:len(stream)]]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, key, n) of words and n-grams, added up within the task."""
    pending: dict[int, list] = {_WORDS: [], _GRAMS: []}

    def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in pending[kind]])
        n = np.concatenate([n for _, n in pending[kind]])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return keys[first], np.add.reduceat(n[order], first)

    def passed(kind: int) -> Iterator[pa.RecordBatch]:
        if pending[kind] and sum(len(k) for k, _ in pending[kind]):
            keys, n = merged(kind)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(n)],
                                             ["kind", "key", "n"])
        pending[kind] = []

    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = text_bytes(part.column("text"))
            words = hash_words(data, offsets)[0].view(np.int64)
            for kind, keys in ((_WORDS, words), (_GRAMS, _grams(*symbol_stream(data, offsets)))):
                pending[kind].append(np.unique(keys, return_counts=True))
                if sum(len(k) for k, _ in pending[kind]) > PENDING:
                    pending[kind] = [merged(kind)]
                    if len(pending[kind][0][0]) > PENDING // 2:
                        yield from passed(kind)
    for kind in (_WORDS, _GRAMS):
        yield from passed(kind)


class BackoffAutomaton:
    """States with one arc per symbol: where it leads and its log10 weight."""

    def __init__(self, arcs: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]], whole: bool) -> None:
        """arcs: per context (length, code) its symbols and their counts; whole:
        whether these are all contexts."""
        contexts = sorted(arcs.keys() | {(0, 0)})
        self.length = np.array([length for length, _ in contexts], np.int32)
        # States from here on have no longer context that would refine them.
        self.final = 0 if whole else int(np.searchsorted(self.length, ORDER - 1))
        number = {context: k for k, context in enumerate(contexts)}
        seen = np.unique(np.concatenate([np.zeros(0, np.int64), *(symbols for symbols, _ in arcs.values())])).tolist()
        # Symbols never seen share the last column; each has the same weight.
        self.column = np.full(256, len(seen), np.int32)
        self.column[seen] = np.arange(len(seen))
        self.width = len(seen) + 1
        weight = np.full((len(contexts), self.width), 1 / 256, np.float32)
        self.next = np.zeros((len(contexts), self.width), np.int32)
        children: dict[int, list[tuple[int, int]]] = {}
        for (length, code), k in number.items():
            if length and (length - 1, code >> 8) in number and code & 255 in seen:
                children.setdefault(number[length - 1, code >> 8], []).append((self.column[code & 255], k))
        for (length, code), k in number.items():
            if length:
                shorter = next(number[n, code & ((1 << 8 * n) - 1)] for n in range(length - 1, -1, -1)
                               if (n, code & ((1 << 8 * n) - 1)) in number)
                weight[k], self.next[k] = weight[shorter], self.next[shorter]
            if (length, code) in arcs:
                symbols, n = arcs[length, code]
                weight[k] *= DISCOUNT * len(n) / n.sum()
                weight[k, self.column[symbols]] += (n - DISCOUNT) / n.sum()
            for column, child in children.get(k, ()):
                self.next[k, column] = child
        self.weight = np.log10(weight, out=weight)

    def longest(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of the longest state before each n-gram's last symbol, and the
        symbol's log10 weight there."""
        state = np.zeros(len(grams), np.int32)
        for k in range(ORDER - 1, 0, -1):
            state = self.next[state, self.column[grams >> 8 * k & 255]]
        return self.length[state], self.weight[state, self.column[grams & 255]]

    def scores(self, stream: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each text of a symbol_stream, without the symbols
        that a longer context might refine, and these symbols' places.

        Long texts are cut into lanes that are walked side by side. A state
        depends on the last ORDER - 1 symbols only, so each lane first reads
        those before it.
        """
        warm = ORDER - 1
        lengths = np.diff(bounds) - warm
        count = -(-lengths // LANE)
        owner = np.repeat(np.arange(len(lengths)), count)
        starts = bounds[owner] + (np.arange(len(owner)) - (np.cumsum(count) - count)[owner]) * LANE
        symbols = self.column[stream]
        after, weight = self.next.ravel(), self.weight.ravel()
        total, refined = np.zeros(len(lengths)), np.zeros(len(stream), bool)
        for first in range(0, len(owner), LANES):
            own, begin = owner[first:first + LANES], starts[first:first + LANES]
            size = np.minimum(bounds[own + 1] - begin, LANE + warm)
            order = np.argsort(-size, kind="stable")
            own, begin, size = own[order], begin[order], size[order]
            state, gained = np.zeros(len(own), np.int32), np.zeros(len(own))
            for step in range(size[0]):
                active = int(np.searchsorted(-size, -step, "left"))
                place = state[:active] * self.width + symbols[begin[:active] + step]
                if step >= warm:
                    final = state[:active] >= self.final
                    gained[:active] += weight[place] * final
                    refined[begin[:active] + step] = ~final
                state[:active] = after[place]
            total += np.bincount(own, gained, len(total))
        return total, np.flatnonzero(refined)


def _arcs(grams: DataFrame, *columns: str) -> DataFrame:
    """The arc (length, context, symbol) of each n-gram (key) in its contexts of
    every length, next to the columns."""
    levels = F.explode(F.array(*[F.struct(F.lit(k).alias("length"), F.col("key").bitwiseAND(F.lit((1 << 8 * k + 8) - 1))
                                          .alias("gram")) for k in range(ORDER)]))
    return grams.select(*columns, levels.alias("level")).select(
        *columns, "level.length", F.shiftright("level.gram", 8).alias("context"),
        F.col("level.gram").bitwiseAND(F.lit(255)).cast("int").alias("symbol"))


def _automaton(arcs: DataFrame, contexts: DataFrame) -> BackoffAutomaton:
    """The automaton of the most frequent contexts."""
    states = stored(contexts.orderBy(F.desc("total"), "length", "context").limit(STATES).select("length", "context"),
                    "model-states")
    # At most STATES contexts, each with at most 256 symbols.
    rows = arcs.join(F.broadcast(states), ["length", "context"]).select("length", "context", "symbol", "n").toArrow()
    length, context, symbol, n = (column.to_numpy() for column in rows.columns)
    order = np.lexsort((symbol, context, length))
    length, context, symbol, n = (column[order] for column in (length, context, symbol, n))
    cuts = np.flatnonzero((np.diff(length) != 0) | (np.diff(context) != 0)) + 1
    return BackoffAutomaton({(int(length[a]), int(context[a])): (symbol[a:b], n[a:b]) for a, b in
                             zip([0, *cuts], [*cuts, len(order)], strict=True) if b > a}, contexts.count() <= STATES)


def _longest(batches: Iterator[pa.RecordBatch], automaton: object) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length, weight = automaton.value.longest(batch.column("key").to_numpy())
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(length), pa.array(10.0 ** weight.astype(float))],
                                         ["key", "state", "share"])


def _refined_weights(grams: DataFrame, automaton: object, arcs: DataFrame, contexts: DataFrame) -> DataFrame:
    """(key, weight) of the n-grams (key) that a longer context than the longest
    state might refine: the arcs of all longer contexts are joined.

    Frequent contexts are states, so no join has a key with many rows.
    """
    found = grams.select("key").mapInArrow(partial(_longest, automaton=automaton), "key long, state int, share double")
    longer = (_arcs(found.where(F.col("state") < ORDER - 1), "key", "state", "share").where("length > state")
              .join(contexts, ["length", "context"], "left").join(arcs, ["length", "context", "symbol"], "left"))
    own = F.coalesce((F.col("n") - DISCOUNT) / F.col("total"), F.lit(0.0))
    rest = F.coalesce(DISCOUNT * F.col("symbols") / F.col("total"), F.lit(1.0))
    steps = longer.groupBy("key").agg(F.first("share").alias("share"), F.sort_array(F.collect_list(
        F.struct("length", own.alias("own"), rest.alias("rest")))).alias("steps"))
    return steps.select("key", F.log10(F.aggregate("steps", F.col("share"), lambda share, step: step["own"] + step["rest"] * share))
                        .alias("weight"))


def _frequent(grams: DataFrame) -> DataFrame:
    """The most frequent n-grams (key, n), at most FREQUENT_GRAMS: those whose
    count has at least so many binary digits."""
    digits, held, least = F.length(F.bin("n")), 0, 64
    for row in grams.groupBy(digits.alias("digits")).agg(F.count("*").alias("grams")).orderBy(F.desc("digits")).collect():
        held += row["grams"]
        if held > FREQUENT_GRAMS:
            break
        least = row["digits"]
    return grams.where(digits >= least)


def _sorted_columns(rows: DataFrame) -> list[np.ndarray]:
    """The columns of a small table, sorted by the first."""
    columns = [column.to_numpy() for column in rows.toArrow().columns]
    order = np.argsort(columns[0])
    return [column[order] for column in columns]


def _looked_up(keys: np.ndarray, table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's value, or 0, and whether the sorted table has it."""
    if not len(table):
        return np.zeros(len(keys), values.dtype), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    found = table[place] == keys
    return np.where(found, values[place], 0), found


def _distinct(keys: np.ndarray, owner: np.ndarray, texts: int) -> list[pa.Array]:
    """Each text's distinct keys and how often it has them, as lists."""
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), (np.diff(keys) != 0) | (np.diff(owner) != 0)]))
    at = pa.array(np.searchsorted(owner[first], np.arange(texts + 1)), pa.int32())
    return [pa.ListArray.from_arrays(at, pa.array(values)) for values in (keys[first], np.diff(first, append=len(keys)))]


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _scored(batches: Iterator[pa.RecordBatch], automaton: object, frequent: object, ends: int) -> Iterator[pa.RecordBatch]:
    words, word_counts, grams, gram_weights = frequent.value
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            data, offsets = text_bytes(part.column("text"))
            texts = part.num_rows
            stream, starts = symbol_stream(data, offsets)
            score, places = automaton.value.scores(stream, starts)
            codes = np.zeros(len(places), np.int64)
            for k in range(ORDER - 1, -1, -1):
                codes = codes << 8 | stream[places - k]
            weight, held = _looked_up(codes, grams, gram_weights)
            owner = np.searchsorted(starts, places, "right") - 1
            score += np.bincount(owner, weight, texts)
            hashes, _, bounds = hash_words(data, offsets)
            hashes = hashes.view(np.int64)
            count, known = _looked_up(hashes, words, word_counts)
            text = np.repeat(np.arange(texts), np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(score), pa.array(np.diff(bounds) + 1),
                 pa.array(_per_text(known, bounds) + int(ends > 0)), pa.array(_per_text(np.log10(count + 1.0), bounds) + np.log10(ends + 1.0)),
                 *_distinct(hashes[~known], text[~known], texts), *_distinct(codes[~held], owner[~held], texts)],
                ["doc_id", "score", "n_tokens", "n_known", "gain", "rare", "times", "grams", "gram_times"])


def language_model_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score docs (doc_id, text) with a model of training (text).

    Per row of docs: doc_id, n_tokens (words and one end), n_known (tokens that
    training has), train_tokens (N), base_score (sum over tokens of
    log10((count + 1) / (N + V + 1)), V distinct training tokens) and score
    (the automaton's log10 probability of the text). Words are runs without
    ASCII white space, A-Z in lower case. Null counts as empty: one end.
    Without training texts all symbols are equally likely. Rows with one doc_id
    stay apart; other columns are ignored.
    """
    spark = docs.sparkSession
    counts = stored(training.select("text").mapInArrow(_counts, "kind int, key long, n long").groupBy("kind", "key")
                    .agg(F.sum("n").alias("n")), "corpus-counts")
    words = counts.where(F.col("kind") == _WORDS).select("key", "n")
    ends = training.count()
    distinct, running = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, vocabulary = running + ends, distinct + int(ends > 0)
    grams = counts.where(F.col("kind") == _GRAMS).select("key", "n")
    arcs = stored(_arcs(grams, "n").groupBy("length", "context", "symbol").agg(F.sum("n").alias("n")), "model-arcs")
    contexts = stored(arcs.groupBy("length", "context").agg(F.sum("n").alias("total"), F.count("*").alias("symbols")),
                      "model-contexts")
    # Bounded by STATES, FREQUENT_WORDS and FREQUENT_GRAMS.
    automaton = spark.sparkContext.broadcast(_automaton(arcs, contexts))
    refined = partial(_refined_weights, automaton=automaton, arcs=arcs, contexts=contexts)
    frequent = spark.sparkContext.broadcast((
        *_sorted_columns(words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS)), *_sorted_columns(refined(_frequent(grams)))))
    schema = ("doc_id long, score double, n_tokens long, n_known long, gain double, "
              "rare array<long>, times array<long>, grams array<long>, gram_times array<long>")
    scored = stored(docs.select("doc_id", "text")
                    .mapInArrow(partial(_scored, automaton=automaton, frequent=frequent, ends=ends), schema)
                    .withColumn("row", F.monotonically_increasing_id()), "corpus-scores")
    rare = scored.select("row", F.inline(F.arrays_zip("rare", "times"))).withColumnRenamed("rare", "key")
    found = rare.join(words, "key").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more_gain"))
    other = scored.select("row", F.inline(F.arrays_zip("grams", "gram_times"))).withColumnRenamed("grams", "key")
    weighed = other.join(refined(other.select("key").distinct()), "key").groupBy("row").agg(
        F.sum(F.col("gram_times") * F.col("weight")).alias("more_score"))
    gain = F.col("gain") + F.coalesce("more_gain", F.lit(0.0))
    score = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return scored.drop("rare", "times", "grams", "gram_times").join(found, "row", "left").join(weighed, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (gain - F.col("n_tokens") * F.lit(float(np.log10(tokens + vocabulary + 1)))).alias("base_score"),
        score.alias("score"))
