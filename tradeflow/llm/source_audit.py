"""How far the sources of a language differ in their words.

Texts are lower-cased, split, dictionary-encoded and counted as Arrow columns, so
only a count per source and term leaves a batch of documents. The terms of a
language are then dealt into shards. A shard holds a table of sources by terms of
a bounded size, from which it adds up its part of every pair's divergence and
finds each source's most telling terms. All arithmetic is on whole numbers, so
the result doesn't depend on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.storage import stored
from tradeflow.llm.words import slices

# Everything but letters; what lies beyond ASCII counts as a letter.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Counts that one shard holds: sources times terms.
SHARD_CELLS = 1 << 18

COUNTS_SCHEMA = "lang string, source string, term string, n long, docs long"
PARTS_SCHEMA = "lang string, source string, part string, item string, value long"


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS,
                      shard_cells: int = SHARD_CELLS) -> DataFrame:
    """Divergence between sources per row: lang, source, part, item, value, rank.

    docs has text, lang and source; null counts as ''. A language's terms are the
    runs of letters, with A-Z in lower case, that occur in at least
    least_documents of its documents. With V such terms, a term that occurs
    count times among a source's n has the smoothed share
    1 + floor(10**9 * (count + 2) / (n + 2 V)); shares p and q differ by
    floor((p - q)**2 / (p + q)).

    part 'pair': item is another source of the language and value the sum of the
    differences over all terms, 0 if there are none. part 'term': item is one of
    the top_terms terms that are most over-represented in the source against the
    whole language. rank starts at 1 for the greatest value; items break ties.
    Sources without terms are compared too. An empty table gives no rows, a
    language with one source no pairs. Other columns are ignored; repeated rows
    count each. Shares are exact up to 9 * 10**15 terms in a language.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = texts.mapInArrow(_term_counts, COUNTS_SCHEMA).groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    known = stored(counts.withColumns({
        "in_lang": F.sum("n").over(of_term), "in_docs": F.sum("docs").over(of_term),
        "first": F.col("source") == F.min("source").over(of_term),
    }).where(F.col("in_docs") >= least_documents).drop("docs", "in_docs"), "source-terms")

    sizes = known.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.count_if("first").alias("firsts"))
    sources = stored(texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
                     .na.fill(0, ["size", "firsts"]), "source-sizes")
    langs = stored(sources.groupBy("lang").agg(F.sum("size").alias("lang_size"), F.sum("firsts").alias("terms"),
                                              F.count("*").alias("sources"))
                   .withColumn("shards", F.ceil(F.greatest(F.col("terms") * F.col("sources"), F.lit(1)) / shard_cells)),
                   "language-sizes")

    shard = F.pmod(F.xxhash64("term"), F.col("shards"))
    cells = known.join(langs, "lang").select("lang", shard.alias("shard"), "source", "term", "n", "in_lang",
                                             "lang_size", "terms")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard")
    heads = sources.join(langs, "lang").select("lang", everywhere, "source", F.lit(None).cast("string").alias("term"),
                                               F.col("size").alias("n"), F.lit(0).cast("long").alias("in_lang"),
                                               "lang_size", "terms")

    def diverge(shard: pa.Table) -> pa.Table:
        return _shard_divergences(shard, top_terms)

    parts = cells.unionByName(heads).groupBy("lang", "shard").applyInArrow(diverge, PARTS_SCHEMA)
    found = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranking = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.withColumn("rank", F.row_number().over(ranking))
            .where((F.col("part") == "pair") | (F.col("rank") <= top_terms)))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term per language and source."""
    for batch in batches:
        for part in slices(batch, "text"):
            split = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), pattern=BETWEEN_TERMS)
            words = pc.list_flatten(split).dictionary_encode()
            by_text = pa.table({"row": pc.list_parent_indices(split), "word": words.indices}).group_by(
                ["row", "word"], use_threads=False).aggregate([([], "count_all")])
            lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            places = pa.table({"lang": lang.indices, "source": source.indices}).take(by_text["row"])
            counted = places.append_column("word", by_text["word"]).append_column("n", by_text["count_all"]).group_by(
                ["lang", "source", "word"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
            term = words.dictionary.take(counted["word"].combine_chunks())
            found = pa.table([lang.dictionary.take(counted["lang"].combine_chunks()),
                              source.dictionary.take(counted["source"].combine_chunks()),
                              term, counted["n_sum"], counted["n_count"]], ["lang", "source", "term", "n", "docs"])
            # Texts that begin or end between terms leave an empty one.
            yield from found.filter(pc.not_equal(term, "")).to_batches()


def scaled_share(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    """floor(10**9 * part / whole) for part up to whole, by long division in
    steps of 1000, so nothing exceeds 64 bits."""
    share, rest = np.divmod(part, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q)**2 // (p + q)


def _shard_divergences(shard: pa.Table, top_terms: int) -> pa.Table:
    """This shard's part of all pairs' sums and its best terms of every source."""
    is_head = pc.is_null(shard["term"])
    heads, cells = shard.filter(is_head).sort_by("source"), shard.filter(pc.invert(is_head))
    sources = heads["source"].combine_chunks()
    terms = pc.unique(cells["term"])
    terms = terms.take(pc.sort_indices(terms))  # in the order of their UTF-8 bytes
    row = pc.index_in(cells["source"], sources).to_numpy()
    column = pc.index_in(cells["term"], terms).to_numpy()
    counts = np.zeros((len(sources), len(terms)), np.int64)
    counts[row, column] = cells["n"].to_numpy()
    in_lang = np.zeros(len(terms), np.int64)
    in_lang[column] = cells["in_lang"].to_numpy()
    known, lang_size = heads["terms"][0].as_py(), heads["lang_size"][0].as_py()

    out = {"source": [], "part": [], "item": [], "value": []}

    def add(source: int, part: str, items: pa.Array, values: np.ndarray) -> None:
        out["source"] += [sources[source].as_py()] * len(values)
        out["part"] += [part] * len(values)
        out["item"] += items.to_pylist()
        out["value"] += values.tolist()

    shares = 1 + scaled_share(counts + 2, (heads["n"].to_numpy() + 2 * known)[:, None])
    usual = 1 + scaled_share(in_lang + 2, lang_size + 2 * known)
    sums = np.zeros((len(sources), len(sources)), np.int64)
    for a in range(len(sources)):
        sums[a, a + 1:] = difference(shares[a], shares[a + 1:]).sum(axis=1)
    sums += sums.T
    for a in range(len(sources)):
        others = np.flatnonzero(np.arange(len(sources)) != a)
        add(a, "pair", sources.take(pa.array(others)), sums[a, others])
        more = np.flatnonzero((counts[a] > 0) & (shares[a] > usual))
        values = difference(shares[a, more], usual[more])
        best = np.lexsort((more, -values))[:top_terms]
        add(a, "term", terms.take(pa.array(more[best])), values[best])
    lang = pa.array([shard["lang"][0].as_py()] * len(out["value"]), pa.string())
    return pa.table([lang, *[pa.array(out[c], pa.string()) for c in ("source", "part", "item")],
                     pa.array(out["value"], pa.int64())], ["lang", "source", "part", "item", "value"])
