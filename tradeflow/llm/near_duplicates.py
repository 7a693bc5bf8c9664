"""MinHash near-duplicates with sequential Bayesian verification.

1. One pass over the texts hashes each document's set of word shingles and
   keeps a fingerprint and a MinHash signature. Equal sets collapse to one row.
2. Signature bands put similar sets into common buckets. In each bucket every
   set is paired with the lowest and the highest member only.
3. A pair's signatures are compared batch by batch. As soon as the posterior
   chance that the similarity reaches the threshold falls below the chosen
   miss probability, the pair is dropped. Survivors are checked on full sets,
   unless the parities of their shingles already show too many differences.
4. Links give components. Where a bucket still holds several, the pairs that
   step 2 left out are found by their rarest shingles, which linked sets must
   share, and only across components: others can't change the result. So a
   group of near copies costs pairs in proportion to its size, and no candidate
   link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import comb
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.llm.storage import stored
from tradeflow.llm.words import hash_words, mix, slices, text_bytes, windows

BANDS = 25
BAND_ROWS = 5
SIGNATURE = 128
# Chance to drop a pair that is similar enough, per comparison.
MISS_PROBABILITY = 1e-4
BATCH = 16
# Each set's shingles fall into 64 times as many cells; a bit keeps each cell's parity.
PARITY_WORDS = 16
# Bits of the bitmap that picks the texts to check exactly (4 MB).
ID_SLOTS = 1 << 25

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary, parity array<long>"


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of distinct shingles (runs of
    shingle_words words; the whole sequence if shorter) have a Jaccard
    similarity of at least min_percent / 100. component_id is the smallest
    doc_id reachable over links, itself included; kept marks that document.

    Null, empty and blank texts have n_shingles 0 and link with nothing. Rows
    with one doc_id are one node. A null doc_id links with nothing: its
    component_id is null and it is kept. Other columns are ignored.
    """
    sketches = stored(docs.select("doc_id", "text").mapInArrow(partial(_sketches, size=shingle_words),
                                                              SKETCH_SCHEMA), "shingle-sketches")
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    sets = stored(full.groupBy("set_a", "set_b", "n_shingles", "bands", "signature", "parity").agg(F.min("doc_id").alias("rep")),
                  "shingle-sets")
    members = _buckets(sets)
    tried = members.select(F.explode(F.array("low", "high")).alias("a"), F.col("rep").alias("b"))
    plausible = _plausible(tried, sets, min_percent)
    texts = docs.select("doc_id", "text")
    links = _verified(plausible, texts, shingle_words, min_percent)
    groups = stored(connected_components(links), "document-groups")

    unlinked = _mixed(_inner_members(members, groups))
    if not unlinked.isEmpty():
        rare = _mixed(_rare_shingles(unlinked, sets, texts, shingle_words, min_percent))
        more = _verified(_plausible(_across(rare, min_percent), sets, min_percent), texts, shingle_words, min_percent)
        if not more.isEmpty():
            known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
            groups = stored(connected_components(known.unionByName(more)), "document-groups")

    named = sketches.join(sets.select("set_a", "set_b", "rep"), ["set_a", "set_b"], "left")
    found = named.join(groups, named["rep"] == groups["node"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "rep")).otherwise(F.col("doc_id"))
    return (found.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(11)
    odd = random.integers(0, 2**31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return odd, random.integers(0, 2**32, SIGNATURE, dtype=np.uint32)


def _min_hashes(shingles: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    low = np.full(SIGNATURE, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 1024):
        x = values[start:start + 1024, None] * factors
        x += offsets
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        np.minimum(low, x.min(axis=0), out=low)
    return low


def _band_keys(low: np.ndarray) -> np.ndarray:
    rows = low[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        key = mix(key ^ mix(column + np.uint64(1)))
    return key.view(np.int64)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Whether each cell holds an odd number of shingles, as bits.

    Each shingle that only one of two sets has flips one bit, so two sets differ
    in at least as many shingles as their parities differ in bits.
    """
    cells = np.bincount((mix(shingles) % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def _few_differences(min_percent: int) -> Column:
    """Whether sets a and b may reach the threshold by their sizes and parities."""
    flipped = reduce(add, [F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i]))
                           for i in range(PARITY_WORDS)])
    return flipped * (100 + min_percent) <= (F.col("n_a") + F.col("n_b")) * (100 - min_percent)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes."""
    hashes, _, bounds = hash_words(*text_bytes(texts))
    runs = windows(hashes, size)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= size:
            yield np.unique(runs[start:end - size + 1])
        else:  # fewer words: the whole sequence is the one shingle
            yield windows(hashes[start:end], int(end - start)) if end > start else hashes[:0]


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    factors, offsets = _permutations()
    for batch in batches:
        for part in slices(batch, "text"):
            rows = []
            for shingles in shingle_sets(part.column("text"), size):
                place = np.arange(1, len(shingles) + 1, dtype=np.uint64)
                low = _min_hashes(shingles, factors, offsets)
                rows.append((len(shingles), int(shingles.sum(dtype=np.uint64).view(np.int64)),
                             int(mix(shingles ^ place).sum(dtype=np.uint64).view(np.int64)),
                             _band_keys(low), low.astype(np.uint8).tobytes(), _parity(shingles)))
            n, a, b, bands, signature, parity = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(n, pa.int64()), pa.array(a, pa.int64()),
                 pa.array(b, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(signature, pa.binary()),
                 pa.array(parity, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature", "parity"])


def _buckets(sets: DataFrame) -> DataFrame:
    """(bucket, rep, low, high) for every set in a bucket with another one."""
    banded = sets.select("rep", F.explode("bands").alias("bucket"))
    shared = stored(banded.groupBy("bucket").agg(F.min("rep").alias("low"), F.max("rep").alias("high"))
                    .where("low < high"), "shared-buckets")
    return stored(banded.join(shared, "bucket"), "bucket-members")


def pruning_table(min_percent: int, miss: float = MISS_PROBABILITY) -> np.ndarray:
    """Fewest equal values a pair needs after each batch of its signature.

    With a uniform prior, n compared and m equal values leave a Beta(m + 1,
    n - m + 1) posterior; its mass above the threshold t is the chance that a
    binomial of n + 1 trials at t has at most m hits. Signatures keep one byte of
    each hash; unequal hashes with equal bytes only ever spare a pair.
    """
    t = min_percent / 100
    needed = []
    for n in range(BATCH, SIGNATURE + 1, BATCH):
        mass, m = 0.0, -1
        while m < n and mass < miss:
            m += 1
            mass += comb(n + 1, m) * t**m * (1 - t)**(n + 1 - m)
        needed.append(m)
    return np.array(needed)


def _plausible(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Distinct pairs (a, b) whose signatures and parities leave the threshold possible."""
    needed = pruning_table(min_percent)

    def survives(left: pd.Series, right: pd.Series) -> pd.Series:
        alive = np.arange(len(left))
        x = np.frombuffer(b"".join(left), np.uint8).reshape(-1, SIGNATURE)
        y = np.frombuffer(b"".join(right), np.uint8).reshape(-1, SIGNATURE)
        equal = np.zeros(len(left), np.int64)
        for step, least in enumerate(needed):
            batch = slice(step * BATCH, (step + 1) * BATCH)
            equal[alive] += (x[alive, batch] == y[alive, batch]).sum(axis=1)
            alive = alive[equal[alive] >= least]
        out = np.zeros(len(left), bool)
        out[alive] = True
        return pd.Series(out)

    test = F.pandas_udf(survives, "boolean")
    distinct = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    left, right = (sets.select(F.col("rep").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                               F.col("signature").alias(f"sig_{x}"), F.col("parity").alias(f"parity_{x}")) for x in "ab")
    near_size = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * min_percent
    joined = distinct.join(left, "a").join(right, "b").where(near_size & _few_differences(min_percent))
    return stored(joined.where(test("sig_a", "sig_b")).select("a", "b"), "plausible-pairs")


def _shingle_sets(texts: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(doc_id, shingles) of the documents that ids (doc_id) holds.

    A bitmap of hashed ids, of a fixed size, picks the texts where they are
    read, so texts are never shuffled. A join then removes the few others.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS))
    wanted = stored(ids.distinct(), "wanted-texts")
    parts = (wanted.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    width = len(parts[0]["bits"]) if parts else 1
    bits = np.zeros((ID_SLOTS // (8 * width) + 2, width), np.uint8)
    for part in parts:
        bits[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    chosen = texts.sparkSession.sparkContext.broadcast(bits)
    rows = texts.withColumns({"part": F.bitmap_bucket_number(slot), "bit": F.bitmap_bit_position(slot)})
    sets = rows.where("doc_id is not null").mapInArrow(partial(_shingle_rows, chosen=chosen, size=size),
                                                      "doc_id long, shingles array<long>")
    return sets.join(wanted, "doc_id", "left_semi")


def _shingle_rows(batches: Iterator[pa.RecordBatch], chosen: object, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bit = batch.column("bit").to_numpy()
        hit = chosen.value[batch.column("part").to_numpy(), bit >> 3] >> (bit & 7).astype(np.uint8) & 1
        for part in slices(batch.filter(pa.array(hit == 1)), "text"):
            sets = [s.view(np.int64) for s in shingle_sets(part.column("text"), size)]
            ends = np.cumsum([0, *map(len, sets)])
            values = pa.array(np.concatenate(sets))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                ["doc_id", "shingles"])


def _verified(pairs: DataFrame, texts: DataFrame, size: int, min_percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold.

    Repeated pairs stay: an aggregation here would keep Spark from splitting the
    join of a member that has very many pairs.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = stored(_shingle_sets(texts, ids, size), "full-sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return stored(pairs.join(left, "a").join(right, "b").where(common * 100 >= union * min_percent)
                  .select("a", "b"), "document-links")


def _inner_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(bucket, rep, component) of the members that were tried with two of
    their bucket only."""
    inner = members.where("rep != low and rep != high").select("bucket", "rep")
    return stored(inner.join(groups, inner["rep"] == groups["node"], "left")
                  .select("bucket", "rep", F.coalesce("component", "rep").alias("component")), "inner-members")


def _mixed(rows: DataFrame) -> DataFrame:
    """Rows of the buckets that hold several components, with the largest one."""
    sizes = rows.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", "component"))["component"].alias("largest")
    mixed = stored(sizes.groupBy("bucket").agg(largest, F.count("*").alias("groups")).where("groups > 1")
                   .drop("groups"), "mixed-buckets")
    return stored(rows.join(mixed, "bucket"), "unlinked-members")


def _rare_shingles(unlinked: DataFrame, sets: DataFrame, texts: DataFrame, size: int, min_percent: int) -> DataFrame:
    """One bucket for each of a set's rarest shingles, as (bucket, rep, component,
    n, parity, left, first).

    With t the threshold, sets of a <= b shingles share at least 2 t / (1 + t) a
    and t b of them. So they have one in common among the smaller set's first
    ones and the larger set's rarest ones, if both are ordered by frequency.
    Heavily edited copies are full of shingles that no other set here has, and
    meet nobody. first marks the shorter list; left counts the shingles from
    this one on.
    """
    reps = stored(unlinked.select("rep", "component").distinct().join(sets.select("rep", "parity"), "rep"),
                  "unlinked-sets")
    shingles = _shingle_sets(texts, reps.select(F.col("rep").alias("doc_id")), size)
    single = stored(shingles.select(F.col("doc_id").alias("rep"), F.explode("shingles").alias("bucket")), "set-shingles")
    counts = stored(single.groupBy("bucket").agg(F.count("*").alias("times")), "shingle-counts")
    ordered = (single.join(counts, "bucket").groupBy("rep")
               .agg(F.sort_array(F.collect_list(F.struct("times", "bucket"))).alias("shingles"),
                    F.count("*").alias("n")))
    p = min_percent
    as_larger = F.expr(f"n - (n * {p} + 99) div 100 + 1")
    as_smaller = F.expr(f"n - (2 * n * {p} + {99 + p}) div {100 + p} + 1")
    rarest = ordered.select("rep", "n", as_smaller.alias("short"), F.posexplode(
        F.slice("shingles", F.lit(1), as_larger.cast("int"))).alias("place", "shingle"))
    return stored(rarest.where("shingle.times > 1").select(
        F.col("shingle.bucket").alias("bucket"), "rep", "n", (F.col("n") - F.col("place")).alias("left"),
        (F.col("place") < F.col("short")).alias("first"))
        .join(reps, "rep"), "rare-shingles")


def _across(rare: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of a bucket across components that may reach the threshold.

    Where two sets first meet in order of frequency, they can share no more than
    the shingles from there on. Later meetings may fail this test; the first
    one of a similar pair doesn't.
    """
    smaller, larger = (rare.select("bucket", *[F.col(c).alias(f"{c}_{x}") for c in
                                               ("rep", "component", "n", "left", "parity", "first")],
                                   (F.col("component") == F.col("largest")).alias(f"inside_{x}")) for x in "ab")
    smaller = smaller.where("first_a")
    possible = F.expr(f"component_a != component_b and (n_a < n_b or n_a = n_b and rep_a < rep_b) and "
                      f"least(left_a, left_b) * {100 + min_percent} >= {min_percent} * (n_a + n_b)"
                      ) & _few_differences(min_percent)
    # Two members of the largest component need no pair: one side is outside.
    pairs = smaller.where("not inside_a").join(larger, "bucket").where(possible).unionByName(
        smaller.where("inside_a").join(larger.where("not inside_b"), "bucket").where(possible))
    return pairs.select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b"))
