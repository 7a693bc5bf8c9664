"""Personal data in texts, and the terms that would still give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Taking
only them out isn't enough if a nearby term, such as the owner's name, is found
with one of them nearly every time. How much a term discloses comes from the
whole corpus: if p is the share of a term's documents that have it near an
entity, -log2(p) bits of uncertainty about the entity are left to a reader who
sees the term. Terms that leave too little are generalised, and those that leave
almost nothing removed, wherever they occur. Copies of a text are no independent
evidence, so an entity's documents must differ.

1. One pass over the texts pairs each entity with the terms around it.
2. A second one counts in how many documents those terms occur at all.
3. A third one finds all spans. A bitmap of a fixed size picks the few words that
   may be disclosing terms; a join decides on them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.storage import stored
from tradeflow.llm.words import LOWER, hash_words, mix, slices, text_bytes, windows

KINDS = ("email", "ip", "card", "phone")
# Words on either side of an entity that count as near it.
NEAR_WORDS = 6
# Documents in which a term must be near an entity, apart from copies.
LEAST_DOCUMENTS = 3
# Share of these documents that must differ from each other.
LEAST_VARIETY = 0.5
# Bits of uncertainty about an entity up to which a term is generalised or removed.
GENERAL_BITS, REMOVED_BITS = 1.0, 0.2
# Bits of the bitmap that picks words (4 MB).
TERM_SLOTS = 1 << 25
# MinHashes that tell whether two texts are copies.
TEXT_KEYS = 4

PAIRS_SCHEMA = "entity long, term long, " + ", ".join(f"key_{k} long" for k in range(TEXT_KEYS))
SPAN_SCHEMA = "array<struct<kind string, start int, end int>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each pattern starts where a run of its characters starts, so a long run is read once.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# Terms are runs of letters: other ASCII characters become white space.
_LETTERS = np.where((np.arange(256) >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint8)

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with the whole run of address characters before it and a domain after it."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) in code points, by kind in the order of KINDS, then start."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _entity(kind: str, text: str) -> int:
    """A key for the address or number, however it is written."""
    plain = text.lower() if kind in ("email", "ip") else "".join(filter(str.isdigit, text))
    return int.from_bytes(blake2b(f"{kind}:{plain}".encode(), digest_size=8).digest(), "little", signed=True)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each term's hash and first byte, where each text's terms start, and the
    texts' bytes as letters and white space with their offsets."""
    data, offsets = text_bytes(texts)
    letters = _LETTERS[data]
    return *hash_words(letters, offsets), letters, offsets


def _text_keys(terms: np.ndarray) -> list[int]:
    """MinHashes over pairs of terms: copies share most of them, other texts few."""
    pairs = windows(terms, min(2, len(terms)))
    return [int(mix(pairs + np.uint64(k)).min().view(np.int64)) for k in range(TEXT_KEYS)]


def _overlaps(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each interval meets one of spans (rows of start, end)."""
    return np.searchsorted(np.sort(spans[:, 0]), ends) > np.searchsorted(np.sort(spans[:, 1]), starts, "right")


def _near_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each entity of a text with every term near it, once per text."""
    for batch in batches:
        for part in slices(batch, "text"):
            texts = [text or "" for text in part.column("text").to_pylist()]
            spans = {row: found for row, text in enumerate(texts) if (found := pattern_spans(text))}
            if not spans:
                continue
            hashes, places, bounds, _, offsets = _terms(part.column("text").take(pa.array(list(spans))))
            out = []
            for k, (row, found) in enumerate(spans.items()):
                text, own = texts[row], slice(bounds[k], bounds[k + 1])
                starts, terms = places[own] - offsets[k], hashes[own]
                edges = np.array([(start, end) for _, start, end in found])
                if not text.isascii():  # from code points to bytes
                    lead = np.flatnonzero((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80)
                    edges = np.append(lead, len(text.encode()))[edges]
                first, last = np.searchsorted(starts, edges.T)
                outside = np.flatnonzero(~_overlaps(starts, starts + 1, edges))
                before, after = np.searchsorted(outside, first), np.searchsorted(outside, last)
                keys = _text_keys(terms) if len(terms) else []
                pairs = {(_entity(kind, text[start:end]), int(term))
                         for (kind, start, end), a, b in zip(found, before, after, strict=True)
                         for term in terms[outside[max(0, a - NEAR_WORDS):b + NEAR_WORDS]].view(np.int64)}
                out += [(*pair, *keys) for pair in pairs]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)],
                                                 ["entity", "term", *(f"key_{k}" for k in range(TEXT_KEYS))])


def _bitmap(terms: DataFrame) -> Broadcast:
    """A bit for every slot that holds a term, in an array of a fixed size."""
    slot = (F.pmod("term", F.lit(TERM_SLOTS)) + 1).alias("slot")
    parts = (terms.select(slot).groupBy((F.bitmap_bucket_number("slot") - 1).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bits = np.zeros(TERM_SLOTS // 8, np.uint8)
    for part in parts:
        width = len(part["bits"])
        bits[part["part"] * width:(part["part"] + 1) * width] = np.frombuffer(part["bits"], np.uint8)
    return terms.sparkSession.sparkContext.broadcast(bits)


def _may_hold(chosen: Broadcast, terms: np.ndarray) -> np.ndarray:
    """Places of the terms whose slot is set."""
    slot = terms % np.uint64(TERM_SLOTS)
    return np.flatnonzero(chosen.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)


def _text_counts(batches: Iterator[pa.RecordBatch], chosen: Broadcast) -> Iterator[pa.RecordBatch]:
    """In how many texts each chosen term occurs."""
    for batch in batches:
        for part in slices(batch, "text"):
            terms, _, bounds, _, _ = _terms(part.column("text"))
            at = _may_hold(chosen, terms)
            row = np.searchsorted(bounds, at, "right")
            order = np.lexsort((row, terms[at]))
            term, row = terms[at][order], row[order]
            new = np.ones(len(term), bool)
            new[1:] = (term[1:] != term[:-1]) | (row[1:] != row[:-1])
            term, texts = np.unique(term[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(texts)], ["term", "texts"])


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """(term, kind) of the terms in docs (text) that leave too little uncertainty
    about an entity near them: kind is general or removed."""
    keys = [F.count_distinct(f"key_{k}") for k in range(TEXT_KEYS)]
    pairs = docs.select("text").mapInArrow(_near_terms, PAIRS_SCHEMA).groupBy("entity", "term").agg(
        F.count("*").alias("near"), reduce(F.least, keys).alias("different"))
    near = stored(pairs.where((F.col("different") >= LEAST_DOCUMENTS) & (F.col("different") >= F.col("near") * LEAST_VARIETY))
                  .groupBy("term").agg(F.max("near").alias("near")), "terms-near-entities")
    if near.isEmpty():
        return near.select("term", F.lit("general").alias("kind"))
    texts = docs.select("text").mapInArrow(partial(_text_counts, chosen=_bitmap(near)), "term long, texts long")
    bits = -F.log2(F.col("near") / F.col("texts"))
    known = near.join(texts.groupBy("term").agg(F.sum("texts").alias("texts")), "term").where(bits <= GENERAL_BITS)
    return stored(known.select("term", F.when(bits <= REMOVED_BITS, "removed").otherwise("general").alias("kind")),
                  "disclosing-terms")


def _found(batches: Iterator[pa.RecordBatch], chosen: Broadcast) -> Iterator[pa.RecordBatch]:
    """Pattern spans of every text, and the chosen terms outside of them."""
    for batch in batches:
        for part in slices(batch, "text"):
            texts = [text or "" for text in part.column("text").to_pylist()]
            spans = [pattern_spans(text) for text in texts]
            hits = [[] for _ in texts]
            terms, places, bounds, letters, offsets = _terms(part.column("text"))
            at = _may_hold(chosen, terms)
            if len(at):
                row = np.searchsorted(bounds, at, "right") - 1
                lead = np.concatenate([[0], np.cumsum((letters & 0xC0) != 0x80)])  # code points before each byte
                stops = np.append(np.flatnonzero(letters == 32), len(letters))
                stop = np.minimum(stops[np.searchsorted(stops, places[at])], offsets[row + 1])
                start, stop = (lead[x] - lead[offsets[row]] for x in (places[at], stop))
                for k, own in zip(*np.unique(row, return_index=True), strict=True):
                    own = slice(own, np.searchsorted(row, k, "right"))
                    free = ~_overlaps(start[own], stop[own], np.array([x[1:] for x in spans[k]], np.int64).reshape(-1, 2))
                    columns = (terms[at[own]].view(np.int64), start[own], stop[own])
                    hits[k] = list(zip(*(c[free].tolist() for c in columns), strict=True))
            columns = [pa.array([[{name: a, "start": b, "end": c} for a, b, c in own] for own in found],
                                pa.list_(pa.struct([(name, kind), ("start", pa.int32()), ("end", pa.int32())])))
                       for found, name, kind in ((spans, "kind", pa.string()), (hits, "term", pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in part.schema.names), *columns],
                                             [*part.schema.names, "base", "hits"])


def personal_data(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Personal data per row of docs (doc_id, text): doc_id, base, spans and, if
    wanted, text.

    base holds what the patterns find, as (kind, start, end) in code points, end
    exclusive; the spans of one kind don't overlap. spans adds the terms to
    generalise or remove, of kind general or removed. Both are ordered by kind as
    in KINDS, then general, then removed, then start. Null, empty and clean texts
    have empty lists. Rows with one doc_id, or none, stay apart, though equal
    texts count as one when terms are judged. Other columns are ignored.
    """
    disclosing = disclosing_terms(docs)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    schema = f"row long, doc_id long, text string, base {SPAN_SCHEMA}, hits array<struct<term long, start int, end int>>"
    found = rows.mapInArrow(partial(_found, chosen=_bitmap(disclosing)), schema)
    found = stored(found if with_text else found.drop("text"), "personal-data")
    hits = found.select("row", F.inline("hits")).join(disclosing, "term")
    ordered = F.array_sort(F.collect_list(F.struct("kind", "start", "end")))
    added = hits.groupBy("row").agg(ordered.alias("added"))
    spans = F.concat("base", F.coalesce("added", F.array().cast(SPAN_SCHEMA)))
    return found.join(added, "row", "left").select("doc_id", *["text"] * with_text, "base", spans.alias("spans"))


def _replaced(text: str, spans: list[dict]) -> str:
    """text with every span as its kind in brackets; terms become a word for
    what they are, or nothing. Of overlapping spans the first one counts."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            general = "[name]" if text[span["start"]].isupper() else "[term]"
            out += [text[done:span["start"]], {"general": general, "removed": ""}.get(span["kind"], f"[{span['kind']}]")]
        done = max(done, span["end"])
    return "".join([*out, text[done:]])


def sanitised_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text) without personal data and disclosing terms. Null stays null."""
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and _replaced(text, spans) for text, spans in
                     zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return personal_data(docs, with_text=True).select("doc_id", "text", "spans").mapInArrow(replace, "doc_id long, text string")
