"""Token counts of a document's sections from one encoding of the whole text.

A byte-level tokenizer's tokens spell the text exactly, so their byte lengths
add up to offsets. Sections are intervals of the same text; every token is
counted in the sections it overlaps by an explicit rule.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeflow.llm.words import slices, text_bytes

# How ranks files of this kind split a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Runs of white space (as the pattern above means it) that are too long for its
# search; the last one of a run belongs to the word after it.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

# Who gets a token that crosses a border: the section of its first byte, of its
# last byte, or each by the share of the token's bytes.
RULES = ("first", "last", "share")


@lru_cache(maxsize=2)
def _encoding(path: str) -> tuple[object, np.ndarray]:
    """The encoder of a ranks file and the byte length of every token."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def _token_ids(encoding: object, text: str) -> np.ndarray:
    """Ids of the whole text. Long runs of white space are encoded by themselves,
    cut where the pattern would cut them."""
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += [encoding.encode_to_numpy(text[done:run.start()]), encoding._encode_single_piece(text[run.start():end])]
        done = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[done:])]).astype(np.int64)


def allocate(token_ends: np.ndarray, borders: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section. token_ends: the byte after each token; borders: each
    section's first byte, then the end of the text. An empty section gets none."""
    starts = np.concatenate([[0], token_ends[:-1]])
    if rule == "share":
        # Tokens up to a border, with the part of the one that crosses it.
        whole = np.searchsorted(token_ends, borders, "right")
        crossing = np.minimum(whole, max(len(token_ends) - 1, 0))
        part = np.zeros(len(borders))
        if len(token_ends):
            part = np.where(whole < len(token_ends), (borders - starts[crossing]) / (token_ends - starts)[crossing], 0)
        return np.diff(whole + part)
    place = starts if rule == "first" else token_ends - 1
    return np.diff(np.searchsorted(place, borders, "left")).astype(float)


def _counted(batches: Iterator[pa.RecordBatch], path: str, rule: str) -> Iterator[pa.RecordBatch]:
    encoding, sizes = _encoding(path)
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            data, offsets = text_bytes(part.column("text"))
            lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
            rows, section, start, length, tokens = [], [], [], [], []
            for row, text in enumerate(part.column("text").to_pylist()):
                own = data[offsets[row]:offsets[row + 1]]
                ends = np.cumsum(sizes[_token_ids(encoding, text)]) if len(own) else np.zeros(0, np.int64)
                borders = np.concatenate([[0], np.flatnonzero(own == 10) + 1, [len(own)]])
                chars = lead[offsets[row] + borders] - lead[offsets[row]]
                n = len(borders) - 1
                rows.append(np.full(n, row))
                section.append(np.arange(n, dtype=np.int32))
                start.append(chars[:-1])
                length.append(np.diff(chars))
                tokens.append(allocate(ends, borders, rule))
            columns = [pa.array(np.concatenate(x)) for x in (section, start, length, tokens)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()).take(pa.array(np.concatenate(rows))), *columns],
                ["doc_id", "section", "start", "n_chars", "n_tokens"])


def section_token_counts(docs: DataFrame, ranks_path: str, rule: str = "first") -> DataFrame:
    """Tokens of every line of every text of docs (doc_id, text).

    Per line: doc_id, section (from 0), start and n_chars in code points (its
    line break included) and n_tokens. A document's n_tokens add up to the
    tokens of its whole text. rule says who gets a token that crosses a border:
    "first" or "last" byte's section, or "share" for each by bytes. Null and
    empty texts have one empty section. ranks_path must be readable on every
    executor. Other columns are ignored; rows with one doc_id stay apart.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    return docs.select("doc_id", "text").mapInArrow(
        partial(_counted, path=ranks_path, rule=rule),
        "doc_id long, section int, start long, n_chars long, n_tokens double")
