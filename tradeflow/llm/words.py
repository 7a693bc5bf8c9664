"""Vectorised word hashing over Arrow text columns.

Words are runs of characters other than ASCII white space, with A-Z folded to
lower case. A word's hash is the sum of a random value per byte times a power
of an odd number, modulo 2**64; since odd numbers have inverses, the powers can
run on through the whole buffer and be divided out at each word's start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 20  # bytes hashed at once, cut at word ends
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)[LOWER]
    values[SPACE] = 0
    return values


_VALUES = _byte_values()


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    out = []
    for factor in (_BASE, inverse):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * _MIX_1
    x = (x ^ (x >> np.uint64(33))) * _MIX_2
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each text starts (one more
    entry than texts). Null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or len(ends) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _segment_end(data: np.ndarray, offsets: np.ndarray, start: int) -> int:
    """A cut at or before start + SEGMENT that splits no word, or else the end
    of the word that is longer than a segment."""
    end = start + SEGMENT
    if end >= len(data):
        return len(data)
    text_start = offsets[np.searchsorted(offsets, end, "right") - 1]
    spaces = np.flatnonzero(SPACE[data[max(start, text_start):end]])
    if len(spaces):
        return int(max(start, text_start) + spaces[-1] + 1)
    if text_start > start:
        return int(text_start)
    following = int(offsets[np.searchsorted(offsets, start, "right")])
    for block in range(end, following, SEGMENT):
        spaces = np.flatnonzero(SPACE[data[block:min(block + SEGMENT, following)]])
        if len(spaces):
            return int(block + spaces[0] + 1)
    return following


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word in order, its first byte's position, and where each
    text's words start (one more entry than texts)."""
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    start = 0
    while start < len(data):
        end = _segment_end(data, offsets, start)
        part = data[start:end]
        inside = ~SPACE[part]
        before = np.empty(len(part), bool)
        before[0] = False
        before[1:] = inside[:-1]
        first, last = np.searchsorted(offsets, (start, end))
        before[offsets[first:last] - start] = False
        begins = np.flatnonzero(inside & ~before)
        if len(begins):
            up, down = _powers(SEGMENT) if len(part) <= SEGMENT else _powers(len(part))
            sums = np.add.reduceat(_VALUES[part] * up[:len(part)], begins)
            hashes.append(mix(sums * down[begins]))
            places.append(begins + start)
        start = end
    places = np.concatenate(places)
    return np.concatenate(hashes), places, np.searchsorted(places, offsets)


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most max_bytes
    together (or one row), so memory doesn't grow with the batch size."""
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of size consecutive words (across text borders too)."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total + hashes[k:k + n]) * _BASE
    return mix(total)
