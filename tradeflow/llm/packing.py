"""Packing token pieces into fixed-size sequences by minimum bin slack.

A sequence's filling depends on piece lengths only, so the plan is made from
the count of each length: seed a sequence with the longest piece left, find the
fullest feasible combination of the other lengths by subset sums over a bitset,
use it as often as the counts allow, repeat. The plan has at most a few
thousand patterns, whatever the number of documents. Spark then numbers the
pieces of each length and looks up their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.storage import stored
from tradeflow.llm.token_ids import word_tokenizer
from tradeflow.llm.words import slices, text_bytes

SEQUENCE_TOKENS = 4096
END_ID = 1
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, with_ids: bool = False,
                 size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's token ids and an end id, cut into pieces of at most size.

    Per piece of a row of docs (doc_id, text): doc_id, piece (from 0), start
    (ids before it), length, ids_crc32 of its little-endian 32-bit ids and, if
    wanted, ids. Null, empty and blank texts have one piece with the end id.
    tokenizer_path must be readable on every executor. Other columns are ignored.
    """
    schema = PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(
        partial(_pieces, path=tokenizer_path, with_ids=with_ids, size=size), schema)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, with_ids: bool, size: int) -> Iterator[pa.RecordBatch]:
    tokenizer = word_tokenizer(path)
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            data, offsets = text_bytes(part.column("text"))
            raw = data.tobytes()
            texts = [raw[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            rows, kept = [], []
            for row, ids in enumerate(tokenizer.encode(texts)):
                ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), size)):
                    own = ids[start:start + size]
                    rows.append((row, piece, start, len(own), crc32(own.tobytes())))
                    if with_ids:
                        kept.append(own.astype(np.int32))
            row, piece, start, length, check = np.array(rows, np.int64).T
            columns = [part.column("doc_id").cast(pa.int64()).take(pa.array(row)), pa.array(piece, pa.int32()),
                       pa.array(start), pa.array(length), pa.array(check)]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept))))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with how many of each, whose sum is the largest up to room.

    Bit s of a bitset says that a sum of s can be reached. Longer lengths come
    first, and the search ends as soon as the room can be filled exactly.
    """
    steps, reached, full = [], 1, (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if 0 < n <= room and counts[n]), reverse=True):
        left, several = min(counts[length], room // length), 1
        while left:
            several = min(several, left)
            steps.append((length, several, reached))
            reached |= (reached << (length * several)) & full
            left -= several
            several *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, several, before in reversed(steps):
        if not before >> total & 1:
            total -= length * several
            chosen[length] = chosen.get(length, 0) + several
    return chosen


def packing_plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where pieces go: pieces first to last of a length, by their number,
    fill each in sequences from sequence on, from offset on."""
    left, rows, sequence = dict(counts), [], 0
    while left:
        seed = max(left)
        left[seed] -= 1
        chosen = fullest_combination(left, size - seed)
        left[seed] += 1
        chosen[seed] = chosen.get(seed, 0) + 1
        times = min(left[length] // each for length, each in chosen.items())
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            first = counts[length] - left[length]
            rows.append((length, first, each, sequence, offset))
            offset += length * each
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"]).sort_values(["length", "first"])


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """pieces (with length, at most size, and doc_id, piece) and their place:
    sequence_id long, offset long. Sequences have no gaps.

    pieces is read several times and must not change: pass a written table.
    Pieces with equal doc_id, piece and length may swap places. An empty table
    gives an empty result.
    """
    # One row for each length up to size.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = packing_plan(counts, size)
    key = plan["length"].to_numpy(np.int64) << 48 | plan["first"].to_numpy(np.int64)
    each, sequence, offset = (plan[c].to_numpy(np.int64) for c in ("each", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        wanted = length.to_numpy(np.int64) << 48 | number.to_numpy(np.int64)
        row = np.searchsorted(key, wanted, "right") - 1
        within = wanted - key[row]
        return pd.DataFrame({"sequence_id": sequence[row] + within // each[row],
                             "offset": offset[row] + within % each[row] * length})

    found = _numbered(pieces).withColumn("_place", place("length", "_number"))
    return found.select(*[found[c] for c in pieces.columns], "_place.sequence_id", "_place.offset")


def _numbered(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, in blocks so that no task gets
    all pieces of a frequent length."""
    blocks = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))
    sizes = pieces.groupBy("length", block.alias("_block")).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select("length", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")),
                    "piece-blocks")
    inside = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_block", block).withColumn("_rank", F.row_number().over(inside) - 1)
    return ranked.join(starts, ["length", "_block"]).withColumn("_number", F.col("_start") + F.col("_rank"))


def packed_documents(docs: DataFrame, tokenizer_path: str, with_ids: bool = False,
                     size: int = SEQUENCE_TOKENS) -> DataFrame:
    """token_pieces of docs with their places in as few sequences as possible."""
    return pack(stored(token_pieces(docs, tokenizer_path, with_ids, size), "token-pieces"), size)
