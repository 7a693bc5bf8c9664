"""Near-duplicate embeddings by lattice hashing.

Random projections take each unit vector to sixteen coordinates. A vector enters
the cell of its two nearest E8 lattice points and a few neighbouring cells, in
every table. The lattice is finer and the tables are more for larger inputs, so a
vector meets about as many others whatever their number. Those that share a cell
first compare short codes, the signs of more projections; only vectors with a
likely partner are then fetched and compared by exact cosine. Large cells are cut
into blocks and each pair of blocks is a job of its own, so no task holds a whole
cell. A pair that meets in several cells counts in the first only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.components import connected_components
from tradeflow.llm.lattice import nearby_keys
from tradeflow.llm.storage import stored
from tradeflow.llm.words import mix

# Lattice points in a cell's key, and further cells that a vector enters per table.
POINTS = 2
PROBES = 3
# With so many vectors, this scale of the projections and this many tables find
# 98 % of the pairs at cosine 0.9, and more above, while unlike vectors meet
# about 60 others. Measured on random vectors; in between, values are interpolated.
VECTORS = (1_400, 7_600, 31_000, 210_000, 890_000, 2_600_000)
SCALES = (0.4, 0.45, 0.5, 0.6, 0.7, 0.8)
TABLES = (5, 6, 8, 15, 29, 60)
# Signs in a short code. Codes may differ in as many places as those of a pair at
# the threshold do on average, and five standard deviations more.
SIGNS = 128
BLOCK = 1024  # vectors of a cell in one block
GROUP_ROWS = 8192  # vectors that one call compares, over many cells
GROUP_CODES = 1 << 18  # the same for short codes
PAIRS = 1 << 15  # linked pairs whose common cells are looked up at once

CODES_SCHEMA = "rep long, copies long, vector binary, sign_a long, sign_b long, cells array<long>"
JOB_SCHEMA = "rep long, cell long, own int, low int, high int"
LINKS_SCHEMA = "rep long, near long, links long"


def linked_embeddings(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Per row of vectors (vec_id, embedding): vec_id, n_links, component_id, kept.

    Two vectors are linked when their cosine in double precision is at least
    the given one. n_links counts the other vectors linked directly;
    component_id is the smallest vec_id reachable, itself included; kept marks
    that vector. Vectors that are null, zero or hold null or non-finite values
    link with nothing, nor do vectors of different lengths. A null vec_id links
    with nothing and is kept. Rows with one vec_id count one by one but are one
    node. Other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.expr("vec_id is not null and exists(embedding, x -> x != 0) and "
                    "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    valid = F.coalesce(usable, F.lit(False))
    good = rows.where(valid)
    classes = stored(good.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")),
                     "embedding-classes")
    coded = stored(classes.mapInArrow(partial(_cells, fineness=fineness(classes.count())), CODES_SCHEMA), "embedding-cells")
    links = stored(_compared(coded, least), "embedding-links")
    degree = links.groupBy("rep").agg(F.sum("links").alias("others"))
    groups = connected_components(links.select(F.col("rep").alias("a"), F.col("near").alias("b")))
    known = stored(classes.join(degree, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left").select(
        "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id")), "embedding-groups")
    found = good.join(known, "embedding").select("vec_id", "n_links", "component_id")
    rest = rows.where(~valid).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(rest).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _unit(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values**2).sum(axis=1, keepdims=True))


def fineness(vectors: int) -> tuple[float, int]:
    """Scale and tables for so many vectors."""
    size = np.log(max(vectors, 1))
    return (float(np.interp(size, np.log(VECTORS), SCALES)),
            int(np.ceil(np.exp(np.interp(size, np.log(VECTORS), np.log(TABLES))))))


def cell_codes(unit: np.ndarray, scale: float, tables: int) -> np.ndarray:
    """(rows, tables * (1 + PROBES)) codes of the cells that each unit vector enters."""
    random = np.random.default_rng(unit.shape[1])
    codes = []
    for table in range(tables):
        points = nearby_keys(unit @ random.normal(0, scale, (unit.shape[1], 8 * POINTS)), PROBES)
        code = np.full(points.shape[:2], table * 100_003 + unit.shape[1], np.uint64)
        for coordinate in np.moveaxis((2 * points).astype(np.int64), 2, 0):
            code = mix(code ^ mix(coordinate.view(np.uint64)))
        codes.append(code)
    return np.concatenate(codes, axis=1).view(np.int64)


def sign_codes(unit: np.ndarray) -> np.ndarray:
    """(rows, 2) the signs of random projections as 64-bit numbers."""
    signs = unit @ np.random.default_rng(unit.shape[1] + 1).normal(size=(unit.shape[1], SIGNS)) > 0
    return np.packbits(signs, axis=1).view(np.int64)


def _cells(batches: Iterator[pa.RecordBatch], fineness: tuple[float, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("embedding").value_lengths().to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            unit = _unit(part.column("embedding").flatten().to_numpy().reshape(-1, size))
            codes, signs = cell_codes(unit, *fineness), sign_codes(unit)
            ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1])
            yield pa.RecordBatch.from_arrays(
                [part.column("rep"), part.column("copies"), pa.array([u.tobytes() for u in unit], pa.binary()),
                 pa.array(signs[:, 0]), pa.array(signs[:, 1]), pa.ListArray.from_arrays(ends, pa.array(codes.ravel()))],
                ["rep", "copies", "vector", "sign_a", "sign_b", "cells"])


def _likely(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """The rows with a partner in their job whose short code differs in at most
    so many places. Each row meets the one after it, then the second after it,
    and so on, over all jobs at once."""
    rows = rows.sort_values(["cell", "low", "high"], ignore_index=True)
    keys, own = rows[["cell", "low", "high"]].to_numpy(), rows["own"].to_numpy()
    signs = rows[["sign_a", "sign_b"]].to_numpy().view(np.uint64)
    begins = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(rows)]])
    left = np.repeat(begins[1:], np.diff(begins)) - np.arange(len(rows)) - 1  # rows of the job after this one
    across = rows["low"].to_numpy() != rows["high"].to_numpy()
    found, at, step = np.zeros(len(rows), bool), np.flatnonzero(left > 0), 1
    while len(at):
        other = at + step
        near = np.bitwise_count(signs[at] ^ signs[other]).sum(axis=1) <= most
        near &= ~across[at] | (own[at] != own[other])
        found[at[near]] = found[other[near]] = True
        step += 1
        at = at[left[at] >= step]
    return rows.loc[found, ["rep", "cell", "own", "low", "high"]]


def _compared(coded: DataFrame, least: float) -> DataFrame:
    """Per cell and linked vector: a linked one that joins its group there, and
    how many vectors it is linked with (counted in their first common cell)."""
    entries = coded.select("rep", "sign_a", "sign_b", F.explode("cells").alias("cell"))
    sizes = stored(entries.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
                   .withColumn("blocks", F.expr(f"cast(ceil(n / {BLOCK}) as int)")), "cell-sizes")
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    pairs = entries.join(sizes, "cell").withColumn("own", own)
    spread = pairs.select("rep", "sign_a", "sign_b", "cell", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = spread.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other")
    differ = float(np.arccos(least) / np.pi)
    most = int(SIGNS * differ + 5 * np.sqrt(SIGNS * differ * (1 - differ)))
    groups = max(1, (sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) // GROUP_CODES)
    job = F.pmod(F.xxhash64("cell", "low", "high"), F.lit(groups))
    jobs = stored(met.groupBy(job.alias("job")).applyInPandas(lambda rows: _likely(rows, most), JOB_SCHEMA), "cell-jobs")
    groups = max(1, jobs.count() // GROUP_ROWS)
    keyed = jobs.withColumn("job", F.pmod(F.xxhash64("cell", "low", "high"), F.lit(groups)))

    return keyed.join(coded, "rep").groupBy("job").applyInPandas(lambda rows: _links(rows, least), LINKS_SCHEMA)


def _links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """The links of some cells' vectors. Cells are small and many, so their pairs
    are gathered and checked for an earlier common cell many at a time."""
    rows = rows.sort_values(["cell", "low", "high", "rep"])
    keys = rows[["cell", "low", "high"]].to_numpy()
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    reps, copies, blocks = (rows[c].to_numpy() for c in ("rep", "copies", "own"))
    vectors, cells = rows["vector"].to_numpy(), rows["cells"].to_numpy()
    group, links = np.full(len(rows), -1), np.zeros(len(rows), np.int64)
    waiting, pairs = [], 0

    def count() -> None:
        """Add the waiting pairs that meet in their cell first to both rows' links."""
        a, b = (np.concatenate(side) for side in zip(*waiting, strict=True))
        low = a.min()
        here = first_common(np.stack(cells[low:b.max() + 1]), a - low, b - low) == keys[a, 0]
        np.add.at(links, a[here], copies[b[here]])
        np.add.at(links, b[here], copies[a[here]])

    for start, end in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        if end - start > 1:
            part = slice(start, end)
            unit = np.frombuffer(b"".join(vectors[part])).reshape(end - start, -1)
            near = unit @ unit.T >= least
            np.fill_diagonal(near, False)
            if keys[start, 1] != keys[start, 2]:
                near &= blocks[part][:, None] != blocks[part]
            if near.any():
                group[part] = np.where(near.any(axis=1), start + _groups(near), -1)
                strip = max(1, PAIRS // len(near))
                for top in range(0, len(near), strip):
                    a, b = np.nonzero(np.triu(near[top:top + strip], top))
                    waiting.append((a + top + start, b + start))
                    pairs += len(a)
                    if pairs >= PAIRS:
                        count()
                        waiting, pairs = [], 0
    if pairs:
        count()
    linked = group >= 0
    return pd.DataFrame({"rep": reps[linked], "near": reps[group[linked]], "links": links[linked]})


def _groups(near: np.ndarray) -> np.ndarray:
    """The lowest row that each row of a link matrix is linked with, directly or not."""
    group = np.arange(len(near))
    while True:
        lower = np.minimum(group, np.where(near, group, len(group)).min(axis=1))
        if (lower == group).all():
            return group
        group = lower


def first_common(cells: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of each pair of rows, the first cell of a that b has too. Only cells of one
    table are compared; pairs that have met don't look at further tables."""
    tables = cells.reshape(len(cells), -1, 1 + PROBES)
    first, left = np.zeros(len(a), np.int64), np.arange(len(a))
    for table in range(tables.shape[1]):
        own, other = tables[a[left], table], tables[b[left], table]
        shared = (own[:, :, None] == other[:, None, :]).any(axis=2)
        met = shared.any(axis=1)
        first[left[met]] = own[met, shared[met].argmax(axis=1)]
        left = left[~met]
        if not len(left):
            break
    return first
