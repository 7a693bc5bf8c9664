"""Whitened embeddings from a Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors form a tall matrix X that stays distributed. A step
multiplies it with a block of directions v and the result u = Xv with X's
transpose; both products of a block of rows are taken in one scan, and only
their sum, as small as the block of directions, reaches the driver. Directions
are orthogonalised against all earlier ones. X then acts like a small block-
bidiagonal matrix, whose singular values and vectors give the components.
Since every u is X times a known combination of the directions, no left vector
is ever stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.storage import stored

COMPONENTS = 4
# Directions per step: at least as many as components, so equal eigenvalues are all found.
BLOCK = 8
# Residual of a singular pair, as a share of the largest singular value.
CONVERGED = 1e-13
# Directions in which vectors differ less than this share of the largest count as constant.
LEAST_SPREAD = 1e-7
# Entries are rounded down to this fraction of one.
STEPS = 256

ROWS_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
               "identity_error double")


@dataclass
class FitList:
    """Distinct vectors (x array<long>) with their number and sums per dimension."""

    vectors: DataFrame
    n: int
    sums: list[int]

    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def total(self, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum of values(rows) over blocks of centred rows, added up by Spark."""
        mean = self.mean()

        def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    own = np.asarray(values(_matrix(batch.column("x"), len(mean)) - mean)).ravel()
                    total = own if total is None else total + own
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

        rows = self.vectors.mapInArrow(partial_sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
        return np.array([r["value"] for r in sorted(rows.collect())])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def whitened_embeddings(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable row of vectors (vec_id, embedding) on the main components.

    Per row and component (from 1, by falling eigenvalue): vec_id, component, n,
    deviation, whitened, explained, identity_error. Entries become whole numbers
    x = floor(256 * entry). The components are those of the covariance of all n
    distinct x. whitened is the centred x on the component over its standard
    deviation; deviation the sum over dimensions of (n x - sum)**2, null if it
    exceeds 64 bits; explained the component's share of all variance;
    identity_error how far the covariance of whitened over the distinct x is
    from the identity.

    Rows whose vector is null or holds null or non-finite entries are left out.
    Repeated rows and a null vec_id stay. Shorter vectors count as filled up with
    zeros. Components without variance are left out, so a table with equal
    vectors only, or none, gives no rows. Other columns are ignored.
    """
    usable = "embedding is not null and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('Infinity'))"
    entries = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
    size = entries.agg(F.max(F.size("embedding"))).first()[0] or 0
    if not size:
        return vectors.sparkSession.createDataFrame([], ROWS_SCHEMA)
    whole = F.transform("embedding", lambda c: F.floor(c * STEPS).cast("long"))
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("embedding")))
    rows = entries.select("vec_id", filled.alias("x"))
    fit = fit_list(rows)
    directions, spreads, variance = main_components(fit, components)
    scaled = directions / spreads
    return rows.mapInArrow(_projection(fit, scaled, spreads**2 / variance, identity_error(fit, scaled)), ROWS_SCHEMA)


def fit_list(rows: DataFrame) -> FitList:
    """Each distinct x of rows once, with exact sums."""
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    sums = (distinct.select(F.posexplode("x").alias("place", "value")).groupBy("place")
            .agg(F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(28,0)")).alias("sum")).orderBy("place").collect())
    return FitList(distinct, sums[0]["n"], [int(r["sum"]) for r in sums])


def _orthonormal(block: np.ndarray, known: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """An orthonormal basis q of what block has outside the known directions,
    and r, where block is q r and a known part, but for the signs of q's columns.
    Lengths up to least count as nothing."""
    for _ in range(2):
        block = block - known @ (known.T @ block)
    q, values, right = np.linalg.svd(block, full_matrices=False)
    kept = values > least
    q = q[:, kept]
    q = q - known @ (known.T @ q)
    return np.linalg.qr(q)[0] if kept.any() else q, np.diag(values[kept]) @ right[kept]


def main_components(fit: FitList, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """(dimensions, components) unit vectors, standard deviations and the sum
    of all variances."""
    size = len(fit.sums)
    none = np.zeros((size, 0))
    v, _ = _orthonormal(np.random.default_rng(5).normal(size=(size, min(BLOCK, size))), none, 0)
    rights = lefts = back = none  # all v; each u as X times a column of lefts; X'u
    small = np.zeros((0, 0))  # u'Xv
    variance = largest = 0.0
    while True:
        def products(x: np.ndarray, v: np.ndarray = v) -> np.ndarray:
            return np.concatenate([(x.T @ (x @ v)).ravel(), [(x**2).sum()]])

        *both, squares = fit.total(products)
        both = np.reshape(both, v.shape)
        variance = squares / fit.n
        # Split Xv into its parts along earlier u and a new orthonormal block.
        along = lefts.T @ both
        gram = v.T @ both - along.T @ along
        values, turned = np.linalg.eigh((gram + gram.T) / 2)
        largest = max(largest, values.max() if len(values) else 0.0)
        new = values > largest * LEAST_SPREAD**2
        length = np.sqrt(values[new])
        lefts_new = (v - lefts @ along) @ turned[:, new] / length
        back_new = (both - back @ along) @ turned[:, new] / length
        small = np.block([[small, along], [np.zeros((new.sum(), small.shape[1])), length[:, None] * turned[:, new].T]])
        rights, lefts, back = (np.hstack(pair) for pair in ((rights, v), (lefts, lefts_new), (back, back_new)))

        left, spreads, right = np.linalg.svd(small, full_matrices=False)
        top = slice(0, min(components, len(spreads)))
        v, link = _orthonormal(back_new, rights, CONVERGED * np.sqrt(largest))
        missing = np.linalg.norm(link @ left[small.shape[0] - new.sum():, top], axis=0)
        if not v.shape[1] or (len(spreads) >= components and (missing <= CONVERGED * spreads[0]).all()):
            break
    kept = spreads[top] > LEAST_SPREAD * spreads[0] if len(spreads) else np.zeros(0, bool)
    found = rights @ right[top].T
    return found[:, kept], spreads[top][kept] / np.sqrt(fit.n), variance


def identity_error(fit: FitList, scaled: np.ndarray) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    k = scaled.shape[1]
    if not k:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        z = x @ scaled
        return np.concatenate([(z.T @ z).ravel(), z.sum(axis=0)])

    total = fit.total(moments) / fit.n
    mean = total[k * k:]
    return float(np.abs(total[:k * k].reshape(k, k) - np.outer(mean, mean) - np.eye(k)).max())


def _projection(fit: FitList, scaled: np.ndarray, explained: np.ndarray, error: float) -> Callable:
    n, mean, k = fit.n, fit.mean(), scaled.shape[1]
    sums = np.array([s % 2**64 for s in fit.sums], np.uint64).view(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), len(mean))
            centred = x - mean
            # Modulo 2**64, which is exact wherever the result itself fits.
            deviation = ((x * np.int64(n) - sums)**2).sum(axis=1)
            too_large = (centred**2).sum(axis=1) * float(n)**2 >= 2.0**63
            rows = len(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)),
                 pa.array(np.repeat(deviation, k), mask=np.repeat(too_large, k)), pa.array((centred @ scaled).ravel()),
                 pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return project
