"""The E8 lattice: nearest points and neighbours, for rows of eight coordinates.

E8 holds the points whose coordinates are all whole or all half-odd and add up
to an even number."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def _shortest_vectors() -> np.ndarray:
    """The 240 vectors from a lattice point to its nearest neighbours."""
    whole = []
    for i, j in combinations(range(8), 2):
        for a, b in product((-1, 1), repeat=2):
            v = np.zeros(8)
            v[i], v[j] = a, b
            whole.append(v)
    half = [np.array(signs) / 2 for signs in product((-1, 1), repeat=8) if np.prod(signs) > 0]
    return np.array(whole + half)


NEIGHBOURS = _shortest_vectors()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole points with an even sum."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest lattice point of every row."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half)**2).sum(axis=1) < ((x - whole)**2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def nearby_keys(x: np.ndarray, probes: int) -> np.ndarray:
    """(rows, 1 + probes, coordinates): the nearest point of every eight
    coordinates of a row together, then the same with one of them moved to a
    neighbour, those nearest to the row."""
    rows, size = x.shape
    point = nearest_points(x.reshape(-1, 8))
    closer = ((x.reshape(-1, 8) - point) @ NEIGHBOURS.T).reshape(rows, -1)
    best = np.argpartition(-closer, probes, axis=1)[:, :probes]
    keys = np.repeat(point.reshape(rows, 1, size // 8, 8), 1 + probes, axis=1)
    which, neighbour = np.divmod(best, len(NEIGHBOURS))
    keys[np.arange(rows)[:, None], np.arange(1, 1 + probes), which] += NEIGHBOURS[neighbour]
    return keys.reshape(rows, 1 + probes, size)
