"""MinHash signatures and exact Jaccard similarities of sets of hashes."""

from __future__ import annotations

import numpy as np


def signatures(values: np.ndarray, start: np.ndarray, end: np.ndarray, size: int, seed: int = 7) -> np.ndarray:
    """One row of ``size`` 32-bit minima for each range ``values[start:end]`` of 64-bit hashes.

    The ranges are in order, not empty and do not overlap.
    """
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 31, size).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, size).astype(np.uint32)
    out = np.empty((len(start), size), np.uint32)
    if len(start):
        values = np.append(values >> np.uint64(32), np.uint64(0)).astype(np.uint32)
        edges = np.stack([start, end], axis=1).ravel()
        scratch = np.empty_like(values)
        for i in range(size):
            np.multiply(values, factors[i], out=scratch)
            np.add(scratch, shifts[i], out=scratch)
            out[:, i] = np.minimum.reduceat(scratch, edges)[::2]
    return out


def similar_pairs(sets: list[np.ndarray], threshold: float, cells: int = 4_000_000) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least ``threshold``, as a square matrix.

    Shared members are counted with products of 0/1 matrices, a range of
    members at a time, so that at most ``cells`` entries exist at once.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.float64)
    owner = np.repeat(np.arange(n), sizes.astype(np.int64))
    members = np.concatenate(sets) if n else np.zeros(0, np.uint64)
    order = np.argsort(members, kind="stable")
    members, owner = members[order], owner[order]
    new = np.concatenate([[True], members[1:] != members[:-1]]) if len(members) else np.zeros(0, bool)
    column = np.cumsum(new) - 1
    common = np.zeros((n, n), np.float64)
    width = max(1, cells // max(n, 1))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((n, min(width, int(column[-1]) + 1 - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    union = sizes[:, None] + sizes[None, :] - common
    return (common > 0) & (common >= threshold * union - 1e-9)
