"""One-permutation MinHash signatures with optimal densification.

One hash per shingle serves the whole signature: its top bits choose a bin,
and a bin keeps its smallest hash. A bin that stays empty borrows from the
first filled bin on a random probe order of its own, the same for every
document, so that two sets agree in any bin with a probability equal to
their Jaccard similarity, however small they are.
"""

from __future__ import annotations

import numpy as np

BINS = 128


def probe_orders(bins: int = BINS, seed: int = 7) -> np.ndarray:
    """Row j: the order in which the empty bin j looks at all bins."""
    rng = np.random.default_rng(seed)
    return rng.permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)


def signatures(sets: list[np.ndarray], orders: np.ndarray) -> np.ndarray:
    """A row of ``bins`` minima for each non-empty set of sorted 64-bit hashes."""
    bins = len(orders)
    if not sets:
        return np.zeros((0, bins), np.uint64)
    shift = np.uint64(64 - (bins.bit_length() - 1))
    values = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    cells = rows * bins + (values >> shift).astype(np.int64)
    first = np.flatnonzero(np.diff(cells, prepend=-1))  # sorted sets: the first of a bin is its minimum
    grid = np.zeros(len(sets) * bins, np.uint64)
    filled = np.zeros(len(grid), bool)
    grid[cells[first]] = values[first]
    filled[cells[first]] = True
    empty = np.flatnonzero(~filled)
    out = grid.copy()
    for attempt in range(bins):
        if not len(empty):
            break
        source = empty - empty % bins + orders[empty % bins, attempt]
        found = filled[source]
        out[empty[found]] = grid[source[found]]
        empty = empty[~found]
    return out.reshape(-1, bins)
