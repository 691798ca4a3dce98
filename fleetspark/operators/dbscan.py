"""Weighted DBSCAN (Ester et al., 1996) for one small group of points.

Points are distinct positions, each carrying the number of pings seen there,
in the order of their first ping.  A position is a core point when the pings
within ``eps`` (its own included) number at least ``min_samples``.  Clusters
are the connected components of core points, numbered from 0 in order of
their first core point; a border point joins the lowest-numbered cluster that
has a core point within ``eps``; everything else is noise (-1).  Merging
repeated positions into weights gives the same labels as running on every
ping, with far fewer points.

Neighbours are found through a grid of cells of side ``eps / sqrt(2)``, so
only points in nearby cells are compared, and never the pairs inside a dense
cell.
"""

from __future__ import annotations

import math

import numpy as np

_MAX_BLOCK = 4_000_000


def _cells(x: np.ndarray, y: np.ndarray, side: float) -> dict[tuple[int, int], np.ndarray]:
    """Point indices (ascending) of each grid cell of the given side."""
    cx = np.floor(x / side).astype(np.int64)
    cy = np.floor(y / side).astype(np.int64)
    order = np.lexsort((np.arange(len(x)), cy, cx))
    keys = np.stack([cx[order], cy[order]], axis=1)
    change = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
    return {(int(cx[part[0]]), int(cy[part[0]])): part for part in np.split(order, change)}


# Offsets of the cells that can hold a point within eps of a point in the
# centre cell, for cells of side eps / sqrt(2).
_STENCIL = [(a, b) for a in range(-2, 3) for b in range(-2, 3)]


def dbscan_labels(x, y, weight, eps: float, min_samples: int) -> np.ndarray:
    """Cluster label per point (``-1`` for noise); points in first-seen order."""
    return dbscan(x, y, weight, eps, min_samples)[0]


def dbscan(x, y, weight, eps: float, min_samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster label per point (``-1`` for noise) and whether it is a core point.

    Cells have side ``eps / sqrt(2)``, so any two points of one cell are
    within ``eps``: every point of a cell holding ``min_samples`` weight is
    core without comparing pairs, and the core points of a cell belong to one
    cluster.  Pairs are compared only to count the neighbours of points in
    lighter cells, to join the clusters of nearby cells (stopping at the
    first pair within ``eps``) and to place border points, so a dense spot
    costs time linear in its points.
    """
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    w = np.asarray(weight, dtype=np.int64)
    n = len(x)
    labels = np.full(n, -1, dtype=np.int64)
    core = np.zeros(n, dtype=bool)
    if n == 0:
        return labels, core
    # Slightly under eps / sqrt(2), so rounding cannot put two points of one
    # cell further apart than eps.
    cells = _cells(x, y, eps / math.sqrt(2) * (1 - 1e-9))

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.hypot(x[a][:, None] - x[b][None, :], y[a][:, None] - y[b][None, :]) <= eps

    def blocks(a: np.ndarray, b: np.ndarray):
        step = max(1, _MAX_BLOCK // max(len(b), 1))
        for s in range(0, len(a), step):
            yield a[s:s + step]

    def around(cell, table):
        for da, db in _STENCIL:
            other = table.get((cell[0] + da, cell[1] + db))
            if other is not None and len(other):
                yield other

    for cell, members in cells.items():
        if w[members].sum() >= min_samples:
            core[members] = True
            continue
        count = np.zeros(len(members), dtype=np.int64)
        for other in around(cell, cells):
            for part in blocks(other, members):
                count += (near(members, part) * w[part][None, :]).sum(axis=1)
        core[members] = count >= min_samples
    if not core.any():
        return labels, core

    core_cells = {c: m[core[m]] for c, m in cells.items() if core[m].any()}
    ids = {c: i for i, c in enumerate(core_cells)}
    parent = list(range(len(ids)))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for cell, a in core_cells.items():
        for da, db in _STENCIL:
            if (da, db) <= (0, 0):
                continue
            other = (cell[0] + da, cell[1] + db)
            b = core_cells.get(other)
            if b is None:
                continue
            ra, rb = find(ids[cell]), find(ids[other])
            if ra != rb and any(near(part, b).any() for part in blocks(a, b)):
                parent[max(ra, rb)] = min(ra, rb)

    comp = np.full(n, -1, dtype=np.int64)
    for cell, members in core_cells.items():
        comp[members] = find(ids[cell])
    core_idx = np.flatnonzero(core)
    seen, first = np.unique(comp[core_idx], return_index=True)
    number = np.empty(len(seen), dtype=np.int64)
    number[np.argsort(first)] = np.arange(len(seen))
    labels[core_idx] = number[np.searchsorted(seen, comp[core_idx])]

    none = np.iinfo(np.int64).max
    for cell, members in cells.items():
        border = members[~core[members]]
        if not len(border):
            continue
        best = np.full(len(border), none, dtype=np.int64)
        for other in around(cell, core_cells):
            for part in blocks(other, border):
                hit = near(border, part)
                best = np.minimum(best, np.where(hit, labels[part][None, :], none).min(axis=1))
        found = best != none
        labels[border[found]] = best[found]
    return labels, core
