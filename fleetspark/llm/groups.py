"""Helpers for Python steps over sorted partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches of rows sorted by ``keys`` so that no group is cut by a batch's end."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()
        start = len(batch) - int(last[::-1].argmin()) if not last.all() else 0
        if start or (held and (held[-1][keys].iloc[-1] != batch[keys].iloc[0]).any()):
            yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            held = []
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def small_batches(batches: Iterable[pd.DataFrame], rows: int = 1_000) -> Iterator[pd.DataFrame]:
    """The same rows in batches of at most ``rows``, so that what is made of their texts stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def spanning_links(rows: Iterable[np.ndarray], count: int) -> Iterator[tuple[int, int]]:
    """Links that join the same components as a whole adjacency matrix, at most ``count - 1``.

    ``rows`` are the matrix's rows in order, as booleans.
    """
    labels = np.arange(count)
    for i, row in enumerate(rows):
        joined = np.unique(labels[row])
        joined = joined[joined != labels[i]]
        if len(joined):
            yield from ((i, int(j)) for j in joined)
            labels[np.isin(labels, joined)] = labels[i]
