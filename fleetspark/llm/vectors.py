"""Shared helpers for tables of vectors."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has a direction: not null, not zero, all components finite."""
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.filter(F.col(column).isNotNull() & ~bad & F.exists(column, lambda x: x != 0))


def distinct_vectors(rows: DataFrame, vector: str, keep: int) -> DataFrame:
    """One row for all equal vectors: ``same``, the vector and its ``keep`` smallest ids in ``ids``.

    ``rows`` has ``vec_id``, ``vector`` and its hash ``same``.  In a list of the
    best ``keep`` ids by score, ties to the smaller id, no other id can stand.
    """
    smallest = Window.partitionBy("same").orderBy("vec_id")
    return (
        rows.select("same", "vec_id", vector, F.dense_rank().over(smallest).alias("place")).filter(F.col("place") <= keep)
        .groupBy("same").agg(F.first(vector).alias(vector), F.sort_array(F.collect_set("vec_id")).alias("ids"))
    )


def unit_vectors(vectors: Iterable) -> np.ndarray:
    """Vectors as rows of length 1 in double precision."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    # Scaled first, so that squares of extreme components stay finite.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row pair of unit vectors; equal pairs give equal results wherever they stand."""
    return (a * b).sum(axis=1)
