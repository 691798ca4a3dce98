"""Exact search for the largest inner products, block by block.

Vectors are taken as documents whose terms are the components and whose term
weights are whole numbers.  They are ordered by their strongest components and
cut into blocks.  For a query, the largest and smallest weight of each term in
a block add up to a bound that no document of the block exceeds.  The query
goes through the blocks by falling bound, scores all documents of a block
exactly, and stops when the next bound lies below the last place of its list.

The table is dealt out in parts of many blocks.  A query is first answered in
the part where its own vector lies; the list found there gives the other parts
a bound from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.scratch import Scratch
from fleetspark.llm.vectors import distinct_vectors

STEPS = 256
# Weights beyond this count as this, so that products of a thousand components fit 64 bits.
LARGEST_WEIGHT = 1 << 26
BLOCK_ROWS = 64
PART_ROWS = 32_768
# Queries that go through the blocks together.
QUERY_ROWS = 1_024

_LOWEST = -(1 << 62)
_HITS = "query long, vec_id long, score long"


class BlockIndex:
    """Vectors of one part in blocks, with the range of each component in a block."""

    def __init__(self, weights: np.ndarray, ids: list[np.ndarray]):
        self.weights = weights
        self.held = np.array([len(x) for x in ids])
        self.ids = np.zeros((len(ids), self.held.max()), dtype=np.int64)
        self.ids[np.arange(self.ids.shape[1]) < self.held[:, None]] = np.concatenate(ids)
        self.starts = np.arange(0, len(weights), BLOCK_ROWS)
        self.most = np.maximum.reduceat(weights, self.starts)
        self.least = np.minimum.reduceat(weights, self.starts)

    def search(self, queries: np.ndarray, count: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, id and score of the ``count`` best ids of each query, ties to the smaller id.

        What scores below ``known`` (one number per query) can be missing.
        """
        # Doubles are exact up to 2 ** 53 and far faster.
        reach = float(np.abs(queries).max()) * max(self.most.max(), -float(self.least.min())) * queries.shape[1]
        kind = np.float64 if reach < 1 << 53 else np.int64
        weights, most, least, queries = (x.astype(kind) for x in (self.weights, self.most, self.least, queries))
        bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        bar = known.astype(kind)
        rows, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, kind)
        done, step = 0, 1
        while done < len(self.starts):
            blocks = order[:, done:done + step]
            asks, place = np.nonzero(np.take_along_axis(bounds, blocks, axis=1) >= bar[:, None])
            if not len(asks):
                break
            blocks = blocks[asks, place]
            by_block = np.argsort(blocks, kind="stable")
            found = [(rows, ids, scores)]
            for group in np.split(by_block, np.flatnonzero(np.diff(blocks[by_block])) + 1):
                start, who = self.starts[blocks[group[0]]], asks[group]
                close = queries[who] @ weights[start:start + BLOCK_ROWS].T
                row, column = np.nonzero(close >= bar[who, None])
                copy, place = np.nonzero(np.arange(self.ids.shape[1]) < self.held[start + column, None])
                found.append((who[row[copy]], self.ids[start + column[copy], place], close[row[copy], column[copy]]))
            rows, ids, scores = (np.concatenate(x) for x in zip(*found))
            best = np.lexsort((ids, -scores, rows))
            rank = np.arange(len(best)) - np.searchsorted(rows[best], rows[best])
            best, rank = best[rank < count], rank[rank < count]
            rows, ids, scores = rows[best], ids[best], scores[best]
            last = rank == count - 1
            bar[rows[last]] = np.maximum(bar[rows[last]], scores[last])
            done, step = done + step, step * 4
        return rows, ids, scores.astype(np.int64)


def _search_parts(frames: Iterator[pd.DataFrame], count: int) -> Iterator[pd.DataFrame]:
    """Answers of each part, whose vectors come before its queries."""
    part, held, index = None, [], None
    for frame in frames:
        for (number, asks), rows in frame.groupby(["part", "asks"], sort=False):
            if number != part:
                part, held, index = number, [], None
            if not asks:
                held.append((np.stack(rows["weights"]), rows["ids"].tolist()))
                continue
            if index is None:
                index = BlockIndex(np.concatenate([x[0] for x in held]), [i for x in held for i in x[1]])
            for start in range(0, len(rows), QUERY_ROWS):
                some = rows.iloc[start:start + QUERY_ROWS]
                row, ids, scores = index.search(np.stack(some["weights"]), count, some["known"].to_numpy())
                yield pd.DataFrame({"query": some["same"].to_numpy()[row], "vec_id": ids, "score": scores})


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, steps: int = STEPS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row of ``vectors`` that ``is_query`` selects.

    ``vectors`` has an integer ``vec_id`` and ``embedding`` (all of one length);
    other columns are ignored.  Each component counts as the whole number of
    ``1 / steps`` at or below it.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, a whole number; ties go to the smaller id.  No answer is missed.

    A row never finds its own id.  Vectors that are null or hold null or
    non-finite components take no part; zero vectors do.  With fewer than ``k``
    other vectors all are returned.  Equal vectors are searched as one, and of
    them only the smallest ids can be in a list.  Repeated rows count once; an
    id with several vectors can be listed for each.
    """
    scratch = Scratch(vectors.sparkSession, "blocks")
    weight = lambda x: F.greatest(F.least(F.floor(x.cast("double") * steps), F.lit(LARGEST_WEIGHT)), F.lit(-LARGEST_WEIGHT))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = scratch.save(
        vectors.select(F.col("vec_id").cast("long"), "embedding", is_query.alias("asks"))
        .filter(F.col("embedding").isNotNull() & ~bad)
        .select("vec_id", "asks", F.transform("embedding", weight).alias("weights"))
        .withColumn("same", F.xxhash64("weights")))

    # One more than asked for, since a query's own id can be among them.
    classes = distinct_vectors(rows, "weights", k + 1)
    strongest = F.slice(F.array_sort(F.transform(
        "weights", lambda x, i: F.struct((-F.abs(x)).alias("size"), F.when(x < 0, -i - 1).otherwise(i).alias("term")))), 1, 3)
    ordered = scratch.save(classes.withColumn("strongest", strongest["term"]))
    parts = max(1, -(-ordered.count() // PART_ROWS))
    placed = scratch.save(
        ordered.repartitionByRange(parts, "strongest", "same").sortWithinPartitions("strongest", "same")
        .select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"), "same", "weights", "ids"))

    def search(queries: DataFrame) -> DataFrame:
        stored = placed.withColumns({"asks": F.lit(False), "known": F.lit(_LOWEST)})
        asked = queries.select("part", "place", F.lit(True).alias("asks"), "same", "weights",
                               F.lit(None).cast("array<long>").alias("ids"), "known")
        return stored.unionByName(asked).repartition("part").sortWithinPartitions("part", "asks", "place") \
            .mapInPandas(lambda frames: _search_parts(frames, k + 1), _HITS)

    queries = placed.join(rows.filter("asks").select("same").distinct(), "same", "left_semi").drop("ids")
    near = scratch.save(search(queries.withColumn("known", F.lit(_LOWEST))))
    bars = near.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).otherwise(_LOWEST).alias("known"))
    last = placed.agg(F.max("part")).first()[0] or 0
    others = F.array_remove(F.sequence(F.lit(0), F.lit(last)), F.col("part"))
    far = search(queries.join(bars, queries["same"] == bars["query"]).withColumn("part", F.explode(others)))
    found = near.unionByName(far)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        rows.filter("asks").select(F.col("vec_id").alias("query_id"), "same").distinct()
        .join(found, F.col("same") == F.col("query")).filter("vec_id != query_id")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
