"""Approximate nearest neighbours on shifted space-filling curves.

Vectors are projected onto a few random directions, shifted at random and
ordered along a Hilbert curve, several times over with other directions and
shifts.  Each ordering is range-partitioned into blocks of equal size.  A query
looks at the blocks around its own place on every curve; what it finds there
is ranked by the exact cosine and the lists are merged.

How much of a curve must be searched depends on the vectors.  The default
window suits vectors without any structure, whose nearest neighbours are
hardly nearer than the rest; ``measure_recall`` compares a result with brute
force, and clustered vectors do with a far smaller window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.groups import whole_groups
from fleetspark.llm.scratch import Scratch
from fleetspark.llm.vectors import cosines, distinct_vectors, unit_vectors, usable_vectors

CURVES = 16
# Share of all vectors that a query meets on each curve.
WINDOW_SHARE = 0.07
DIRECTIONS = 8
BITS = 6
# Low bits of a place on a curve come from a hash, so that vectors in one cell spread over several blocks.
TIE_BITS = 14
# Vectors in a block, and the most blocks of a curve; beyond them the blocks grow.
BLOCK_ROWS = 2_000
MAX_BLOCKS = 4_096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of ``cells`` (whole numbers below ``2 ** bits``)."""
    x = cells.astype(np.int64).T.copy()
    high = 1 << (bits - 1)
    q = high
    while q > 1:
        for i in range(len(x)):
            flip = (x[i] & q) != 0
            swap = (x[0] ^ x[i]) & (q - 1)
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= np.where(flip, 0, swap)
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = high
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> bit & 1)
    return keys


def curve_keys(units: np.ndarray, curve: int, seed: int = 0) -> np.ndarray:
    """Hilbert positions of unit vectors under the directions and shift of ``curve``."""
    random = np.random.default_rng([seed, curve])
    directions = np.linalg.qr(random.normal(size=(units.shape[1], units.shape[1])))[0][:, :DIRECTIONS]
    # Coordinates of random unit vectors mostly lie within three deviations of 0; the rest share the outer cells.
    spread = (units @ directions) * np.sqrt(units.shape[1]) / 6 + 0.5 + random.uniform(-0.1, 0.1, directions.shape[1])
    return hilbert_keys((spread * (1 << BITS)).astype(np.int64).clip(0, (1 << BITS) - 1), BITS)


def _nearest_in_block(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest vectors of each query within its block, itself included; ties to the smaller ``first`` id."""
    for frame in whole_groups(frames, ["curve", "block"]):
        found = []
        for _, part in frame.groupby(["curve", "block"], sort=False):
            asks = part["asks"].to_numpy()
            if asks.all() or not asks.any():
                continue
            same, first, units = part["same"].to_numpy(), part["first"].to_numpy(), unit_vectors(part["embedding"])
            asking, queries, same, first, units = same[asks], units[asks], same[~asks], first[~asks], units[~asks]
            for start in range(0, len(queries), 512):
                close = queries[start:start + 512] @ units.T
                least = np.partition(close, -min(k, len(same)), axis=1)[:, -min(k, len(same))]
                # Rounding may differ between equal vectors here, so near ties are kept and ranked exactly.
                row, column = np.nonzero(close >= least[:, None] - 1e-9)
                score = cosines(queries[start + row], units[column])
                order = np.lexsort((first[column], -score, row))
                row = row[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                best = order[rank < k]
                found.append(pd.DataFrame({"query": asking[start + row[rank < k]], "found": same[column[best]],
                                           "score": score[best]}))
        if found:
            yield pd.concat(found)


_PAIRS = "query long, found long, score double"


def _usable(vectors: DataFrame, *more: Column) -> DataFrame:
    return usable_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding", *more)) \
        .withColumn("same", F.xxhash64("embedding"))


def _listed(pairs: DataFrame, rows: DataFrame, classes: DataFrame, k: int) -> DataFrame:
    """The ``k`` best ids of each row of ``rows``, from pairs of different vectors."""
    of_vector, of_row = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"), \
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ids = classes.select(F.col("same").alias("found"), F.explode("ids").alias("vec_id"))
    best = pairs.groupBy("query", "found").agg(F.max("score").alias("score")).join(ids, "found") \
        .withColumn("rank", F.row_number().over(of_vector)).filter(F.col("rank") <= k + 1)
    return (
        rows.select(F.col("vec_id").alias("query_id"), F.col("same").alias("query")).distinct().join(best.drop("rank"), "query")
        .filter("vec_id != query_id").withColumn("rank", F.row_number().over(of_row)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, curves: int = CURVES,
                       window_share: float = WINDOW_SHARE) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``vectors`` that ``is_query`` selects.

    ``vectors`` has an integer ``vec_id`` and ``embedding`` (all of one length);
    other columns are ignored.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, the cosine in double precision; ties go to the smaller id.
    A row never finds its own id.  Vectors that are null, zero or not finite
    take no part.  With fewer than ``k`` other vectors all are returned.

    Equal vectors have one place on the curves, however many they are; of them
    only the smallest ids can be in a list.
    """
    scratch = Scratch(vectors.sparkSession, "curves")

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                units = unit_vectors(frame["embedding"])
                spread = frame["same"].to_numpy().view(np.uint64) >> np.uint64(64 - TIE_BITS)
                yield frame.assign(places=list(np.stack(
                    [curve_keys(units, c) << TIE_BITS | spread.astype(np.int64) for c in range(curves)], axis=1)))

    rows = scratch.save(_usable(vectors, is_query.alias("asks")))
    classes = scratch.save(distinct_vectors(rows, "embedding", k + 1))
    asked = rows.filter("asks")
    vector_type = rows.schema["embedding"].dataType.simpleString()
    placed = scratch.save(
        classes.join(asked.select("same", F.lit(True).alias("asks")).distinct(), "same", "left")
        .select("same", F.col("ids")[0].alias("first"), "embedding", F.coalesce("asks", F.lit(False)).alias("asks"))
        .mapInPandas(places, f"same long, first long, embedding {vector_type}, asks boolean, places array<long>"))
    blocks = min(MAX_BLOCKS, max(1, -(-placed.count() // BLOCK_ROWS)))
    columns = ["same", "first", "embedding", "asks"]
    points = placed.select(*columns, F.posexplode("places").alias("curve", "place"))
    cuts = F.lit(None).cast("array<long>") if blocks == 1 else F.percentile_approx(
        "place", [i / blocks for i in range(1, blocks)], 10 * MAX_BLOCKS)
    edges = F.broadcast(points.groupBy("curve").agg(cuts.alias("cuts")))
    # The block of a place is the number of cuts at or below it.
    block = F.coalesce(F.size(F.filter("cuts", lambda cut: cut <= F.col("place"))), F.lit(0))
    located = points.join(edges, "curve").withColumn("block", F.when(F.col("cuts").isNull(), 0).otherwise(block)) \
        .select("curve", "block", *columns)
    reach = int(np.ceil(blocks * window_share / 2))
    asking = located.filter("asks").withColumn("block", F.explode(F.sequence(
        F.greatest(F.col("block") - reach, F.lit(0)), F.least(F.col("block") + reach, F.lit(blocks - 1)))))
    pairs = (
        located.withColumn("asks", F.lit(False)).unionByName(asking)
        .repartition("curve", "block").sortWithinPartitions("curve", "block")
        .mapInPandas(lambda frames: _nearest_in_block(frames, k + 1), _PAIRS)
    )
    return _listed(pairs, asked, classes, k)


def measure_recall(found: DataFrame, vectors: DataFrame, queries: int = 200, k: int = 5) -> float:
    """Share of the true ``k`` nearest vectors in ``found``, over the first ``queries`` queries by hashed id."""
    chosen = found.select("query_id").distinct().orderBy(F.xxhash64("query_id")).limit(queries)
    rows = _usable(vectors)
    classes = distinct_vectors(rows, "embedding", k + 1)
    asked = rows.join(F.broadcast(chosen), F.col("vec_id") == F.col("query_id")).drop("query_id")
    asks = asked.select("same", "embedding").toPandas().drop_duplicates("same").assign(asks=True, first=0, curve=0, block=0)
    if not len(asks):
        return 1.0

    def nearest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield from _nearest_in_block(iter([pd.concat([frame.assign(asks=False, curve=0, block=0), asks])]), k + 1)

    pairs = classes.select("same", F.col("ids")[0].alias("first"), "embedding").mapInPandas(nearest, _PAIRS)
    true = _listed(pairs, asked, classes, k)
    hits = true.join(found.select("query_id", "vec_id"), ["query_id", "vec_id"], "left_semi").count()
    return hits / max(1, true.count())
