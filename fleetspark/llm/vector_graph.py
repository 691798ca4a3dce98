"""Near copies of embeddings, found on a robust-pruned neighbour graph.

Vectors are cut into overlapping shards around bounded sets of centres, label
by label.  Each shard links its vectors to near ones in different directions,
and the neighbour lists of all shards are united.  Then every vector is
searched in the shard of its nearest centre: a greedy search from the shard's
medoid reaches its surroundings, and the search expands from every vector
within range until no further one appears.  What it finds is verified in double
precision.  A brute-force audit of some vectors, small groups included, measures
the recall; while it is too low, the shards overlap more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.components import connected_components
from fleetspark.llm.groups import whole_groups
from fleetspark.llm.scratch import Scratch
from fleetspark.llm.vectors import cosines, unit_vectors, usable_vectors

# A centre for about this many vectors of a label, and the most centres in all; beyond them shards grow.
CENTRE_ROWS = 500
MAX_CENTRES = 4_096
# Centres nearer than this count as one, so that a crowd of near copies has a single shard.
CENTRE_COSINE = 0.8
# Shards that hold a vector, at first.
OVERLAP = 3
# Rows of a shard that one task links or searches at a time; larger shards are cut into slices.
SLICE_ROWS = 4_000
CANDIDATES = 40
DEGREE = 16
# How much nearer a neighbour must be to a chosen one than to the vector itself to be left out.
PRUNING = 1.2
BEAM = 16
HOPS = 24
# Neighbours of a row that the greedy search looks at, and pairs that the expansion handles at a time.
GREEDY_DEGREE = 32
FRONTIER = 1 << 13
# The search also passes through vectors that miss the wanted cosine by this much.
SLACK = 0.03
AUDIT_ROWS = 400
# Vectors with at most this many links are audited in addition, because a crowd of near copies would hide their losses.
FEW_LINKS = 20
MIN_RECALL = 0.995


def pruned_neighbours(units: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours of each row, filled up with -1.

    Of the nearest rows, one is taken after the other unless a taken one is
    much nearer to it than the row itself.
    """
    n = len(units)
    count = min(CANDIDATES, n - 1)
    out = np.full((n, DEGREE), -1)
    if count < 1:
        return out
    units = units.astype(np.float32)
    step = max(1, (1 << 22) // n)
    for start in range(0, n, step):
        rows = np.arange(start, min(n, start + step))
        close = units[rows] @ units.T
        close[np.arange(len(rows)), rows] = -2
        near = np.argpartition(-close, count - 1, axis=1)[:, :count]
        score = np.take_along_axis(close, near, axis=1)
        order = np.argsort(-score, axis=1, kind="stable")
        near, far = np.take_along_axis(near, order, axis=1), 1 - np.take_along_axis(score, order, axis=1)
        between = 1 - np.matmul(units[near], units[near].transpose(0, 2, 1))
        open_, taken = np.ones(near.shape, dtype=bool), np.zeros(len(rows), dtype=int)
        for i in range(count):
            use = open_[:, i] & (taken < DEGREE)
            out[rows[use], taken[use]] = near[use, i]
            taken[use] += 1
            # Distances here are squared lengths up to a factor.
            open_ &= ~use[:, None] | (PRUNING ** 2 * between[:, i] > far)
    return out


def greedy_search(queries: np.ndarray, units: np.ndarray, graph: np.ndarray, start: int) -> np.ndarray:
    """Rows near each query, found by always moving on from the nearest row not yet visited."""
    n = len(units)
    graph = np.concatenate([graph, np.full((1, graph.shape[1]), n)])
    graph = np.where(graph < 0, n, graph)
    padded = np.concatenate([units, np.zeros((1, units.shape[1]), units.dtype)])
    each = np.arange(len(queries))
    met = np.zeros((len(queries), n + 1), dtype=bool)
    met[:, [start, n]] = True
    beam = np.full((len(queries), BEAM), n)
    beam[:, 0] = start
    score = np.full(beam.shape, -2, dtype=np.float32)
    score[:, 0] = queries @ units[start]
    visited = beam == n
    for _ in range(HOPS):
        at = np.where(visited, -3, score).argmax(axis=1)
        if visited[each, at].all():
            break
        following = np.where(visited[each, at][:, None], n, graph[beam[each, at]])
        visited[each, at] = True
        following = np.where(met[each[:, None], following], n, following)
        met[each[:, None], following] = True
        reached = np.einsum("qd,qkd->qk", queries, padded[following])
        reached[following == n] = -2
        beam, score = np.concatenate([beam, following], axis=1), np.concatenate([score, reached], axis=1)
        visited = np.concatenate([visited, following == n], axis=1)
        top = np.argpartition(-score, BEAM - 1, axis=1)[:, :BEAM]
        beam, score, visited = (np.take_along_axis(x, top, axis=1) for x in (beam, score, visited))
    return beam


def range_search(own: np.ndarray, units: np.ndarray, lists: list[np.ndarray], beam: np.ndarray,
                 threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the rows ``own`` and rows whose cosine reaches ``threshold``.

    ``lists`` holds each row's neighbours and ``beam`` where the greedy search
    of each query ended.
    """
    fast = units.astype(np.float32)
    flat, lengths = np.concatenate(lists), np.array([len(x) for x in lists])
    starts = np.cumsum(lengths) - lengths
    met = np.zeros((len(own), len(units)), dtype=bool)
    query = np.repeat(np.arange(len(own)), beam.shape[1] + 1)
    row = np.concatenate([beam, own[:, None]], axis=1).ravel()
    waiting, pairs = [(query[row < len(units)], row[row < len(units)])], []
    while waiting:
        query, row = waiting.pop()
        if len(query) > FRONTIER:
            waiting.append((query[FRONTIER:], row[FRONTIER:]))
            query, row = query[:FRONTIER], row[:FRONTIER]
        fresh = ~met[query, row]
        spot = np.unique(query[fresh] * len(units) + row[fresh])
        if not len(spot):
            continue
        query, row = spot // len(units), spot % len(units)
        met[query, row] = True
        inside = np.einsum("id,id->i", fast[own[query]], fast[row]) >= threshold - SLACK
        query, row = query[inside], row[inside]
        linked = (cosines(units[own[query]], units[row]) >= threshold) & (own[query] != row)
        pairs.append((own[query[linked]], row[linked]))
        count = lengths[row]
        following = flat[np.arange(count.sum()) + np.repeat(starts[row] - np.cumsum(count) + count, count)]
        query = np.repeat(query, count)
        fresh = ~met[query, following]
        waiting.append((query[fresh], following[fresh]))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    return a, b


def _link_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in whole_groups(frames, ["shard", "slice"]):
        for _, part in frame.groupby(["shard", "slice"], sort=False):
            ids = part["vec_id"].to_numpy()
            near = pruned_neighbours(unit_vectors(part["embedding"]))
            row, column = np.nonzero(near >= 0)
            # Links lead both ways, so that every vector can be reached.
            a, b = ids[row], ids[near[row, column]]
            lists = pd.DataFrame({"vec_id": np.concatenate([a, b]), "near": np.concatenate([b, a])}).drop_duplicates()
            yield lists.groupby("vec_id")["near"].agg(list).reset_index()


def _search_shards(frames: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    for frame in whole_groups(frames, ["shard", "slice"]):
        for _, part in frame.groupby(["shard", "slice"], sort=False):
            part = part.sort_values("vec_id")
            ids, units, copies = part["vec_id"].to_numpy(), unit_vectors(part["embedding"]), part["copies"].to_numpy()
            lists = [np.asarray(x if x is not None else [], dtype=np.int64) for x in part["near"]]
            place = np.searchsorted(ids, np.concatenate(lists)).clip(max=len(ids) - 1)
            here = ids[place] == np.concatenate(lists)
            ends = np.cumsum([len(x) for x in lists])[:-1]
            lists = [p[h] for p, h in zip(np.split(place, ends), np.split(here, ends))]
            graph = np.full((len(ids), GREEDY_DEGREE), -1)
            for i, near in enumerate(lists):
                graph[i, :len(near)] = near[:GREEDY_DEGREE]
            medoid = int((units @ units.mean(axis=0)).argmax())
            own = np.flatnonzero(part["asks"].to_numpy())
            links, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
            step = min(512, max(1, (1 << 22) // len(ids)))
            fast = units.astype(np.float32)
            for start in range(0, len(own), step):
                asking = own[start:start + step]
                beam = greedy_search(fast[asking], fast, graph, medoid)
                a, b = range_search(asking, units, lists, beam, threshold)
                np.add.at(links, a, copies[b])
                while len(a) and (labels[a] != labels[b]).any():
                    least = np.minimum(labels[a], labels[b])
                    np.minimum.at(labels, labels[a], least)
                    np.minimum.at(labels, labels[b], least)
                    labels = labels[labels]
            while (labels[labels] != labels).any():
                labels = labels[labels]
            asked = np.zeros(len(ids), dtype=bool)
            asked[own] = True
            told = asked | (labels != np.arange(len(ids)))
            yield pd.DataFrame({"vec_id": ids[told], "n_links": np.where(asked, links, 0)[told], "root": ids[labels][told]})


def _centres(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Unit vectors of each label's centres: a bounded sample by hashed id, without near copies of one another."""
    counts = {r["label"]: r["count"] for r in vectors.groupBy("label").count().orderBy(F.desc("count")).limit(MAX_CENTRES).collect()}
    wanted = sum(counts.values()) / max(CENTRE_ROWS, sum(counts.values()) / MAX_CENTRES)
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    sample = vectors.filter(share < 2 * wanted / max(1, sum(counts.values()))).orderBy(share).limit(2 * MAX_CENTRES) \
        .select("label", "embedding").toPandas()
    centres = {}
    for label, part in sample.groupby("label"):
        units, kept = unit_vectors(part["embedding"]), []
        for unit in units:
            if len(kept) < max(1, len(units) // 2) and all(unit @ k < CENTRE_COSINE for k in kept):
                kept.append(unit)
        centres[int(label)] = np.array(kept)
    return centres


def _audit(vectors: DataFrame, links: DataFrame, threshold: float) -> float:
    """Mean share of a vector's links, counted by brute force, that ``links`` has.

    Taken over some of all vectors and some of those in small groups, as far as they have links.
    """
    # A vector that only the other one's search linked may appear as a root alone.
    linked = links.filter("n_links > 0 or root != vec_id").select(F.explode(F.array("vec_id", "root")).alias("vec_id")).distinct()
    few = links.groupBy("vec_id").agg(F.sum("n_links").alias("n")).filter(F.col("n") <= FEW_LINKS).join(linked, "vec_id")
    picked = [x.select("vec_id").orderBy(F.xxhash64("vec_id")).limit(AUDIT_ROWS) for x in (vectors, few)]
    chosen = vectors.join(F.broadcast(picked[0].union(picked[1]).distinct()), "vec_id") \
        .select("vec_id", "label", "embedding").toPandas()
    if not len(chosen):
        return 1.0
    ids, labels, units = chosen["vec_id"].to_numpy(), chosen["label"].to_numpy(), unit_vectors(chosen["embedding"])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(ids), dtype=np.int64)
        for frame in frames:
            if len(frame):
                linked = (units @ unit_vectors(frame["embedding"]).T >= threshold) & \
                    (labels[:, None] == frame["label"].to_numpy()) & (ids[:, None] != frame["vec_id"].to_numpy())
                total += linked @ frame["copies"].to_numpy()
        yield pd.DataFrame({"vec_id": ids, "true": total})

    true = vectors.mapInPandas(count, "vec_id long, true long").groupBy("vec_id").agg(F.sum("true").alias("true"))
    both = true.join(links.groupBy("vec_id").agg(F.sum("n_links").alias("found")), "vec_id")
    share = both.filter(F.col("true") > 0).agg(F.avg(F.least("true", "found") / F.col("true"))).first()[0]
    return 1.0 if share is None else share


def near_vectors(table: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links between vectors of equal label whose cosine is ``threshold`` or more.

    ``table`` has an integer ``vec_id``, an integer ``label`` and ``embedding``
    (all of one length); other columns are ignored.  Returns one row per input
    row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest ``vec_id`` reachable by links, itself included), ``kept`` (whether
    that is its own) and ``recall`` (measured for the whole result).  Vectors
    that are null, zero or not finite, and those without a label, link with
    nothing.  Equal vectors are searched as one and linked with each other.
    """
    scratch = Scratch(table.sparkSession, "vectors")
    rows = table.select(F.col("vec_id").cast("long"), "label", "embedding")
    usable = usable_vectors(rows.filter("label is not null"))
    same = F.xxhash64("label", "embedding")
    vectors = scratch.save(usable.groupBy(same.alias("same")).agg(
        F.min("vec_id").alias("vec_id"), F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.count("*").alias("copies")))
    centres = _centres(vectors)
    offsets = dict(zip(centres, np.cumsum([0, *map(len, centres.values())]).tolist()))
    vector_type = table.schema["embedding"].dataType.simpleString()

    overlap = OVERLAP
    while True:
        def place(frames: Iterator[pd.DataFrame], most: int = overlap) -> Iterator[pd.DataFrame]:
            for frame in frames:
                shards = pd.Series([[-1 - int(label)] for label in frame["label"]], index=frame.index, dtype=object)
                for label, part in frame.groupby("label"):
                    if label in centres:
                        close = unit_vectors(part["embedding"]) @ centres[label].T
                        shards[part.index] = list(np.argsort(-close, axis=1, kind="stable")[:, :most] + offsets[label])
                yield frame[["vec_id", "embedding", "copies"]].assign(shards=shards)

        placed = scratch.save(vectors.mapInPandas(
            place, f"vec_id long, embedding {vector_type}, copies long, shards array<long>"))
        members = placed.select("vec_id", "embedding", "copies", F.posexplode("shards").alias("nearness", "shard"))
        slices = members.groupBy("shard").agg(F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("slices"))
        members = members.join(slices, "shard").withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("slices")).cast("int"))
        # Neighbouring slices of a large shard share half of their rows.
        linked = (
            members.withColumn("slice", F.explode(F.array_distinct(F.array("own", (F.col("own") + 1) % F.col("slices")))))
            .select("shard", "slice", "vec_id", "embedding")
            .repartition("shard", "slice").sortWithinPartitions("shard", "slice")
            .mapInPandas(_link_shards, "vec_id long, near array<long>")
            .groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
        )
        links = scratch.save(
            members.join(linked, "vec_id", "left")
            .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
            .withColumn("asks", (F.col("nearness") == 0) & (F.col("slice") == F.col("own")))
            .select("shard", "slice", "vec_id", "embedding", "copies", "near", "asks")
            .repartition("shard", "slice").sortWithinPartitions("shard", "slice")
            .mapInPandas(lambda frames: _search_shards(frames, threshold), "vec_id long, n_links long, root long"))
        recall = _audit(vectors, links, threshold)
        scratch.drop(placed)
        if recall >= MIN_RECALL or overlap >= max(map(len, centres.values()), default=0):
            break
        scratch.drop(links)
        overlap *= 2

    joined = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), scratch)
    classes = (
        vectors.select("same", "vec_id", "copies").join(links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")), "vec_id")
        .join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("same", (F.col("n_links") + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
    )
    found = usable.select("vec_id", same.alias("same")).join(classes, "same").select("vec_id", "n_links", "component_id")
    alone = rows.join(usable.select("vec_id"), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id")) \
        .withColumn("recall", F.lit(float(recall)))
