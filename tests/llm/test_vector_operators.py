"""Embedding operators against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from fleetspark.llm import curves, vector_graph

SCHEMA = "vec_id long, label int, embedding array<float>, extra string"


def make_vectors(spark):
    random = np.random.default_rng(1)
    base = random.normal(size=(700, 24))
    base[100:160] = base[100] + random.normal(size=(60, 24)) * 0.12  # near copies on both sides of the threshold
    base[200:230] = base[200]  # exact copies
    rows = [(i, i % 2 if i >= 300 else 0, [float(np.float32(x)) for x in v], "x") for i, v in enumerate(base)]
    odd = [(900, 0, None, "x"), (901, 0, [0.0] * 24, "x"), (902, 0, [float("nan")] * 24, "x"),
           (903, 0, [None] * 24, "x"), (904, None, rows[200][2], "x")]
    return rows, odd, spark.createDataFrame(rows + odd, SCHEMA).repartition(3)


def cosine_matrix(rows):
    x = np.array([r[2] for r in rows])
    x = x / np.linalg.norm(x, axis=1)[:, None]
    return x @ x.T


def test_near_vectors_equal_brute_force(spark):
    rows, odd, table = make_vectors(spark)
    labels = np.array([r[1] for r in rows])
    linked = (cosine_matrix(rows) >= 0.98) & (labels[:, None] == labels)
    component = np.arange(len(rows))
    while True:
        least = np.where(linked, component[None], len(rows)).min(axis=1)
        if (least == component).all():
            break
        component = least
    expected = {i: (int(linked[i].sum()) - 1, int(component[i])) for i in range(len(rows))} | {r[0]: (0, r[0]) for r in odd}
    found = vector_graph.near_vectors(table).collect()
    assert len(found) == len(expected)
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert vector_graph.near_vectors(table.limit(0)).count() == 0


def test_nearest_neighbours_recall_and_ties(spark):
    rows, _, table = make_vectors(spark)
    found = curves.nearest_neighbours(table, table["vec_id"] % 50 == 0)
    close = cosine_matrix(rows)
    np.fill_diagonal(close, -2)
    hits = 0
    for query, part in found.toPandas().groupby("query_id"):
        part = part.sort_values("rank")
        assert part["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(part["score"], close[query if query < 700 else 200, part["vec_id"].clip(upper=699)], atol=1e-12) or query == 900
        hits += len(set(part["vec_id"]) & set(np.argsort(-close[query], kind="stable")[:5])) if query < 700 else 0
    assert hits >= 0.9 * 14 * 5
    copies = found.filter("query_id = 200").orderBy("rank").toPandas()["vec_id"].tolist()
    assert copies == [201, 202, 203, 204, 205]
    assert curves.measure_recall(found, table) >= 0.9
    assert curves.nearest_neighbours(table.limit(0), table["vec_id"] % 50 == 0).count() == 0


def test_hilbert_curve_moves_by_one_cell():
    grid = np.array(list(np.ndindex(8, 8, 8)))
    keys = curves.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_audit_sees_losses_beside_a_crowd(spark):
    random_ = np.random.default_rng(4)
    crowd, pairs = np.repeat(random_.normal(size=(1, 32)), 60, axis=0), np.repeat(random_.normal(size=(20, 32)), 2, axis=0)
    points = np.concatenate([crowd, pairs]) + random_.normal(size=(100, 32)) * 1e-3
    vectors = spark.createDataFrame([(i, 0, x.tolist(), 1) for i, x in enumerate(points)],
                                    "vec_id long, label int, embedding array<double>, copies long")
    # Ten pairs are linked from one side only.
    links = [(i, 59, 0) for i in range(60)] + [(i, int(i % 2 or i >= 80), i - i % 2) for i in range(60, 100)]
    found = vector_graph._audit(vectors, spark.createDataFrame(links, "vec_id long, n_links long, root long"), 0.98)
    assert found == pytest.approx(0.9)


def test_ties_among_many_copies_go_to_the_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(curves, "BLOCK_ROWS", 50)
    points = np.random.default_rng(6).normal(size=(900, 16))
    points[600:] = points[600]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = curves.nearest_neighbours(table, table["vec_id"] % 50 == 0).filter("query_id >= 600").toPandas()
    for query, part in found.groupby("query_id"):
        assert part.sort_values("rank")["vec_id"].tolist() == [i for i in range(600, 606) if i != query][:5]
    assert found["query_id"].nunique() == 6
