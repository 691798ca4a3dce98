"""Exact searches against scoring every candidate."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fleetspark.llm import block_search, signatures

WORDS = [a + b for a in ("ka", "mo", "ri", "tel", "sun") for b in ("do", "ne", "lis", "pa", "ra", "vu")]


def terms(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_ranking(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, n_words = len(held), sum(c.total() for _, c in held)
    found = []
    for item, text in dict.fromkeys(items):
        scores = []
        for doc_id, counts in held:
            damping = 10 + 90 * counts.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in held) + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * damping)) for t in set(terms(text)) if counts[t])
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [16_000, 20])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, at_once):
    monkeypatch.setattr(signatures, "QUERY_TERMS", at_once)
    monkeypatch.setattr(signatures, "BLOCK_DOCS", 37)
    r = random.Random(3)
    prose = lambda n: " ".join(r.choice(WORDS) for _ in range(n))
    passage = prose(12)
    docs = [(i, prose(r.choice([1, 9, 60]))) for i in range(200)]
    docs += [(300 + i, f"{passage}, {prose(5)}") for i in range(15)] + [(400 + i, passage.upper()) for i in range(15)]
    docs += [(500, None), (501, ""), (502, " -- \n"), (503, "Été-ÉTÉ été x1"), (503, "Été-ÉTÉ été x1"), (504, prose(9000)),
             (505, "kado " * 3000), (None, passage)]
    items = [(1, passage), (2, prose(20)), (2, prose(5)), (3, "été; X1"), (4, None), (5, "?"), (6, "unheard"), (7, "kado"), (7, "kado")]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], "doc_id long, text string, score string, query string")
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id int, text string, doc_id int")
    found = signatures.rank_documents(table.repartition(3), asked)
    expected = brute_ranking(docs, items, 10)
    if at_once == 16_000:
        assert sorted(map(tuple, found.collect())) == expected
        assert signatures.rank_documents(table.limit(0), asked).count() == 0
        assert signatures.rank_documents(table, asked.limit(0)).count() == 0
    else:
        assert sorted(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("part_rows", [32_768, 90])
def test_largest_products_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(block_search, "PART_ROWS", part_rows)
    monkeypatch.setattr(block_search, "BLOCK_ROWS", 16)
    random_ = np.random.default_rng(2)
    points = np.repeat(random_.normal(size=(30, 12)), 10, axis=0) + random_.normal(size=(300, 12)) * 0.1
    points[100:200] = points[100]  # a third of all vectors are equal
    points[250] = 0
    points[251] *= 1e4
    rows = [(i, [float(x) for x in p], "x") for i, p in enumerate(points)]
    odd = [(900, None, "x"), (950, [float("nan")] * 12, "x"), (902, [None] * 12, "x"), (150, rows[150][1], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string").repartition(3)
    weights = np.floor(points * 256).astype(np.int64)
    expected = []
    for query in range(0, 300, 50):
        scores = sorted((-int(s), i) for i, s in enumerate(weights @ weights[query]) if i != query)
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    found = block_search.largest_products(table, table["vec_id"] % 50 == 0)
    assert sorted(map(tuple, found.collect())) == expected
    few = table.filter("vec_id in (0, 1, 2)")
    assert block_search.largest_products(few, few["vec_id"] == 0).count() == 2
    assert block_search.largest_products(table.limit(0), table["vec_id"] == 0).count() == 0


def test_blocks_that_cannot_matter_are_skipped():
    random_ = np.random.default_rng(5)
    weights = np.repeat(np.eye(64, dtype=np.int64) * 200, 64, axis=0) + random_.integers(0, 9, (4096, 64))
    index = block_search.BlockIndex(weights, [np.array([i]) for i in range(4096)])
    scored = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            scored.append(key)
            return super().__getitem__(key)

    index.weights = weights.astype(np.float64).view(Watched)
    index.weights.astype = lambda kind: index.weights
    index.search(weights[:1], 5, np.array([-(1 << 62)]))
    assert 0 < len(scored) < 10
