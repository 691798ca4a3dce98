"""Ranked word search with bit-sliced signatures.

Documents lie in blocks.  A document's signature is a row of bits in which each
of its terms sets a few; a block stores, for each place in the row, the bits of
all its documents side by side.  Combining the slices at a term's places shows
in which documents the term may stand, never too few.  A term that occurs
several times sets further bits, so the slices also bound how often it occurs.
Summing the slices of a query's terms by their weights gives each document an
upper bound of its score.

The documents with the highest bounds are scored exactly, which gives the score
that a place in the list needs at least.  All documents whose bound reaches it
are then scored exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.scratch import Scratch
from fleetspark.llm.words import WordHashes
from fleetspark.operators.util import broadcast_if_small

# Documents and bytes of text in a block.
BLOCK_DOCS = 512
BLOCK_BYTES = 1 << 20
# A row has at least so many bits for each term of its document, up to the most bits.
BITS_PER_TERM = 8
MOST_BITS = 1 << 21
# A further bit is set when a term occurs this often: 1, 2, 3, 4, 6, 8, 12, 16, ...
OCCURRENCES = np.array(sorted({m << i for m in (1, 3) for i in range(40)}), dtype=np.int64)
# Query terms that go through the blocks at once.
QUERY_TERMS = 16_000
# Bounds are summed in single precision; this covers the rounding of as many terms.
_ROUNDING = np.float32(1.001)

_SEPARATORS = bytes(c if chr(c).isalnum() and chr(c).isascii() or c > 127 else 32 for c in range(256))
_LOWER = bytes(_SEPARATORS).lower()
_BLOCKS = ("doc_ids array<long>, lengths array<long>, slices binary, levels int, terms array<long>, holders array<long>")


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII; A-Z are lower-cased."""
    return (text or b"").translate(_LOWER).split()


@dataclass
class TermCounts:
    """How often each document of a list holds each of its terms."""

    lengths: np.ndarray
    doc: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | None], hashes: WordHashes) -> TermCounts:
        found = [Counter(terms_of(text)) for text in texts]
        size = sum(map(len, found))
        return cls(np.array([c.total() for c in found], dtype=np.int64),
                   np.repeat(np.arange(len(found)), [len(c) for c in found]),
                   np.fromiter((hashes[word] for c in found for word in c), dtype=np.uint64, count=size),
                   np.fromiter((n for c in found for n in c.values()), dtype=np.int64, count=size))


def _chunks(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Documents of similar length, as many as a block holds."""
    sizes = frame["text"].map(lambda t: len(t or b""))
    order = np.argsort(sizes.to_numpy(), kind="stable")
    total = np.cumsum(sizes.to_numpy()[order])
    start = 0
    while start < len(order):
        before = total[start - 1] if start else 0
        end = min(start + BLOCK_DOCS, max(start + 1, int(np.searchsorted(total, before + BLOCK_BYTES, side="right"))))
        yield frame.iloc[order[start:end]]
        start = end


def _bits(terms: np.ndarray, level: np.ndarray | int, width: int) -> Iterator[np.ndarray]:
    """Places of the bits that terms set when they occur ``OCCURRENCES[level]`` times."""
    mixed = terms + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, dtype=np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    for shift in (1, 22, 43):
        yield (mixed >> np.uint64(shift) & np.uint64(width - 1)).astype(np.int64)


def _sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per block."""
    hashes = WordHashes()
    for frame in frames:
        for chunk in _chunks(frame):
            counts = TermCounts.of(chunk["text"].tolist(), hashes)
            if not len(counts.term):
                continue
            levels = np.searchsorted(OCCURRENCES, counts.count, side="right")
            entry = np.repeat(np.arange(len(levels)), levels)
            level = np.arange(len(entry)) - np.repeat(np.cumsum(levels) - levels, levels)
            most = int(np.bincount(counts.doc, weights=levels).max())
            bits = np.zeros((min(MOST_BITS, 1 << (BITS_PER_TERM * most).bit_length()), -(-len(chunk) // 8) * 8), dtype=bool)
            for place in _bits(counts.term[entry], level, len(bits)):
                bits[place, counts.doc[entry]] = True
            terms, holders = np.unique(counts.term, return_counts=True)
            yield pd.DataFrame({"doc_ids": [chunk["doc_id"].to_numpy()], "lengths": [counts.lengths],
                                "slices": [np.packbits(bits, axis=1).tobytes()], "levels": int(levels.max()),
                                "terms": [terms.view(np.int64)], "holders": [holders]})


@dataclass
class Queries:
    """Weights of the terms of some queries, and the corpus's totals."""

    keys: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    docs: int
    words: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much a document's length weakens its terms, in hundredths."""
        return 10 + 90 * lengths * self.docs // self.words

    def bounds(self, lengths: np.ndarray, slices: np.ndarray, levels: int) -> np.ndarray:
        """At least the score of each query (row) for each document of a block."""
        damping = self.damping(lengths)
        values = np.zeros((len(self.terms), len(lengths)), dtype=np.float32)
        held, alive, before = None, np.arange(len(self.terms)), np.zeros(len(lengths), dtype=np.float32)
        for level in range(levels):
            places = _bits(self.terms[alive], level, len(slices))
            holding = slices[next(places)] & slices[next(places)] & slices[next(places)]
            if held is not None:
                holding &= held
            some = holding.any(axis=1)
            alive, held = alive[some], holding[some]
            if not len(alive):
                break
            value = _value(OCCURRENCES[level + 1] - 1, damping).astype(np.float32)
            values[alive] += np.unpackbits(held, axis=1, count=len(lengths)) * (value - before)
            before = value
        return self.weights.astype(np.float32) @ values * _ROUNDING

    def scores(self, counts: TermCounts) -> np.ndarray:
        """Exact score of each query (row) for each document."""
        place = np.searchsorted(self.terms, counts.term).clip(max=len(self.terms) - 1)
        asked = self.terms[place] == counts.term
        doc, count = counts.doc[asked], counts.count[asked]
        # Whole numbers in double precision: sums stay far below 2 ** 53.
        values = np.zeros((len(self.terms), len(counts.lengths)))
        values[place[asked], doc] = _value(count, self.damping(counts.lengths)[doc])
        return self.weights @ values


def _value(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Value of a term that occurs ``count`` times, before its weight."""
    return 1_000_000_000 * count // (1_000 * count + 8 * damping)


class TopLists:
    """The documents with the highest scores of each query, ties to the smaller id."""

    def __init__(self, queries: int, size: int):
        self.scores = np.zeros((queries, size))
        self.ids = np.full((queries, size), np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        better = ((scores >= self.scores[:, -1:]) & (scores > 0)).any(axis=0)
        scores = np.concatenate([self.scores, scores[:, better]], axis=1)
        ids = np.concatenate([self.ids, np.broadcast_to(ids[better], (len(scores), int(better.sum())))], axis=1)
        best = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores, self.ids = np.take_along_axis(scores, best, axis=1), np.take_along_axis(ids, best, axis=1)

    def rows(self, keys: np.ndarray) -> pd.DataFrame:
        query, place = np.nonzero(self.scores > 0)
        return pd.DataFrame({"query": keys[query], "doc_id": self.ids[query, place],
                             "score": self.scores[query, place].astype(np.int64)})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Ids, lengths, slices and levels of each block."""
    for batch in batches:
        ids, lengths, slices, levels = (batch.column(c) for c in ("doc_ids", "lengths", "slices", "levels"))
        for i in range(batch.num_rows):
            docs = ids[i].values.to_numpy(zero_copy_only=False)
            bits = np.frombuffer(slices[i].as_buffer(), dtype=np.uint8).reshape(-1, -(-len(docs) // 8))
            yield docs, lengths[i].values.to_numpy(zero_copy_only=False), bits, levels[i].as_py()


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each text of ``queries``.

    ``docs`` has an integer ``doc_id`` and ``text``, ``queries`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``, a whole number above 0; ties go to the smaller
    ``doc_id``.  No document is missed.

    Scores follow BM25: rare terms weigh more, repeated ones count ever less, and
    long documents are damped.  Terms are runs of ASCII letters and digits and of
    any characters beyond ASCII.  Texts that are null or have no term are neither
    counted nor found, and as queries find nothing.  Repeated documents are ranked
    each; repeated queries are answered once.  Documents without an id count in
    the statistics but are not listed.
    """
    scratch = Scratch(docs.sparkSession, "ranking")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    # The smallest number stands for a missing id.
    missing = np.iinfo(np.int64).min
    blocks = scratch.save(texts.fillna(missing, ["doc_id"]).mapInPandas(_sign, _BLOCKS))
    count, words = blocks.agg(
        F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)),
    ).first()

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in frames:
            codes = [np.array([hashes[t] for t in set(terms_of(x))], dtype=np.uint64).view(np.int64) for x in frame["text"]]
            yield frame.drop(columns="text").assign(terms=codes)

    item_type = queries.schema["item_id"].dataType.simpleString()
    items = scratch.save(
        queries.select(F.xxhash64("item_id", "text").alias("query"), "item_id", F.col("text").cast("binary").alias("text"))
        .dropDuplicates(["query"]).mapInPandas(hashed, f"query long, item_id {item_type}, terms array<long>"))
    asked = items.select("query", F.explode("terms").alias("term"))
    holders = blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("x")).select("x.terms", "x.holders") \
        .join(broadcast_if_small(asked.select(F.col("term").alias("terms")).distinct()), "terms", "left_semi") \
        .groupBy(F.col("terms").alias("term")).agg(F.sum("holders").alias("holders"))
    weight = F.floor(1000 * F.log((2 * F.lit(count) + 2) / (2 * F.col("holders") + 1)))
    weighted = scratch.save(asked.join(holders, "term").select("query", "term", weight.alias("weight")))

    passes = -(-weighted.count() // QUERY_TERMS)
    found = [_best_documents(texts.filter("doc_id is not null"), blocks, k, _collect(
        weighted.filter(F.pmod("query", F.lit(passes)) == i), count, words), scratch) for i in range(passes)]
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    results = docs.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    for part in found:
        results = results.unionByName(part)
    return (
        results.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .join(items, "query").select("item_id", "rank", "doc_id", "score")
    )


def _collect(weighted: DataFrame, docs: int, words: int) -> Queries:
    """About ``QUERY_TERMS`` rows of ``query``, ``term`` and ``weight`` as matrices."""
    rows = weighted.toPandas()
    keys, query = np.unique(rows["query"].to_numpy(), return_inverse=True)
    terms, term = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
    weights = np.zeros((len(keys), len(terms)))
    weights[query, term] = rows["weight"]
    return Queries(keys, terms, weights, docs, words)


def _best_documents(texts: DataFrame, blocks: DataFrame, k: int, queries: Queries, scratch: Scratch) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of documents that include the ``k`` best of each query."""
    if not len(queries.keys):
        return texts.sparkSession.createDataFrame([], "query long, doc_id long, score long")
    row = "query long, doc_id long, score long"

    def highest_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = TopLists(len(queries.keys), 2 * k)
        for ids, lengths, slices, levels in _blocks(batches):
            top.add(queries.bounds(lengths, slices, levels), ids)
        yield pa.RecordBatch.from_pandas(top.rows(queries.keys), preserve_index=False)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top, hashes = TopLists(len(queries.keys), k), WordHashes()
        for frame in frames:
            for chunk in _chunks(frame):
                top.add(queries.scores(TermCounts.of(chunk["text"].tolist(), hashes)), chunk["doc_id"].to_numpy())
        yield top.rows(queries.keys)

    def exactly(ids: DataFrame) -> DataFrame:
        return scratch.save(texts.join(broadcast_if_small(ids), "doc_id", "left_semi").mapInPandas(score, row))

    stored = blocks.select("doc_ids", "lengths", "slices", "levels")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(by_score))
    first = exactly(ranked(stored.mapInArrow(highest_bounds, row)).filter(F.col("rank") <= 2 * k).select("doc_id").distinct())
    reached = {r["query"]: r["score"] for r in ranked(first).filter(F.col("rank") == k).collect()}
    needed = np.array([reached.get(key, 1) for key in queries.keys.tolist()])

    def not_excluded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lengths, slices, levels in _blocks(batches):
            possible = (queries.bounds(lengths, slices, levels) >= needed[:, None]).any(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(ids[possible])], names=["doc_id"])

    return exactly(scratch.save(stored.mapInArrow(not_excluded, "doc_id long")))
