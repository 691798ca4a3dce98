"""Toxic spans by a linear-chain conditional random field.

Documents are labelled toxic or not as a whole.  Word beginnings that occur
almost only in toxic documents label the tokens of a bounded training sample.
A two-state chain over words learns from these tokens; its forward-backward
marginals mark toxic spans in whole texts, and the largest marginal is the
document's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most about this many labelled documents are used for training, chosen by hashed id.
TRAINING_ROWS = 8_000
# Windows of this many words, around labelled words or drawn from any document, train the chain.
WINDOW = 24
TRAINING_WINDOWS = 4_000
# Word beginnings of these lengths are features beside the whole word.
PREFIXES = (4, 5, 6, 7)
# A cue's share of toxic documents must beat the base share by this many nats in all.
CUE_EVIDENCE = 16.0

_WORD = re.compile(r"[^\W\d_]+")
_STEPS = 120
_TOKENS_AT_ONCE = 1 << 20


def word_features(word: str) -> list[str]:
    """The whole word (marked by a closing blank) and its beginnings."""
    return [word + " ", *(word[:n] for n in PREFIXES if len(word) >= n)]


def find_cues(labelled: DataFrame) -> set[str]:
    """Features that occur almost only in toxic documents of ``text`` and ``toxic``.

    A word counts once after each distinct word before it, so copies of one
    document give no evidence of their own.
    """
    base = labelled.agg(F.avg("toxic")).first()[0]
    if not base or base == 1:
        return set()
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))
    words = (
        labelled.select("toxic", found.alias("word"))
        .select("toxic", F.explode(F.arrays_zip("word", F.concat(F.array(F.lit("")), "word").alias("before"))).alias("at"))
        .filter("at.word is not null")
        .groupBy("at.word", "at.before").agg(F.min("toxic").alias("toxic"))
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    )
    features = F.array(F.concat("word", F.lit(" ")), *[
        F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in PREFIXES])
    share = F.col("toxic") / F.col("n")
    evidence = F.col("toxic") * F.log(share / base) + F.when(
        share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - base))).otherwise(0.0)
    cues = (
        words.select(F.explode(features).alias("feature"), "toxic", "n").filter("feature is not null")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .filter((share > 0.9) & (evidence >= CUE_EVIDENCE))
    )
    return {row["feature"] for row in cues.select("feature").collect()}


def _windows(labelled: DataFrame, cues: set[str]) -> pd.DataFrame:
    """Training windows: ``words`` and ``tags``, at most ``TRAINING_WINDOWS``, in a fixed order."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, bool] = {}
        for batch in batches:
            rows = []
            for doc_id, text, toxic in zip(batch["doc_id"], batch["text"], batch["toxic"]):
                words = _WORD.findall(text.lower())
                for w in words:
                    if w not in known:
                        known[w] = any(f in cues for f in word_features(w))
                tags = [int(toxic and known[w]) for w in words]
                spots = [i for i, tag in enumerate(tags) if tag][:2] + [doc_id * 7919 % max(1, len(words))]
                for i in spots if words else []:
                    start = max(0, i - doc_id % WINDOW)
                    rows.append((doc_id, i, words[start:start + WINDOW], tags[start:start + WINDOW]))
            yield pd.DataFrame(rows, columns=["doc_id", "spot", "words", "tags"])

    schema = "doc_id long, spot long, words array<string>, tags array<int>"
    windows = labelled.select(F.col("doc_id").cast("long"), "text", "toxic").mapInPandas(cut, schema)
    return windows.orderBy(F.xxhash64("doc_id", "spot"), "words").limit(TRAINING_WINDOWS).toPandas()


def _transfer(scores: np.ndarray, first: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """Matrices that carry the state weights over each word.

    ``chain`` holds the log weights of state changes in rows 0 and 1 and of the
    first state in row 2.  At a first word both rows are equal, so nothing
    passes from one document to the next.
    """
    step = np.exp(chain)
    moves = np.where(first[:, None, None], step[None, 2:3], step[None, :2])
    return moves * np.stack([np.ones_like(scores), np.exp(scores)], axis=-1)[:, None, :]


def _carry(moves: np.ndarray) -> np.ndarray:
    """Normalised products of a row vector of ones with the first 1, 2, ... matrices.

    The sequence is folded into equal blocks: all blocks advance together to
    find their total matrices, these are chained, and all advance once more.
    """
    n = len(moves)
    length = max(1, int(np.sqrt(n)))
    blocks = -(-n // length)
    padded = np.concatenate([moves, np.broadcast_to(np.eye(2), (blocks * length - n, 2, 2))])
    # The four matrix entries of each step, for all blocks at once.
    steps = np.ascontiguousarray(padded.reshape(blocks, length, 4).transpose(1, 2, 0))

    def advance(state: tuple[np.ndarray, np.ndarray], step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return state[0] * step[0] + state[1] * step[2], state[0] * step[1] + state[1] * step[3]

    clean, toxic = (np.ones(blocks), np.zeros(blocks)), (np.zeros(blocks), np.ones(blocks))
    for i, step in enumerate(steps):
        clean, toxic = advance(clean, step), advance(toxic, step)
        if i % 4 == 3:
            size = clean[0] + clean[1] + toxic[0] + toxic[1]
            clean, toxic = (clean[0] / size, clean[1] / size), (toxic[0] / size, toxic[1] / size)
    start = np.empty((2, blocks))
    a = b = 0.5
    for i, (cc, ct, tc, tt) in enumerate(zip(*map(np.ndarray.tolist, (*clean, *toxic)))):
        start[:, i] = a, b
        a, b = a * cc + b * tc, a * ct + b * tt
        a, b = a / (a + b), b / (a + b)
    out = np.empty((length, 2, blocks))
    state = (start[0], start[1])
    for i, step in enumerate(steps):
        state = advance(state, step)
        size = state[0] + state[1]
        state = (state[0] / size, state[1] / size)
        out[i] = state
    return out.transpose(2, 0, 1).reshape(-1, 2)[:n]


def marginals(scores: np.ndarray, first: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """Probability of the toxic state for each word of texts laid end to end.

    ``scores`` are the words' log weights for the toxic state; ``first`` marks
    the first word of each text.
    """
    if not len(scores):
        return np.zeros(0)
    moves = _transfer(scores.clip(-30, 30), first, chain)
    forward = _carry(moves)
    back = np.concatenate([moves[1:], np.ones((1, 2, 2))])[::-1].transpose(0, 2, 1)
    both = forward * _carry(back)[::-1]
    return both[:, 1] / both.sum(axis=1)


class ToxicityTagger:
    """A trained chain: feature weights, a bias and the weights of state changes."""

    def __init__(self, weights: dict[str, float], bias: float, chain: np.ndarray):
        self.weights, self.bias, self.chain = weights, bias, chain

    def word_score(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))


def train_tagger(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityTagger:
    """Fit a tagger to ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Rows with a null text or label are left out.  About ``max_rows`` documents
    are used; the driver receives at most ``TRAINING_WINDOWS`` short windows.
    Without any toxic document every word scores near 0.
    """
    known = labelled.select("doc_id", "text", "toxic").filter("text is not null and toxic is not null")
    share = max_rows / max(1, known.count())
    if share < 1:
        known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    windows = _windows(known, find_cues(known))
    return _fit(windows["words"].tolist(), windows["tags"].tolist())


def _fit(sequences: list[list[str]], tags: list[list[int]], decay: float = 1e-5) -> ToxicityTagger:
    """Maximum likelihood by gradient steps; a weight's gradient is its observed less its expected count."""
    words = [w for s in sequences for w in s]
    if not words:
        return ToxicityTagger({}, -10.0, np.zeros((3, 2)))
    names: dict[str, int] = {}
    cells = [(i, names.setdefault(f, len(names))) for i, w in enumerate(words) for f in word_features(w)]
    rows, columns = np.array(cells).T
    truth = np.array([t for s in tags for t in s])
    first = np.zeros(len(words), dtype=bool)
    first[np.cumsum([0, *map(len, sequences[:-1])])] = True
    last = np.append(np.flatnonzero(first)[1:] - 1, len(words) - 1)

    weights, bias, chain = np.zeros(len(names)), -3.0, np.zeros((3, 2))
    before = np.where(first, 2, np.append(0, truth[:-1]))
    seen = np.zeros((3, 2))
    np.add.at(seen, (before, truth), 1)
    memory = [np.full(len(names), 1e-8), 1e-8, np.full((3, 2), 1e-8)]
    for _ in range(_STEPS):
        scores = bias + np.bincount(rows, weights[columns], minlength=len(words))
        moves = _transfer(scores.clip(-30, 30), first, chain)
        forward = _carry(moves)
        backward = _carry(np.concatenate([moves[1:], np.ones((1, 2, 2))])[::-1].transpose(0, 2, 1))[::-1]
        toxic = forward * backward
        toxic = toxic[:, 1] / toxic.sum(axis=1)
        pairs = np.concatenate([np.ones((1, 2)), forward[:-1]])[:, :, None] * moves * backward[:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        expected = np.concatenate([pairs[~first].sum(axis=0), pairs[first].sum(axis=(0, 1))[None]])
        error = truth - toxic
        steps = [np.bincount(columns, error[rows], minlength=len(names)) - decay * len(last) * weights,
                 error.sum(), seen - expected - 0.1 * chain]
        for k, gradient in enumerate(steps):
            memory[k] = memory[k] + gradient ** 2
        weights = weights + 0.5 * steps[0] / np.sqrt(memory[0])
        bias = bias + 0.5 * steps[1] / np.sqrt(memory[1])
        chain = chain + 0.2 * steps[2] / np.sqrt(memory[2])
    return ToxicityTagger({f: float(weights[i]) for f, i in names.items() if abs(weights[i]) > 0.01}, float(bias), chain)


class _WordScores(dict):
    """Scores of words met so far; emptied when it grows large."""

    def __init__(self, tagger: ToxicityTagger):
        super().__init__()
        self.tagger = tagger

    def __missing__(self, word: str) -> float:
        if len(self) > 300_000:
            self.clear()
        self[word] = score = self.tagger.word_score(word)
        return score


def _spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of adjoining toxic words.  Lower-casing can move offsets, so words are found in ``text``."""
    spans: list[dict[str, int]] = []
    wanted, previous = set(np.flatnonzero(toxic).tolist()), -2
    for i, match in enumerate(_WORD.finditer(text)):
        if i in wanted:
            if i == previous + 1:
                spans[-1]["end"] = match.end()
            else:
                spans.append({"start": match.start(), "end": match.end()})
            previous = i
    return spans


def tag_documents(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``, replacing columns of these names.

    The score is the largest probability of any word to be toxic; a null or
    empty text has 0 and no spans.  Spans are character offsets of words with
    a probability of at least one half.  Whole texts are read.
    """
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _WordScores(tagger)
        for texts in batches:
            tops, spans, waiting, size = [], [], [], 0

            def finish() -> None:
                lengths = np.array([len(s) for _, s in waiting])
                first = np.zeros(int(lengths.sum()), dtype=bool)
                first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
                toxic = marginals(np.concatenate([s for _, s in waiting]), first, tagger.chain)
                for (text, _), part in zip(waiting, np.split(toxic, np.cumsum(lengths)[:-1])):
                    tops.append(float(part.max()) if len(part) else 0.0)
                    spans.append(_spans(text, part >= 0.5) if tops[-1] >= 0.5 else [])
                waiting.clear()

            for text in texts:
                # Words are matched before lower-casing, so that their places match the text's.
                words = _WORD.findall(text or "")
                waiting.append((text, np.fromiter(map(scores.__getitem__, map(str.lower, words)), float, len(words))))
                size += len(words)
                if size >= _TOKENS_AT_ONCE:
                    finish()
                    size = 0
            if waiting:
                finish()
            yield pd.DataFrame({"toxicity": tops, "toxic_spans": spans})

    tag = F.pandas_udf(score, "toxicity double, toxic_spans array<struct<start:int,end:int>>")
    kept = docs.drop("toxicity", "toxic_spans")
    return kept.withColumn("_tagged", tag("text")).select(
        *[kept[c] for c in kept.columns], "_tagged.toxicity", "_tagged.toxic_spans")
