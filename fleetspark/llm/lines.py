"""Delete passages that repeat an earlier passage word for word, found by winnowing.

A passage counts when it has at least ``min_words`` words; it may begin and end
inside a line.  Every run of that many words is a window, and the smallest hash
of the short word runs in a window is its fingerprint.  Equal windows have equal
fingerprints, so a stretch of windows whose fingerprint stands nowhere else needs
no further look.  Equal stretches are repeats as a whole; only those that share a
fingerprint but differ, as at the ends of a passage, are compared window by window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.scratch import Scratch

MIN_WORDS = 50
# Characters whose words one task hashes at a time.
PIECE_CHARS = 1 << 20


class _WordHashes(dict):
    """Hash of each word, computed once."""

    def __missing__(self, word: str) -> int:
        self[word] = xxhash.xxh64_intdigest(word)
        return self[word]


def _pair_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = a * np.uint64(0x9E3779B97F4A7C15) + b
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def _run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of ``length`` items that starts at each place."""
    size = 1
    while size < length:
        step = min(size, length - size)
        hashes = _pair_hashes(hashes[:-step], hashes[step:])
        size += step
    return hashes


def _least_places(values: np.ndarray, length: int) -> np.ndarray:
    """Place of the first smallest value among the ``length`` values from each place on."""
    places, size = np.arange(len(values)), 1
    while size < length:
        step = min(size, length - size)
        a, b = places[:-step], places[step:]
        places = np.where(values[b] < values[a], b, a)
        size += step
    return places


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows in parts of about ``PIECE_CHARS`` characters, so that few words are in memory at a time."""
    for batch in batches:
        yield from (piece for _, piece in batch.groupby((batch["text"].str.len().cumsum() // PIECE_CHARS).to_numpy()))


def _word_hashes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, without regard to case, and the number of words of each text."""
    words = [text.lower().split() for text in texts]
    counts = np.array([len(x) for x in words], dtype=np.int64)
    known = _WordHashes()
    return np.fromiter(map(known.__getitem__, chain.from_iterable(words)), dtype=np.uint64, count=counts.sum()), counts


def _window_starts(counts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window inside one text: its place among all words, text number and first word in that text."""
    windows = np.maximum(counts - min_words + 1, 0)
    text = np.repeat(np.arange(len(counts)), windows)
    start = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    return start + (np.cumsum(counts) - counts)[text], text, start


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def stretches(texts: pd.Series, min_words: int) -> pd.DataFrame:
    """Windows in a row with one fingerprint: ``text`` number, first word ``start``, number of ``windows``,
    ``fingerprint`` and ``content`` hash of all their words."""
    hashes, counts = _word_hashes(texts)
    at, text, start = _window_starts(counts, min_words)
    if not len(at):
        return pd.DataFrame({c: np.zeros(0, dtype=np.int64) for c in ("text", "start", "windows", "fingerprint", "content")})
    short = max(1, min_words * 2 // 5)
    runs = _run_hashes(hashes, short)
    place = _least_places(runs, min_words - short + 1)[at]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    count = last - first + 1
    # The first and the last window overlap or touch, so they hold all words.
    content = _run_hashes(hashes, min_words)
    whole = _pair_hashes(_pair_hashes(content[at[first]], content[at[last]]), count.astype(np.uint64))
    return pd.DataFrame({"text": text[first], "start": start[first], "windows": count,
                         "fingerprint": _signed(runs[place[first]]), "content": _signed(whole)})


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Words of ``docs`` (``doc_id``, ``text``) inside passages that occurred earlier: ``doc_key``, ``repeats``.

    ``repeats`` lists spans by their first word, from 0, and the word after
    their last; spans may overlap.  Earlier means a smaller ``doc_id``, or an
    earlier word of the same text.
    """
    scratch = Scratch(docs.sparkSession, "lines")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in _pieces(batches):
            found = stretches(piece["text"], min_words)
            rows = piece[["doc_id", "doc_key"]].iloc[found.pop("text")].reset_index(drop=True)
            yield pd.concat([rows, found], axis=1)

    def open_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in _pieces(batches):
            hashes, counts = _word_hashes(piece["text"])
            begins = np.cumsum(counts) - counts
            number = np.array([len(x) for x in piece["starts"]])
            start, windows = np.concatenate(piece["starts"].tolist()), np.concatenate(piece["windows"].tolist())
            each = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            text = np.repeat(np.repeat(np.arange(len(piece)), number), windows)
            start = np.repeat(start, windows) + each
            rows = piece[["doc_id", "doc_key"]].iloc[text].reset_index(drop=True)
            yield rows.assign(start=start, content=_signed(_run_hashes(hashes, min_words)[begins[text] + start]))

    keyed = docs.filter("text is not null").select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    place = F.struct("doc_id", "doc_key", "start")

    found = scratch.save(keyed.mapInPandas(
        cut, f"doc_id {id_type}, doc_key long, start int, windows int, fingerprint long, content long"))
    # Shared fingerprints and first places are written, so that the joins can split one that very many documents have.
    shared = scratch.save(found.groupBy("fingerprint").count().filter("count > 1").select("fingerprint"))
    candidates = scratch.save(found.join(shared, "fingerprint", "left_semi"))
    scratch.drop(found)
    firsts = scratch.save(candidates.groupBy("fingerprint", "content", "windows").agg(
        F.min(place).alias("first"), F.count("*").alias("n")))
    whole = (
        candidates.join(firsts.filter("n > 1").select("content", "first"), "content")
        .filter(~place.eqNullSafe(F.col("first")))
        .select("doc_key", "start", (F.col("start") + F.col("windows") + min_words - 1).alias("until"))
    )
    unlike = scratch.save(firsts.groupBy("fingerprint").count().filter("count > 1").select("fingerprint"))
    opened = firsts.join(unlike, "fingerprint", "left_semi").groupBy(F.col("first.doc_key").alias("doc_key")).agg(
        F.collect_list("first.start").alias("starts"), F.collect_list("windows").alias("windows"))
    windows = scratch.save(keyed.join(opened, "doc_key").mapInPandas(
        open_stretches, f"doc_id {id_type}, doc_key long, start int, content long"))
    first_windows = scratch.save(
        windows.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1"))
    single = (
        windows.join(first_windows, "content").filter(~place.eqNullSafe(F.col("first")))
        .select("doc_key", "start", (F.col("start") + min_words).alias("until"))
    )
    return whole.unionByName(single).groupBy("doc_key").agg(F.collect_set(F.struct("start", "until")).alias("repeats"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the words of ``spans``, and the number of lines that lost words.

    Lines that lose all their words go, and so do blank lines behind a cut word.
    """
    edges = np.zeros(len(text) + 2, dtype=np.int64)
    for start, until in spans:
        edges[start] += 1
        edges[until] -= 1
    gone = np.cumsum(edges) > 0
    kept, at, changed = [], 0, 0
    for line in text.split("\n"):
        words = re.findall(r"\S+\s*", line)
        lost = gone[at:at + len(words)]
        if not words:
            if not gone[max(0, at - 1)]:
                kept.append(line)
        elif not lost.any():
            kept.append(line)
        else:
            changed += 1
            if not lost.all():
                rest = "".join(word for word, out in zip(words, lost) if not out)
                kept.append(line[:len(line) - len(line.lstrip())] + (rest.rstrip() if lost[-1] else rest))
        at += len(words)
    return "\n".join(kept), changed


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later repeats of passages cut from ``text`` and the number of lines cut in ``removed_lines``.

    A passage may begin and end inside a line; a line counts as cut when it
    lost any word.  The first occurrence stays, and of a passage that goes on
    repeating itself one round stays.  A text that is a repeat as a whole
    becomes empty.  A null text stays null.  Rows equal in ``doc_id`` and text
    are one document and are cut alike.  ``removed_lines`` replaces a column
    of that name.
    """
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        found = [(None, 0) if text is None else cut_words(text, [(x["start"], x["until"]) for x in spans])
                 for text, spans in zip(texts, repeats)]
        return pd.DataFrame(found, columns=["text", "lines"])

    repeats = repeated_passages(docs.select("doc_id", "text"), min_words)
    kept = docs.drop("removed_lines")
    # Only texts with repeats go through Python.
    changed = F.pandas_udf(cut, "text string, lines int")(F.when(F.col("repeats").isNotNull(), F.col("row.text")), "repeats")
    return (
        kept.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc_key")).join(repeats, "doc_key", "left")
        .withColumn("cut", changed)
        .select(*[F.when(F.col("repeats").isNull(), F.col("row.text")).otherwise(F.col("cut.text")).alias("text")
                  if c == "text" else F.col(f"row.`{c}`") for c in kept.columns],
                F.col("cut.lines").alias("removed_lines"))
    )
