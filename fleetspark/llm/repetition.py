"""Passages in which a text keeps repeating itself word by word.

The words of a text are appended one by one to a suffix automaton.  Each of
its states stands for passages that end at the same places, and a state's
suffix links lead to ever shorter endings.  The states on the way from the
newest word's state to the root are recoloured with the newest place, which a
link-cut tree does by whole stretches of one colour.  A stretch's old colour is
where its endings occurred last; if the longest of them reaches back to that
place or further, it stands there twice in a row.  Two equal passages side by
side, extended as far as the same distance holds, are a run.

Only stretches whose short word sequences occur more than once in the text can
hold a run, so only they go through the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 12

_RESULT = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of each state, and the state of each prefix.  State 0 is the root."""
    moves: list[dict] = [{}]
    link, longest, prefixes = [-1], [0], []
    last = 0
    for place, word in enumerate(words):
        new = len(moves)
        moves.append({})
        link.append(0)
        longest.append(place + 1)
        state = last
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = link[state]
        if state >= 0:
            reached = moves[state][word]
            if longest[reached] != longest[state] + 1:
                # The shorter endings of this state now occur at one place more than the longer ones.
                split = len(moves)
                moves.append(moves[reached].copy())
                link.append(link[reached])
                longest.append(longest[state] + 1)
                link[reached] = split
                while state >= 0 and moves[state].get(word) == reached:
                    moves[state][word] = split
                    state = link[state]
                reached = split
            link[new] = reached
        prefixes.append(new)
        last = new
    return link, longest, prefixes


class ColouredPaths:
    """A tree whose paths to the root are recoloured as a whole, as a link-cut tree.

    Nodes of one colour on a path form a splay tree ordered by depth; its root
    holds the colour.  Recolouring takes logarithmic time on average.
    """

    def __init__(self, parents: list[int]):
        # Node numbers are one higher than given, so that 0 means none.
        self.up = [0, *[p + 1 for p in parents]]
        self.above = [0] * len(self.up)
        self.below = [0] * len(self.up)
        self.colour = [-1] * len(self.up)

    def _raise(self, node: int) -> None:
        """Make ``node`` the root of its splay tree."""
        up, above, below = self.up, self.above, self.below

        def rotate(x: int, y: int) -> None:
            """Put ``x`` in the place of its parent ``y``."""
            if above[y] == x:
                inner = above[y] = below[x]
                below[x] = y
            else:
                inner = below[y] = above[x]
                above[x] = y
            if inner:
                up[inner] = y
            z = up[x] = up[y]
            up[y] = x
            if above[z] == y:
                above[z] = x
            elif below[z] == y:
                below[z] = x

        top = node
        while (parent := up[node]) and (above[parent] == node or below[parent] == node):
            top, grand = parent, up[parent]
            if grand and (above[grand] == parent or below[grand] == parent):
                top = grand
                if (above[grand] == parent) == (above[parent] == node):
                    rotate(parent, grand)
                else:
                    rotate(node, parent)
                rotate(node, up[node])
            else:
                rotate(node, parent)
        self.colour[node] = self.colour[top]

    def recolour(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Colour the path from ``node`` to the root; yields the lowest node and old colour of each stretch."""
        lower, node = 0, node + 1
        while node:
            self._raise(node)
            old = self.colour[node]
            if self.below[node]:
                self.colour[self.below[node]] = old
            if old >= 0:
                yield node - 1, old
            self.below[node] = lower
            lower, node = node, self.up[node]
        self.colour[lower] = colour


def runs_of(words: list, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of each run in a list of words, by start and period."""
    link, longest, prefixes = suffix_automaton(words)
    paths = ColouredPaths(link)
    ends: dict[tuple[int, int], int] = {}
    for place, state in enumerate(prefixes):
        for node, before in paths.recolour(state, place):
            period = place - before
            if longest[node] >= period:
                ends[before - longest[node] + 1, period] = place
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items()
                  if end - start + 1 >= min_words)


def repetitive_stretches(words: list, width: int) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches in which sequences of ``width`` words occur again in the text.

    Each run of ``2 * width`` words or more lies in one of them, since any two
    repeated sequences that follow each other in it begin at most ``width`` words apart.
    """
    count = len(words) - width + 1
    if count < 2:
        return
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    grams = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + codes[i:i + count]
    order = np.argsort(grams)
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(same):
        return
    places = np.unique(np.concatenate([order[same], order[same + 1]]))
    cuts = np.flatnonzero(np.diff(places) > width)
    yield from zip(places[np.concatenate([[0], cuts + 1])].tolist(),
                   (places[np.concatenate([cuts, [len(places) - 1]])] + width).tolist())


def text_runs(words: list, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """As ``runs_of``, for whole texts that repeat themselves in few places."""
    return [(first + start, length, period) for first, end in repetitive_stretches(words, -(-min_words // 2))
            for start, length, period in runs_of(words[first:end], min_words)]


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words outside runs and the first period of each run, unless another run repeats them."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, replacing columns of these names.

    ``docs`` has ``text``; words are separated by ASCII white space.  A run is a
    stretch of at least ``min_words`` words and two periods in which words one
    period apart are equal; the period is its smallest, and no neighbouring word
    continues it.  ``runs`` lists ``start`` (number of the first word, from 0),
    ``length`` and ``period`` of every run by start and period.  ``collapsed`` is
    the text's words, joined by blanks, without those that a run repeats.

    A text that is null or has no words has no runs and an empty ``collapsed``.
    Each row is handled alone, so ties and repeated rows need no rule; an empty
    table stays empty.
    """
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = (text or "").encode("utf-8", "replace").split()
                runs = text_runs(words, min_words)
                starts, lengths, periods = zip(*runs) if runs else ((), (), ())
                rows.append((starts, lengths, periods, b" ".join(without_repeats(words, runs)).decode()))
            yield pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    kept = docs.drop("runs", "collapsed")
    found = kept.select(*[F.col(f"`{c}`").alias(f"in_{i}") for i, c in enumerate(kept.columns)],
                        F.pandas_udf(search, _RESULT)("text").alias("found"))
    runs = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"),
                        F.col("found.periods").alias("period"))
    return found.select(*[F.col(f"in_{i}").alias(c) for i, c in enumerate(kept.columns)],
                        runs.alias("runs"), F.col("found.collapsed").alias("collapsed"))
