"""Runs of repeating words against a search over all periods."""

from __future__ import annotations

import random

import pytest

from fleetspark.llm import queries, repetition


def brute_runs(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start:start + length]
            if length >= max(least, 2 * period) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_equal_brute_force(letters):
    r = random.Random(letters)
    for _ in range(300):
        words = [r.randrange(letters) for _ in range(r.randrange(50))]
        if len(words) > 20:  # end in a repetition
            period, start = r.randrange(1, 9), r.randrange(10)
            words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
        for least in (2, 7, 12):
            expected = brute_runs(words, least)
            assert repetition.runs_of(words, least) == expected
            assert sorted(repetition.text_runs(words, least)) == expected


def test_collapsed_texts_and_odd_rows(spark):
    verse, chorus = "one two three four five six".split(), "la lo".split()
    rows = [(1, " ".join(["start", *verse * 3, "end"])), (2, "\t".join(chorus * 6) + "\n"), (3, None), (4, ""), (5, " \n "),
            (6, "once only"), (6, "once only"), (7, " ".join(verse * 20_000))]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, runs string, found int")
    got = {(r["doc_id"]): r for r in repetition.collapse_runs(docs).collect()}
    runs = {i: [tuple(x) for x in r["runs"]] for i, r in got.items()}
    assert runs == {1: [(1, 18, 6)], 2: [(0, 12, 2)], 3: [], 4: [], 5: [], 6: [], 7: [(0, 120_000, 6)]}
    assert {i: r["collapsed"] for i, r in got.items()} == {
        1: "start one two three four five six end", 2: "la lo", 3: "", 4: "", 5: "", 6: "once only", 7: " ".join(verse)}
    assert got[1]["found"] == 0
    assert repetition.collapse_runs(docs).count() == len(rows)
    assert repetition.collapse_runs(docs.limit(0)).count() == 0


def test_digests_name_the_longest_run(spark):
    text = " ".join(["a b c d e f"] * 3 + ["x"] + ["g h i j k l"] * 3)
    row = queries.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 2, 0, 18, 6, 3000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None) and row[1]["runs_sha256"] == row[1]["collapsed_sha256"]
