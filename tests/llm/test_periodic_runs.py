"""Runs of repeating words against a search of every period, and the collapsed texts."""

from __future__ import annotations

import random

from loadstar.llm.periodic_runs import collapse_runs, find_runs, run_report


def every_run(words):
    """All runs, by trying every period at every place."""
    out = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            stretch = words[i:i + length]
            if j > i and length >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                out.append((i, length, q))
            i = j + 1
    return sorted(out)


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(5)
    for _ in range(3000):
        kinds, words = rng.choice([1, 2, 3, 5]), []
        while len(words) < rng.randint(0, 60):
            unit = [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(1, 7))]
            words += (unit * rng.randint(1, 9))[:rng.randint(1, 60)]
        assert find_runs(words) == every_run(words), words


# Made-up texts for the test: null, empty, blank, a repeated row, a loop at the end and a very long loop.
TEXTS = [(1, None), (2, ""), (3, " \n\t "), (4, "a b c d"), (4, "a b c d"), (5, "x y " + "la lé " * 5 + "z"),
         (6, "no " * 5), (7, "no " * 6), (8, "one two three " * 60_000)]


def test_texts_collapse_to_one_period(spark):
    docs = spark.createDataFrame([(i, t, "mine", 0) for i, t in TEXTS],
                                 "doc_id long, text string, runs string, collapsed int")
    got = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect())
    assert got == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [], "a b c d"), (4, [], "a b c d"),
                   (5, [(2, 10, 2)], "x y la lé z"), (6, [], "no no no no no"), (7, [(0, 6, 1)], "no"),
                   (8, [(0, 180_000, 3)], "one two three")]


def test_report_names_the_run_with_most_periods(spark):
    text = "a b " * 4 + "| " + "c d e " * 5 + "| " + "f g " * 5
    row = run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 9, 15, 3, 5000)
    assert tuple(row[1])[:6] == (2, 0, None, None, None, None) and row[1]["runs_sha256"] == row[1]["collapsed_sha256"]
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
