"""Find stretches of words that keep repeating themselves, and collapse them to one period.

A run is a stretch of words with smallest period q (words q apart are equal)
that holds at least four periods and at least six words, and that no
neighbouring word extends. Generated texts that got stuck end in such runs.

The words of a text are read into a suffix automaton, whose suffix links form a
tree. Appending the next word walks from the new prefix to the root and
recolours that path with the word's position; a link-cut forest keeps stretches
of equal colour together, so a walk takes few steps. Each stretch gives the last
place where a suffix of the text occurred before. If that suffix is as long as
the distance, the words there form a square, and the squares of one distance
that touch make a run.

Only stretches in which every five words in a row come again nearby can hold a
run, so the rest of a text never enters the automaton. That test is exact in one
direction: it keeps every run whole.

Null texts and texts of blanks have no words, no runs and an empty collapsed text.
Texts of any length are read whole; words in repeating stretches take about half
a kilobyte of memory each while their text is processed. Rows are independent, so
repeated rows give repeated results; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
# Every five words in a row within a run come again one period away.
PROBE = 5

RUN_TYPE = "struct<start: long, length: long, period: long>"


class SuffixAutomaton:
    """All substrings of a sequence: per state the length of its longest one and its suffix link."""

    def __init__(self, sequence: list[int]):
        self.length, self.link = [0], [-1]
        steps: list[dict[int, int]] = [{}]
        self.prefixes: list[int] = []
        length, link, last = self.length, self.link, 0
        for symbol in sequence:
            new = len(length)
            length.append(length[last] + 1)
            link.append(0)
            steps.append({})
            at = last
            while at >= 0 and symbol not in steps[at]:
                steps[at][symbol] = new
                at = link[at]
            if at >= 0:
                target = steps[at][symbol]
                if length[target] == length[at] + 1:
                    link[new] = target
                else:
                    clone = len(length)
                    length.append(length[at] + 1)
                    link.append(link[target])
                    steps.append(steps[target].copy())
                    link[new] = link[target] = clone
                    while at >= 0 and steps[at].get(symbol) == target:
                        steps[at][symbol] = clone
                        at = link[at]
            last = new
            self.prefixes.append(new)


class ColouredPaths:
    """A fixed tree whose paths to the root are recoloured, as splay trees of equally coloured path segments.

    In a splay tree, nodes further left lie nearer to the root. Only the top
    node of a splay tree holds its colour.
    """

    def __init__(self, parents: list[int]):
        self.up = list(parents)
        self.left, self.right = [-1] * len(parents), [-1] * len(parents)
        self.colour = [-1] * len(parents)

    def _to_top(self, x: int) -> None:
        """Splay ``x`` to the top of its segment's tree."""
        up, left, right = self.up, self.left, self.right
        while True:
            y = up[x]
            if y < 0 or (left[y] != x and right[y] != x):
                break
            z = up[y]
            if z >= 0 and (left[z] == y or right[z] == y):
                self._rotate(y if (left[y] == x) == (left[z] == y) else x)
            self._rotate(x)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if left[y] == x:
            moved = left[y] = right[x]
            right[x] = y
        else:
            moved = right[y] = left[x]
            left[x] = y
        if moved >= 0:
            up[moved] = y
        if z >= 0:
            if left[z] == y:
                left[z] = x
            elif right[z] == y:
                right[z] = x
        up[x], up[y] = z, x
        self.colour[x] = self.colour[y]

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from ``node`` to the root; return (deepest node, old colour) of each segment on it."""
        passed = []
        below, x = -1, node
        while x >= 0:
            self._to_top(x)
            passed.append((x, self.colour[x]))
            cut = self.right[x]
            if cut >= 0:
                self.colour[cut] = self.colour[x]
            self.right[x] = below
            below = x
            x = self.up[x]
        self.colour[below] = colour
        return passed


def squares_to_runs(sequence: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``sequence``, by start and period."""
    automaton = SuffixAutomaton(sequence)
    paths = ColouredPaths(automaton.link)
    ends: dict[tuple[int, int], int] = {}
    for i, prefix in enumerate(automaton.prefixes):
        for node, previous in paths.recolour(prefix, i):
            # The longest suffix that ended at ``previous`` too.
            shared = automaton.length[node]
            period = i - previous
            if previous >= 0 and shared >= period:
                ends[i - shared - period + 1, period] = i + 1
    return sorted((start, end - start, period) for (start, period), end in ends.items()
                  if end - start >= max(MIN_WORDS, MIN_PERIODS * period))


def repeating_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """(first, last) of the stretches that can hold runs."""
    if len(words) < MIN_WORDS:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = len(words) - PROBE + 1
    probe = np.zeros(count, np.uint64)
    for k in range(PROBE):
        probe = (probe ^ (probe >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[k:k + count]
    order = np.argsort(probe, kind="stable")
    same = np.flatnonzero(probe[order[1:]] == probe[order[:-1]])
    if not len(same):
        return []
    # Distance from each probe to the nearest equal one on either side.
    near = np.full(count, len(words), np.int64)
    here, there = order[same], order[same + 1]
    near[here] = there - here
    near[there] = np.minimum(near[there], there - here)
    held = near < len(words)
    while True:
        edges = np.flatnonzero(np.diff(held.astype(np.int8), prepend=0, append=0))
        first, last = edges[::2], edges[1::2] + PROBE - 1
        # A run's period is at most a quarter of the stretch that it lies in.
        room = np.zeros(count, np.int64)
        for a, b in zip(first, last):
            room[a:b - PROBE + 1] = b - a
        kept = held & (near * MIN_PERIODS <= room)
        if (kept == held).all():
            return list(zip(first.tolist(), last.tolist()))
        held = kept


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of words, by start and period."""
    runs = []
    for first, last in repeating_stretches(words):
        numbers: dict[bytes, int] = {}
        sequence = [numbers.setdefault(w, len(numbers)) for w in words[first:last]]
        runs += [(first + start, length, period) for start, length, period in squares_to_runs(sequence)]
    return sorted(runs)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, without those after the first period of a run."""
    if not runs:
        return b" ".join(words)
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period:start + length] = True
    return b" ".join([words[i] for i in np.flatnonzero(~dropped)])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Return doc_id, runs (by start, then period) and collapsed (the text without repetitions) for every row."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                split = [t.split() if t else [] for t in part["text"]]
                runs = [find_runs(words) for words in split]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "runs": [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs],
                    "collapsed": [collapse(words, found) for words, found in zip(split, runs)]})

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInPandas(work, f"doc_id long, runs array<{RUN_TYPE}>, collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))


def strongest_run(runs: Column) -> Column:
    """The run with most periods; among equals the first by start, then period. Null without runs."""
    # Whole numbers compare exactly where quotients would round.
    return F.aggregate(runs, F.lit(None).cast(RUN_TYPE), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its number of runs, its strongest run, and digests of its runs and collapsed text."""
    best = F.col("best")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapse_runs(docs).withColumn("best", strongest_run(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
                    best["length"].alias("length"), best["period"].alias("period"),
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
