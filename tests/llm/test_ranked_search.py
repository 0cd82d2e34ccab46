"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from loadstar.llm import ranked_search as rs

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def counted(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def score_all(docs, items, keep):
    held = [(i, counted(t)) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in counted(text)}
        scored = []
        for doc, c in held:
            norm = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t, w in weight.items())
            scored += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:keep], 1)]
    return sorted(out, key=repr)


def ranked(spark, docs, items, keep=10):
    # The extra columns have the names of results.
    found = rs.rank_documents(
        spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, score int, item_id int"),
        spark.createDataFrame([(i, t, 0, 0) for i, t in items], "item_id long, text string, rank int, item int"), keep)
    return sorted((tuple(r) for r in found.collect()), key=repr)


def corpus(rng, n):
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "A1", "a1"]
    return [(i, "-".join(rng.choices(words, [1 / (k + 1) for k in range(64)], k=rng.randint(1, 80)))) for i in range(n)]


def test_equals_scoring_everything(spark):
    rng = random.Random(4)
    docs = corpus(rng, 400)
    # Made-up rows: null, empty, no term, many equal texts, and one very long text.
    docs += [(1000, None), (1001, ""), (1002, "?! ~")] + [(2000 + i, "w50 w51 w52") for i in range(150)]
    docs += [(3000, "w40 w41 " * 100_000)]
    items = [(i, t) for i, t in corpus(rng, 25)] + [(100, None), (101, "?"), (102, "w50 W51"), (103, "unknown w40")]
    assert ranked(spark, docs, items) == score_all(docs, items, 10)


def test_query_blocks_give_the_same_ranking(spark, monkeypatch):
    rng = random.Random(6)
    docs, items = corpus(rng, 80), corpus(rng, 8)
    monkeypatch.setattr(rs, "BLOCK_TERMS", 60)
    assert ranked(spark, docs, items, 3) == score_all(docs, items, 3)


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a")]) == []
    assert ranked(spark, [(1, "a")], []) == []
