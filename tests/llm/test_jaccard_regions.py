"""Regions of the near-duplicate join: cells, direct comparison and the cutting of large regions."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loadstar.llm import jaccard_join as jj

from test_corpus_operators import assert_joined_as_by_brute_force, prose


def components_of(sets):
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = len(a & b)
            if 100 * common >= 75 * (len(a) + len(b) - common):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return part


@pytest.mark.parametrize("leaf", [2, 8, 64])
def test_region_equals_comparing_all(monkeypatch, leaf):
    monkeypatch.setattr(jj, "LEAF", leaf)
    rng = random.Random(leaf)
    for _ in range(60):
        # Groups of sets that drift apart step by step, so that links form chains.
        sets = []
        for _ in range(rng.randint(1, 8)):
            current = set(rng.sample(range(400), rng.randint(4, 40)))
            for _ in range(rng.randint(1, 20)):
                sets.append(frozenset(current))
                current = set(current)
                current.discard(rng.choice(sorted(current)))
                current.add(rng.randrange(400))
        rng.shuffle(sets)
        region = jj.Region([np.array(sorted(s)) for s in sets])
        assert region.join().tolist() == components_of(sets)


@pytest.mark.parametrize("cuts", [0, 1, 2])
def test_large_regions_are_cut_without_losing_links(spark, monkeypatch, cuts):
    monkeypatch.setattr(jj, "REGION_SHINGLES", 700)
    monkeypatch.setattr(jj, "MEMBER_SHINGLES", 1)
    monkeypatch.setattr(jj, "CUTS", cuts)
    rng = random.Random(9)
    # Made-up copies of two texts, each with more edits than the one before, and every text twice.
    texts = []
    for seed in (1, 2):
        text = prose(seed, 70)
        for i in range(16):
            texts += [" ".join(text)] * 2
            text = list(text)
            text[rng.randrange(70)] = f"edit{seed}x{i}"
    assert_joined_as_by_brute_force(spark, texts)


def test_bitmaps_never_part_linked_sets():
    rng = np.random.default_rng(3)
    rejected = 0
    for _ in range(3000):
        union = rng.integers(-2**63, 2**63, rng.integers(1, 300))
        share = rng.choice([0.5, 0.74, 0.75, 0.8, 0.95])
        cut = rng.random(len(union))
        a, b = union[cut < (1 + share) / 2], union[cut > (1 - share) / 2]
        if len(a) and len(b):
            linked = 100 * len(np.intersect1d(a, b)) >= 75 * len(union[(cut < (1 + share) / 2) | (cut > (1 - share) / 2)])
            maps = [(len(s), 8 * len(p), int.from_bytes(p, "little")) for s, p in ((s, jj.parity(s)) for s in (a, b))]
            possible = jj.can_link(*maps[0], *maps[1])
            assert possible or not linked
            rejected += not possible
    assert rejected > 300


def test_two_near_copies_meet_in_one_region_however_many_shingles_they_share(spark):
    copy, other = prose(5, 200), prose(6, 200)
    texts = [" ".join(copy), " ".join(copy[:190]), " ".join(other), " ".join(copy), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = jj._enter(jj._signatures(docs, jj.common_shingles(docs))).collect()
    assert sorted((r["doc"], r["n"], r["volume"]) for r in rows) == [(0, 196, 800), (1, 186, 800)]
