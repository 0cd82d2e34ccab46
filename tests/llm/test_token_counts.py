"""Token counts against the library that the vocabulary was made for."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from loadstar.llm.token_counts import VOCABULARY, PairMerger, count_tokens


@pytest.fixture(scope="module")
def vocabulary():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return PairMerger.from_file(path), Tokenizer.from_file(path)


def expected(tokenizer, text):
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_odd_texts_count_as_in_the_library(vocabulary):
    merger, tokenizer = vocabulary
    rng = random.Random(2)
    parts = ["<|endoftext|>", "<|endof", " ", "   ", "\n", "\t", "\r\n", "\x1c", "\x85", " ", "'s", "'LL", "the", "ing",
             "日本", "ß", "é", "१२", "½", "👩‍👩‍👧", "﻿", "\x00", "!!", "…", "_", "Aa", "2024"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert merger.count(text) == expected(tokenizer, text), repr(text)
    assert merger.count("ab" * 100_000) == expected(tokenizer, "ab" * 100_000)


def test_counts_of_a_table(spark, vocabulary):
    merger, tokenizer = vocabulary
    # Made-up rows: null, empty, a repeated row, and extra columns with the names of the results.
    texts = [None, "", "Straße nach Norden", "Straße nach Norden", "word " * 50_000]
    docs = spark.createDataFrame([(i // 2, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_tokens string, n_bytes string")
    got = sorted(tuple(r) for r in count_tokens(docs, merger).collect())
    assert got == sorted((i // 2, len((t or "").encode()), expected(tokenizer, t or "")) for i, t in enumerate(texts))
    assert count_tokens(docs.limit(0), merger).count() == 0


def test_stored_documents_count_as_in_the_library(spark, vocabulary, data_dir):
    merger, tokenizer = vocabulary
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, merger).collect()}
    assert got == {i: expected(tokenizer, t) for i, t in texts.items()}
