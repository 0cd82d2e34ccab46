"""Removal of repeated strings, against brute force on small invented texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from loadstar.llm import repeated_spans
from loadstar.llm.bitfilter import likely


def passages_of(data, most_words):
    """Every (start, end) of 400 bytes or, if sooner, ``most_words`` words."""
    ends = [m.end() for m in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
    for i in range(len(data)):
        later = [e for e in ends if e > i]
        end = min(i + 400, later[most_words - 1] if len(later) >= most_words else i + 400)
        if end <= len(data):
            yield i, end


def expected(texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    want = {}
    for n, d in enumerate(data):
        gone = {k for i in range(len(d) - 399) if count[d[i:i + 400]] > 1 for k in range(i, i + 400)}
        kept = bytes(b for k, b in enumerate(d) if k not in gone)
        want[n] = (len(d), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest())
    return want


def letters(rng, n):
    return "".join(rng.choices("abcdefg é", k=n))


@pytest.mark.parametrize("largest_group", [1000, 3])
def test_passages_in_many_contexts_equal_brute_force(spark, monkeypatch, largest_group):
    """Also with triggers split by longer common strings, and texts read in slices."""
    monkeypatch.setattr(repeated_spans, "SLICE", 1000)
    rng = random.Random(4)
    passages = [letters(rng, k) for k in (90, 300, 390, 420, 700)]
    texts = [None, "", "xy" * 700]
    for i in range(40):
        passage = passages[i % 5]
        cut = rng.randint(0, 60) * (i % 3 == 0)
        texts.append(letters(rng, rng.randint(0, 500)) + passage[cut:] + letters(rng, rng.randint(0, 500)))
    texts += [texts[7], texts[8][:-1] + "!", letters(rng, 3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = repeated_spans.remove_repeats(docs, largest_group).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows} == expected(texts)


def test_suffix_ranks_follow_byte_order():
    data = np.frombuffer(b"banana\x00bandana\xff", np.uint8)
    ends = np.array([6] * 6 + [15] * 9)
    suffixes = [data[i:e].tobytes() for i, e in enumerate(ends)]
    place = {s: k + 1 for k, s in enumerate(sorted(set(suffixes)))}
    assert repeated_spans.suffix_ranks(data, ends).tolist() == [place[s] for s in suffixes]


def test_cutting_keeps_rows_columns_and_the_texts_own_odd_characters(spark):
    rng = random.Random(8)
    shared = letters(rng, 450)
    texts = ["� start " + shared + "é�", "other " + shared + "è end", None, "", "same", "same"]
    rows = [(i, t, 5, "v", "m", 7) for i, t in enumerate(texts)] + [(None, "no id", None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, valid string, text_key string, lo int")
    out = repeated_spans.cut_repeats(spark, docs, "")
    assert out.columns == docs.columns
    got = {r["doc_id"]: r for r in out.collect()}
    assert got[0]["text"].startswith("� start") and got[0]["text"].endswith("�") and len(got[0]["text"]) < 20
    assert got[0]["n_chars"] == len(got[0]["text"])
    assert [got[i]["text"] for i in (2, 3, 4, 5, None)] == [None, "", "same", "same", "no id"]
    assert all((got[i]["valid"], got[i]["text_key"], got[i]["lo"]) == ("v", "m", 7) for i in range(6))


def test_repeated_rows_remove_each_other(spark):
    text = letters(random.Random(1), 500)
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r["n_removed"] for r in repeated_spans.remove_repeats(docs).collect()] == [len(text.encode())] * 2
    assert [r["text"] for r in repeated_spans.cut_repeats(spark, docs, "").collect()] == ["", ""]


@pytest.mark.parametrize("largest_group", [1000, 3])
def test_passages_of_many_short_words_equal_brute_force(spark, monkeypatch, largest_group):
    monkeypatch.setattr(repeated_spans, "SLICE", 1000)
    rng = random.Random(6)

    def prose(n, longest):
        return "".join(letters(rng, rng.randint(1, longest)).replace(" ", "b") + rng.choice("  \n\t") for _ in range(n))

    passages = [prose(49, 4), prose(52, 1), prose(60, 5), prose(90, 9), prose(70, 14), prose(3, 600)]
    texts = [None, "", prose(400, 5)]
    for i in range(42):
        passage = passages[i % 6]
        cut = rng.randint(0, 30) * (i % 4 == 0)
        texts.append(prose(rng.randint(0, 60), 8) + passage[cut:].rstrip() + rng.choice(["", " ", "\n", "s ", "\x01 "])
                     + prose(rng.randint(0, 60), 8))
    texts += [texts[7], passages[1].rstrip(), passages[2] + passages[3]]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:e] for d in data for i, e in passages_of(d, 50))
    want = {n: len({k for i, e in passages_of(d, 50) if count[d[i:e]] > 1 for k in range(i, e)}) for n, d in enumerate(data)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = repeated_spans.remove_repeats(docs, largest_group, 50).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == want
    report = repeated_spans.remove_repeats(docs, largest_group, 50, apart=True).collect()
    assert len(report) == len(texts)
    assert {r["doc_id"]: r["n_passage_bytes"] for r in report} == want
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in report} == expected(texts)


def test_repeated_passages_of_over_50_words_are_cut_though_they_are_short(spark):
    rng = random.Random(3)
    passage, other = (" ".join(rng.choices(["we", "hold", "that", "all", "men", "are", "free"], k=k)) for k in (55, 45))
    texts = [f"first {passage}\nlast", f"Start. {passage} End.", f"one {other} two", f"three {other} four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in repeated_spans.cut_repeats(spark, docs, "").collect()}
    assert len(passage) < 400
    assert out == {0: "first\nlast", 1: "Start. End.", 2: texts[2], 3: texts[3]}


def test_report_tells_short_repeated_passages_from_long_strings(spark, tmp_path):
    rng = random.Random(5)
    short = " ".join(rng.choices(["we", "hold", "that", "all", "men", "are", "free"], k=55))
    long = letters(rng, 450)
    texts = [f"first {short}\nlast", f"Start. {short} End.", f"one{long}2", f"two{long}4", "alone", None]
    rows = [*enumerate(texts), (0, texts[0]), (None, f"no id {short}")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = repeated_spans.repeated_spans(spark, str(tmp_path)).collect()
    size, whole = len(long.encode()), len(texts[0])
    assert sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["n_removed"], r["n_passage_bytes"]) for r in got) == [
        (-1, 0, len(short) + 1), (0, 0, whole), (0, 0, whole), (1, 0, len(short) + 1),
        (2, size, size), (3, size, size), (4, 0, 0), (5, 0, 0)]


def test_rows_are_filtered_without_python_workers(spark, capsys):
    rows = spark.createDataFrame([(k, f"row {k}") for k in (-2**63, -65, -1, 0, 63, 64, 2**62 + 5, 2**63 - 1)], "key long, name string")
    keys = rows.where("key in (-65, 63, 9223372036854775807)").select("key")
    inside, outside = (likely(rows, keys, "key", side) for side in (True, False))
    assert {-65, 63, 2**63 - 1} <= {r["key"] for r in inside.collect()}
    assert inside.columns == rows.columns and not inside.isEmpty() and not outside.isEmpty()
    assert sorted(inside.union(outside).collect()) == sorted(rows.collect())
    inside.explain()
    assert "Python" not in capsys.readouterr().out
