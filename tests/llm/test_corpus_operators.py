"""The corpus operators on small invented rows, against brute force, round trips and held-out rows."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import pytest
import sentencepiece

from loadstar.llm import (decontaminate, jaccard_join, language_id, license_scan, pieces, quality_rules, quality_trees,
                          repeated_spans, sharding, web_archive)

DOC = "doc_id long, text string, lang string, extra string"


def prose(seed: int, n: int, vocabulary: str = "abcdefgh") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(vocabulary, k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts, lang=lambda i: "xx"):
    return spark.createDataFrame([(i, t, lang(i), "x") for i, t in enumerate(texts)], DOC)


def assert_joined_as_by_brute_force(spark, texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_jaccard_join_equals_brute_force(spark):
    base = prose(1, 80)
    texts = [None, "", " \n", "two words", "Two WORDS", " ".join(base), " ".join(base)]
    for i in range(24):
        copy = list(base)
        for k in random.Random(i).sample(range(80), 1 + i % 4):
            copy[k] = f"edit{i}"
        texts.append(" ".join(copy))
    texts += [" ".join(prose(100 + i, 30) + base[:20]) for i in range(14)]
    assert_joined_as_by_brute_force(spark, texts)


def test_jaccard_join_links_texts_that_share_paragraphs(spark):
    rng = random.Random(23)
    words = lambda k: ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(k)]
    wordings = []
    for _ in range(8):
        paragraph = words(12)
        wordings.append((" ".join(paragraph), " ".join(paragraph[:6] + words(6))))
    assert_joined_as_by_brute_force(spark, [" ".join(rng.choice(w) for w in wordings) for _ in range(40)])


def test_pieces_equal_the_vocabulary_library_and_decode():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    own, library = pieces.load_transducer(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng, known = random.Random(3), [p.replace(pieces.MARK, " ") for p in pieces.load_transducer(path).ids]
    texts = ["", " ", "  two  blanks ", "Line\n\nends\tand 12,500 numbers", "naïve Ａ 梦 \U0001f600", "a" * 300]
    texts += ["".join(rng.choices(known, k=4)) for _ in range(3000)] + ["".join(rng.choices("aabehinorst' .\n", k=30)) for _ in range(3000)]
    for text in texts:
        assert own.encode(text) == library.encode(text)
        assert own.decode(own.encode(text)) == text


def test_pieces_of_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    long = "word " * 100_000
    rows = pieces.encode_documents(table(spark, [None, "", "same", "same", long, "a▁b"]), pieces.load_transducer(path)).collect()
    got = {r["doc_id"]: r for r in rows}
    assert (got[0]["n_pieces"], got[0]["piece_ids"], got[1]["piece_ids"]) == (0, None, [])
    assert got[2]["piece_ids"] == got[3]["piece_ids"] and got[4]["n_pieces"] > 100_000
    assert all(got[i]["round_trip"] for i in range(1, 6))


def test_archive_stores_shared_payloads_once(spark, tmp_path):
    page = "<p>\r\n\r\n é" + "x" * 200
    rows = [(3, "u3", page), (1, "u1", page), (2, "u\n2", page), (4, None, None), (5, "u5", "tiny"), (6, "u6", "tiny")]
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    got = {r["page_id"]: r for r in web_archive.read_archive(spark, str(tmp_path / "a")).collect()}
    assert {k: bytes(r["payload"]).decode() for k, r in got.items()} == {i: h or "" for i, _, h in rows}
    assert {k: r["refers_to"] for k, r in got.items()} == {1: None, 2: 1, 3: 1, 4: None, 5: None, 6: None}


def test_archive_keeps_urls_exactly(spark, tmp_path):
    urls = [None, "", "http://a/b?c=%20d", "a\nb\r\n\r\nc", "a%0Ab%250D%0a\n", " x: y "]
    pages = spark.createDataFrame([(i, u, "page") for i, u in enumerate(urls)], "page_id long, url string, html string")
    web_archive.write_archive(pages, str(tmp_path / "a"))
    assert {r["page_id"]: r["url"] for r in web_archive.read_archive(spark, str(tmp_path / "a")).collect()} == dict(enumerate(urls))


def test_leaks_are_found_with_other_numbers_but_not_with_clashing_ones(spark):
    item = "a farmer sells 12 apples to his neighbour and then buys 12 pears from the old market near the river"
    texts = ["so " + item, item.replace("12", "77"), item.replace("12 apples", "5 apples"), " ".join(prose(3, 60)), None, ""]
    items = spark.createDataFrame([(9, item), (10, None), (11, "short")], "item_id long, text string")
    assert {r["doc_id"] for r in decontaminate.leaks(table(spark, texts), items).collect()} == {0, 1}


def test_short_items_and_items_full_of_numbers_are_found(spark):
    items = ["What is the capital of France?", "What is 12 times 7 plus 30 minus 4 times 9 plus 11", "Who wrote Hamlet?"]
    texts = ["First. " + items[0] + " Paris.", "Solve this: " + items[1] + ".", "Question Who wrote Hamlet", "who wrote Macbeth",
             "What is 13 times 8 plus 31 minus 5 times 2 plus 10", "the capital of France"]
    rows = decontaminate.leaks(table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["share"]) for r in rows.collect()} == {(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0), (4, 1, 1.0)}


def test_each_copy_of_an_item_has_its_own_numbers(spark):
    item = "a shop sells 12 red apples and 30 green pears to 45 people in 7 days before it closes for 3 weeks"
    other = item.replace("12", "80").replace("30", "81").replace("45", "82").replace("7", "83").replace(" 3 ", " 84 ")
    third = other.replace("8", "5")
    texts = [item + ". " + other, other + ". " + " ".join(prose(3, 40)) + " " + third, item + ". " + item]
    rows = decontaminate.leaks(table(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r["doc_id"]: r["share"] for r in rows.collect()} == {0: 1.0, 1: 1.0, 2: 1.0}


def test_quality_rules_count_and_reject(spark):
    texts = [None, "", "one two three one two three", "a b\na b\n\n#c"] + [" ".join(random.Random(i).choices(prose(1, 16), k=60)) for i in range(30)]
    texts.append(" ".join(w + "$$$" for w in random.Random(99).choices(prose(1, 16), k=60)))
    labels = spark.createDataFrame([(i, 1) for i in range(4, 30)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_rules.score_documents(table(spark, texts), labels).collect()}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [got[2][n] for n in names] == [6, 22, 0, 0, 6]
    assert [got[3][n] for n in names] == [5, 6, 1, 1, 0]
    assert {i for i, r in got.items() if r["kept"]} == set(range(4, 34))


def test_language_and_quality_on_held_out_rows(spark):
    texts = [None, "", "123"] + [" ".join(prose(i, 40, "abcde" if i % 2 else "vwxyz")) + " !!" * (i % 2) for i in range(3, 120)]
    docs = table(spark, texts, lambda i: "aa" if i % 2 else "vv")
    rows = language_id.identify(docs).collect()
    assert all(r["lang_pred"] == ("und" if r["doc_id"] < 3 else "aa" if r["doc_id"] % 2 else "vv") for r in rows)
    labels = spark.createDataFrame([(i, (i + 1) % 2) for i in range(3, 120)], "doc_id long, quality int")
    rows = quality_trees.score_quality(docs, labels).collect()
    assert len(rows) == 120 and all(r["predicted"] == (r["doc_id"] + 1) % 2 for r in rows if r["held_out"] and r["doc_id"] > 2)


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [(1, "LICENSE", "Released under the MIT License."), (2, "a/LICENSE", "Licensed under CC BY-NC 4.0."),
            (3, "a/b/x.txt", "text"), (4, "c/y.txt", None), (5, "a/z.txt", "Released under the MIT License."), (6, None, "")]
    got = license_scan.scan_licences(spark.createDataFrame(rows, "id long, path string, text string")).collect()
    assert {r["id"]: r["license"] for r in got} == {1: "MIT", 2: "CC-BY-NC-4.0", 3: "CC-BY-NC-4.0", 4: "MIT", 5: "MIT", 6: None}


def test_licences_are_known_by_identifier_header_and_full_text(spark):
    full = {p.stem: p.read_text() for p in license_scan.TEXTS.glob("*.txt")}
    apache = "/*\n * Licensed under the Apache License,\n * Version 2.0 (the \"License\");\n */\nint x;"
    want = [(t, name) for name, t in full.items()] + [
        ("# SPDX-License-Identifier: MIT\nx = 1", "MIT"), ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        ("Mozilla Public License Version 2.0", "MPL-2.0"), ("GNU General Public License, version 2", "GPL-2.0"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy", "MIT"), (apache, "Apache-2.0"),
        ("Apache License", "Apache"), ("You need a license to drive the car of the company in the city.", None)]
    files = spark.createDataFrame([(i, f"{i}/LICENSE", t) for i, (t, _) in enumerate(want)], "id long, path string, text string")
    assert {r["id"]: r["license"] for r in license_scan.scan_licences(files).collect()} == {i: n for i, (_, n) in enumerate(want)}


def test_shards_are_even_and_stable():
    names = tuple("abcdefg")
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(x != y for x, y in zip(before, after) if x != "g") < 1009 // 4


def test_shards_hold_whole_documents_in_several_files(spark, tmp_path):
    docs = table(spark, [None, ""] + [f"text {i}" for i in range(60)])
    sharding.write_shards(docs, str(tmp_path / "s"), ("a", "b"), 11, records_per_file=10)
    got = spark.read.parquet(str(tmp_path / "s"))
    assert sorted(map(tuple, got.select(docs.columns).collect())) == sorted(map(tuple, docs.collect()))
    assert all(len(list((tmp_path / "s" / f"shard={x}").glob("*.parquet"))) > 1 for x in "ab")


def test_shards_keep_columns_of_the_same_name(spark):
    docs = spark.createDataFrame([(1, "mine", 5, 6), (1, "mine", 5, 6), (None, None, None, None)],
                                 "doc_id long, Shard string, slot int, slot_given int")
    out = sharding.assign_shards(docs, ("a", "b"), 11)
    assert out.columns == ["doc_id", "Shard_given", "slot_given_given", "slot_given", "slot", "shard"]
    assert sorted((tuple(r)[:4] for r in out.collect()), key=repr) == sorted(map(tuple, docs.collect()), key=repr)


@pytest.mark.parametrize("run", [
    lambda d, s: jaccard_join.near_duplicates(d), lambda d, s: repeated_spans.remove_repeats(d),
    lambda d, s: repeated_spans.remove_repeats(d, most_words=50, apart=True),
    lambda d, s: language_id.identify(d), lambda d, s: sharding.assign_shards(d, ("a", "b"), 11),
    lambda d, s: quality_rules.score_documents(d, s.createDataFrame([], "doc_id long, quality int")),
    lambda d, s: quality_trees.score_quality(d, s.createDataFrame([], "doc_id long, quality int")),
    lambda d, s: decontaminate.leaks(d, s.createDataFrame([], "item_id long, text string"))])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], DOC), spark).count() == 0
