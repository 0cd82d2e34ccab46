"""Parent/child jobs: ordered children, cascades, constraint reports, paging."""

from __future__ import annotations

from loadstar.operators import relations as rl

AUTHORS = "id bigint, version bigint, name string"
BOOKS = "id bigint, version bigint, author_id bigint, books_idx int, title string"


def data(spark):
    # Made-up authors and books for the test: repeated and blank names, an orphan book.
    authors = spark.createDataFrame([(1, 0, "Ann"), (2, 0, "Ann "), (3, 0, "ANN"), (4, 0, None), (5, 0, "Ann"),
                                     (6, 0, "  "), (7, 0, "Bo")], AUTHORS)
    books = spark.createDataFrame([(10, 0, 1, 2, "c"), (11, 0, 1, 0, "a"), (12, 0, 1, 2, None), (13, 0, 4, 0, "x"),
                                   (14, 0, 99, 0, "orphan"), (15, 0, 6, 1, "y")], BOOKS)
    return authors, books


def test_children_by_parent(spark):
    authors, books = data(spark)
    got = {r["author_id"]: (r["book_count"], r["titles"]) for r in rl.children_by_parent(authors, books).collect()}
    assert got[1] == (3, ["a", "c", None]) and got[7] == (0, []) and 99 not in got


def test_cascade_delete(spark):
    authors, books = data(spark)
    kept_a, kept_b = rl.cascade_delete(authors, books, rl.blank_name_keys(authors))
    assert sorted(r["id"] for r in kept_a.collect()) == [1, 2, 3, 5, 7]
    assert sorted(r["id"] for r in kept_b.collect()) == [10, 11, 12, 14]


def test_constraint_violations(spark):
    authors, books = data(spark)
    got = sorted(tuple(r) for r in rl.constraint_violations(authors, books).collect())
    assert got == [("authors", 1, "duplicate_name"), ("authors", 4, "null_name"), ("authors", 5, "duplicate_name"),
                   ("books", 14, "missing_author")]


def test_page_with_count(spark):
    authors, _ = data(spark)
    page = rl.page_with_count(authors, offset=2, size=3)
    assert [(r["id"], r["total"]) for r in page.collect()] == [(3, 7), (1, 7), (5, 7)]
    assert rl.page_with_count(authors, offset=0, size=1000).count() == 7
