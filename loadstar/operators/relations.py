"""Parent/child tables (authors owning ordered lists of books).

Bulk forms of the usual record operations: every parent's ordered children,
cascading deletes by a key table, constraint reports and paged listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PAGE_SIZE = 100


def children_by_parent(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Every parent with its children's titles in list order and their count.

    Children are gathered per parent after a shuffle on the parent key; the
    ordered list is the output itself, so one parent's list meets in one task.
    """
    lists = (children.groupBy("author_id")
             .agg(F.count("*").alias("book_count"),
                  F.array_sort(F.collect_list(F.struct(
                      F.col("books_idx").alias("i"), F.col("id").alias("k"), F.col("title").alias("t"))))
                  .alias("_b")))
    joined = parents.join(lists, parents["id"] == lists["author_id"], "left")
    return joined.select(
        parents["id"].alias("author_id"), "name",
        F.coalesce("book_count", F.lit(0)).cast("bigint").alias("book_count"),
        F.coalesce(F.transform("_b", lambda b: b["t"]), F.array().cast("array<string>")).alias("titles"))


def blank_name_keys(parents: DataFrame) -> DataFrame:
    """Ids of parents whose name is null or blank: the default delete set."""
    return parents.where(F.col("name").isNull() | (F.trim("name") == "")).select("id")


def cascade_delete(parents: DataFrame, children: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove parents listed in ``keys`` (column ``id``) and every child they own."""
    remaining_parents = parents.join(keys, "id", "left_anti")
    remaining_children = children.join(keys.withColumnRenamed("id", "author_id"), "author_id", "left_anti") \
        .select(*children.columns)
    return remaining_parents, remaining_children


def constraint_violations(parents: DataFrame, children: DataFrame) -> DataFrame:
    """(table_name, id, rule) for each broken rule.

    Names must be present and unique (exact text); every child must have an
    existing parent. Repeated names are found with an aggregate and joined
    back, so a name shared by many rows never lands in one window partition.
    """
    null_name = parents.where(F.col("name").isNull()).select(
        F.lit("authors").alias("table_name"), "id", F.lit("null_name").alias("rule"))
    repeated = (parents.where(F.col("name").isNotNull()).groupBy("name").count()
                .where(F.col("count") > 1).select("name"))
    duplicate = parents.join(repeated, "name").select(
        F.lit("authors").alias("table_name"), "id", F.lit("duplicate_name").alias("rule"))
    missing = (children.join(parents.select(F.col("id").alias("author_id")), "author_id", "left_anti")
               .select(F.lit("books").alias("table_name"), "id", F.lit("missing_author").alias("rule")))
    return null_name.unionByName(duplicate).unionByName(missing)


def page_with_count(rows: DataFrame, offset: int = 0, size: int = 10,
                    order: tuple[str, ...] = ("name", "id")) -> DataFrame:
    """One page in (name, id) order, nulls first, with the table's row count.

    The sort plans as a top-(offset + size) per task; the count is one scalar.
    """
    size = max(0, min(size, MAX_PAGE_SIZE))
    total = rows.count()
    page = rows.orderBy(*[F.asc_nulls_first(c) for c in order]).offset(offset).limit(size)
    return page.withColumn("total", F.lit(total).cast("bigint"))
