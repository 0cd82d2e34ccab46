"""Jobs over the parent/child store and the scheduler graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstar.operators import graph as gr
from loadstar.operators import relations as rl
from loadstar.session import work_folder
from loadstar.sources.warehouse import read_table


def _authors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "authors")


def _books(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "books")


def children_by_parent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every author with the ordered titles of their books and the count."""
    return rl.children_by_parent(_authors(spark, base_dir), _books(spark, base_dir))


CHILDREN_BY_PARENT_SQL = """
SELECT a.id AS author_id, a.name, COALESCE(b.n, 0) AS book_count, COALESCE(b.titles, []) AS titles
FROM authors a LEFT JOIN (
  SELECT author_id, COUNT(*) AS n, list(title ORDER BY books_idx ASC NULLS FIRST, id) AS titles
  FROM books GROUP BY author_id) b ON a.id = b.author_id
"""


def cascade_delete(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Delete authors with blank names and their books; write both tables; return the books."""
    out = output or work_folder(spark, "cascade_delete")
    authors, books = _authors(spark, base_dir), _books(spark, base_dir)
    kept_authors, kept_books = rl.cascade_delete(authors, books, rl.blank_name_keys(authors))
    kept_authors.write.mode("errorifexists").parquet(f"{out}/authors")
    kept_books.write.mode("errorifexists").parquet(f"{out}/books")
    return spark.read.parquet(f"{out}/books")


CASCADE_DELETE_SQL = """
SELECT * FROM books WHERE author_id NOT IN (
  SELECT id FROM authors WHERE name IS NULL OR trim(name) = '')
"""


def constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author and book rows that break the store's constraints."""
    return rl.constraint_violations(_authors(spark, base_dir), _books(spark, base_dir))


CONSTRAINT_CHECK_SQL = """
SELECT 'authors' AS table_name, id, 'null_name' AS rule FROM authors WHERE name IS NULL
UNION ALL
SELECT 'authors', id, 'duplicate_name' FROM authors
WHERE name IN (SELECT name FROM authors WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) > 1)
UNION ALL
SELECT 'books', id, 'missing_author' FROM books b WHERE NOT EXISTS (SELECT 1 FROM authors a WHERE a.id = b.author_id)
"""

PAGE_OFFSET = 20
PAGE_SIZE = 10


def page_with_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors 21-30 in name order, with the total author count."""
    return rl.page_with_count(_authors(spark, base_dir), PAGE_OFFSET, PAGE_SIZE) \
        .select("id", "version", "name", "total")


PAGE_WITH_COUNT_SQL = f"""
SELECT id, version, name, (SELECT COUNT(*) FROM authors) AS total FROM authors
ORDER BY name ASC NULLS FIRST, id ASC LIMIT {PAGE_SIZE} OFFSET {PAGE_OFFSET}
"""


def _graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scheduler_graph")


def name_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (project, category, job) of scheduler job names."""
    return gr.name_hierarchy(gr.node_jobs(_graph(spark, base_dir)))


NAME_HIERARCHY_SQL = r"""
WITH j AS (SELECT split_part(line, ',', 2) AS job FROM scheduler_graph WHERE starts_with(line, 'node,'))
SELECT DISTINCT regexp_extract(job, '^([\p{L}\p{Nd}_]+)-([\p{L}\p{Nd}_]+)-(.+)$', 1) AS project,
       regexp_extract(job, '^([\p{L}\p{Nd}_]+)-([\p{L}\p{Nd}_]+)-(.+)$', 2) AS category,
       regexp_extract(job, '^([\p{L}\p{Nd}_]+)-([\p{L}\p{Nd}_]+)-(.+)$', 3) AS job
FROM j WHERE regexp_matches(job, '^([\p{L}\p{Nd}_]+)-([\p{L}\p{Nd}_]+)-(.+)$')
"""

PROJECT_PREFIX = "ka"


def pattern_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduler jobs whose project name starts with 'ka'."""
    return gr.jobs_with_prefix(_graph(spark, base_dir), PROJECT_PREFIX)


PATTERN_FILTER_SQL = f"""
SELECT DISTINCT split_part(line, ',', 2) AS job FROM scheduler_graph WHERE starts_with(line, 'node,{PROJECT_PREFIX}')
"""

_EDGES_SQL = """SELECT DISTINCT split_part(line, ',', 2) AS parent, split_part(line, ',', 3) AS child
FROM scheduler_graph WHERE starts_with(line, 'link,')"""


def invert_adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each child job's sorted distinct parents."""
    return gr.invert_adjacency(gr.edges(_graph(spark, base_dir)))


INVERT_ADJACENCY_SQL = f"""
WITH e AS ({_EDGES_SQL})
SELECT child, list_sort(list(parent)) AS parents, COUNT(*) AS n_parents FROM e GROUP BY child
"""


def graph_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs with children that are nobody's child."""
    return gr.roots(gr.edges(_graph(spark, base_dir)))


GRAPH_ROOTS_SQL = f"""
WITH e AS ({_EDGES_SQL})
SELECT parent AS job FROM e EXCEPT SELECT child FROM e
"""


def job_descendants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (job, downstream job) pair with the fewest links between them."""
    return gr.descendants(gr.edges(_graph(spark, base_dir)))


JOB_DESCENDANTS_SQL = f"""
WITH RECURSIVE e AS ({_EDGES_SQL}),
r(job, descendant, hops) USING KEY (job, descendant) AS (
  SELECT parent, child, 1 FROM e
  UNION
  SELECT r.job, e.child, r.hops + 1 FROM r JOIN e ON r.descendant = e.parent
  LEFT JOIN recurring.r AS old ON old.job = r.job AND old.descendant = e.child
  WHERE old.job IS NULL)
SELECT job, descendant, CAST(hops AS INTEGER) AS hops FROM r
"""


def job_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every job's run level (longest chain from a root) and upstream job count."""
    lines = _graph(spark, base_dir)
    return gr.levels(gr.edges(lines), gr.node_jobs(lines))


def rerun_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The jobs that must run again after a night with failures, in waves."""
    return gr.rerun_plan(_graph(spark, base_dir))
