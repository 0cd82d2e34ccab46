"""Merge jobs: upserting staged product categories into the product dimension."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.operators import merge as mg
from loadstar.operators.history import category_changes
from loadstar.plans.sqltext import csv_fields, staged_rows
from loadstar.session import checkpoint_root, work_folder
from loadstar.sinks.tables import publish_version
from loadstar.sources import staging as st
from loadstar.sources.warehouse import read_table

PRODUCT_TABLE = "d_product_category"
PRODUCT_COLUMNS = ["barcode", "category", "sub_category", "brand", "spec", "updated_at"]
PRODUCT_KEY = ["barcode"]
# Among staged rows repeating a key, the latest update wins, then the later file and line.
LATEST_FIRST = ("updated_at", "path", "line_no")


def staged_products(lines: DataFrame, check_header: bool = True) -> DataFrame:
    return st.read_staged_table(lines, PRODUCT_TABLE, keep=("path", "line_no"), check_header=check_header)


def collapsed_products(lines: DataFrame) -> DataFrame:
    staged = staged_products(lines)
    return mg.collapse_latest(staged, PRODUCT_KEY, PRODUCT_COLUMNS, LATEST_FIRST)


def merge_staged(spark: SparkSession, lines: DataFrame, table_name: str, table_root: str,
                 staged_table: str = PRODUCT_TABLE, key_columns: list[str] | None = None,
                 order_columns: tuple[str, ...] = LATEST_FIRST, id_column: str = "dw_id",
                 repeats: str = "latest") -> str:
    """Merge one staged table into the dimension ``table_name`` and publish a new version.

    Fails before writing unless all staged files share one header. Of staged rows
    that share a key the latest is merged; with ``repeats="fail"`` they stop the
    merge instead. Returns the new version's folder.
    """
    if repeats not in ("latest", "fail"):
        raise ValueError(f"repeats must be latest or fail, not {repeats!r}")
    key_columns = key_columns or PRODUCT_KEY
    staged = st.read_staged_table(lines, staged_table, keep=("path", "line_no"))
    values = [c for c in staged.columns if c not in ("path", "line_no")]
    if repeats == "fail":
        mg.settle_repeats(staged, key_columns, "fail")
    checkpoint_root(spark)
    # Matched and new rows are found in separate jobs; the staged text is parsed once for both.
    collapsed = mg.collapse_latest(staged, key_columns, values, order_columns).checkpoint(eager=True)
    stored = spark.table(table_name)
    merged = mg.merge_dimension(stored, collapsed, key_columns, values, id_column)
    return publish_version(spark, merged, table_name, table_root)


def publish_dimension(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    """Publish the stored product dimension as a fresh catalog table."""
    root = work_folder(spark, "product_dim")
    name = f"loadstar_{uuid.uuid4().hex[:12]}.product_dim"
    publish_version(spark, read_table(spark, base_dir, "product_dim"), name, root)
    return name, root


def merge_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the staged product-category files and return the merged dimension."""
    name, root = publish_dimension(spark, base_dir)
    merge_staged(spark, read_table(spark, base_dir, "staged_lines"), name, root)
    return spark.table(name).select("prt_path", "dw_id", *PRODUCT_COLUMNS)


_STAGED_PRODUCTS = staged_rows(PRODUCT_TABLE, PRODUCT_COLUMNS)
_COLLAPSED_PRODUCTS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, COALESCE(barcode, '') AS k,
         row_number() OVER (PARTITION BY COALESCE(barcode, '')
                            ORDER BY updated_at DESC NULLS LAST, path DESC, line_no DESC) AS rn
  FROM ({_STAGED_PRODUCTS})) WHERE rn = 1
"""
_NEW_PRODUCTS = f"""
SELECT * FROM ({_COLLAPSED_PRODUCTS}) c
WHERE NOT EXISTS (SELECT 1 FROM product_dim d WHERE COALESCE(d.barcode, '') = c.k)
"""

MERGE_LOAD_SQL = f"""
WITH c AS ({_COLLAPSED_PRODUCTS}),
m AS (SELECT COALESCE(MAX(dw_id), 0) AS mx FROM product_dim)
SELECT d.prt_path, d.dw_id,
       CASE WHEN c.k IS NOT NULL THEN c.barcode ELSE d.barcode END AS barcode,
       CASE WHEN c.k IS NOT NULL THEN c.category ELSE d.category END AS category,
       CASE WHEN c.k IS NOT NULL THEN c.sub_category ELSE d.sub_category END AS sub_category,
       CASE WHEN c.k IS NOT NULL THEN c.brand ELSE d.brand END AS brand,
       CASE WHEN c.k IS NOT NULL THEN c.spec ELSE d.spec END AS spec,
       CASE WHEN c.k IS NOT NULL THEN c.updated_at ELSE d.updated_at END AS updated_at
FROM product_dim d LEFT JOIN c ON COALESCE(d.barcode, '') = c.k
UNION ALL
SELECT '' AS prt_path, m.mx + row_number() OVER (ORDER BY n.k) AS dw_id,
       n.barcode, n.category, n.sub_category, n.brand, n.spec, n.updated_at
FROM ({_NEW_PRODUCTS}) n, m
"""


def merge_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each business key as matched, new or retained, with row counts on both sides."""
    stored = read_table(spark, base_dir, "product_dim")
    staged = staged_products(read_table(spark, base_dir, "staged_lines"))
    return mg.classify_keys(stored, staged, PRODUCT_KEY, "barcode")


MERGE_CLASSIFY_SQL = f"""
WITH s AS (SELECT COALESCE(barcode, '') AS k, COUNT(*) AS n FROM product_dim GROUP BY 1),
t AS (SELECT COALESCE(barcode, '') AS k, COUNT(*) AS n FROM ({_STAGED_PRODUCTS}) GROUP BY 1)
SELECT COALESCE(s.k, t.k) AS barcode,
       CASE WHEN s.k IS NOT NULL AND t.k IS NOT NULL THEN 'matched'
            WHEN s.k IS NULL THEN 'new' ELSE 'retained' END AS status,
       COALESCE(s.n, 0) AS stored_rows, COALESCE(t.n, 0) AS staged_rows
FROM s FULL OUTER JOIN t ON s.k = t.k
"""


def _new_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    stored = read_table(spark, base_dir, "product_dim")
    return mg.new_rows(stored, collapsed_products(read_table(spark, base_dir, "staged_lines")), PRODUCT_KEY)


def merge_new_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collapsed staged product rows whose barcode is not yet in the dimension."""
    return _new_rows(spark, base_dir).select(*PRODUCT_COLUMNS)


MERGE_NEW_ROWS_SQL = f"SELECT {', '.join(PRODUCT_COLUMNS)} FROM ({_NEW_PRODUCTS})"


def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free new ids for new barcodes, after the stored maximum, in key order."""
    start = mg.max_surrogate_key(read_table(spark, base_dir, "product_dim")).first()[0]
    numbered = mg.assign_surrogate_keys(_new_rows(spark, base_dir), mg.KEY, start)
    return numbered.select("barcode", "dw_id")


SURROGATE_KEYS_SQL = f"""
SELECT n.barcode, (SELECT COALESCE(MAX(dw_id), 0) FROM product_dim) + row_number() OVER (ORDER BY n.k) AS dw_id
FROM ({_NEW_PRODUCTS}) n
"""


def partition_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """New-row counts per 5-character barcode bucket and each bucket's offset."""
    return mg.bucket_offsets(_new_rows(spark, base_dir), F.substring("barcode", 1, 5))


PARTITION_OFFSETS_SQL = f"""
WITH b AS (SELECT substr(barcode, 1, 5) AS bucket, COUNT(*) AS rows FROM ({_NEW_PRODUCTS}) GROUP BY 1)
SELECT bucket, rows,
       COALESCE(SUM(rows) OVER (ORDER BY bucket ASC NULLS FIRST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS "offset"
FROM b
"""


def max_surrogate_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The highest stored surrogate id (0 for an empty dimension)."""
    return mg.max_surrogate_key(read_table(spark, base_dir, "product_dim"))


MAX_SURROGATE_KEY_SQL = "SELECT COALESCE(MAX(dw_id), 0)::BIGINT AS max_dw_id FROM product_dim"


def key_violations(dim: DataFrame, key: str = "barcode", id_column: str = "dw_id") -> DataFrame:
    """Rows whose key is missing, and rows sharing a key with another row."""
    k = F.coalesce(F.col(key), F.lit(""))
    null_key = dim.where(k == "").select(id_column, key, F.lit("null_key").alias("rule"))
    shared = dim.groupBy(k.alias("_k")).count().where(F.col("count") > 1).select("_k")
    duplicate = (dim.withColumn("_k", k).join(shared, "_k")
                 .select(id_column, key, F.lit("duplicate_key").alias("rule")))
    return null_key.unionByName(duplicate)


def dimension_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product dimension rows with a missing or shared business key."""
    return key_violations(read_table(spark, base_dir, "product_dim"))


DIMENSION_KEY_CHECK_SQL = """
SELECT dw_id, barcode, 'null_key' AS rule FROM product_dim WHERE COALESCE(barcode, '') = ''
UNION ALL
SELECT dw_id, barcode, 'duplicate_key' AS rule FROM product_dim
WHERE COALESCE(barcode, '') IN (SELECT COALESCE(barcode, '') FROM product_dim GROUP BY 1 HAVING COUNT(*) > 1)
"""


def dimension_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per barcode: the published dimension versions that hold it, and those that changed its category."""
    return category_changes(read_table(spark, base_dir, "product_dim_versions"))


DIMENSION_HISTORY_SQL = """
WITH v AS (SELECT COALESCE(barcode, '') AS barcode, version, category FROM product_dim_versions
           QUALIFY row_number() OVER (PARTITION BY COALESCE(barcode, ''), version ORDER BY dw_id DESC) = 1),
c AS (SELECT barcode, category, lag(category) OVER w AS before, row_number() OVER w AS nth
      FROM v WINDOW w AS (PARTITION BY barcode ORDER BY version))
SELECT barcode, COUNT(*) AS versions,
       COUNT(*) FILTER (WHERE nth > 1 AND category IS DISTINCT FROM before) AS category_changes
FROM c GROUP BY barcode
"""


SHOW_TABLE = "d_show_schedule"
# Result columns and the header names under which deliveries bring them.
SHOW_COLUMNS = {"show_id": ("show_id",), "start_time": ("start_time", "start_at"), "host": ("host",), "title": ("title",)}


def load_by_own_header(spark: SparkSession, lines: DataFrame, staged_table: str, columns: dict[str, tuple[str, ...]],
                       key: str, table_name: str, table_root: str, repeats: str = "all",
                       latest_by: str | None = None) -> str:
    """Load files with differing headers into the keyed table ``table_name``; return its new version's folder.

    Ids number the rows by ``key``, then by file and line. ``repeats`` says what
    happens to rows that share a key (see ``operators.merge.settle_repeats``);
    with ``fail`` nothing is written.
    """
    rows = mg.settle_repeats(st.read_by_own_header(lines, staged_table, columns), [key], repeats, latest_by)
    ordered = rows.withColumn("_order", F.struct(key, "path", "line_no"))
    numbered = mg.assign_surrogate_keys(ordered, "_order", 0)
    return publish_version(spark, numbered.select(F.lit("").alias("prt_path"), "dw_id", *columns), table_name, table_root)


def show_schedule_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all show schedules, however their files name and order the columns, and return the table."""
    name = f"loadstar_{uuid.uuid4().hex[:12]}.{SHOW_TABLE}"
    load_by_own_header(spark, read_table(spark, base_dir, "staged_lines"), SHOW_TABLE, SHOW_COLUMNS, "show_id",
                       name, work_folder(spark, SHOW_TABLE))
    return spark.table(name)


SHOW_SCHEDULE_LOAD_SQL = f"""
WITH s AS (SELECT path, line_no, line, {csv_fields('line')} AS f FROM staged_lines
           WHERE starts_with(path, 'stg.db/{SHOW_TABLE}/')),
r AS (SELECT d.path, d.line_no, d.f[list_position(h.f, 'show_id')] AS show_id,
             d.f[COALESCE(NULLIF(list_position(h.f, 'start_time'), 0), list_position(h.f, 'start_at'))] AS start_time,
             d.f[list_position(h.f, 'host')] AS host, d.f[list_position(h.f, 'title')] AS title
      FROM s d JOIN s h ON h.path = d.path AND h.line_no = 0
      WHERE d.line_no >= 1 AND regexp_replace(d.line, '\\r$', '') <> '')
SELECT '' AS prt_path, row_number() OVER (ORDER BY show_id NULLS FIRST, path, line_no) AS dw_id,
       show_id, start_time, host, title
FROM r
"""
