"""Jobs over staged CSV deliveries: scans, header checks, listings, loads."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.numbers import parse_whole_number
from loadstar.functions.text import partition_path
from loadstar.plans.sqltext import csv_fields, staged_rows, whole
from loadstar.session import work_folder
from loadstar.sinks.delimited import read_delimited_lines, write_delimited
from loadstar.sinks.tables import overwrite_partitions, publish_version, register_table
from loadstar.sources import files as fl
from loadstar.sources import staging as st
from loadstar.sources.warehouse import read_table

ACTIVITY_TABLE = "d_user_activity"
ACTIVITY_COLUMNS = ["user_id", "day", "platform", "city", "X_5", "visits", "stay_seconds"]
# The activity table is partitioned by its day field (position 1).
ACTIVITY_SPEC = (("p_date", 1),)
# Staged tables that are merged by the key in their first field.
KEYED_TABLES = ("d_product_category",)


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "staged_lines")


def csv_staging_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged daily-activity lines parsed into named columns, with their origin."""
    lines = st.files_of_table(_lines(spark, base_dir), ACTIVITY_TABLE)
    return st.parse_lines(lines, ACTIVITY_COLUMNS)


CSV_STAGING_SCAN_SQL = staged_rows(ACTIVITY_TABLE, ACTIVITY_COLUMNS)


def header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct header lines per staged table and whether the table may be loaded."""
    return st.header_summary(_lines(spark, base_dir))


HEADER_CHECK_SQL = r"""
WITH h AS (SELECT regexp_extract(path, '(?:^|/)stg\.db/([^/]+)/', 1) AS table_name,
                  regexp_replace(line, '\r$', '') AS header
           FROM staged_lines WHERE line_no = 0),
g AS (SELECT table_name, header, COUNT(*) AS files FROM h GROUP BY 1, 2)
SELECT table_name, header, files, COUNT(*) OVER (PARTITION BY table_name) AS headers,
       COUNT(*) OVER (PARTITION BY table_name) = 1 AS ok
FROM g
"""


def header_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded column names derived from each distinct header line."""
    return st.header_columns(_lines(spark, base_dir))


HEADER_SCHEMA_SQL = r"""
WITH h AS (SELECT DISTINCT regexp_extract(path, '(?:^|/)stg\.db/([^/]+)/', 1) AS table_name,
                  regexp_replace(line, '\r$', '') AS header
           FROM staged_lines WHERE line_no = 0)
SELECT table_name, header, CAST(pos AS INTEGER) AS position,
       CASE WHEN field = '' THEN 'X_' || pos ELSE field END AS column_name
FROM (SELECT table_name, header, unnest(string_split(header, ',')) AS field,
             generate_subscripts(string_split(header, ','), 1) AS pos FROM h)
"""


def file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged file with folder, line count, byte length and modification time."""
    return fl.file_manifest(_lines(spark, base_dir))


FILE_MANIFEST_SQL = r"""
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, COUNT(*) AS lines,
       SUM(octet_length(encode(line)) + 1) AS bytes, MAX(file_mtime) AS modified,
       strftime(MAX(file_mtime), '%Y-%m-%dT%H:%M:%S') AS modified_text
FROM staged_lines GROUP BY path
"""


def leaf_partition_dirs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folders that directly hold staged files, with file counts, bytes and latest change."""
    return fl.leaf_directories(_lines(spark, base_dir))


LEAF_PARTITION_DIRS_SQL = r"""
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, COUNT(DISTINCT path) AS files,
       SUM(octet_length(encode(line)) + 1) AS bytes, MAX(file_mtime) AS latest
FROM staged_lines GROUP BY 1
"""


def load_partitions(spark: SparkSession, lines: DataFrame, staged_table: str, table_name: str,
                    path: str, spec: Sequence[tuple[str, int]] = ()) -> list[str]:
    """Load a staged table into a partitioned table, replacing touched partitions.

    Fails before writing anything unless every staged file has the same
    header. Columns are named from the header; each ``(name, position)`` in
    ``spec`` copies that field into a partition column, and ``prt_path``
    records ``name=value`` paths. Returns the loaded column order.
    """
    staged = st.read_staged_table(lines, staged_table, keep=())
    names = list(staged.columns)
    parts = [(name, F.col(f"`{names[pos]}`")) for name, pos in spec]
    loaded = staged.select(partition_path(parts).alias("prt_path"), *[F.col(f"`{n}`") for n in names],
                           *[c.alias(n) for n, c in parts])
    partition_columns = [n for n, _ in spec]
    overwrite_partitions(loaded, path, partition_columns)
    register_table(spark, table_name, path, loaded, partition_columns)
    return loaded.columns


def publish_activity(spark: SparkSession, stored: DataFrame, name: str, path: str) -> None:
    """Publish stored activity rows as the partitioned catalog table ``name``."""
    overwrite_partitions(stored, path, ["p_date"])
    register_table(spark, name, path, stored, ["p_date"])


def partition_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the staged activity files into the activity table and return the table."""
    name = f"loadstar_{uuid.uuid4().hex[:12]}.{ACTIVITY_TABLE}"
    path = work_folder(spark, ACTIVITY_TABLE)
    publish_activity(spark, read_table(spark, base_dir, "user_activity"), name, path)
    load_partitions(spark, _lines(spark, base_dir), ACTIVITY_TABLE, name, path, ACTIVITY_SPEC)
    return spark.table(name).select("prt_path", *ACTIVITY_COLUMNS, "p_date")


PARTITION_LOAD_SQL = f"""
WITH s AS ({staged_rows(ACTIVITY_TABLE, ACTIVITY_COLUMNS)})
SELECT prt_path, user_id, day, platform, city, X_5, visits, stay_seconds, p_date
FROM user_activity u
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.day IS NOT DISTINCT FROM u.p_date)
UNION ALL
SELECT COALESCE('p_date=' || day, '') AS prt_path, user_id, day, platform, city, X_5, visits,
       stay_seconds, day AS p_date
FROM s
"""


def activity_after_load(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """The activity table as ``partition_load`` leaves it, without writing it.

    Stored rows of the days that the staged files bring are replaced; those
    days are few, so the stored table is neither copied nor shuffled.
    """
    staged = st.read_staged_table(lines, ACTIVITY_TABLE, keep=())
    fresh = staged.select(partition_path([("p_date", F.col("day"))]).alias("prt_path"), *ACTIVITY_COLUMNS,
                          F.col("day").alias("p_date"))
    day = F.nullif(F.col("p_date"), F.lit(""))
    kept = (stored.withColumn("p_date", day)
            .join(fresh.select(F.col("p_date").alias("_day")).distinct(), F.col("p_date").eqNullSafe(F.col("_day")),
                  "left_anti"))
    return kept.select(*fresh.columns).unionByName(fresh)


def loaded_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_after_load(read_table(spark, base_dir, "user_activity"), _lines(spark, base_dir))


def activity_summary(activity: DataFrame) -> DataFrame:
    """Per partition day: rows, distinct users and total whole-number visits."""
    return activity.groupBy("p_date").agg(
        F.count("*").alias("rows"), F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum(parse_whole_number("visits")), F.lit(0)).cast("bigint").alias("visits"))


def activity_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard feed over the activity table with the staged files loaded."""
    return activity_summary(loaded_activity(spark, base_dir))


ACTIVITY_DAILY_SUMMARY_SQL = f"""
WITH t AS ({PARTITION_LOAD_SQL})
SELECT p_date, COUNT(*) AS rows, COUNT(DISTINCT user_id) AS users,
       COALESCE(SUM({whole('visits')}), 0) AS visits
FROM t GROUP BY p_date
"""


def delimited_export(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the activity table as \\001-separated text per partition; return it read back."""
    out = output or work_folder(spark, "activity_text")
    activity = read_table(spark, base_dir, "user_activity")
    with_part = activity.withColumn(
        "p_date", F.when(F.col("prt_path").startswith("p_date="), F.substring("prt_path", 8, 1 << 30)))
    write_delimited(with_part, out, ACTIVITY_COLUMNS, ["p_date"])
    return read_delimited_lines(spark, out, ["p_date"])


DELIMITED_EXPORT_SQL = """
SELECT prt_path AS directory, concat_ws(chr(1), """ + ", ".join(
    f"COALESCE({c}, '')" for c in ACTIVITY_COLUMNS) + """) AS line
FROM user_activity
"""


def staged_row_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the staged lines that a load would silently change to a quarantine table, and return it.

    The staged files stay as they are.
    """
    name = f"loadstar_{uuid.uuid4().hex[:12]}.staged_row_quarantine"
    publish_version(spark, st.doubtful_rows(_lines(spark, base_dir), KEYED_TABLES), name,
                    work_folder(spark, "staged_row_quarantine"))
    return spark.table(name)


STAGED_ROW_QUARANTINE_SQL = f"""
WITH l AS (SELECT regexp_extract(path, '(?:^|/)stg\\.db/([^/]+)', 1) AS table_name, path, line_no,
                  regexp_replace(line, '\\r$', '') AS line, {csv_fields('line')} AS fields FROM staged_lines),
d AS (SELECT * FROM l WHERE line_no >= 1 AND line <> ''),
k AS (SELECT *, COALESCE(fields[1], '') AS key FROM d WHERE table_name = 'd_product_category')
SELECT d.table_name, d.path, d.line_no, 'field_count' AS reason, d.line
FROM d JOIN l h ON h.path = d.path AND h.line_no = 0 WHERE len(d.fields) <> len(h.fields)
UNION ALL
SELECT table_name, path, line_no, 'missing_key', line FROM k WHERE key = ''
UNION ALL
SELECT table_name, path, line_no, 'repeated_key', line FROM k
WHERE key <> '' AND key IN (SELECT key FROM k GROUP BY key HAVING COUNT(*) > 1)
"""
