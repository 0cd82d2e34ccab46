"""The nightly refresh: every staged delivery, the order features and the reports, in one run.

Each target is loaded on its own. A delivery whose files disagree on their
header is rejected before anything is written, its table stays as it was, and
the other targets are loaded all the same. Every load replaces or merges, so
running again with the same files changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadstar.plans import derive, merge, scorecard, staging
from loadstar.session import work_folder
from loadstar.sinks.tables import publish_version
from loadstar.sources.staging import HeaderMismatchError
from loadstar.sources.warehouse import read_table

SCHEDULE_TABLE = "d_show_schedule"
FEATURE_TABLE = "order_features"
REPORT_TABLE = "report_store"
OUTCOME_TYPE = "target string, status string, rows_before long, rows_after long"


def run_loads(spark: SparkSession, database: str, loads: dict[str, Callable[[str], object]]) -> DataFrame:
    """Run every load and report (target, status, rows_before, rows_after).

    ``loads`` maps a table of ``database`` to a function that loads it, given
    its full name. A load that raises ``HeaderMismatchError`` has status
    'rejected'. Any other error ends the run: it is a fault, not a bad delivery.
    """
    def rows(name: str) -> int:
        return spark.table(name).count() if spark.catalog.tableExists(name) else 0

    outcomes = []
    for target, load in loads.items():
        name = f"{database}.{target}"
        before = rows(name)
        try:
            load(name)
        except HeaderMismatchError:
            outcomes.append((target, "rejected", before, before))
        else:
            outcomes.append((target, "published", before, rows(name)))
    return spark.createDataFrame(outcomes, OUTCOME_TYPE)


def refresh(spark: SparkSession, database: str, root: str, lines: DataFrame, orders: DataFrame,
            reports: DataFrame) -> DataFrame:
    """Refresh the warehouse tables of ``database``, whose files lie in folders under ``root``.

    ``lines`` holds the staged files, ``orders`` the order lines, and
    ``reports`` this run's scorecard reports. All tables but the product
    dimension are created if they do not exist yet.
    """
    return run_loads(spark, database, {
        staging.ACTIVITY_TABLE: lambda name: staging.load_partitions(
            spark, lines, staging.ACTIVITY_TABLE, name, f"{root}/{staging.ACTIVITY_TABLE}", staging.ACTIVITY_SPEC),
        merge.PRODUCT_TABLE: lambda name: merge.merge_staged(spark, lines, name, f"{root}/{merge.PRODUCT_TABLE}"),
        SCHEDULE_TABLE: lambda name: staging.load_partitions(
            spark, lines, SCHEDULE_TABLE, name, f"{root}/{SCHEDULE_TABLE}"),
        FEATURE_TABLE: lambda name: derive.publish_features(spark, orders, name, f"{root}/{FEATURE_TABLE}"),
        REPORT_TABLE: lambda name: scorecard.upsert_store(spark, name, f"{root}/{REPORT_TABLE}", reports),
    })


def publish_stored(spark: SparkSession, base_dir: str, database: str, root: str) -> None:
    """Publish the tables that a folder holds as those of earlier runs."""
    staging.publish_activity(spark, read_table(spark, base_dir, "user_activity"),
                             f"{database}.{staging.ACTIVITY_TABLE}", f"{root}/{staging.ACTIVITY_TABLE}")
    for target, stored in ((merge.PRODUCT_TABLE, "product_dim"), (REPORT_TABLE, "report_store")):
        publish_version(spark, read_table(spark, base_dir, stored), f"{database}.{target}", f"{root}/{target}")


def warehouse_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh a warehouse that starts with the stored tables; one outcome row per target."""
    database, root = f"loadstar_{uuid.uuid4().hex[:12]}", work_folder(spark, "warehouse")
    publish_stored(spark, base_dir, database, root)
    return refresh(spark, database, root, read_table(spark, base_dir, "staged_lines"),
                   read_table(spark, base_dir, "order_lines"), scorecard.scorecard_reports(spark, base_dir))


WAREHOUSE_REFRESH_SQL = f"""
WITH ok AS (SELECT regexp_extract(path, 'stg\\.db/([^/]+)/', 1) AS target,
                   COUNT(DISTINCT regexp_replace(line, '\\r$', '')) = 1 AS ok
            FROM staged_lines WHERE line_no = 0 GROUP BY 1),
loaded AS (SELECT 'd_user_activity' AS target, (SELECT COUNT(*) FROM user_activity) AS rows_before,
                  (SELECT COUNT(*) FROM ({staging.PARTITION_LOAD_SQL})) AS rows_after
           UNION ALL
           SELECT 'd_product_category', (SELECT COUNT(*) FROM product_dim),
                  (SELECT COUNT(*) FROM ({merge.MERGE_LOAD_SQL}))
           UNION ALL
           SELECT 'd_show_schedule', 0, (SELECT COUNT(*) FROM staged_lines WHERE path LIKE 'stg.db/d_show_schedule/%'
                                         AND line_no > 0 AND regexp_replace(line, '\\r$', '') <> ''))
SELECT target, CASE WHEN ok THEN 'published' ELSE 'rejected' END AS status, rows_before,
       CASE WHEN ok THEN rows_after ELSE rows_before END AS rows_after
FROM loaded LEFT JOIN ok USING (target)
UNION ALL
SELECT 'order_features', 'published', 0, COUNT(*) FROM order_lines
UNION ALL
SELECT 'report_store', 'published', (SELECT COUNT(*) FROM report_store), COUNT(*)
FROM (SELECT category, report, selector FROM report_store
      UNION SELECT 'score', report, selector FROM ({scorecard.REPORT_ENTRIES_SQL}))
"""
