"""Daily figures on active users: who comes back, and who buys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstar.operators import visitors as vs
from loadstar.plans.staging import PARTITION_LOAD_SQL, loaded_activity
from loadstar.session import work_folder
from loadstar.sources.warehouse import read_table, table_path
from loadstar.streaming.visits import collect_visits, stored_visits


def activity_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: active users, and how many of them are active again within a week."""
    return vs.retention(loaded_activity(spark, base_dir))


def visit_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: active users, and how many of them paid for an order that day."""
    return vs.conversion(loaded_activity(spark, base_dir), read_table(spark, base_dir, "order_lines"))


def _day(text: str) -> str:
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}') "
            f"THEN TRY_CAST(replace({text}, '/', '-') AS DATE) END)")


_ACTIVE = f"""
active AS (SELECT DISTINCT user_id, {_day('p_date')} AS day FROM ({PARTITION_LOAD_SQL})
           WHERE {_day('p_date')} IS NOT NULL)
"""

ACTIVITY_RETENTION_SQL = f"""
WITH {_ACTIVE}
SELECT a.day, COUNT(DISTINCT a.user_id) AS users, COUNT(DISTINCT b.user_id) AS returned
FROM active a LEFT JOIN active b ON a.user_id = b.user_id AND b.day BETWEEN a.day + 1 AND a.day + 7
GROUP BY a.day
"""

VISIT_CONVERSION_SQL = f"""
WITH {_ACTIVE},
paid AS (SELECT DISTINCT user_id, {_day('substr(pay_date, 1, 10)')} AS day FROM order_lines)
SELECT a.day, COUNT(DISTINCT a.user_id) AS users, COUNT(DISTINCT p.user_id) AS buyers,
       COUNT(DISTINCT p.user_id) / NULLIF(COUNT(DISTINCT a.user_id), 0) AS conversion
FROM active a LEFT JOIN paid p ON a.user_id = p.user_id AND a.day = p.day
GROUP BY a.day
"""


def activity_from_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits and time stayed per user and day, from the event table read as a stream."""
    root = work_folder(spark, "visits")
    # Streams read a folder or a pattern, and a table may be a single file; braces make its exact name a pattern.
    collect_visits(spark, table_path(base_dir, "{events}"), f"{root}/pieces", f"{root}/checkpoint")
    return stored_visits(spark, f"{root}/pieces")


ACTIVITY_FROM_EVENTS_SQL = """
WITH e AS (SELECT user_id, ts, COALESCE(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true)
                  AS starts
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT user_id, ts, SUM(starts::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM e),
s AS (SELECT user_id, MIN(ts) AS began, MAX(ts) AS ended FROM v GROUP BY user_id, visit)
SELECT user_id, began::DATE AS day, COUNT(*) AS visits, SUM(epoch_us(ended) - epoch_us(began)) / 1e6 AS stay_seconds
FROM s GROUP BY 1, 2
"""
