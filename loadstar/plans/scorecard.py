"""Scorecard jobs: workbook scans, the long monthly series, deltas and reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions import months as mo
from loadstar.functions.text import split_first
from loadstar.operators import reports as rp
from loadstar.operators import scorecard as sc
from loadstar.plans.sqltext import number
from loadstar.session import work_folder
from loadstar.sinks.tables import publish_version
from loadstar.sources import workbook as wb
from loadstar.sources.warehouse import read_table


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sheet_cells")


def _groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "entity_groups")


def workbook_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score-sheet value cells bound to their column headers."""
    return wb.scan_workbooks(_cells(spark, base_dir))


_MONTHS = "[" + ", ".join(f"'{m}'" for m in mo.MONTH_ABBREVIATIONS) + "]"
_MONTH_RE = mo.MONTH_LABEL


def _head(c: str) -> str:
    return f"(CASE WHEN strpos({c}, '_') > 0 THEN substr({c}, 1, strpos({c}, '_') - 1) ELSE {c} END)"


def _rest(c: str) -> str:
    return f"(CASE WHEN strpos({c}, '_') > 0 THEN substr({c}, strpos({c}, '_') + 1) END)"


def _midx(c: str) -> str:
    return (f"(CASE WHEN regexp_matches({c}, '{_MONTH_RE}') THEN "
            f"(2000 + CAST(regexp_extract({c}, '{_MONTH_RE}', 2) AS INTEGER)) * 12 "
            f"+ list_position({_MONTHS}, regexp_extract({c}, '{_MONTH_RE}', 1)) - 1 END)")


def _ym(i: str) -> str:
    return f"(CASE WHEN {i} IS NOT NULL THEN printf('%04d-%02d', {i} // 12, {i} % 12 + 1) END)"


WORKBOOK_CTES = f"""
c AS (SELECT * FROM sheet_cells WHERE sheet = 'score'),
stops AS (SELECT workbook, MIN(col_num) AS stop FROM c
          WHERE row_num = 0 AND col_num >= 2 AND text_value = '_' GROUP BY 1),
h AS (SELECT c.workbook, c.col_num, c.text_value AS header FROM c LEFT JOIN stops s USING (workbook)
      WHERE c.row_num = 0 AND c.col_num >= 2 AND c.text_value IS NOT NULL
        AND (s.stop IS NULL OR c.col_num < s.stop)),
l AS (SELECT workbook, row_num, text_value AS label FROM c
      WHERE row_num >= 3 AND col_num = 1 AND text_value IS NOT NULL),
v AS (SELECT workbook, row_num, col_num,
             CASE WHEN cell_type IN ('numeric', 'formula') THEN num_value
                  WHEN cell_type = 'string' THEN {number('text_value')} END AS value
      FROM c WHERE row_num >= 3 AND col_num >= 2),
ws AS (SELECT v.workbook, v.row_num, v.col_num, h.header AS column_name, l.label, v.value
       FROM v JOIN h USING (workbook, col_num) LEFT JOIN l USING (workbook, row_num)
       WHERE v.value IS NOT NULL),
r AS (SELECT workbook, row_num, column_name, arg_max(value, col_num) AS score,
             arg_max(label, col_num) AS label
      FROM ws WHERE label IS NOT NULL GROUP BY 1, 2, 3),
u AS (SELECT workbook, row_num, {_head('column_name')} AS kpi, {_midx(_rest('column_name'))} AS m,
             {_head('label')} AS entity, {_rest('label')} AS channel, score FROM r),
b AS (SELECT u.*, p.score AS base_pp, d.score AS base_lp
      FROM u LEFT JOIN u p ON p.workbook = u.workbook AND p.row_num = u.row_num AND p.kpi = u.kpi
                           AND p.m = u.m - 1
             LEFT JOIN u d ON d.workbook = u.workbook AND d.row_num = u.row_num AND d.kpi = u.kpi
                           AND d.m = (u.m // 12) * 12 - 1),
g AS (SELECT entity, arg_max(group_name, list_pos) AS entity_group FROM entity_groups GROUP BY 1),
long AS (SELECT b.workbook, b.row_num, b.kpi, {_ym('b.m')} AS date, g.entity_group, b.entity, b.channel,
                b.score, b.score - COALESCE(b.base_pp, 0) AS score_pp,
                b.score - COALESCE(b.base_lp, 0) AS score_lp, b.m, b.base_pp, b.base_lp
         FROM b LEFT JOIN g USING (entity))
"""

WORKBOOK_SCAN_SQL = f"WITH {WORKBOOK_CTES} SELECT workbook, row_num, col_num, column_name, label, value FROM ws"


def unpivot_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per present score-sheet value: entity, channel, kpi, month."""
    return sc.unpivot_scorecard(_cells(spark, base_dir)).drop("_m")


UNPIVOT_SCORECARD_SQL = (f"WITH {WORKBOOK_CTES} SELECT workbook, row_num, kpi, {_ym('m')} AS date, "
                         "entity, channel, score FROM u")


def split_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct row label split into entity and channel."""
    labels = wb.labels(_cells(spark, base_dir)).select("label").distinct()
    entity, channel = sc.split_label(F.col("label"))
    return labels.select("label", entity.alias("entity"), channel.alias("channel"))


SPLIT_LABEL_SQL = (f"WITH {WORKBOOK_CTES} SELECT DISTINCT label, {_head('label')} AS entity, "
                   f"{_rest('label')} AS channel FROM l")


def month_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct header parsed into kpi and month, with its baseline headers."""
    headers = wb.headers(_cells(spark, base_dir)).select("header").distinct()
    kpi, month = split_first(F.col("header"), "_")
    date = mo.month_label(month)
    return headers.select(
        "header", kpi.alias("kpi"), month.alias("month"), date.alias("date"),
        F.when(date.isNotNull(), F.concat(kpi, F.lit("_"), mo.previous_month_label(month))).alias("pp_header"),
        F.when(date.isNotNull(), F.concat(kpi, F.lit("_"), mo.prior_december_label(month))).alias("ly_header"))


def _mlabel(i: str) -> str:
    return (f"(CASE WHEN {i} IS NOT NULL THEN {_MONTHS}[({i}) % 12 + 1] "
            f"|| lpad(CAST((({i}) // 12) % 100 AS VARCHAR), 2, '0') END)")


MONTH_LABEL_SQL = f"""
WITH {WORKBOOK_CTES},
hh AS (SELECT DISTINCT header, {_head('header')} AS kpi, {_rest('header')} AS month FROM h),
hm AS (SELECT *, {_midx('month')} AS m FROM hh)
SELECT header, kpi, month, {_ym('m')} AS date,
       CASE WHEN m IS NOT NULL THEN kpi || '_' || {_mlabel('m - 1')} END AS pp_header,
       CASE WHEN m IS NOT NULL THEN kpi || '_' || {_mlabel('(m // 12) * 12 - 1')} END AS ly_header
FROM hm
"""


def group_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scorecard entity with its configured group (later listing wins)."""
    entities = sc.scorecard_entities(_cells(spark, base_dir))
    return entities.join(sc.entity_groups(_groups(spark, base_dir)), "entity", "left")


GROUP_LOOKUP_SQL = (f"WITH {WORKBOOK_CTES} SELECT e.entity, g.entity_group FROM "
                    f"(SELECT DISTINCT {_head('label')} AS entity FROM l) e LEFT JOIN g USING (entity)")


def entity_group_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities listed under more than one group, and the group that wins."""
    return sc.group_conflicts(_groups(spark, base_dir))


ENTITY_GROUP_CONFLICTS_SQL = """
SELECT entity, list_sort(list_distinct(list(group_name))) AS groups, arg_max(group_name, list_pos) AS winner
FROM entity_groups GROUP BY entity HAVING COUNT(DISTINCT group_name) >= 2
"""


def _long_with_baselines(spark: SparkSession, base_dir: str, lag: int | None = None) -> DataFrame:
    return sc.with_baselines(sc.unpivot_scorecard(_cells(spark, base_dir)), lag)


def prior_period_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each long value's change against the same series one calendar month earlier."""
    long = _long_with_baselines(spark, base_dir)
    return long.select("workbook", "row_num", "kpi", "date", "score", F.col("base_pp").alias("base"),
                       (F.col("score") - F.coalesce("base_pp", F.lit(0.0))).alias("score_pp"))


PRIOR_PERIOD_DELTA_SQL = (f"WITH {WORKBOOK_CTES} SELECT workbook, row_num, kpi, {_ym('m')} AS date, score, "
                          "base_pp AS base, score - COALESCE(base_pp, 0) AS score_pp FROM b")


def prior_year_end_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each long value's change against the series' December of the previous year."""
    long = _long_with_baselines(spark, base_dir)
    return long.select("workbook", "row_num", "kpi", "date", "score", F.col("base_lp").alias("base"),
                       (F.col("score") - F.coalesce("base_lp", F.lit(0.0))).alias("score_lp"))


PRIOR_YEAR_END_DELTA_SQL = (f"WITH {WORKBOOK_CTES} SELECT workbook, row_num, kpi, {_ym('m')} AS date, score, "
                            "base_lp AS base, score - COALESCE(base_lp, 0) AS score_lp FROM b")

CALENDAR_LAG_MONTHS = 3


def calendar_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' value exactly three calendar months back (null across gaps)."""
    long = _long_with_baselines(spark, base_dir, CALENDAR_LAG_MONTHS)
    return long.select("workbook", "row_num", "kpi", "date", "score", "lag_score")


CALENDAR_LAG_SQL = f"""
WITH {WORKBOOK_CTES}
SELECT u.workbook, u.row_num, u.kpi, {_ym('u.m')} AS date, u.score, p.score AS lag_score
FROM u LEFT JOIN u p ON p.workbook = u.workbook AND p.row_num = u.row_num AND p.kpi = u.kpi
                     AND p.m = u.m - {CALENDAR_LAG_MONTHS}
"""


def _long(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.scorecard_long(_cells(spark, base_dir), _groups(spark, base_dir))


def scorecard_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long monthly scorecard with groups and both deltas."""
    return _long(spark, base_dir)


SCORECARD_LONG_SQL = (f"WITH {WORKBOOK_CTES} SELECT workbook, row_num, kpi, date, entity_group, entity, "
                      "channel, score, score_pp, score_lp FROM long")


def overall_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The overall slice: each entity's Total/Total score per month with deltas."""
    long = _long(spark, base_dir)
    return (long.where((F.col("channel") == "Total") & (F.col("kpi") == "Total"))
            .select("workbook", "row_num", "date", "entity_group", "entity", "score", "score_pp", "score_lp"))


OVERALL_REPORT_ROWS_SQL = (f"WITH {WORKBOOK_CTES} SELECT workbook, row_num, date, entity_group, entity, score, "
                           "score_pp, score_lp FROM long WHERE channel = 'Total' AND kpi = 'Total'")


def report_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long rows fanned out into the entries of all five report families."""
    entries = rp.report_entries(_long(spark, base_dir))
    return entries.select("report", "selector", F.array_join("segs", "/").alias("path"),
                          "score", "score_pp", "score_lp")


def _sel() -> str:
    return ("to_json([['date', date], ['entity_group', entity_group], ['entity', entity]])")


REPORT_ENTRIES_SQL = f"""
WITH {WORKBOOK_CTES}
SELECT 'overall' AS report, {_sel()} AS selector, '' AS path, score, score_pp, score_lp
FROM long WHERE channel = 'Total' AND kpi = 'Total'
UNION ALL
SELECT 'channel', {_sel()}, 'channel=' || COALESCE(channel, 'null'), score, NULL, NULL
FROM long WHERE kpi = 'Total'
UNION ALL
SELECT 'kpi', {_sel()}, 'kpi=' || COALESCE(kpi, 'null'), score, NULL, NULL
FROM long WHERE channel = 'Total'
UNION ALL
SELECT 'channel_entity', {_sel()}, 'channel=' || COALESCE(channel, 'null') || '/entity=' || COALESCE(entity, 'null'),
       score, NULL, NULL FROM long WHERE kpi = 'Total'
UNION ALL
SELECT 'kpi_entity', {_sel()}, 'kpi=' || COALESCE(kpi, 'null') || '/entity=' || COALESCE(entity, 'null'),
       score, NULL, NULL FROM long WHERE channel = 'Total'
"""


def scorecard_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (report, selector) of the five families rendered as a JSON tree."""
    return rp.scorecard_reports(_long(spark, base_dir))


def upsert_store(spark: SparkSession, store_name: str, store_root: str, fresh: DataFrame) -> str:
    """Replace stored reports by key with ``fresh`` and publish a new store version.

    The store is created from ``fresh`` when it does not exist yet.
    """
    if spark.catalog.tableExists(store_name):
        merged = rp.upsert_reports(spark.table(store_name), fresh)
    else:
        merged = fresh.select(*rp.STORE_KEY, "data")
    return publish_version(spark, merged, store_name, store_root)


def report_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store this run's scorecard reports in the report store; return the store."""
    root = work_folder(spark, "report_store")
    name = f"loadstar_{uuid.uuid4().hex[:12]}.report_store"
    publish_version(spark, read_table(spark, base_dir, "report_store"), name, root)
    upsert_store(spark, name, root, rp.scorecard_reports(_long(spark, base_dir)))
    return spark.table(name).select(*rp.STORE_KEY, "data")


def report_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores that this run's reports change, add or drop inside reports already stored."""
    return rp.restatements(read_table(spark, base_dir, "report_store"), scorecard_reports(spark, base_dir))


def series_uniqueness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series values found on more than one sheet row."""
    long = sc.unpivot_scorecard(_cells(spark, base_dir))
    return sc.series_uniqueness(long)


SERIES_UNIQUENESS_CHECK_SQL = f"""
WITH {WORKBOOK_CTES}
SELECT entity, channel, kpi, {_ym('m')} AS date, COUNT(*) AS copies, COUNT(DISTINCT workbook) AS workbooks,
       MIN(score) <> MAX(score) AS differ
FROM u GROUP BY entity, channel, kpi, m HAVING COUNT(DISTINCT (workbook, row_num)) > 1
"""


def score_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's score for every series from a linear trend over its history."""
    long = sc.unpivot_scorecard(_cells(spark, base_dir))
    return sc.score_forecast(long)
