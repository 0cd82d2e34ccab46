"""Drill-down jobs over the stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.operators import reports as rp
from loadstar.sources.warehouse import read_table


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_store")


def distinct_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct report categories."""
    return _store(spark, base_dir).select("category").distinct()


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM report_store"


def distinct_reports(spark: SparkSession, base_dir: str, category: str = "score") -> DataFrame:
    """Distinct report names stored under one category."""
    return rp.filter_reports(_store(spark, base_dir), category=category).select("report").distinct()


DISTINCT_REPORTS_SQL = "SELECT DISTINCT report FROM report_store WHERE category = 'score'"


def report_lookup(spark: SparkSession, base_dir: str, category: str = "score",
                  report: str = "channel") -> DataFrame:
    """Selectors and payloads of one report family in one category."""
    return rp.filter_reports(_store(spark, base_dir), category=category, report=report) \
        .select("selector", "data")


REPORT_LOOKUP_SQL = "SELECT selector, data FROM report_store WHERE category = 'score' AND report = 'channel'"


def selector_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored selectors decoded into date, entity group and entity."""
    return rp.selector_pairs(_store(spark, base_dir))


def selector_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored report: its selectors nested as date → entity group → entities."""
    return rp.selector_tree(_store(spark, base_dir))


def jdbc_report_store(spark: SparkSession, url: str, table: str = "report",
                      properties: dict[str, str] | None = None) -> DataFrame:
    """The report store read from the reporting service's database, one task per category."""
    from loadstar.sources.sql import read_jdbc
    predicates = ["category = 'score'", "category <> 'score' OR category IS NULL"]
    return read_jdbc(spark, url, table, properties, predicates)


def report_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report families whose newest stored month lags the newest scorecard month."""
    from loadstar.functions.months import month_from_index, month_index
    from loadstar.functions.text import split_first
    from loadstar.sources import workbook as wb
    headers = wb.headers(read_table(spark, base_dir, "sheet_cells"))
    _, month = split_first("header", "_")
    latest = headers.agg(month_from_index(F.max(month_index(month))).alias("m")).first()["m"]
    return rp.report_freshness(_store(spark, base_dir), latest)
