"""Scorecard workbooks held as one row per non-blank cell.

The cells table carries ``workbook``, ``sheet``, ``row_num``, ``col_num``
(0-based), ``cell_type`` (string, numeric, formula), ``text_value`` and
``num_value`` (a formula's cached value). On the score sheet, row 0 holds
``<kpi>_<MMMyy>`` headers from column 2 up to a cell reading ``_``; rows 1-2
hold weights and targets; data rows start at row 3 with a local-language
label in column 0 and ``<entity>_<channel>`` in column 1.

Cells are bound to headers by column index with joins keyed on
(workbook, col_num) and (workbook, row_num), so a workbook's cells never
need to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.functions.numbers import parse_number

SCORE_SHEET = "score"
FIRST_DATA_ROW = 3
FIRST_VALUE_COLUMN = 2
LABEL_COLUMN = 1
HEADER_END = "_"


def sheet(cells: DataFrame, name: str = SCORE_SHEET) -> DataFrame:
    return cells.where(F.col("sheet") == name)


def headers(cells: DataFrame, name: str = SCORE_SHEET) -> DataFrame:
    """Header cells: row 0 from column 2 up to, not including, the first '_'.

    Returns workbook, col_num, header. The stop column is a per-workbook
    minimum, computed by a small aggregate and joined back.
    """
    row0 = sheet(cells, name).where((F.col("row_num") == 0) & (F.col("col_num") >= FIRST_VALUE_COLUMN))
    stops = (row0.where(F.col("text_value") == HEADER_END)
             .groupBy("workbook").agg(F.min("col_num").alias("_stop")))
    return (row0.where(F.col("text_value").isNotNull())
            .join(stops, "workbook", "left")
            .where(F.col("_stop").isNull() | (F.col("col_num") < F.col("_stop")))
            .select("workbook", "col_num", F.col("text_value").alias("header")))


def labels(cells: DataFrame, name: str = SCORE_SHEET) -> DataFrame:
    """Row labels: the text of column 1 in data rows (workbook, row_num, label)."""
    return (sheet(cells, name)
            .where((F.col("row_num") >= FIRST_DATA_ROW) & (F.col("col_num") == LABEL_COLUMN)
                   & F.col("text_value").isNotNull())
            .select("workbook", "row_num", F.col("text_value").alias("label")))


def cell_value(cells: DataFrame) -> DataFrame:
    """Adds ``value``: numbers and cached formula values as they are, string
    cells read as trimmed numbers; null when a cell holds no number."""
    return cells.withColumn(
        "value",
        F.when(F.col("cell_type").isin("numeric", "formula"), F.col("num_value"))
        .when(F.col("cell_type") == "string", parse_number("text_value")))


def scan_workbooks(cells: DataFrame, name: str = SCORE_SHEET) -> DataFrame:
    """Value cells bound to their column headers by column index.

    One row per data cell (row >= 3) under a header that holds a number;
    repeated headers give separate rows. The label is null when the row has
    none.
    """
    data = cell_value(sheet(cells, name).where(
        (F.col("row_num") >= FIRST_DATA_ROW) & (F.col("col_num") >= FIRST_VALUE_COLUMN)))
    return (data.where(F.col("value").isNotNull())
            .join(headers(cells, name), ["workbook", "col_num"])
            .join(labels(cells, name), ["workbook", "row_num"], "left")
            .select("workbook", "row_num", "col_num", F.col("header").alias("column_name"),
                    "label", "value"))
