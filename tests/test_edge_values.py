"""Hand-written rows with values that are rare in stored tables."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from loadstar.functions.text import json_string
from loadstar.operators import merge, orders, scorecard
from loadstar.sinks.delimited import read_delimited_lines, write_delimited

ORDER = "prt_path string, barcode string, quantity string, price string"


def test_sales_keep_tiny_products_and_huge_quantities(spark):
    lines = [("p_date=2016-06-01", "a", "0.0001", "0.001")] * 1000 + [("p_date=2016-06-01", "b", "1e30", None)]
    df = spark.createDataFrame(lines, ORDER)
    dim = spark.createDataFrame([(1, "a", "tea"), (2, "b", "rice")], "dw_id long, barcode string, category string")
    got = {r["category"]: (r["lines"], r["quantity"], r["gross"]) for r in orders.category_daily_sales(df, dim).collect()}
    assert got == {"tea": (1000, pytest.approx(0.1), pytest.approx(0.0001)), "rice": (1, 1e30, 0.0)}
    assert [r["barcode"] for r in orders.top_barcodes_by_quantity(df).collect()] == ["b", "a"]


def test_json_text_keeps_line_separators(spark):
    texts = ["a\u0085b", "c d", 'q"]', ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_string("t").alias("j")).collect()
    assert all(json.loads(r["j"]) == r["t"] for r in rows)


def test_series_repeated_within_one_row_is_no_conflict(spark):
    rows = [("w", 3, "e", "c", "k", "2016-01", 1.0), ("w", 3, "e", "c", "k", "2016-01", 2.0),
            ("w", 3, "e", "c", "z", "2016-01", 1.0), ("w", 4, "e", "c", "z", "2016-01", 1.0)]
    long = spark.createDataFrame(rows, "workbook string, row_num int, entity string, channel string, kpi string, date string, score double")
    assert [(r["kpi"], r["copies"], r["workbooks"], r["differ"]) for r in scorecard.series_uniqueness(long).collect()] == [("z", 2, 1, False)]


def test_delimited_fields_keep_carriage_returns(spark, tmp_path):
    write_delimited(spark.createDataFrame([("a\rb", "c")], "x string, y string"), str(tmp_path / "t"), ["x", "y"])
    assert [r["line"] for r in read_delimited_lines(spark, str(tmp_path / "t")).collect()] == ["a\rb\x01c"]


def test_merge_refuses_to_lose_a_stored_column(spark):
    stored = spark.createDataFrame([("", 1, "b1", "x")], "prt_path string, dw_id long, barcode string, brand string")
    staged = spark.createDataFrame([("b1",)], "barcode string").withColumn(merge.KEY, F.col("barcode"))
    with pytest.raises(ValueError, match="brand"):
        merge.merge_dimension(stored, staged, ["barcode"], ["barcode"])
