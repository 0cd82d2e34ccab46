"""Scorecard unpivot, deltas, report trees and the report store (golden cases)."""

from __future__ import annotations

import json
import os

import numpy as np
from loadstar.operators import scorecard as sc

CELL_SCHEMA = ("workbook string, sheet string, row_num int, col_num int, cell_type string, "
               "text_value string, num_value double")


def cells(spark):
    # A made-up score sheet for the test, with a text number, "n/a" and a cell past the "_" end marker.
    wb = "book.xlsm"
    rows = []
    for col, head in enumerate(["Total_Dec15", "Total_Jan16", "Total_Mar16", "Total_Apr16", "_", "Total_May16"], 2):
        rows.append((wb, "score", 0, col, "string", head, None))
    rows += [(wb, "score", 1, 2, "numeric", None, 0.5), (wb, "score", 2, 2, "numeric", None, 90.0)]
    rows += [(wb, "score", 3, 0, "string", "本地", None), (wb, "score", 3, 1, "string", "E1_Total", None)]
    for col, v in zip([2, 3, 4], [70.0, 75.0, 80.0]):
        rows.append((wb, "score", 3, col, "numeric", None, v))
    rows.append((wb, "score", 3, 5, "formula", "=AVERAGE(A1:A2)", 78.0))
    rows.append((wb, "score", 3, 7, "numeric", None, 99.0))
    rows += [(wb, "score", 4, 1, "string", "E1_Retail", None), (wb, "score", 4, 5, "string", " 40 ", None),
             (wb, "score", 4, 3, "string", "n/a", None)]
    rows += [(wb, "score", 5, 1, "string", "E9_Total", None), (wb, "score", 5, 5, "numeric", None, 10.0)]
    rows += [(wb, "notes", 3, 1, "string", "E1_Total", None), (wb, "notes", 3, 2, "numeric", None, 1.0)]
    return spark.createDataFrame(rows, CELL_SCHEMA)


def groups(spark):
    return spark.createDataFrame([("G0", "E1", 0), ("G1", "E1", 3)], "group_name string, entity string, list_pos bigint")


def test_long_golden(spark):
    got = sorted((tuple(r)[3:] for r in sc.scorecard_long(cells(spark), groups(spark)).collect()), key=repr)
    expected = [("2015-12", "G1", "E1", "Total", 70.0, 70.0, 70.0), ("2016-01", "G1", "E1", "Total", 75.0, 5.0, 5.0),
                ("2016-03", "G1", "E1", "Total", 80.0, 80.0, 10.0), ("2016-04", "G1", "E1", "Total", 78.0, -2.0, 8.0),
                ("2016-04", "G1", "E1", "Retail", 40.0, 40.0, 40.0), ("2016-04", None, "E9", "Total", 10.0, 10.0, 10.0)]
    assert got == sorted(expected, key=repr)


def test_repeated_header_rightmost_wins(spark):
    df = cells(spark).union(spark.createDataFrame(
        [("book.xlsm", "score", 0, 6, "string", "Total_Apr16", None),
         ("book.xlsm", "score", 3, 6, "numeric", None, 77.0)], CELL_SCHEMA)) \
        .where("NOT (row_num = 0 AND col_num = 6 AND text_value = '_')")
    long = {(r["row_num"], r["date"]): r["score"] for r in sc.unpivot_scorecard(df).collect()}
    assert long[(3, "2016-04")] == 77.0 and long[(4, "2016-04")] == 40.0


def build_tree(entries):
    trees = {}
    for report, selector, path, item in entries:
        node = trees.setdefault((report, selector), {})
        for seg in path:
            node = node.setdefault(seg, {})
        node.setdefault("items", []).append(item)
    for t in trees.values():
        stack = [t]
        while stack:
            n = stack.pop()
            if "items" in n:
                n["items"].sort(key=lambda x: json.dumps(x, sort_keys=True))
            stack += [v for k, v in n.items() if k != "items"]
    return trees


def test_forecast_matches_least_squares(spark):
    long = sc.unpivot_scorecard(cells(spark))
    got = {(r["row_num"], r["kpi"]): r for r in sc.score_forecast(long).collect()}
    xs = np.array([2015 * 12 + 11, 2016 * 12 + 0, 2016 * 12 + 2, 2016 * 12 + 3], dtype=float)
    slope, intercept = np.polyfit(xs, [70, 75, 80, 78], 1)
    r = got[(3, "Total")]
    assert r["forecast_date"] == "2016-05" and r["months"] == 4
    assert abs(r["forecast"] - (intercept + slope * (2016 * 12 + 4))) < 1e-6
    assert got[(5, "Total")]["forecast"] == 10.0


def test_missing_baselines_can_stay_unknown(spark):
    long = sc.scorecard_long(cells(spark), groups(spark), missing_baseline=None)
    got = {(r["date"], r["channel"]): (r["score_pp"], r["score_lp"]) for r in long.where("entity = 'E1'").collect()}
    assert got == {("2015-12", "Total"): (None, None), ("2016-01", "Total"): (5.0, 5.0), ("2016-03", "Total"): (None, 10.0),
                   ("2016-04", "Total"): (-2.0, 8.0), ("2016-04", "Retail"): (None, None)}
