"""Staged CSV parsing, header rules and partition loads (golden cases)."""

from __future__ import annotations

import datetime as dt

import pytest

from loadstar.plans.staging import activity_summary, load_partitions
from loadstar.sinks.tables import overwrite_partitions, register_table
from loadstar.sources import staging as st

MTIME = dt.datetime(2016, 9, 3, 10, 0, 0)


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(path, i, line, MTIME) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, line string, file_mtime timestamp_ntz")


def test_csv_golden_case(spark):
    # Made-up staged files for the test: CRLF endings, a quoted comma, an empty and a short line.
    files = {
        "stg.db/t/a.csv": ["user_id,day,,visits", "u1,2016-09-01,x,3", "u2,2016-09-02,y,"],
        "stg.db/t/sub/b.csv": ["user_id,day,,visits\r", 'u3,2016-09-02,"y,z",5\r', "", "u4"],
    }
    parsed = st.read_staged_table(lines_df(spark, files), "t")
    assert parsed.columns == ["path", "line_no", "user_id", "day", "X_3", "visits"]
    got = sorted(tuple(r)[2:] for r in parsed.collect())
    assert got == [("u1", "2016-09-01", "x", "3"), ("u2", "2016-09-02", "y", None),
                   ("u3", "2016-09-02", "y,z", "5"), ("u4", None, None, None)]


def test_quotes_unicode_and_extra_fields(spark):
    files = {"stg.db/t/a.csv": ["a,b", '"Xi\'an, West",Ōmiya', 'x,"say ""hi""",extra,more']}
    got = [tuple(r)[2:] for r in st.read_staged_table(lines_df(spark, files), "t").orderBy("line_no").collect()]
    assert got == [("Xi'an, West", "Ōmiya"), ("x", 'say "hi"')]


def test_header_mismatch_and_empty_fail(spark):
    files = {"stg.db/t/a.csv": ["a,b", "1,2"], "stg.db/t/b.csv": ["a,c", "3,4"]}
    with pytest.raises(st.HeaderMismatchError):
        st.read_staged_table(lines_df(spark, files), "t")
    with pytest.raises(st.HeaderMismatchError):
        st.read_staged_table(lines_df(spark, files), "missing")


def test_header_columns_blank_names(spark):
    df = st.header_columns(lines_df(spark, {"stg.db/t/a.csv": ["a,,B c,"]}))
    assert [tuple(r)[2:] for r in df.orderBy("position").collect()] == [
        (1, "a"), (2, "X_2"), (3, "B c"), (4, "X_4")]


def test_partition_load_replaces_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "activity")
    name = "loadstar_test_stage.activity"
    first = {"stg.db/act/a.csv": ["user_id,day,,visits", "u1,2016-09-01,x,3", "u2,2016-09-02,y,"],
             "stg.db/act/sub/b.csv": ["user_id,day,,visits", 'u3,2016-09-02,"y,z",5']}
    spec = (("p_date", 1),)
    load_partitions(spark, lines_df(spark, first), "act", name, path, spec)
    got = sorted(tuple(r) for r in spark.table(name).collect())
    assert got == [("p_date=2016-09-01", "u1", "2016-09-01", "x", "3", "2016-09-01"),
                   ("p_date=2016-09-02", "u2", "2016-09-02", "y", None, "2016-09-02"),
                   ("p_date=2016-09-02", "u3", "2016-09-02", "y,z", "5", "2016-09-02")]
    second = {"stg.db/act/c.csv": ["user_id,day,,visits", "u9,2016-09-02,q,1", "u8,,r,2"]}
    load_partitions(spark, lines_df(spark, second), "act", name, path, spec)
    load_partitions(spark, lines_df(spark, second), "act", name, path, spec)
    got = sorted((tuple(r) for r in spark.table(name).collect()), key=repr)
    assert got == sorted([("p_date=2016-09-01", "u1", "2016-09-01", "x", "3", "2016-09-01"),
                          ("p_date=2016-09-02", "u9", "2016-09-02", "q", "1", "2016-09-02"),
                          ("", "u8", None, "r", "2", None)], key=repr)
    summary = {r["p_date"]: tuple(r)[1:] for r in activity_summary(spark.table(name)).collect()}
    assert summary == {"2016-09-01": (1, 1, 3), "2016-09-02": (1, 1, 1), None: (1, 1, 2)}


def test_partition_values_with_slash_round_trip(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([("p_date=2016/06/03", "a", "2016/06/03"), ("p_date=x", "b", "x")],
                               "prt_path string, v string, p_date string")
    overwrite_partitions(df, path, ["p_date"])
    register_table(spark, "loadstar_test_stage.slashes", path, df, ["p_date"])
    assert sorted(tuple(r) for r in spark.table("loadstar_test_stage.slashes").collect()) == sorted(
        tuple(r) for r in df.collect())
