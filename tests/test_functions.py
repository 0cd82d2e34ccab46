"""Column helpers on small hand-built rows, odd values included."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadstar.functions import (
    join_fields, month_label, parse_number, parse_whole_number, partition_path, previous_month_label,
    prior_december_label, split_first, timestamp_text,
)


def test_parse_number(spark):
    texts = ["0", "0.0", "0.00", "2.0", "-1", " 59.90 ", "1e3", "+3", ".5", "N/A", "¥59.90",
             "1,299.00", "", "   ", None, "0x10", "1d", "NaN", "Infinity"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = dict(df.select("s", parse_number("s").alias("n")).collect())
    assert got["0"] == 0.0 and got["0.00"] == 0.0 and got["2.0"] == 2.0 and got["-1"] == -1.0
    assert got[" 59.90 "] == 59.90 and got["1e3"] == 1000.0 and got["+3"] == 3.0 and got[".5"] == 0.5
    for bad in ["N/A", "¥59.90", "1,299.00", "", "   ", None, "0x10", "1d", "NaN", "Infinity"]:
        assert got[bad] is None, bad


def test_parse_whole_number(spark):
    df = spark.createDataFrame([(t,) for t in [" 3 ", "-2", "2.5", "x", "", None, "99999999999999999999"]],
                               "s string")
    got = [r[0] for r in df.select(parse_whole_number("s")).collect()]
    assert got == [3, -2, None, None, None, None, None]


def test_split_first_keeps_rest_whole(spark):
    df = spark.createDataFrame([("E1_Modern_Trade",), ("Subtotal",), ("_Total",), ("",), (None,)], "s string")
    head, rest = split_first("s")
    got = [tuple(r) for r in df.select(head, rest).collect()]
    assert got == [("E1", "Modern_Trade"), ("Subtotal", None), ("", "Total"), ("", None), (None, None)]


def test_month_labels(spark):
    df = spark.createDataFrame([("Sep16",), ("Jan16",), ("Dec15",), ("SEP16",), ("Sept16",), ("Jan00",)],
                               "m string")
    got = [tuple(r) for r in df.select(month_label("m"), previous_month_label("m"),
                                       prior_december_label("m")).collect()]
    assert got == [("2016-09", "Aug16", "Dec15"), ("2016-01", "Dec15", "Dec15"),
                   ("2015-12", "Nov15", "Dec14"), (None, None, None), (None, None, None),
                   ("2000-01", "Dec99", "Dec99")]


def test_partition_path_and_join_fields(spark):
    df = spark.createDataFrame([("2016-09-01", "a", None), (None, "b", "c")], "d string, x string, y string")
    got = [tuple(r) for r in df.select(
        partition_path([("p_date", F.col("d"))]), partition_path([("p_date", F.col("d")), ("x", F.col("x"))]),
        partition_path([]), join_fields(["x", "y", "d"], "\x01")).collect()]
    assert got[0] == ("p_date=2016-09-01", "p_date=2016-09-01/x=a", "", "a\x01\x012016-09-01")
    assert got[1] == ("", "", "", "b\x01c\x01")


def test_timestamp_text(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2016-10-30 10:00:23.5' AS t")
    assert df.select(timestamp_text("t")).first()[0] == "2016-10-30T10:00:23"
