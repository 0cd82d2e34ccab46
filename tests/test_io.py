"""Round trips through the text writers and readers, and real file listings."""

from __future__ import annotations

import os


from pyspark.sql import functions as F

from loadstar.functions import epoch_millis_text
from loadstar.sinks.delimited import read_delimited_lines, write_delimited
from loadstar.sources.delimited import read_delimited
from loadstar.sources.files import list_files
from loadstar.sources.sql import run_sql, table_scan


def test_delimited_round_trip_by_position(spark, tmp_path):
    df = spark.createDataFrame([("2016-09-01", "u1", "Xi'an, West", None, " 3 "), ("2016/09/02", "u2", "", "x", "4")],
                               "p_date string, user_id string, city string, platform string, visits string")
    path = str(tmp_path / "text")
    write_delimited(df, path, ["user_id", "city", "platform", "visits"], ["p_date"])
    lines = sorted(tuple(r) for r in read_delimited_lines(spark, path, ["p_date"]).collect())
    assert lines == [("p_date=2016-09-01", "u1\x01Xi'an, West\x01\x01 3 "), ("p_date=2016/09/02", "u2\x01\x01x\x014")]
    back = read_delimited(spark, path, ["user_id", "city", "platform", "visits"], ["p_date"])
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("u1", "Xi'an, West", "", " 3 ", "2016-09-01"), ("u2", "", "x", "4", "2016/09/02")]


def test_list_files_reads_only_metadata(spark, tmp_path):
    (tmp_path / "d" / "p=1").mkdir(parents=True)
    (tmp_path / "d" / "p=1" / "a.csv").write_text("h\n1\n")
    (tmp_path / "d" / "b.csv").write_text("h\n")
    rows = {os.path.basename(r["path"]): (r["length"], r["directory"].rsplit("/", 1)[-1])
            for r in list_files(spark, str(tmp_path / "d")).collect()}
    assert rows == {"a.csv": (4, "p=1"), "b.csv": (2, "d")}


def test_epoch_millis_text(spark):
    df = spark.createDataFrame([(1475229623000,), (0,)], "ms bigint")
    assert [r[0] for r in df.select(epoch_millis_text("ms")).collect()] == ["2016-09-30T10:00:23", "1970-01-01T00:00:00"]


def test_sql_with_named_parameters(spark):
    df = spark.createDataFrame([("score", "kpi"), ("score_draft", "kpi"), ("score", "x'); DROP")],
                               "category string, report string")
    out = run_sql(spark, "SELECT report FROM store WHERE category = :c ORDER BY report", {"store": df}, {"c": "score"})
    assert [r[0] for r in out.collect()] == ["kpi", "x'); DROP"]
    assert table_scan(spark, "store").count() == 3
    assert run_sql(spark, "SELECT CAST(NULL AS STRING) AS v").first()["v"] is None


def test_staged_lines_from_real_files(spark, tmp_path):
    from loadstar.sources.staging import read_staged_table, staged_lines_from_files
    folder = tmp_path / "wh" / "stg.db" / "act" / "2016-09-02"
    folder.mkdir(parents=True)
    # Made-up staged files for the test, one with CRLF endings and a quoted comma.
    (tmp_path / "wh" / "stg.db" / "act" / "a.csv").write_bytes(b"user_id,day,,visits\nu1,2016-09-01,x,3\n")
    (folder / "b.csv").write_bytes(b'user_id,day,,visits\r\nu3,2016-09-02,"y,z",5\r\n\r\nu4,2016-09-02,,\r\n')
    lines = staged_lines_from_files(spark, str(tmp_path / "wh"))
    got = sorted((r["path"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [("stg.db/act/2016-09-02/b.csv", 0, "user_id,day,,visits"),
                   ("stg.db/act/2016-09-02/b.csv", 1, 'u3,2016-09-02,"y,z",5'),
                   ("stg.db/act/2016-09-02/b.csv", 2, ""),
                   ("stg.db/act/2016-09-02/b.csv", 3, "u4,2016-09-02,,"),
                   ("stg.db/act/a.csv", 0, "user_id,day,,visits"), ("stg.db/act/a.csv", 1, "u1,2016-09-01,x,3")]
    parsed = sorted(tuple(r)[2:] for r in read_staged_table(lines, "act").collect())
    assert parsed == [("u1", "2016-09-01", "x", "3"), ("u3", "2016-09-02", "y,z", "5"),
                      ("u4", "2016-09-02", None, None)]


def test_staged_line_numbers_span_splits(spark, tmp_path):
    from loadstar.sources.staging import staged_lines_from_files
    folder = tmp_path / "wh" / "stg.db" / "big"
    folder.mkdir(parents=True)
    body = "".join(f"line-{i:06d}\n" for i in range(20000))
    (folder / "f.csv").write_text("h\n" + body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = staged_lines_from_files(spark, str(tmp_path / "wh"))
        got = {r["line_no"]: r["line"] for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got[0] == "h" and len(got) == 20001
    assert all(got[i + 1] == f"line-{i:06d}" for i in range(20000))


def test_derive_from_stored_text_table(spark, data_dir, tmp_path):
    from loadstar.operators.derive import discount_features
    from loadstar.operators.orders import ORDER_FIELDS
    from loadstar.sources.warehouse import read_table
    orders = read_table(spark, os.path.join(data_dir, "sf0.001"), "order_lines")
    # Text cannot mark a null, so the text table equals the stored one with nulls written as ''.
    complete = orders.fillna("")
    with_day = complete.withColumn("p_date", F.substring("prt_path", 8, 10))
    path = str(tmp_path / "orders_text")
    write_delimited(with_day, path, ORDER_FIELDS, ["p_date"])
    text_orders = read_delimited(spark, path, ORDER_FIELDS, ["p_date"]).drop("p_date")
    got = sorted(map(tuple, discount_features(text_orders).collect()), key=repr)
    assert len(got) == orders.count()
    assert got == sorted(map(tuple, discount_features(complete).collect()), key=repr)
