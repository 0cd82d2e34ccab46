"""Incremental loads equal their batch counterparts and survive restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from loadstar.plans import staging as stp
from loadstar.plans.derive import FEATURE_SCHEMA
from loadstar.operators import derive as dv
from loadstar.sinks.tables import overwrite_partitions, publish_version, register_table
from loadstar.sources.warehouse import read_table
from loadstar.streaming import incremental as inc

from conftest import as_bag


def land(lines, landing, paths):
    lines.where(F.col("path").isin(paths)).coalesce(1).write.mode("append").parquet(landing)


def test_incremental_partition_load_equals_batch(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, base, "staged_lines").where(F.col("path").startswith("stg.db/d_user_activity/"))
    paths = [r["path"] for r in lines.groupBy("path").agg(F.max("file_mtime").alias("m")).orderBy("m", "path").collect()]
    stored = read_table(spark, base, "user_activity")
    table = str(tmp_path / "table")
    overwrite_partitions(stored, table, ["p_date"])
    register_table(spark, "loadstar_test_stream.activity", table, stored, ["p_date"])
    args = dict(landing=str(tmp_path / "landing"), staged_table="d_user_activity",
                table_name="loadstar_test_stream.activity", path=table, history=str(tmp_path / "history"),
                checkpoint=str(tmp_path / "ckpt"), spec=stp.ACTIVITY_SPEC, files_per_batch=2)
    half = len(paths) // 2
    land(lines, args["landing"], paths[:half])
    inc.incremental_partition_load(spark, **args)
    inc.incremental_partition_load(spark, **args)
    land(lines, args["landing"], paths[half:])
    inc.incremental_partition_load(spark, **args)
    spark.catalog.refreshTable("loadstar_test_stream.activity")
    got = spark.table("loadstar_test_stream.activity").select("prt_path", *stp.ACTIVITY_COLUMNS, "p_date")
    batch = stp.partition_load(spark, base)
    assert as_bag(got.collect()) == as_bag(batch.collect())


def test_incremental_derive_appends_once(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    orders = read_table(spark, base, "order_lines")
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = ", ".join(f"`{c}` STRING" for c in orders.columns)
    tagged = orders.withColumn("_a", F.pmod(F.xxhash64(*orders.columns), F.lit(3)))
    for n in range(3):
        tagged.where(F.col("_a") == n).drop("_a").coalesce(1).write.mode("append").parquet(landing)
        inc.incremental_derive(spark, landing, schema, out, ckpt, files_per_batch=1)
    inc.incremental_derive(spark, landing, schema, out, ckpt, files_per_batch=1)
    got = spark.read.schema(FEATURE_SCHEMA + ", p_date STRING").json(out).drop("p_date")
    assert as_bag(got.collect()) == as_bag(dv.discount_features(orders).collect())


def test_incremental_merge_keeps_ids_gap_free(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, base, "staged_lines").where(F.col("path").startswith("stg.db/d_product_category/"))
    stored = read_table(spark, base, "product_dim")
    name = "loadstar_test_stream.products"
    publish_version(spark, stored, name, str(tmp_path / "dim"))
    paths = [r["path"] for r in lines.select("path").distinct().orderBy("path").collect()]
    args = dict(landing=str(tmp_path / "landing"), staged_table="d_product_category", table_name=name,
                table_root=str(tmp_path / "dim"), checkpoint=str(tmp_path / "ckpt"), key_columns=["barcode"],
                files_per_batch=1)
    for chunk in (paths[: len(paths) // 2], paths[len(paths) // 2:]):
        if chunk:
            land(lines, args["landing"], chunk)
            inc.incremental_merge_load(spark, **args)
    spark.catalog.refreshTable(name)
    merged = spark.table(name)
    before = {r["dw_id"]: r["barcode"] for r in stored.collect()}
    after = {r["dw_id"]: r["barcode"] for r in merged.collect()}
    assert set(before) <= set(after)
    top = max(before)
    new_ids = sorted(i for i in after if i > top)
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))
    from loadstar.plans.merge import merge_load
    batch = merge_load(spark, base)
    assert merged.count() == batch.count() == len(after)
    assert {r["barcode"] or "" for r in merged.collect()} == {r["barcode"] or "" for r in batch.collect()}


def test_incremental_load_rejects_a_differing_header(spark, tmp_path):
    t = dt.datetime(2016, 12, 1)
    schema = "path string, line_no int, line string, file_mtime timestamp_ntz"
    # Made-up staged files for the test; the second one arrives with another header.
    good = spark.createDataFrame([("stg.db/act/a.csv", 0, "user_id,day", t), ("stg.db/act/a.csv", 1, "u1,2016-12-01", t)],
                                 schema)
    bad = spark.createDataFrame([("stg.db/act/b.csv", 0, "user,day", t), ("stg.db/act/b.csv", 1, "u2,2016-12-02", t)],
                                schema)
    landing = str(tmp_path / "landing")
    args = dict(landing=landing, staged_table="act", table_name="loadstar_test_stream.header_rule",
                path=str(tmp_path / "t"), history=str(tmp_path / "h"), checkpoint=str(tmp_path / "c"),
                spec=(("p_date", 1),))
    good.coalesce(1).write.mode("append").parquet(landing)
    inc.incremental_partition_load(spark, **args)
    assert [tuple(r) for r in spark.table("loadstar_test_stream.header_rule").collect()] == [
        ("p_date=2016-12-01", "u1", "2016-12-01", "2016-12-01")]
    bad.coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(Exception):
        inc.incremental_partition_load(spark, **args)
    spark.catalog.refreshTable("loadstar_test_stream.header_rule")
    assert spark.table("loadstar_test_stream.header_rule").count() == 1


def test_incremental_merge_rejects_reordered_columns(spark, tmp_path):
    t = dt.datetime(2016, 12, 1)
    schema = "path string, line_no int, line string, file_mtime timestamp_ntz"
    # Made-up staged files for the test; the second one names the same columns in another order.
    files = [("a", "barcode,category,updated_at", "b1,shoes,1"), ("b", "category,barcode,updated_at", "hats,b2,2")]
    name = "loadstar_test_stream.merge_header_rule"
    stored = spark.createDataFrame([("", 1, "b0", "bags", "0")],
                                   "prt_path string, dw_id long, barcode string, category string, updated_at string")
    publish_version(spark, stored, name, str(tmp_path / "dim"))
    args = dict(landing=str(tmp_path / "landing"), staged_table="dim", table_name=name, table_root=str(tmp_path / "dim"),
                checkpoint=str(tmp_path / "c"), key_columns=["barcode"])

    def arrive(file, header, line):
        rows = [(f"stg.db/dim/{file}.csv", i, text, t) for i, text in enumerate((header, line))]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(args["landing"])
        inc.incremental_merge_load(spark, **args)

    arrive(*files[0])
    with pytest.raises(Exception, match="differing headers"):
        arrive(*files[1])
    spark.catalog.refreshTable(name)
    assert sorted(r["barcode"] for r in spark.table(name).collect()) == ["b0", "b1"]
