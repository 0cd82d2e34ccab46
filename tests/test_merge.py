"""Keyed-dimension merges: golden case, re-runs, empty targets, id numbering."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from loadstar.operators import merge as mg
from loadstar.plans.merge import merge_staged
from loadstar.sinks.tables import publish_version

HEADER = "barcode,category,sub_category,brand,spec,updated_at"
DIM_SCHEMA = ("prt_path string, dw_id bigint, barcode string, category string, sub_category string, "
              "brand string, spec string, updated_at string")


def staged(spark, files):
    t = dt.datetime(2016, 12, 1)
    rows = [(p, i, line, t) for p, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, line string, file_mtime timestamp_ntz")


def dim_table(spark, tmp_path, rows):
    name = f"loadstar_test_merge_{uuid.uuid4().hex[:8]}.dim"
    root = str(tmp_path / "dim")
    publish_version(spark, spark.createDataFrame(rows, DIM_SCHEMA), name, root)
    return name, root


def snapshot(spark, name):
    return sorted((r["dw_id"], r["barcode"], r["category"]) for r in spark.table(name).collect())


def test_golden_merge_and_rerun(spark, tmp_path):
    # Made-up product rows for the test.
    name, root = dim_table(spark, tmp_path, [
        ("", 8, "b0", "toys", "s", "x", "1ml", "2016-01-01"),
        ("", 9, "b1", "food", "s", "x", "1ml", "2016-01-01"),
        ("", 10, "b2", "baby", "s", "x", "1ml", "2016-01-01")])
    files = {"stg.db/d_product_category/a.csv": [
        HEADER, "b0,,s,x,1ml,2016-02-01", "b4,pets,s,x,1ml,2016-02-01", "b1,drink,s,x,1ml,2016-02-01",
        "b3,home,s,x,1ml,2016-02-01", "b1,older,s,x,1ml,2016-01-15"]}
    merge_staged(spark, staged(spark, files), name, root)
    expected = [(8, "b0", None), (9, "b1", "drink"), (10, "b2", "baby"), (11, "b3", "home"), (12, "b4", "pets")]
    assert snapshot(spark, name) == expected
    assert {r["prt_path"] for r in spark.table(name).collect()} == {""}
    merge_staged(spark, staged(spark, files), name, root)
    assert snapshot(spark, name) == expected


def test_empty_target_starts_at_one_and_null_key_is_empty_key(spark, tmp_path):
    name, root = dim_table(spark, tmp_path, [])
    files = {"stg.db/d_product_category/a.csv": [HEADER, "z,c1,,,,1", ",c2,,,,1", "a,c3,,,,1"]}
    merge_staged(spark, staged(spark, files), name, root)
    assert snapshot(spark, name) == [(1, None, "c2"), (2, "a", "c3"), (3, "z", "c1")]
    name2, root2 = dim_table(spark, tmp_path / "two", [("", 5, "", "old", None, None, None, None)])
    merge_staged(spark, staged(spark, files), name2, root2)
    assert snapshot(spark, name2)[0] == (5, None, "c2")


def test_latest_staged_row_wins(spark):
    df = spark.createDataFrame(
        [("k", "old", "2016-01-01", "p1", 1), ("k", "new", "2016-02-01", "p0", 1),
         ("k", "tie_later_path", "2016-02-01", "p2", 1), ("j", "x", None, "p1", 1), ("j", "y", None, "p1", 2)],
        "barcode string, category string, updated_at string, path string, line_no int")
    got = {r["barcode"]: r["category"] for r in
           mg.collapse_latest(df, ["barcode"], ["barcode", "category", "updated_at"]).collect()}
    assert got == {"k": "tie_later_path", "j": "y"}


def test_composite_key_merge(spark):
    stored = spark.createDataFrame([("", 1, "a", "x", "v1"), ("", 2, "a", "y", "v2")],
                                   "prt_path string, dw_id bigint, k1 string, k2 string, v string")
    stg = spark.createDataFrame([("a", "y", "w2"), ("b", None, "w3")], "k1 string, k2 string, v string")
    coll = mg.collapse_latest(stg.withColumn("o", F.lit(1)), ["k1", "k2"], ["k1", "k2", "v"], ("o",))
    got = sorted(tuple(r)[1:] for r in mg.merge_dimension(stored, coll, ["k1", "k2"], ["k1", "k2", "v"]).collect())
    assert got == [(1, "a", "x", "v1"), (2, "a", "y", "w2"), (3, "b", None, "w3")]


@settings(max_examples=8, deadline=None)
@given(keys=hs.sets(hs.text(alphabet="ab01 Z", max_size=4), max_size=30), buckets=hs.integers(1, 7),
       start=hs.integers(0, 1000))
def test_surrogate_keys_gap_free_in_key_order(spark, keys, buckets, start):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(3)
    got = {r["k"]: r["dw_id"] for r in mg.assign_surrogate_keys(df, "k", start, buckets=buckets).collect()}
    assert got == {k: start + i + 1 for i, k in enumerate(sorted(keys, key=lambda s: s.encode()))}


def test_bucket_offsets(spark):
    df = spark.createDataFrame([("aa",), ("ab",), ("ab",), (None,), ("b",)], "b string")
    got = sorted((tuple(r) for r in mg.bucket_offsets(df, "b").collect()), key=repr)
    assert got == sorted([(None, 1, 0), ("aa", 1, 1), ("ab", 2, 2), ("b", 1, 4)], key=repr)


def test_max_surrogate_key_numeric(spark):
    df = spark.createDataFrame([(9,), (10,)], "dw_id bigint")
    assert mg.max_surrogate_key(df).first()[0] == 10
    assert mg.max_surrogate_key(df.where("false")).first()[0] == 0


def test_repeated_staged_keys_can_stop_the_merge(spark, tmp_path):
    # Made-up product rows for the test.
    name, root = dim_table(spark, tmp_path, [("", 1, "b0", "toys", "s", "x", "1ml", "2016-01-01")])
    files = {"stg.db/d_product_category/a.csv": [HEADER, "b0,food,s,x,1ml,2016-02-01", "b0,drink,s,x,1ml,2016-02-02"]}
    with pytest.raises(ValueError, match="repeated keys: .'b0'"):
        merge_staged(spark, staged(spark, files), name, root, repeats="fail")
    assert snapshot(spark, name) == [(1, "b0", "toys")]
    merge_staged(spark, staged(spark, files), name, root)
    assert snapshot(spark, name) == [(1, "b0", "drink")]
