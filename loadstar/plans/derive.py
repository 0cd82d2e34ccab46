"""Derive job: the order feature table with discount flags."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.operators import derive as dv
from loadstar.plans.sqltext import number
from loadstar.session import work_folder
from loadstar.sinks.json_lines import write_json_partitions
from loadstar.sinks.tables import register_table
from loadstar.sources.warehouse import read_table

FEATURE_SCHEMA = ("prt_path STRING, barcode STRING, quantity DOUBLE, price DOUBLE, "
                  "is_copon_discount BOOLEAN, is_system_discount BOOLEAN, is_discount BOOLEAN")


def partition_value(prt_path: str, key: str):
    """The value of ``key`` inside a ``k=v/k=v`` partition path (null if absent)."""
    pattern = rf"(?:^|/){key}=([^/]*)"
    return F.when(F.col(prt_path).rlike(pattern), F.regexp_extract(prt_path, pattern, 1))


def write_features(features: DataFrame, path: str, partition_keys: tuple[str, ...] = ("p_date",)) -> None:
    """Write features as JSON Lines under each row's own partition folder.

    The folder is taken from the row's ``prt_path`` (``p_date=...``), so a row
    lands where its source row lived; only those partitions are replaced.
    """
    with_keys = features.select("*", *[partition_value("prt_path", k).alias(k) for k in partition_keys])
    write_json_partitions(with_keys, path, list(partition_keys))


def read_features(spark: SparkSession, path: str, partition_keys: tuple[str, ...] = ("p_date",)) -> DataFrame:
    """Features from their files, without going through the catalog."""
    schema = FEATURE_SCHEMA + "".join(f", `{k}` STRING" for k in partition_keys)
    return spark.read.schema(schema).json(path).drop(*partition_keys)


def publish_features(spark: SparkSession, orders: DataFrame, table_name: str, path: str,
                     strict: bool = False) -> None:
    """Derive the order features, write them by partition and make them queryable as ``table_name``.

    With ``strict``, text in a number field that is not a number fails the run and nothing is written.
    """
    features = dv.discount_features(orders, strict)
    write_features(features, path)
    register_table(spark, table_name, path, features.withColumn("p_date", F.lit("")), ["p_date"], fmt="json")


def derive_table(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Derive the order feature table, write it by partition, register it and return it."""
    name = f"loadstar_{uuid.uuid4().hex[:12]}.order_features"
    publish_features(spark, read_table(spark, base_dir, "order_lines"), name,
                     output or work_folder(spark, "order_features"))
    return spark.table(name).drop("p_date")


DERIVE_TABLE_SQL = f"""
SELECT prt_path, barcode, {number('quantity')} AS quantity, {number('price')} AS price,
       {number('copon_discount_amount')} = 0 AS is_copon_discount,
       {number('system_discount_amount')} = 0 AS is_system_discount,
       ({number('copon_discount_amount')} = 0) OR ({number('system_discount_amount')} = 0) AS is_discount
FROM order_lines
"""


def discount_flag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order partition: feature rows with each discount flag true, and unknown."""
    return dv.discount_flag_counts(dv.discount_features(read_table(spark, base_dir, "order_lines")))


DISCOUNT_FLAG_COUNTS_SQL = f"""
WITH f AS ({DERIVE_TABLE_SQL})
SELECT prt_path, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE is_copon_discount) AS copon_true,
       COUNT(*) FILTER (WHERE is_system_discount) AS system_true,
       COUNT(*) FILTER (WHERE is_discount) AS discount_true,
       COUNT(*) FILTER (WHERE is_discount IS NULL) AS discount_null
FROM f GROUP BY prt_path
"""
