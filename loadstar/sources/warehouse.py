"""Reading the warehouse's stored tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base_dir`` as Parquet.

    Catalyst prunes columns and pushes filters into this scan, so callers
    select and filter freely afterwards.
    """
    return spark.read.parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names: list[str]) -> None:
    """Expose stored tables to SQL under their own names (session scope)."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
