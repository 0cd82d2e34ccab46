"""Ad hoc SQL over warehouse tables, catalog scans and the JDBC report store."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame] | None = None,
            args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run caller-supplied SQL and return the whole result, nulls as nulls.

    ``tables`` binds DataFrames to the names the text uses (session-scoped
    temporary views); ``args`` are bound as named parameters (``:name``), so
    values are never spliced into the text.
    """
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=dict(args) if args else None)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table with its column names."""
    return spark.table(name)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              predicates: list[str] | None = None) -> DataFrame:
    """Read a relational table over JDBC.

    ``predicates`` split the read into one task per predicate (for example
    one per report category) so a large store is fetched in parallel.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return spark.read.jdbc(url, table, properties=props)
