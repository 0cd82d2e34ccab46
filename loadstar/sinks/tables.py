"""Publishing loaded data as catalog tables.

Two publishing modes cover the loads:

* partitioned tables replace exactly the partitions present in the new data
  (dynamic partition overwrite through Spark's commit protocol) and leave
  every other partition's files alone;
* keyed tables that are rewritten whole (merges, report stores) are written
  to a fresh version folder and the table is then pointed at it, so readers
  never see a half-written table and the previous version stays intact.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def _ddl(df: DataFrame, exclude: Sequence[str] = ()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields
                     if f.name not in exclude)


def _ensure_database(spark: SparkSession, name: str) -> None:
    parts = name.split(".")
    if len(parts) > 1:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{parts[-2]}`")


def overwrite_partitions(df: DataFrame, path: str, partition_columns: Sequence[str],
                         fmt: str = "parquet", **options: str) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it holds.

    Rows are rebalanced by the partition columns first (the ``REBALANCE``
    hint): adaptive execution then coalesces small partitions into one file
    and splits a partition holding a large share of the rows across several
    tasks, so a hot day neither produces thousands of small files nor lands
    in a single task.
    """
    if partition_columns:
        writer_df = df.hint("rebalance", *partition_columns)
    else:
        writer_df = df
    writer = (writer_df.write.mode("overwrite").format(fmt)
              .option("partitionOverwriteMode", "dynamic"))
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    writer.save(path)


def register_table(spark: SparkSession, name: str, path: str, schema_of: DataFrame,
                   partition_columns: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Make files at ``path`` queryable as ``name`` and discover partitions.

    The table is created once (its schema never evolves); later calls only
    pick up partitions that appeared since, after the files are in place.
    """
    _ensure_database(spark, name)
    if not spark.catalog.tableExists(name):
        columns = _ddl(schema_of.select(*[c for c in schema_of.columns if c not in partition_columns],
                                        *partition_columns))
        partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_columns)})" \
            if partition_columns else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt}{partitioned} "
                  f"LOCATION '{_quote_path(path)}'")
    if partition_columns:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def new_version_path(table_root: str) -> str:
    """A fresh folder for the next version of a table."""
    return f"{table_root.rstrip('/')}/version={int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def publish_version(spark: SparkSession, df: DataFrame, name: str, table_root: str,
                    fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of table ``name`` and repoint the table.

    Returns the version folder. The previous version is left in place so a
    reader holding the old location keeps working.
    """
    path = new_version_path(table_root)
    df.write.mode("errorifexists").format(fmt).save(path)
    _ensure_database(spark, name)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{_quote_path(path)}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({_ddl(df)}) USING {fmt} LOCATION '{_quote_path(path)}'")
    return path


class VersionedTable:
    """A table published version by version, which can drop the versions it has superseded.

    Only folders that this object wrote are ever deleted. Versions that other
    runs published, and files that lie beside them, stay as they are.
    """

    def __init__(self, spark: SparkSession, name: str, table_root: str):
        self.spark, self.name, self.root = spark, name, table_root
        self._written: dict[int, str] = {}

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Write the next version, point the table at it, and return its number."""
        latest = max(self._written, default=0)
        number = latest + 1 if version is None else version
        if number <= latest:
            raise ValueError(f"version {number} does not follow version {latest}")
        self._written[number] = publish_version(self.spark, df, self.name, self.root)
        return number

    def versions(self) -> DataFrame:
        """(version, rows, kept) of every version that is still stored; only the current one is kept."""
        current = max(self._written)
        counts = [self.spark.read.parquet(path).agg(F.count("*").alias("rows"))
                  .select(F.lit(number).alias("version"), "rows", F.lit(number == current).alias("kept"))
                  for number, path in self._written.items()]
        return reduce(DataFrame.union, counts)

    def expire(self) -> DataFrame:
        """Delete the files of all superseded versions; return the versions found before, as ``versions`` does.

        A version is forgotten only once its files are gone, so a run that was
        cut short can be repeated.
        """
        found = self.spark.createDataFrame(self.versions().collect(), "version int, rows long, kept boolean")
        current = max(self._written)
        for number in [n for n in self._written if n != current]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written[number])
            files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            if not files.delete(path, True) and files.exists(path):
                raise OSError(f"version {number} of {self.name} could not be deleted")
            del self._written[number]
        return found
