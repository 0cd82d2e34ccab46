"""Headerless \\001-separated text output, one folder per partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.text import join_fields
from loadstar.sinks.tables import overwrite_partitions
from loadstar.sources.delimited import FIELD_SEPARATOR


def write_delimited(df: DataFrame, path: str, columns: Sequence[str],
                    partition_columns: Sequence[str] = ()) -> None:
    """Write ``columns`` joined by U+0001 as UTF-8 lines, no header.

    A null is written as the empty string; nothing is quoted, escaped or
    trimmed. Each partition value gets its own ``k=v`` folder and only the
    partitions present in ``df`` are replaced.
    """
    lines = df.select(*partition_columns, join_fields(columns, FIELD_SEPARATOR).alias("value"))
    overwrite_partitions(lines, path, partition_columns, fmt="text")


def read_delimited_lines(spark: SparkSession, path: str,
                         partition_columns: Sequence[str] = ()) -> DataFrame:
    """Read back written lines with their partition folder as ``directory``.

    The folder text is rebuilt as ``k1=v1/k2=v2``; a row of the null
    partition gets the empty directory.
    """
    schema = ", ".join(["value STRING", *[f"`{c}` STRING" for c in partition_columns]])
    df = spark.read.schema(schema).text(path, lineSep="\n")
    if partition_columns:
        pieces = []
        for i, c in enumerate(partition_columns):
            pieces += [F.lit(("/" if i else "") + f"{c}="), F.col(c)]
        directory = F.coalesce(F.concat(*pieces), F.lit(""))
    else:
        directory = F.lit("")
    return df.select(directory.alias("directory"), F.col("value").alias("line"))
