"""Headerless, \\001-separated warehouse text tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIELD_SEPARATOR = "\x01"


def read_delimited(spark: SparkSession, path: str, names: Sequence[str],
                   partition_columns: Sequence[str] = ()) -> DataFrame:
    """Read a stored text table whose fields are named by position.

    Lines are split on U+0001 with no quoting or escaping, so an empty field
    stays an empty string (the format cannot mark a null) and a line with
    fewer fields gives nulls for the missing ones. Partition columns found in
    ``k=v`` folders are read as strings, so '01' stays '01'.
    """
    schema = ", ".join(["value STRING", *[f"`{c}` STRING" for c in partition_columns]])
    fields = F.split(F.col("value"), FIELD_SEPARATOR, -1)
    return spark.read.schema(schema).text(path, lineSep="\n").select(
        *[F.try_element_at(fields, F.lit(i)).alias(n) for i, n in enumerate(names, start=1)],
        *partition_columns)
