"""JSON Lines output placed in each row's partition folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadstar.sinks.tables import overwrite_partitions


def write_json_partitions(df: DataFrame, path: str, partition_columns: Sequence[str]) -> None:
    """One JSON object per row, nulls written, only touched partitions replaced."""
    overwrite_partitions(df, path, partition_columns, fmt="json", ignoreNullFields="false")
