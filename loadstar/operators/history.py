"""Changes of a keyed dimension over its published versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_changes(versions: DataFrame, key: str = "barcode", value: str = "category",
                     id_column: str = "dw_id") -> DataFrame:
    """Per key: the versions that hold it, and how many of them changed ``value``.

    Null and empty keys are one key. Each version counts once for a key, with
    the value of its greatest id; this is settled before rows are ordered, so a
    key has at most as many rows as there are versions. A version that lacks the
    key is skipped, and null is a value like any other.
    """
    held = (versions.groupBy(F.coalesce(F.col(key), F.lit("")).alias(key), "version")
            .agg(F.max_by(value, id_column).alias("_value")))
    in_order = Window.partitionBy(key).orderBy("version")
    changed = ~F.col("_value").eqNullSafe(F.col("_before")) & (F.col("_nth") > 1)
    return (held.withColumn("_before", F.lag("_value").over(in_order))
            .withColumn("_nth", F.row_number().over(in_order))
            .groupBy(key).agg(F.count("*").alias("versions"), F.count_if(changed).alias(f"{value}_changes")))
