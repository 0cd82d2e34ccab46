"""A bit filter of fixed size: tells for most keys outside a set that they are outside, without a shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


BITS = 1 << 24


def _marks(keys: DataFrame, column: str) -> DataFrame:
    """The bits that the keys set, at most one row per word of 64 bits."""
    place = F.col(column).bitwiseAND(BITS - 1)
    return (keys.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(63).cast("int").alias("bit"))
            .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))


def likely(rows: DataFrame, keys: DataFrame, column: str, inside: bool = True) -> DataFrame:
    """The rows whose ``column``, never null, is among the keys, and few others; or else all remaining rows.

    Each row meets the bits where it lies. What passes has to go through an exact join.
    """
    marks = F.broadcast(_marks(keys, column).alias("m"))
    place = F.col(f"r.{column}").bitwiseAND(BITS - 1)
    hit = (F.shiftright(place, 6) == F.col("m.word")) & F.expr(f"getbit(m.bits, cast(r.{column} & 63 as int)) = 1")
    return rows.alias("r").join(marks, hit, "left_semi" if inside else "left_anti")


class BitFilter:
    """Keys of a set always pass; others pass with a chance that grows as the bits fill up.

    The filter has the same size for any set, so it can be sent to every task.
    What passes has to go through an exact join.
    """

    def __init__(self, keys: DataFrame, column: str):
        words = _marks(keys, column).toPandas()
        self._words = np.zeros(BITS // 64, np.int64)
        self._words[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        place = keys.astype(np.int64) & (BITS - 1)
        return (self._words[place >> 6] >> (place & 63)) & 1 == 1

    def column(self, keys: Column) -> Column:
        """Whether each key passes, for keys that are never null."""
        @F.pandas_udf("boolean")
        def passes(values: pd.Series) -> pd.Series:
            return pd.Series(self.passes(values.to_numpy()))

        return passes(keys)
