"""Declarative feature derivation.

A derive job is described by two lists:

* the fields of the source table, in order, each with a name, whether it holds
  a number, and whether the output keeps it. Fields that are not kept are still
  available to expressions.
* an ordered list of ``(name, expression)`` pairs. Each expression is Spark
  SQL (or a ``Column``) and sees the fields and every earlier result; a
  later pair may overwrite an earlier column.

The output holds the kept fields, then the derived columns. Everything
compiles into one projection, so Catalyst prunes the scan to the fields that
the output and the expressions actually use.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from loadstar.functions.numbers import parse_number
from loadstar.operators.orders import AMOUNT_FIELDS, ORDER_FIELDS, require_numbers


@dataclass(frozen=True)
class Field:
    """One field of the source table."""

    name: str
    number: bool = False
    keep: bool = True


def typed_projection(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Name and type the columns of ``df``, one field each and in order."""
    if len(fields) != len(df.columns):
        raise ValueError(f"{len(fields)} fields described, table has {len(df.columns)}")
    stored = [F.col(f"`{c}`") for c in df.columns]
    return df.select(*[(parse_number(c) if f.number else c.cast("string")).alias(f.name)
                       for c, f in zip(stored, fields)])


def derive(df: DataFrame, fields: Sequence[Field], expressions: Sequence[tuple[str, str | Column]],
           strict: bool = False) -> DataFrame:
    """Type the fields, evaluate the expressions in order, and return the kept and the derived columns.

    Text that is not a number reads as null in a number field; with ``strict`` it
    stops the run before anything is derived, unless it is empty.
    """
    if strict:
        require_numbers(df.toDF(*[f.name for f in fields]), [f.name for f in fields if f.number])
    out = typed_projection(df, fields)
    for name, expression in expressions:
        out = out.withColumn(name, F.expr(expression) if isinstance(expression, str) else expression)
    derived = list(dict.fromkeys(name for name, _ in expressions))
    return out.select(*[f.name for f in fields if f.keep and f.name not in derived], *derived)


FEATURE_COLUMNS = ("prt_path", "barcode", "quantity", "price")
ORDER_FEATURE_FIELDS = [Field(name, number=name in AMOUNT_FIELDS, keep=name in FEATURE_COLUMNS) for name in ORDER_FIELDS]

# Discount flags: an amount equal to zero marks the discount; OR keeps SQL's
# three-valued logic (null OR true is true, null OR false is null).
DISCOUNT_FLAG_EXPRESSIONS = [
    ("is_copon_discount", "copon_discount_amount = 0"),
    ("is_system_discount", "system_discount_amount = 0"),
    ("is_discount", "is_copon_discount OR is_system_discount"),
]


def discount_features(orders: DataFrame, strict: bool = False) -> DataFrame:
    """The order feature table: prt_path, barcode, quantity, price and three flags."""
    return derive(orders, ORDER_FEATURE_FIELDS, DISCOUNT_FLAG_EXPRESSIONS, strict)


def discount_flag_counts(features: DataFrame) -> DataFrame:
    """Per partition: rows and how many carry each flag true, and unknown overall."""
    return features.groupBy("prt_path").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("is_copon_discount"), 1)).alias("copon_true"),
        F.count(F.when(F.col("is_system_discount"), 1)).alias("system_true"),
        F.count(F.when(F.col("is_discount"), 1)).alias("discount_true"),
        F.count(F.when(F.col("is_discount").isNull(), 1)).alias("discount_null"))


def with_row_function(df: DataFrame, name: str, fn, input_columns: Sequence[str],
                      return_type: str = "double") -> DataFrame:
    """Add column ``name`` computed by a caller-supplied per-row Python function.

    ``fn`` takes one value per input column and returns one value. It runs
    vectorised through Arrow batches (a pandas UDF applying ``fn`` over each
    batch), so Python is entered once per batch, not once per row. Prefer a
    SQL expression in ``derive`` whenever the logic can be written in SQL.
    """
    @pandas_udf(return_type)
    def apply_fn(frame: pd.DataFrame) -> pd.Series:
        values = [fn(*[None if pd.isna(v) else v for v in row]) for row in frame.itertuples(index=False)]
        return pd.Series(values, dtype="object").astype(
            "float64" if return_type == "double" else "object")

    return df.withColumn(name, apply_fn(F.struct(*[F.col(c) for c in input_columns])))
