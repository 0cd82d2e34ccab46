"""The stored order table: typing, data-quality reports and sales rollups.

The order table is stored as text, seventeen fields in a fixed order. These
operators name and type it and answer the questions asked of it daily.
Every aggregate here pre-aggregates map-side before its shuffle, so a hot
barcode (one holds ~10% of all lines) costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstar.functions.numbers import parse_number
from loadstar.functions.text import strip_prefix

# The order table's fields, by position (the spelling 'copon' is the stored one).
ORDER_FIELDS = [
    "prt_path", "pay_date", "user_id", "order_id", "barcode", "quantity", "price",
    "warehouse_id", "show_id", "preview_show_id", "replay_show_id", "coupon_id", "event_id",
    "copon_discount_amount", "system_discount_amount", "tax_amount", "logistics_amount",
]

# Fields holding numbers as text.
AMOUNT_FIELDS = ["quantity", "price", "copon_discount_amount", "system_discount_amount",
                 "tax_amount", "logistics_amount"]

PARTITION_PREFIX = "p_date="


def name_fields(df: DataFrame, names: list[str] = ORDER_FIELDS) -> DataFrame:
    """Name a positional table's fields; the field count must match."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} fields, found {len(df.columns)}")
    return df.select(*[F.col(f"`{old}`").alias(new) for old, new in zip(df.columns, names)])


def typed_orders(df: DataFrame) -> DataFrame:
    """All seventeen fields, the six amount fields read as doubles (bad text → null)."""
    return df.select(*[parse_number(c).alias(c) if c in AMOUNT_FIELDS else F.col(c)
                       for c in ORDER_FIELDS])


def partition_day(df: DataFrame) -> DataFrame:
    return df.withColumn("p_date", strip_prefix("prt_path", PARTITION_PREFIX))


def numeric_parse_failures(df: DataFrame, columns: list[str] = AMOUNT_FIELDS) -> DataFrame:
    """Non-empty numeric-field texts that do not read as numbers, with counts."""
    long = df.unpivot([], columns, "column_name", "raw_value")
    bad = long.where(F.col("raw_value").isNotNull() & ~F.col("raw_value").rlike(r"^\s*$")
                     & parse_number("raw_value").isNull())
    return bad.groupBy("column_name", "raw_value").agg(F.count("*").alias("rows"))


def require_numbers(df: DataFrame, columns: list[str]) -> None:
    """Fail when a text in ``columns`` is neither empty nor a number; the message names a few of them."""
    bad = numeric_parse_failures(df, columns).limit(5).collect()
    if bad:
        raise ValueError("not numbers: " + ", ".join(f"{r['column_name']}={r['raw_value']!r}" for r in bad))


def partition_listing(df: DataFrame) -> DataFrame:
    """Per partition: rows and distinct orders."""
    return (partition_day(df).groupBy("p_date")
            .agg(F.count("*").alias("rows"), F.count_distinct("order_id").alias("orders")))


def late_order_lines(df: DataFrame) -> DataFrame:
    """Per partition: total lines, lines paid before the partition day, unreadable pay dates."""
    pay_day = F.try_to_date(F.translate(F.substring("pay_date", 1, 10), "/", "-"), "yyyy-MM-dd")
    day = F.try_to_date(F.col("p_date"), "yyyy-MM-dd")
    return (partition_day(df).select("p_date", pay_day.alias("pay_day"), day.alias("day"))
            .groupBy("p_date").agg(
                F.count("*").alias("total"),
                F.count(F.when(F.col("pay_day") < F.col("day"), 1)).alias("late"),
                F.count(F.when(F.col("pay_day").isNull(), 1)).alias("unknown")))


def latest_dimension_rows(dim: DataFrame, key: str = "barcode", id_column: str = "dw_id",
                          columns: tuple[str, ...] = ("category",)) -> DataFrame:
    """One dimension row per key: the one with the greatest id."""
    return dim.groupBy(key).agg(*[F.max_by(c, id_column).alias(c) for c in columns])


def category_daily_sales(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily lines, quantity and gross amount per product category.

    Lines are first rolled up per (day, barcode) so the join with the
    dimension sees one row per barcode and day instead of every line; a hot
    barcode no longer skews the join. Amounts are doubles, so neither tiny
    products nor very large quantities are lost.
    """
    q, p = F.col("_q"), F.col("_p")
    per_barcode = (partition_day(orders)
                   .select("p_date", "barcode", parse_number("quantity").alias("_q"),
                           parse_number("price").alias("_p"))
                   .groupBy("p_date", "barcode")
                   .agg(F.count("*").alias("lines"),
                        F.sum(q).alias("quantity"),
                        F.sum(q * p).alias("gross")))
    categories = latest_dimension_rows(dim)
    joined = per_barcode.join(categories, "barcode", "left")
    return (joined.groupBy("p_date", "category")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("quantity"),
                 F.coalesce(F.sum("gross"), F.lit(0)).cast("double").alias("gross")))


def top_barcodes_by_quantity(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` barcodes with the greatest total quantity, ranked 1..n.

    ``orderBy(...).limit(n)`` plans as a top-n (each task keeps n rows), so
    no global sort happens; the rank is numbered over those n rows only.
    """
    totals = (df.where(F.col("barcode").isNotNull())
              .groupBy("barcode").agg(F.coalesce(F.sum(parse_number("quantity")), F.lit(0.0))
                                      .alias("quantity")))
    top = totals.orderBy(F.desc("quantity"), F.asc("barcode")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("quantity"), F.asc("barcode")))
    return top.select(rank.cast("int").alias("rank"), "barcode", "quantity")


def approx_daily_buyers(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per partition day (HyperLogLog++).

    ``rsd`` is the relative standard deviation; 0.01 keeps each estimate
    within 5% of the exact count with far more than 95% confidence while the
    sketch stays a few kilobytes per day.
    """
    return (partition_day(df).groupBy("p_date")
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers")))


def approx_price_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per warehouse: exact price count, approximate median and 90th percentile.

    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    q = F.percentile_approx("_price", [0.5, 0.9], accuracy)
    return (df.select("warehouse_id", parse_number("price").alias("_price"))
            .groupBy("warehouse_id")
            .agg(F.count("_price").alias("n"), q.alias("_q"))
            .select("warehouse_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
