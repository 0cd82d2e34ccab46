"""Monthly sales figures: a scorecard built from orders, and sales restated by past categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstar.functions.months import month_from_index
from loadstar.functions.numbers import parse_number
from loadstar.functions.text import moment
from loadstar.operators.orders import require_numbers

MONEY = "decimal(20,2)"
ALL_CHANNELS = "Total"


def monthly_scorecard(orders: DataFrame, customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Sales, orders and buyers per month, nation and market segment, in the columns of the long scorecard.

    Orders are first summed per customer and month. A customer has one nation
    and one segment, so their rows then count distinct buyers without a further
    distinct step, and the figures of all channels add up to those of ``Total``.

    A difference is null where the earlier month has no row. Any twelve months
    in a row hold one December, so both baselines are plain range windows.
    """
    month = F.year("o_orderdate") * 12 + F.month("o_orderdate") - 1
    price = F.coalesce(F.round("o_totalprice", 2).try_cast(MONEY), F.lit(0).cast(MONEY))
    per_customer = (orders.where("o_orderdate IS NOT NULL AND o_custkey IS NOT NULL")
                    .groupBy("o_custkey", month.alias("_m"))
                    .agg(F.sum(price).alias("_amount"), F.count("*").alias("_orders")))
    places = (nations.join(regions, F.col("n_regionkey") == F.col("r_regionkey"), "left")
              .select("n_nationkey", F.col("n_name").alias("entity"), F.col("r_name").alias("entity_group")))
    buyers = (customers.join(places, F.col("c_nationkey") == F.col("n_nationkey"))
              .select("c_custkey", "entity_group", "entity",
                      F.coalesce("c_mktsegment", F.lit(ALL_CHANNELS)).alias("_segment")))
    per_segment = (per_customer.join(buyers, F.col("o_custkey") == F.col("c_custkey"))
                   .groupBy("_m", "entity_group", "entity", "_segment")
                   .agg(F.sum("_amount").alias("_amount"), F.sum("_orders").alias("_orders"),
                        F.count("*").alias("_buyers")))
    cell = ["_m", "entity_group", "entity", "channel"]
    channels = F.explode(F.array_distinct(F.array("_segment", F.lit(ALL_CHANNELS))))
    scores = (per_segment.withColumn("channel", channels).groupBy(*cell)
              .agg(F.sum("_amount").cast(MONEY).alias("Total"), F.sum("_orders").cast(MONEY).alias("orders"),
                   F.sum("_buyers").cast(MONEY).alias("customers"))
              .unpivot(cell, ["Total", "orders", "customers"], "kpi", "score"))
    series = Window.partitionBy("entity", "channel", "kpi").orderBy("_m")
    month_before = F.max("score").over(series.rangeBetween(-1, -1))
    december = F.max(F.when(F.col("_m") % 12 == 11, F.col("score"))).over(series.rangeBetween(-12, -1))
    return scores.select(month_from_index("_m").alias("date"), "entity_group", "entity", "channel", "kpi", "score",
                         (F.col("score") - month_before).cast(MONEY).alias("score_pp"),
                         (F.col("score") - december).cast(MONEY).alias("score_lp"))


def category_spans(versions: DataFrame) -> DataFrame:
    """(barcode, since, until, category_then, category_now): what each product was called, and when.

    A product's first span has no start and its last one no end. A product
    whose update times cannot be read has one span without a category.
    """
    newest = F.struct("version", "dw_id")
    held = versions.where("barcode IS NOT NULL").withColumn("_at", moment("updated_at"))
    now = held.groupBy("barcode").agg(F.max_by("category", newest).alias("category_now"))
    then = (held.where("_at IS NOT NULL").groupBy("barcode", "_at")
            .agg(F.max_by("category", newest).alias("category_then")))
    in_time = Window.partitionBy("barcode").orderBy("_at")
    return (now.join(then, "barcode", "left")
            .select("barcode", F.when(F.row_number().over(in_time) > 1, F.col("_at")).alias("since"),
                    F.lead("_at").over(in_time).alias("until"), "category_then", "category_now"))


def restated_sales(orders: DataFrame, versions: DataFrame, strict: bool = False) -> DataFrame:
    """Monthly amounts by the category products had when sold, beside those by the category they have now.

    Lines whose amount or pay time cannot be read take no part. With ``strict``,
    a quantity or price that is neither empty nor a number stops the run before
    it computes anything.
    """
    if strict:
        require_numbers(orders, ["quantity", "price"])
    lines = (orders.select("barcode", moment("pay_date").alias("_paid"),
                           (parse_number("quantity") * parse_number("price")).alias("_amount"))
             .where("_paid IS NOT NULL AND _amount IS NOT NULL"))
    spans = category_spans(versions)
    sold_within = ((lines["barcode"] == spans["barcode"])
                   & (F.col("since").isNull() | (F.col("_paid") >= F.col("since")))
                   & (F.col("until").isNull() | (F.col("_paid") < F.col("until"))))
    moved = (lines.join(spans, sold_within, "left")
             .groupBy(F.substring(F.col("_paid").cast("string"), 1, 7).alias("month"), "category_then", "category_now")
             .agg(F.sum("_amount").alias("_amount")))
    nothing = F.lit(0.0)
    sides = F.array(F.struct(F.col("category_then").alias("category"), F.col("_amount").alias("amount_then"),
                             nothing.alias("amount_now")),
                    F.struct(F.col("category_now").alias("category"), nothing.alias("amount_then"),
                             F.col("_amount").alias("amount_now")))
    return (moved.select("month", F.inline(sides)).groupBy("month", "category")
            .agg(F.sum("amount_then").alias("amount_then"), F.sum("amount_now").alias("amount_now")))
