"""Products bought together in one order.

Each order gives all pairs of its barcodes, so the work of an order grows with
the square of its size. Orders above ``BLOCK_BARCODES`` barcodes are therefore
cut into blocks, and each pair of blocks is a unit of its own: an order of any
size spreads over many tasks and no pair is lost. Pair counts are summed within
each task before they are shuffled, which keeps frequent barcodes cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BARCODES = 1000


def order_baskets(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, barcode); rows without either take no part."""
    return orders.select("order_id", "barcode").where("order_id <> '' AND barcode <> ''").distinct()


def basket_pairs(baskets: DataFrame, block_size: int = BLOCK_BARCODES) -> DataFrame:
    """(barcode_a, barcode_b, orders): how many baskets hold both, for every pair found; a sorts before b."""
    large = (baskets.groupBy("order_id").agg(F.count("*").alias("_n")).where(F.col("_n") > block_size)
             .select("order_id", F.ceil(F.col("_n") / block_size).cast("int").alias("_blocks")))
    placed = (baskets.join(large, "order_id", "left")
              .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
              .withColumn("_block", F.pmod(F.xxhash64("barcode"), F.col("_blocks")).cast("int")))
    # A block meets itself and every other block of its order exactly once.
    first = placed.select("order_id", F.col("barcode").alias("_x"), F.col("_block").alias("_i"),
                          F.explode(F.sequence("_block", F.col("_blocks") - 1)).alias("_j"))
    second = placed.select("order_id", F.col("barcode").alias("_y"), F.col("_block").alias("_j"),
                           F.explode(F.sequence(F.lit(0), "_block")).alias("_i"))
    met = first.join(second, ["order_id", "_i", "_j"]).where("_i < _j OR _x < _y")
    return (met.groupBy(F.least("_x", "_y").alias("barcode_a"), F.greatest("_x", "_y").alias("barcode_b"))
            .agg(F.count("*").alias("orders")))


def bought_together(orders: DataFrame, block_size: int = BLOCK_BARCODES) -> DataFrame:
    """Pair counts with each barcode's own orders and the lift: how much more often than by chance they meet."""
    baskets = order_baskets(orders)
    alone = baskets.groupBy("barcode").agg(F.count("*").alias("_orders"))
    n = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (basket_pairs(baskets, block_size)
            .join(alone.toDF("barcode_a", "orders_a"), "barcode_a")
            .join(alone.toDF("barcode_b", "orders_b"), "barcode_b")
            .select("barcode_a", "barcode_b", "orders", "orders_a", "orders_b", lift.alias("lift")))
