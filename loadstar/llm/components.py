"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.llm.tables import settle


def _contract(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node next to it.

    ``links`` holds (a, b) with a > b. The large star moves a node's larger
    neighbours; the small star moves the node and its smaller neighbours.
    """
    sides = links if not larger_only else links.union(links.select("b", "a"))
    sides = sides.toDF("node", "other")
    least = sides.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("m", "node").alias("m"))
    moved = sides.join(least, "node").where("other > node" if larger_only else "other <> m").select("other", "m")
    if not larger_only:
        moved = moved.union(least.select("node", "m"))
    return moved.toDF("a", "b").where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every pass halves the depth of the trees, so long chains take few passes.
    Each pass is written to the shared folder; only a checksum reaches the
    Spark driver.
    """
    links = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = now
        links = settle(_contract(_contract(links, True), False), "links")
