"""Connected components, by alternating stars.

Every round hangs each node's neighbours on its smallest neighbour: first the larger ones,
then the smaller ones and the node itself.  Paths shrink by a constant factor each time,
so the number of rounds grows with the logarithm of the longest chain, and rounds go on
until nothing changes.  A round is an aggregation with map-side combine and a join.  The
smallest neighbours are stored before the join: both its sides are then shuffled for it
alone, and adaptive execution can split a node with very many neighbours.  Edges are
checkpointed every round to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.lineage import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges``, whose two columns hold nodes of one type.

    Returns ``node`` and ``component``, the smallest node it can reach.  Edges with a null
    end and loops are ignored, so a node without another edge isn't listed.
    """
    a, b = edges.columns
    stars = materialized(edges.where(F.col(a) != F.col(b))
                         .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct())
        before = state
        both = stars.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            stars.select("low", "high"))
        smallest = materialized(both.groupBy("node").agg(F.min("other").alias("_least")))
        larger = (both.where("other > node").join(smallest, "node")
                  .select(F.col("other").alias("node"), F.least("node", "_least").alias("other"))
                  .where("node != other").distinct())
        larger = materialized(larger)
        least = materialized(larger.groupBy("node").agg(F.min("other").alias("low")))
        stars = materialized(
            larger.join(least, "node").select(F.col("other").alias("high"), "low")
            .union(least).where("high != low").distinct())


def bipartite_components(edges: DataFrame) -> DataFrame:
    """Component of every shop of ``edges(shop_id BIGINT, page_id STRING)``.

    Returns ``shop_id``, ``component`` (smallest reachable shop id),
    ``component_shops`` and ``component_pages``.
    """
    edges = materialized(edges.where(F.col("shop_id").isNotNull() & F.col("page_id").isNotNull())
                         .distinct())
    first_shop = edges.groupBy("page_id").agg(F.min("shop_id").alias("first_shop"))
    found = connected_components(edges.join(first_shop, "page_id").select("shop_id", "first_shop"))
    labels = materialized(
        edges.select("shop_id").distinct()
        .join(found.withColumnRenamed("node", "shop_id"), "shop_id", "left")
        .select("shop_id", F.coalesce("component", "shop_id").alias("component")))
    shops = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_shops"))
    pages = (first_shop.join(labels, F.col("first_shop") == F.col("shop_id"))
             .groupBy("component").agg(F.count(F.lit(1)).alias("component_pages")))
    return (labels.join(shops, "component").join(pages, "component")
            .select("shop_id", "component", "component_shops", "component_pages"))
