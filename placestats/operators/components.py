"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.operators.common import new_shared_path
from placestats.sources.files import store_table


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every linked node; the component is its smallest node.

    Alternates two steps until nothing changes: link a node's larger
    neighbours with its smallest one, then its smaller neighbours.  Both keep
    components as they are and turn each into a star.  Every round is
    written to the shared folder, so the plan stays short.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs = store_table(pairs.distinct(), new_shared_path(links.sparkSession, "links"))
    state = None
    while True:
        # Larger neighbours of every node move to the smallest of its neighbourhood.
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        pairs = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # The node and its smaller neighbours move to the smallest of them.
        least = pairs.groupBy("u").agg(F.min("v").alias("m"))
        moved = pairs.join(least, "u")
        pairs = moved.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(moved.select("u", F.col("m").alias("v")))
        pairs = store_table(pairs.distinct(), new_shared_path(links.sparkSession, "links"))
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                pairs.select("v", "v").distinct()
            )
        state = now
