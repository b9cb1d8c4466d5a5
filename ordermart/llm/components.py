"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node, component``: each node with an edge, and the smallest
    node that it reaches.

    ``edges`` has columns ``a, b`` of one type, in any direction.  Repeated
    edges and loops are harmless; edges with a null end are ignored; no edges
    give no rows.  Alternates two steps that hook every neighbour of a node to
    the smallest one, above the node and then below it, until nothing moves.
    Every step is a minimum per node and a join, so no component is gathered in
    one place and a node with many edges is split like any skewed join key.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).distinct())
        edges = stored(edges, "components")
