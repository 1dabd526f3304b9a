"""Connected components of a link table that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import materialize


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the smallest among them."""
    smallest = edges.groupBy("node").agg(F.min("other").alias("least"))
    to_least = F.least("node", "least")
    moved = edges.join(smallest, "node")
    moved = moved.where(F.col("other") > F.col("node")) if larger_only else moved
    neighbours = moved.select(F.col("other").alias("node"), to_least.alias("other"))
    own = smallest.select("node", to_least.alias("other"))
    return neighbours if larger_only else neighbours.union(own)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; a component is named by its smallest node.

    ``links`` has two integer columns; direction, repetition and links of a node to itself do not
    matter.  Every round moves links towards the smallest node in reach, which takes few rounds even
    for long chains; minima are combined before they are shuffled, so a node with very many links is
    no burden.  Rounds are written to shared storage.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    edges, seen = materialize(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen:
            break
        seen = state
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _towards_smallest(both, larger_only=True).distinct()
        small = _towards_smallest(large, larger_only=False)
        edges = materialize(small.where(F.col("node") != F.col("other")).distinct(), "links")
    return edges.union(edges.select(F.col("other").alias("node"), "other").distinct()).select(
        "node", F.col("other").alias("component")
    )
