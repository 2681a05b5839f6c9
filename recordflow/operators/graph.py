"""Connected components of an undirected graph given as an edge DataFrame.

Large-star and small-star steps alternate until the edges stop changing.  A
large-star step links each node's larger neighbours to the smallest node it
knows; a small-star step does the same with its smaller neighbours and itself.
Both keep components intact and never add edges, and together they turn every
component into a star around its smallest node, long paths included, in a
number of steps that grows with the logarithm of a component's size.

The smallest neighbour of a node is an aggregate, which combines before the
shuffle, and the join that follows is one that adaptive execution can split,
so a hub with a large share of all edges does not fill one task.  Each step's
edges are written to the checkpoint folder and the previous ones deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import written


def _large_star(edges: DataFrame) -> DataFrame:
    """`edges` holds (high, low) with high > low; the result does too."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    hubs = both.groupBy("high").agg(F.min("low").alias("hub")).select(F.col("high").alias("low"), F.least("high", "hub").alias("hub"))
    return edges.join(hubs, "low").select("high", F.col("hub").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    hubs = edges.groupBy("high").agg(F.min("low").alias("hub"))
    moved = edges.join(hubs, "high").where(F.col("low") != F.col("hub")).select(F.col("low").alias("high"), F.col("hub").alias("low"))
    return moved.unionByName(hubs.select("high", F.col("hub").alias("low"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): the smallest node of each node's component.

    Edges with a null end are left out; a node linked only to itself is a
    component of its own.  Strings compare by code point.
    """
    linked = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a is not null and b is not null")
    linked, _ = written(linked.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    current, delete = linked.where("high > low"), None
    before = None
    while True:
        stars, delete_next = written(_small_star(_large_star(current)))
        after = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if delete:
            delete()
        current, delete = stars, delete_next
        if after == before:
            break
        before = after
    hubs = current.select(F.col("low").alias("node")).distinct().select("node", F.col("node").alias("component"))
    members = current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(hubs)
    alone = linked.where("high = low").select(F.col("high").alias("node")).join(members, "node", "left_anti")
    return members.unionByName(alone.select("node", F.col("node").alias("component")))
