"""Connected components of an undirected graph given as an edge table.

Every round rewires each node to the smallest node it can see: first its larger
neighbours (they then see that node too), then its smaller ones. Trees become stars in
a number of rounds that grows with the logarithm of their depth, and the edge table
never gets larger than the input's. The centre of a large star has edges to most nodes;
they are never brought together in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corank import session
from corank.session import join_values, materialize, stored


def _star(edges: DataFrame, larger: bool, crowded: bool) -> DataFrame:
    """Connect neighbours of each node to the smallest node among them and itself.

    With ``larger``, a node rewires its larger neighbours; otherwise its smaller
    neighbours and itself. ``crowded``: whether there are enough edges for a crowded node.
    """
    near = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.unionByName(near) if larger else edges
    least = near.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("number"))
    least = least.select("a", F.least("a", "least").alias("least"), "number")
    if crowded:
        least = stored(least)
        joined = join_values(near, least, "a", "number")
    else:
        joined = near.join(least, "a")
    if larger:
        rewired = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        rewired = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return rewired.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable from every node of ``edges`` (a, b).

    Edges go both ways; repeated edges and edges from a node to itself are allowed, and
    edges with a null end are ignored. A node with edges to itself only is its own
    component.
    """
    given = materialize(edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    between = given.where(F.col("a") != F.col("b"))
    current = between.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    # A star has every edge both ways at most.
    crowded = 2 * given.count() >= session.CROWDED_KEY
    while True:
        current = materialize(_star(_star(current.distinct(), True, crowded), False, crowded))
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = given.select(F.col("a").alias("node")).union(given.select("b")).distinct()
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
