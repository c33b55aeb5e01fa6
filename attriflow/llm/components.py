"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attriflow.session import materialize, removes_stages


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _settled(edges: DataFrame) -> bool:
    """Whether every node either is a root or has one link, which leads to a root."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("root"))
    ends = ends.unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("root")))
    return ends.groupBy("node").agg((F.sum("links") + F.max("root")).alias("roles")).where("roles > 1").count() == 0


@removes_stages
def connected_components(links: DataFrame, a: str, b: str, max_rounds: int = 60) -> DataFrame:
    """``node``, ``component`` for every node of the undirected ``links``: the component is
    its smallest node.

    Alternates two steps until all links lead straight to a root. Each node first links its larger
    neighbours, then its smaller ones, to the smallest node it knows of. This keeps the
    components, never adds links, and ends with every node linked to the smallest of its
    component after a number of rounds that grows with the logarithm of the graph's size.
    Minima are combined before the shuffle, so a node with very many links costs no task
    more than its share. Raises an error if ``max_rounds`` do not suffice.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    edges = materialize(links.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct(), "links")
    for _ in range(max_rounds):
        ways = _both_ways(edges)
        smallest = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = ways.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialize(large.distinct(), "links")
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionByName(smallest.withColumnRenamed("m", "v")).distinct(), "links")
        if _settled(edges):
            break
    else:
        raise RuntimeError(f"components not settled after {max_rounds} rounds")
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
