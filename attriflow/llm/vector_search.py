"""Exact search for the vectors with the largest inner products, by k-d trees.

Vectors are dealt into shards of bounded size. In each shard they are split at the median
of their widest dimension until few are left, and every node keeps the tight box around
its vectors. For a query, the box gives a bound on any inner product inside it; nodes are
visited from the best bound on, until no bound reaches the k-th best score so far. A first
search in one shard per query yields a k-th score that the searches in all other shards
start from.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attriflow.session import materialize

LEAF = 512
SHARD_ROWS = 20_000
QUERY_ROWS = 1000


class BoxTree:
    """A k-d tree with tight boxes over the rows of ``vectors``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, self.nodes, stack = np.arange(len(ids)), [], [(0, len(ids), -1)]
        lows, highs = [], []
        while stack:
            start, end, parent = stack.pop()
            own = vectors[order[start:end]]
            lows.append(own.min(axis=0))
            highs.append(own.max(axis=0))
            if parent >= 0:
                self.nodes[parent][2].append(len(self.nodes))
            self.nodes.append((start, end, []))
            if end - start > LEAF:
                middle = (end - start) // 2
                split = np.argpartition(own[:, np.argmax(highs[-1] - lows[-1])], middle)
                order[start:end] = order[start:end][split]
                stack += [(start, start + middle, len(self.nodes) - 1), (start + middle, end, len(self.nodes) - 1)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.lows, self.highs = np.array(lows), np.array(highs)

    def best(self, own_id: object, query: np.ndarray, k: int, floor: float) -> list[tuple[float, object]]:
        """Up to ``k`` (score, id) pairs from a score of ``floor`` on, without ``own_id``; ties
        go to the smaller id."""
        bounds = self.highs @ np.maximum(query, 0) + self.lows @ np.minimum(query, 0)
        open_nodes, found = [(-bounds[0], 0)], []
        while open_nodes and -open_nodes[0][0] >= floor:
            start, end, children = self.nodes[heapq.heappop(open_nodes)[1]]
            for child in children:
                if bounds[child] >= floor:
                    heapq.heappush(open_nodes, (-bounds[child], child))
            if not children:
                scores = self.vectors[start:end] @ query
                found += [(scores[i], self.ids[start + i]) for i in np.flatnonzero(scores >= floor) if self.ids[start + i] != own_id]
                found = sorted(found, key=lambda x: (-x[0], x[1]))[:k]
                if len(found) == k:
                    floor = max(floor, found[-1][0])
        return found


def _search(pairs: DataFrame, vectors: DataFrame, kind: str, k: int) -> DataFrame:
    """Search each query of ``pairs`` (``shard``, ``query``, ``vector``, ``floor``) in its shard.
    Queries come in blocks, so neither side of a group grows with the tables."""
    blocks = pairs.groupBy("shard").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks"))
    dealt = pairs.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("query"), F.col("blocks")).cast("int"))
    sides = vectors.join(blocks, "shard").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            tree = BoxTree(rows["id"].to_numpy(), np.stack(rows["row"]))
            for own_id, vector, floor in zip(queries["query"], queries["vector"], queries["floor"]):
                out += [(own_id, found, score) for score, found in tree.best(own_id, vector, k, floor)]
        return pd.DataFrame(out, columns=["query", "id", "score"])

    # Both sides may stem from one table, so one of them gets column names of its own.
    sides = sides.select(F.col("shard").alias("at"), F.col("block").alias("part"), F.col("id").alias("id"), F.col("vector").alias("row"))
    groups = dealt.groupBy("shard", "block").cogroup(sides.groupBy("at", "part"))
    return groups.applyInPandas(run, f"query {kind}, id {kind}, score double")


def largest_inner_products(vectors: DataFrame, is_query: Column, id_col: str, vector_col: str, k: int = 5) -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the largest inner
    products: ``query_id``, ``rank`` from 1, the id and ``score``. With fewer other rows, all.

    Rows whose id or vector is null, or whose vector is empty or holds a null or non-finite
    component, take no part. Vectors must have one length. Equal scores rank by the smaller
    id; rows that repeat an id count once, with any of their vectors. Scores of integers are
    exact up to 2^53.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & sound)
    kind = rows.schema["id"].dataType.simpleString()
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    rows = materialize(rows.dropDuplicates(["id"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")), "vectors")
    asked = rows.where("asks").select("shard", F.col("id").alias("query"), "vector")
    held = rows.select("shard", "id", "vector")

    first = materialize(_search(asked.withColumn("floor", F.lit(float("-inf"))), held, kind, k), "first")
    floors = first.groupBy("query").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(float("-inf")).alias("floor"))
    rest = asked.join(floors, "query", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("other <> shard")
    more = _search(rest.select(F.col("other").alias("shard"), "query", "vector", "floor"), held, kind, k)

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = first.unionByName(more).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector of ``embeddings``, the five others with the largest inner
    products, each component counted in whole 256ths."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = table.where(finite).select("vec_id", whole.alias("vector"))
    found = largest_inner_products(scaled, F.col("vec_id") % 50 == 0, "vec_id", "vector")
    return found.withColumn("score", F.col("score").cast("long"))
