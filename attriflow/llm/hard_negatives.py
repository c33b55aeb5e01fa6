"""Hard negatives for contrastive training, by cover trees.

For an anchor and a positive (a near row of the same label), hard negatives are rows of other
labels that score almost as high as the positive, but not higher. Scores are inner products.
One more component gives all vectors the same norm; then the inner product with a query
falls as the distance grows, and a ball around some vectors bounds their scores from both
sides.

Vectors are dealt into regions around sampled ones, and regions into shards of bounded size.
Each shard is one cover tree: every node holds a vector, the radius that covers all vectors
below it, and children that cover it with smaller radii. A search visits the best nodes
first, skips those that lie outside all wanted windows of scores, and verifies the vectors in
the leaves exactly. Whole regions are skipped by the same bounds. A tree is built once and
read once per search, while the queries stream past it.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attriflow.session import materialize, removes_stages

LEAF = 512
CHILDREN = 32
SHARD_ROWS = 10_000
# Regions are described to every task, so their number is bounded.
REGIONS = 1024


class Balls:
    """Balls around vectors of equal norm, and the scores possible inside."""

    def __init__(self, centres: np.ndarray, radii: np.ndarray, square: float):
        self.centres, self.radii, self.square = centres, radii, square

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and the largest inner product with the query in each ball."""
        total = query @ query + self.square
        away = np.sqrt(np.maximum(total - 2 * (self.centres[:, :-1] @ query), 0))
        spare = 1e-9 * (total + 1)
        return (total - (away + self.radii) ** 2) / 2 - spare, (total - np.maximum(away - self.radii, 0) ** 2) / 2 + spare


def equal_norms(vectors: np.ndarray, square: float) -> np.ndarray:
    """The vectors with one more component, so that the square of each norm is ``square``."""
    return np.column_stack((vectors, np.sqrt(np.maximum(square - (vectors**2).sum(axis=1), 0))))


class CoverTree:
    """A cover tree over ``vectors``, whose squared norms are at most ``square``."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, square: float):
        points = equal_norms(vectors, square)
        self.nodes: list[tuple[int, int, list[int]]] = []
        centres, radii, leaves, placed = [], [], [np.zeros(0, int)], 0
        stack = [(np.arange(len(ids)), -1)]
        while stack:
            rows, parent = stack.pop()
            number, away = len(self.nodes), np.linalg.norm(points[rows] - points[rows[0]], axis=1)
            centres.append(points[rows[0]])
            radii.append(away.max())
            if parent >= 0:
                self.nodes[parent][2].append(number)
            if len(rows) <= LEAF or radii[-1] == 0:
                self.nodes.append((placed, placed + len(rows), []))
                leaves.append(rows)
                placed += len(rows)
            else:
                self.nodes.append((0, 0, []))
                stack += [(part, number) for part in self._cover(points, rows, away)]
        order = np.concatenate(leaves)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.balls = Balls(np.array(centres), np.array(radii), square)

    @staticmethod
    def _cover(points: np.ndarray, rows: np.ndarray, away: np.ndarray) -> list[np.ndarray]:
        """Split rows among centres that cover them with half the radius, or as near to that as
        ``CHILDREN`` centres get. The farthest row is the next centre; each comes first in its part."""
        centres, owner, reach = [0], np.zeros(len(rows), int), away.max() / 2
        while away.max() > reach and len(centres) < CHILDREN:
            far = int(away.argmax())
            new = np.linalg.norm(points[rows] - points[rows[far]], axis=1)
            owner[new < away] = len(centres)
            away = np.minimum(away, new)
            centres.append(far)
        parts = []
        for k, centre in enumerate(centres):
            owner[centre] = -1
            parts.append(np.concatenate(([rows[centre]], rows[owner == k])))
        return parts

    def search(self, own_id: object, query: np.ndarray, allowed: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> list[list[tuple[float, object]]]:
        """For each window of scores from ``lows`` to ``highs`` its up to ``k`` best (score, id)
        among ``allowed`` vectors other than the query's own; ties go to the smaller id."""
        found: list[list[tuple[float, object]]] = [[] for _ in lows]
        least, most = self.balls.bounds(query)
        lows = lows.copy()
        nodes, step = [(-most[0], 0)], 1
        while nodes and -nodes[0][0] >= lows.min():
            # The best leaf comes alone, to narrow the windows; then ever more are verified at once.
            leaves = []
            while nodes and len(leaves) < step and -nodes[0][0] >= lows.min():
                start, end, children = self.nodes[heapq.heappop(nodes)[1]]
                for child in children:
                    if ((most[child] >= lows) & (least[child] <= highs)).any():
                        heapq.heappush(nodes, (-most[child], child))
                if not children:
                    leaves.append(slice(start, end))
            step *= 2
            if not leaves:
                break
            scores = np.concatenate([self.vectors[leaf] @ query for leaf in leaves])
            ids = np.concatenate([self.ids[leaf] for leaf in leaves])
            wanted = np.concatenate([allowed[leaf] for leaf in leaves])
            near = np.flatnonzero((scores >= lows.min()) & (scores <= highs.max()) & wanted)
            for j in range(len(lows) if len(near) else 0):
                at = near[(scores[near] >= lows[j]) & (scores[near] <= highs[j])]
                if len(at) > k:
                    at = at[scores[at] >= np.partition(scores[at], -k - 1)[-k - 1]]
                both = found[j] + [(scores[i], ids[i]) for i in at if ids[i] != own_id]
                if len(both) > len(found[j]):
                    found[j] = sorted(both, key=lambda x: (-x[0], x[1]))[:k]
                    if len(found[j]) == k:
                        lows[j] = max(lows[j], found[j][-1][0])
        return found


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)


def _with_regions(rows: DataFrame, square: float) -> tuple[DataFrame, Balls, list[int]]:
    """Each row with its shard, ``region`` and ``cut``; the ball around each region, and its
    number of cuts. A region lies around one of a few sampled vectors. One with many rows, be
    it of copies of a single vector, is cut by id."""
    count = min(REGIONS, -(-rows.count() // SHARD_ROWS))
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(count).select("vector").collect()
    centres = equal_norms(np.array([x["vector"] for x in chosen]), square)
    shared = rows.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = equal_norms(batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1), square)
                region = (points @ shared.value.T).argmax(axis=1)
                away = np.linalg.norm(points - shared.value[region], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(region, pa.int32()), pa.array(away)], [*batch.schema.names, "region", "away"])

    dealt = materialize(rows.mapInArrow(assign, f"{_schema(rows)}, region int, away double"), "regions")
    sizes = {x["region"]: x for x in dealt.groupBy("region").agg(F.max("away").alias("radius"), F.count("*").alias("rows")).collect()}
    cuts = [-(-sizes[i]["rows"] // SHARD_ROWS) if i in sizes else 0 for i in range(len(centres))]
    radii = np.array([sizes[i]["radius"] if i in sizes else 0.0 for i in range(len(centres))])
    cut = F.pmod(F.xxhash64("id"), F.array(*map(F.lit, cuts))[F.col("region")]).cast("int")
    return dealt.withColumn("cut", cut).drop("away"), Balls(centres, radii, square), cuts


def _trees(dealt: DataFrame, square: float) -> DataFrame:
    """One row per shard with its cover tree."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree = CoverTree(rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"]), square)
        return pd.DataFrame({"region": [key[0]], "cut": [key[1]], "tree": [pickle.dumps(tree)]})

    return materialize(dealt.groupBy("region", "cut").applyInPandas(build, "region int, cut int, tree binary"), "trees")


def _reached(asks: DataFrame, balls: Balls, cuts: list[int]) -> DataFrame:
    """A row of ``asks`` for each shard that may hold scores in one of its windows, ``lows`` to
    ``highs``."""
    shared = asks.sparkSession.sparkContext.broadcast((balls, np.array(cuts)))

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls, cuts = shared.value
        for batch in batches:
            rows, regions, parts = [], [], []
            for i, (vector, lows, highs) in enumerate(zip(*(batch.column(name) for name in ("vector", "lows", "highs")))):
                least, most = balls.bounds(vector.values.to_numpy())
                met = (most[:, None] >= lows.values.to_numpy()) & (least[:, None] <= highs.values.to_numpy())
                for region in np.flatnonzero(met.any(axis=1)):
                    rows += [i] * cuts[region]
                    regions += [region] * cuts[region]
                    parts += range(cuts[region])
            taken = batch.take(pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(regions, pa.int32()), pa.array(parts, pa.int32())], [*batch.schema.names, "region", "cut"])

    return asks.mapInArrow(reach, f"{_schema(asks)}, region int, cut int")


def _searched(trees: DataFrame, asks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For each row of ``asks`` (``anchor``, ``label``, ``vector``, ``lows``, ``highs``) the best
    ``id`` and ``score`` in each window of its shard, among rows of the same label or of others."""
    kind = asks.schema["anchor"].dataType.simpleString()
    nothing = [F.lit(None).cast(asks.schema[name].dataType).alias(name) for name in ("anchor", "label", "vector", "lows", "highs")]
    both = trees.select("region", "cut", "tree", *nothing).unionByName(asks.withColumn("tree", F.lit(None).cast("binary")))
    # The tree comes first in its shard, and the queries stream past it.
    both = both.repartition("region", "cut").sortWithinPartitions("region", "cut", F.col("tree").isNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = allowed = None
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                if batch.column("tree")[i].is_valid:
                    tree, allowed = pickle.loads(batch.column("tree")[i].as_py()), {}
                    continue
                label, own_id = batch.column("label")[i].as_py(), batch.column("anchor")[i].as_py()
                if label not in allowed:
                    allowed = {label: (tree.labels == label) == same_label}
                vector, lows, highs = (batch.column(name)[i].values.to_numpy() for name in ("vector", "lows", "highs"))
                for j, found in enumerate(tree.search(own_id, vector, allowed[label], lows, highs, k)):
                    out += [(own_id, j, x, score) for score, x in found]
            names = ["anchor", "window", "id", "score"]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=names), schema=found_schema, preserve_index=False)

    id_type = pa.string() if kind == "string" else pa.int64() if kind == "bigint" else pa.int32()
    found_schema = pa.schema([("anchor", id_type), ("window", pa.int32()), ("id", id_type), ("score", pa.float64())])
    return both.mapInArrow(run, f"anchor {kind}, window int, id {kind}, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


@removes_stages
def hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str, positives: int = 5, negatives: int = 5, percent: int = 80
) -> DataFrame:
    """For each row that ``is_anchor`` selects and each of its ``positives`` best other rows of
    the same label, the ``negatives`` best rows of other labels that score at most as high as
    the positive, and at least ``percent`` of that.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Scores are inner products, exact for integers up
    to 2^53; equal ones rank by the smaller id. Where fewer rows fit, all are returned; a
    positive with a score below 0 has no negatives.

    Rows whose id, label or vector is null, or whose vector is empty or holds a null or
    non-finite component, take no part. Vectors must have one length; ids are integers or
    text. Of rows that repeat an id one counts: the smallest label, then the smallest vector.
    Other columns are not read.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    all_rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("asks"))
    all_rows = all_rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & sound)
    one = F.min(F.struct("label", "vector", "asks")).alias("row")
    held = materialize(all_rows.groupBy("id").agg(one).select("id", "row.*"), "vectors")
    square = held.select(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()[0] or 0.0
    kind = held.schema["id"].dataType.simpleString()
    if held.isEmpty():
        return rows.sparkSession.createDataFrame([], f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score double, negative_score double")

    dealt, balls, cuts = _with_regions(held.select("id", "label", "vector", "asks"), square)
    trees = _trees(dealt, square)
    nowhere, everywhere = F.array(F.lit(float("-inf"))), F.array(F.lit(float("inf")))
    anchors = dealt.where("asks").select(F.col("id").alias("anchor"), "label", "vector", "region", "cut")

    # An anchor's own shard shows how good the others have to be.
    near = materialize(_searched(trees, anchors.withColumns({"lows": nowhere, "highs": everywhere}), True, positives), "near")
    floors = near.groupBy("anchor").agg(F.when(F.count("*") >= positives, F.min("score")).otherwise(float("-inf")).alias("floor"))
    asks = anchors.withColumnsRenamed({"region": "own_region", "cut": "own_cut"}).join(floors, "anchor", "left")
    asks = asks.withColumns({"lows": F.array(F.coalesce("floor", F.lit(float("-inf")))), "highs": everywhere}).drop("floor")
    asks = _reached(asks, balls, cuts).where("region <> own_region or cut <> own_cut").drop("own_region", "own_cut")
    near = materialize(_best(near.unionByName(_searched(trees, asks, True, positives)), positives), "positives")

    # Window j of an anchor belongs to its positive of rank j + 1.
    scores = F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"])
    windows = near.groupBy("anchor").agg(scores.alias("highs")).withColumn("lows", F.transform("highs", lambda x: x * percent / 100))
    asks = anchors.drop("region", "cut").join(windows, "anchor")
    found = _best(_searched(trees, _reached(asks, balls, cuts), False, negatives), negatives)
    found = found.select("anchor", (F.col("window") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(near, ["anchor", "place"]).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector of ``embeddings``, each component counted in
    whole 256ths. Every seventh vector has the next label: wrong labels are what makes mined
    negatives hard to trust."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = table.where(finite).select("vec_id", label.alias("label"), whole.alias("vector"))
    found = hard_negatives(scaled, F.col("vec_id") % 100 == 0, "vec_id", "vector", "label")
    return found.withColumns({name: F.col(name).cast("long") for name in ("positive_score", "negative_score")})
