"""Ranked lexical search with geometrically blocked posting lists.

Documents are ranked for each item by the weighted frequencies of the item's terms, dampened
for long documents. A first pass over the texts keeps the searched terms of each document
and counts how common they are. Then documents are gone through in shards of bounded size.

In a shard, documents are grouped by similarity, and every posting list is cut into one block
for each group. A block stores its largest value. Over all terms, the blocks of a group thus
hold the coordinatewise maximum of its documents, which bounds the score that any of them
can have. Groups are visited from the best bound on, and skipped only once the bound is below
the scores found, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attriflow.llm.near_duplicates import list_column
from attriflow.llm.words import ALPHANUMERIC, mix, word_hashes
from attriflow.session import materialize, removes_stages

# Documents of a group, on average, and what a shard holds at most before it gets one more batch.
GROUP = 32
SHARD_DOCUMENTS = 20_000
SHARD_POSTINGS = 1_000_000
SKETCH = 16
# Items are searched together as long as their terms fit in every task's memory.
TERMS_AT_ONCE = 2_000_000


class PostingShard:
    """Posting lists of some documents. ``terms`` and ``values`` hold the documents' terms, one
    document after the other, ``sizes`` how many each has."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.ids, self.sizes, self.terms, self.values = ids, sizes, terms, values
        self.starts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(ids)), sizes)
        group = self._groups(owner)
        self.docs = np.argsort(group, kind="stable")
        self.ends = np.cumsum(np.bincount(group))
        keys = (terms << 32) | group[owner]
        order = np.argsort(keys, kind="stable")
        keys, first = np.unique(keys[order], return_index=True)
        self.block_terms, self.block_groups = keys >> 32, keys & 0xFFFFFFFF
        self.largest = np.maximum.reduceat(values[order], first)

    def _groups(self, owner: np.ndarray) -> np.ndarray:
        """A number for each document, the same for similar ones. Random signs of its terms,
        weighted and added up, show what a document is like."""
        sketches = np.zeros((len(self.ids), SKETCH), np.float32)
        bits = mix(self.terms.astype(np.uint64))
        for j in range(SKETCH):
            signs = ((bits >> np.uint64(j)) & np.uint64(1)).astype(np.int64) * 2 - 1
            sketches[:, j] = np.bincount(owner, signs * self.values, len(self.ids))
        centres = sketches[::GROUP] / (np.linalg.norm(sketches[::GROUP], axis=1, keepdims=True) + 1e-9)
        return (sketches @ centres.T).argmax(axis=1)

    def _scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = self.sizes[docs]
        first = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[docs] - first, sizes)
        return np.add.reduceat(self.values[places] * weights[self.terms[places]], first)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, object]], floor: int, k: int) -> list[tuple[int, object]]:
        """The ``k`` best (score, id) of ``best`` and these documents, from a score of ``floor`` on,
        for an item with ``terms``. ``weights`` has the item's weight of every term."""
        first, last = np.searchsorted(self.block_terms, terms, "left"), np.searchsorted(self.block_terms, terms, "right")
        sizes = last - first
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        bounds = np.bincount(self.block_groups[at], self.largest[at] * weights[self.block_terms[at]], len(self.ends))
        order = np.argsort(-bounds, kind="stable")
        done, step = 0, 1
        while done < len(order) and bounds[order[done]] >= floor:
            # The best group comes alone, to raise the floor; then ever more are scored at once.
            groups = order[done : done + step]
            groups = groups[bounds[groups] >= floor]
            done, step = done + step, step * 2
            docs = np.concatenate([self.docs[self.ends[g - 1] if g else 0 : self.ends[g]] for g in groups])
            scores = self._scores(docs, weights) if len(docs) else np.zeros(0, np.int64)
            good = np.flatnonzero(scores >= floor)
            if len(good) > k:
                good = good[scores[good] >= np.partition(scores[good], -k)[-k]]
            if len(good):
                best = sorted([*best, *zip(scores[good].tolist(), self.ids[docs[good]].tolist())], key=lambda x: (-x[0], x[1]))[:k]
                if len(best) == k:
                    floor = max(floor, best[-1][0])
        return best


def _item_terms(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``item`` and the hashes of its terms, repeats included."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [word_hashes(text.as_py(), ALPHANUMERIC).view(np.int64) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), list_column(terms, pa.int64())], ["item", "terms"])

    one = items.where(F.col(item_col).isNotNull()).groupBy(F.col(item_col).alias("item")).agg(F.min(text_col).alias("text"))
    return materialize(one.mapInArrow(split, f"item {one.schema['item'].dataType.simpleString()}, terms array<long>").where("size(terms) > 0"), "items")


def _searched_terms(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Each document with its number of terms ``n``, and place in ``wanted`` and frequency of
    the searched ones."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            sizes, places, counts = [], [], []
            for text in batch.column(1):
                terms = word_hashes(text.as_py(), ALPHANUMERIC).view(np.int64)
                at = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
                own, times = np.unique(at[wanted[at] == terms], return_counts=True)
                sizes.append(len(terms))
                places.append(own)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), list_column(places, pa.int32()), list_column(counts, pa.int32())], ["id", "n", "terms", "counts"]
            )

    kind = docs.schema["id"].dataType.simpleString()
    return materialize(docs.mapInArrow(count, f"id {kind}, n long, terms array<int>, counts array<int>").where("n > 0"), "searched-terms")


def _documents_with(counted: DataFrame, terms: int) -> np.ndarray:
    """For each of the searched terms the number of documents that hold it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["term", "docs"])

    out = np.zeros(terms, np.int64)
    found = counted.select("terms").mapInArrow(add, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    out[found["term"].to_numpy(int)] = found["docs"]
    return out


def _search(counted: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], floors: np.ndarray, terms: int, docs: int, length: int, k: int) -> DataFrame:
    """The best documents of every task: ``query``, ``id``, ``score``."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, floors))
    kind = counted.schema["id"].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[PostingShard]:
        held, documents, postings = [], 0, 0
        for batch in batches:
            held.append(batch)
            documents += batch.num_rows
            postings += len(batch.column(2).flatten())
            if documents > SHARD_DOCUMENTS or postings > SHARD_POSTINGS:
                if postings:
                    yield shard(held)
                held, documents, postings = [], 0, 0
        if postings:
            yield shard(held)

    def shard(held: list[pa.RecordBatch]) -> PostingShard:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, n = table["id"].to_numpy(), table["n"].to_numpy()
        places, counts = (table[name].combine_chunks().flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
        sizes = table["terms"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
        slow = np.repeat(25 + (75 * n * docs) // length, sizes)
        return PostingShard(ids, sizes, places, (1_000_000_000 * counts) // (1000 * counts + 8 * slow))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, floors = shared.value
        best: list[list[tuple[int, object]]] = [[] for _ in queries]
        weights = np.zeros(terms, np.int64)
        for part in shards(batches):
            for i, (own, weight) in enumerate(queries):
                weights[own] = weight
                floor = max(floors[i], best[i][-1][0]) if len(best[i]) == k else floors[i]
                best[i] = part.search(own, weights, best[i], floor, k)
                weights[own] = 0
        rows = [(i, x, score) for i, found in enumerate(best) for score, x in found]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["query", "id", "score"]), schema=schema, preserve_index=False)

    id_type = {"string": pa.string(), "int": pa.int32()}.get(kind, pa.int64())
    schema = pa.schema([("query", pa.int32()), ("id", id_type), ("score", pa.int64())])
    return counted.mapInArrow(run, f"query int, id {kind}, score long")


@removes_stages
def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: the item's id, ``rank`` from 1, the document's id
    and ``score``.

    Terms are runs of ASCII letters and digits and of anything beyond ASCII, A-Z in lower
    case. With N documents that have terms, df of them with a term, and n terms in a document
    whose average is A, a term found tf times adds w * 10^9 tf / (1000 tf + 8 m), where
    w = 1000 ln((2 N + 2) / (2 df + 1)) and m = 25 + 75 n / A, all rounded down. Terms that an
    item repeats count as often. Only scores above 0 rank; equal ones go by document id.

    Null and empty texts have no terms: such documents do not count, such items have no rows.
    Rows without an id are left out. Documents that repeat an id are ranked each on its own;
    of items that repeat an id the one with the smallest text counts.
    """
    terms_of = _item_terms(items, item_col, item_text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    total = terms_of.agg(F.sum(F.size("terms"))).first()[0] or 0
    parts = [
        _rank_part(texts, terms_of.where(F.pmod(F.xxhash64("item"), F.lit(-(-total // TERMS_AT_ONCE))) == i), k) for i in range(-(-total // TERMS_AT_ONCE))
    ] or [_rank_part(texts, terms_of, k)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _rank_part(texts: DataFrame, terms_of: DataFrame, k: int) -> DataFrame:
    """The best documents for items whose terms fit in memory."""
    items = terms_of.toPandas().sort_values("item")
    wanted = np.unique(np.concatenate([*items["terms"], np.zeros(0, np.int64)]))
    kinds = f"query int, item {terms_of.schema['item'].dataType.simpleString()}"
    numbered = texts.sparkSession.createDataFrame(list(enumerate(items["item"].tolist())), kinds)
    if not len(wanted):
        wanted = np.zeros(1, np.int64)
    counted = _searched_terms(texts, wanted)
    docs, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    common = _documents_with(counted, len(wanted))
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * x + 1))) for x in common.tolist()], np.int64)
    queries = []
    for terms in items["terms"]:
        own, times = np.unique(np.searchsorted(wanted, terms), return_counts=True)
        queries.append((own, weights[own] * times))

    def best(part: DataFrame, floors: np.ndarray) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        found = _search(part.where("size(terms) > 0"), queries, floors, len(wanted), docs, max(1, length), k)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # What a few documents reach is a floor for the search in all of them.
    floors = np.ones(len(queries), np.int64)
    for row in best(counted.where("pmod(xxhash64(id), 50) = 0"), floors).where(F.col("rank") == k).collect():
        floors[row["query"]] = row["score"]
    return best(counted, floors).join(F.broadcast(numbered), "query")


def benchmark_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each item of ``benchmark`` best by their terms."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, items)
