"""Near-duplicate documents by circulant MinHash.

A document is the set of its word shingles; two documents are linked when the Jaccard
similarity of their sets reaches a threshold. Candidates come from MinHash signatures
that need only two permutations: the first scatters the shingles over a ring, the second
gives the values whose minimum is taken, and shifting it along the ring by 0, 1, 2, ...
yields one signature coordinate after the other. Coordinates are cut into bands, and
documents that agree in a whole band share a bucket. Every link is confirmed on the full
sets.

A bucket of m documents is never expanded into its m^2 pairs. Its members are first
compared with the one that shares most buckets with others, which settles groups of copies
in m comparisons. Only buckets that still hold unconnected documents are searched further,
in groups of bounded size where what is connected already is not compared again, and yield
only the links that connect something new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow.llm.components import connected_components
from attriflow.llm.words import distinct, folded, hashed_words, jaccard_at_least, mix, shingles, word_hashes
from attriflow.session import materialize, removes_stages

# 24 bands of 4 coordinates miss a pair of similarity 0.8 with a chance of 3 in a million.
BANDS = 24
ROWS = 4
# What one group of the search within buckets holds at most, twice.
BLOCK_ROWS = 1000
BLOCK_SHINGLES = 2_000_000


def _second_permutation(x: np.ndarray) -> np.ndarray:
    """A bijection on 32-bit values (the murmur3 finaliser), in place."""
    spare = x >> np.uint32(16)
    x ^= spare
    x *= np.uint32(0x85EBCA6B)
    np.right_shift(x, np.uint32(13), out=spare)
    x ^= spare
    x *= np.uint32(0xC2B2AE35)
    np.right_shift(x, np.uint32(16), out=spare)
    x ^= spare
    return x


def signatures(sets: list[np.ndarray], length: int = BANDS * ROWS) -> np.ndarray:
    """``length`` MinHash coordinates for each of several non-empty sets of 64-bit hashes.
    All sets go through the same array operations, a few thousand values at a time."""
    shifts = np.arange(length, dtype=np.uint32)
    least = np.full((len(sets), length), 0xFFFFFFFF, np.uint32)
    if not sets:
        return least
    places = (mix(np.concatenate(sets) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)
    ends = np.cumsum([len(x) for x in sets])
    step = max(1, 32768 // length)
    for at in range(0, len(places), step):
        hashed = _second_permutation(places[at : at + step, None] + shifts)
        first, last = np.searchsorted(ends, (at, at + len(hashed) - 1), "right")
        starts = np.concatenate(([0], ends[first:last] - at))
        part = least[first : last + 1]
        np.minimum(part, np.minimum.reduceat(hashed, starts, axis=0) if last > first else hashed.min(axis=0), out=part)
    return least


def band_keys(coordinates: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """For each signature one 64-bit key per band of ``rows`` coordinates; equal only in the
    same band."""
    parts = coordinates.reshape(len(coordinates), -1, rows).astype(np.uint64)
    keys = np.arange(parts.shape[1], dtype=np.uint64)
    for j in range(rows):
        keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + parts[:, :, j])
    return keys.view(np.int64)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    return distinct(shingles(word_hashes(text), size))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The shingle set of each text. Short texts are hashed together, line by line."""
    sets, lines, held = [], [], 0

    def hash_lines() -> None:
        if not lines:
            return
        words, starts, _ = hashed_words(b"\n".join(lines))
        runs = shingles(words, size)
        ends = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in lines])).tolist()
        for start, end in zip([0, *ends], ends):
            whole = end - start >= size
            sets.append(distinct(runs[start : end - size + 1] if whole else shingles(words[start:end], size)))

    for text in texts:
        lines.append(folded(text))
        held += len(lines[-1])
        if held > 1 << 18:
            hash_lines()
            lines, held = [], 0
    hash_lines()
    return sets


def set_keys(sets: list[np.ndarray]) -> list[bytes]:
    """16 bytes that name each of several non-empty sets of hashes."""
    if not sets:
        return []
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    values = np.concatenate(sets)
    order = (np.arange(1, len(values) + 1) - np.repeat(starts, sizes)).astype(np.uint64)
    sums = np.add.reduceat(mix(values), starts), np.add.reduceat(mix(values + order) * (order | np.uint64(1)), starts)
    return [row.tobytes() for row in np.stack(sums, axis=1)]


def set_key(values: np.ndarray) -> bytes | None:
    return set_keys([values])[0] if len(values) else None


def list_column(lists: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0] + [len(x) for x in lists]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists) if lists else [], kind))


def _sketches(df: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Per row: id, number of shingles, the set's name and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        for batch in batches:
            # Some texts at a time, so that long ones do not pile up.
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = shingle_sets(part.column(1).to_pylist(), size)
                filled = [x for x in sets if len(x)]
                names, keys = iter(set_keys(filled)), iter(band_keys(signatures(filled, bands * rows), rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array([next(names) if len(x) else None for x in sets], pa.binary()),
                        list_column([next(keys) if len(x) else nothing for x in sets], pa.int64()),
                    ],
                    ["id", "n_shingles", "node", "bands"],
                )

    kind = df.schema["id"].dataType.simpleString()
    return df.mapInArrow(sketch, f"id {kind}, n_shingles long, node binary, bands array<long>")


def _confirmed(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose full sets are similar enough. Rows are sorted
    by ``b``, so the set of a document with many partners is built once per task."""
    named = nodes.select("node", "id")
    left = pairs.join(named.toDF("a", "id"), "a").join(texts.toDF("id", "text_a"), "id").drop("id")
    both = left.join(named.toDF("b", "id"), "b").join(texts.toDF("id", "text_b"), "id").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                b = batch.column(1)[i].as_py()
                if b != last:
                    last, held = b, shingle_set(batch.column(3)[i].as_py(), size)
                own = shingle_set(batch.column(2)[i].as_py(), size)
                # Ids that stand for several texts also bring the others; their names differ.
                if set_key(own) != batch.column(0)[i].as_py() or set_key(held) != b:
                    last = None
                elif jaccard_at_least(own, held, percent):
                    keep.append(i)
            yield batch.select([0, 1]).take(pa.array(keep, pa.int32()))

    return both.mapInArrow(compare, "a binary, b binary")


def _sets(nodes: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``node`` with its shingle hashes as bytes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), size) for text in batch.column(1)]
            own = pa.array([set_key(x) == node.as_py() for x, node in zip(sets, batch.column(0))], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "hashes"]).filter(own)

    return nodes.join(texts, "id").select("node", "text").mapInArrow(build, "node binary, hashes binary").dropDuplicates(["node"])


def _in_groups(rest: DataFrame) -> DataFrame:
    """Deal the rows of each bucket (``band``, ``node``, ``component``, ``n_shingles``) into groups
    of bounded size in which every pair of components meets. Within the largest component
    nothing is left to find: its rows are ``settled`` and only meet those of the others, so
    a bucket with many copies and few others makes few more rows than it has."""
    sizes = rest.groupBy("band", "component").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("shingles"))
    sizes = sizes.groupBy("band").agg(F.max(F.struct("rows", "shingles", "component")).alias("home"), F.sum("rows").alias("rows"), F.sum("shingles").alias("shingles"))

    def blocks(rows: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(rows / BLOCK_ROWS, shingles / BLOCK_SHINGLES)).cast("int")

    sizes = sizes.select(
        "band",
        F.col("home.component").alias("home"),
        blocks(F.col("home.rows"), F.col("home.shingles")).alias("home_blocks"),
        blocks(F.col("rows") - F.col("home.rows"), F.col("shingles") - F.col("home.shingles")).alias("blocks"),
    )
    dealt = rest.join(sizes, "band").withColumn("settled", F.col("component") == F.col("home"))
    place = F.pmod(F.xxhash64("node"), F.when(F.col("settled"), F.col("home_blocks")).otherwise(F.col("blocks")))
    dealt = dealt.withColumn("own", (place + F.when(F.col("settled"), F.col("blocks")).otherwise(0)).cast("int"))
    last = F.col("blocks") + F.when(F.col("settled"), 0).otherwise(F.col("home_blocks")) - 1
    large = dealt.where("blocks + home_blocks > 2").withColumn("other", F.explode(F.sequence(F.lit(0), last.cast("int"))))
    # Most buckets are small; many of them together make one group.
    rows, shingles = rest.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    packs = max(1, -(-rows // BLOCK_ROWS), -(-shingles // BLOCK_SHINGLES))
    small = dealt.where("blocks + home_blocks <= 2").withColumn("band", F.pmod(F.xxhash64("band"), F.lit(packs)))
    small = small.withColumns({"own": F.lit(-1), "other": F.lit(-1)})
    both = large.withColumn("band", F.xxhash64("band")).unionByName(small)
    return both.select("band", "node", "component", "settled", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _links_within(dealt: DataFrame, percent: int) -> DataFrame:
    """Links between components that meet in a group: enough of them to connect whatever is
    similar, never all pairs. ``dealt`` holds the rows of :func:`_in_groups` with their ``hashes``."""

    def search(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in group["hashes"]]
        sizes = np.array([len(x) for x in sets])
        # For each distinct hash the documents that hold it, one after the other.
        _, hashes = np.unique(np.concatenate(sets), return_inverse=True)
        holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(hashes, kind="stable")]
        ends = np.cumsum(np.bincount(hashes))
        starts = np.concatenate(([0], ends[:-1]))
        part = pd.factorize(group["component"])[0]
        found, first = [], np.cumsum(sizes) - sizes
        for i in np.flatnonzero(~group["settled"].to_numpy(bool)):
            size = sizes[i]
            mine = hashes[first[i] : first[i] + size]
            counts = ends[mine] - starts[mine]
            places = np.arange(counts.sum()) + np.repeat(starts[mine] - np.cumsum(counts) + counts, counts)
            common = np.bincount(holders[places], minlength=len(sets))
            linked = np.flatnonzero((100 * common >= percent * (sizes + size - common)) & (part != part[i]))
            for j in linked:
                if part[j] != part[i]:
                    found.append((i, j))
                    part[part == part[j]] = part[i]
        names = group["component"].to_numpy()
        return pd.DataFrame({"a": [names[i] for i, _ in found], "b": [names[j] for _, j in found]}, dtype=object)

    return dealt.groupBy("band", "low", "high").applyInPandas(search, "a binary, b binary").distinct()


@removes_stages
def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their union.

    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id`` (smallest
    id of all documents reachable over links) and ``kept`` (whether the row has that id).

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer than
    ``shingle`` words is one shingle; a text that is null or has no words has none, forms a
    group of its own and is kept. Rows that repeat an id each take part with their own
    text. A row without an id joins the group of its text, but never names it; it is kept
    only if the group has no id at all. Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(_sketches(texts, shingle, bands, rows), "sketches")
    # Documents with equal sets are one node from here on.
    nodes = materialize(
        sketches.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands")),
        "nodes",
    )
    members = nodes.select("node", F.explode("bands").alias("band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    buckets = materialize(members.join(crowded, "band"), "buckets")
    central = buckets.groupBy("node").agg(F.sum("size").alias("shared"))
    hubs = buckets.join(central, "node").groupBy("band").agg(F.max(F.struct("shared", "node")).alias("hub"))
    pairs = materialize(buckets.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub.node").alias("b")).where("a <> b").distinct(), "pairs")
    links = materialize(_confirmed(pairs, nodes, texts, shingle, percent), "links")
    groups = connected_components(links, "a", "b")

    labelled = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    labelled = labelled.join(nodes.select("node", "n_shingles"), "node")
    unsettled = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor(F.xxhash64("node")).alias("members"))
    # Buckets with the same members are searched once.
    unsettled = unsettled.where("low <> high").groupBy("members").agg(F.min("band").alias("band"))
    rest = materialize(labelled.join(unsettled, "band").select("band", "node", "component", "n_shingles"), "unsettled")
    sets = _sets(rest.select("node").distinct().join(nodes.select("node", "id"), "node"), texts, shingle)
    more = materialize(_links_within(_in_groups(rest).join(sets, "node"), percent), "links")

    placed = nodes.select("node", "id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    if not more.isEmpty():
        # Only the components that were found to belong together are gone through again.
        merged = connected_components(more, "a", "b").toDF("component", "whole")
        placed = placed.join(merged, "component", "left").withColumn("component", F.coalesce("whole", "component"))
    named = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    named = placed.join(named, "component").select("node", "component_id")
    own = F.coalesce("component_id", "id")
    return sketches.join(named, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), F.col("id").eqNullSafe(own).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose distinct four-word shingles are at least 80% the same."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=4)
