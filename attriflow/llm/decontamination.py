"""Benchmark passages inside documents, found by winnowing.

Both sides are reduced to fingerprints: of the short word sequences in every window, the
one with the smallest hash is kept. A window that occurs on both sides has the same
smallest hash on both, so no shared window can be missed. The benchmark's fingerprints go
into a bit table of fixed size that every task gets; only windows of documents whose
fingerprint it holds are passed on. They are joined with the benchmark's windows, which
removes chance hits, and overlapping hits are merged into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attriflow.llm.near_duplicates import list_column
from attriflow.llm.words import ALPHANUMERIC, shingles, sliding_minimum, word_hashes
from attriflow.session import materialize

GRAM = 5
# Bits of the fingerprint table: 8 MB however large the benchmark is.
TABLE_BITS = 1 << 26


def _fingerprints(words: np.ndarray, window: int) -> np.ndarray:
    """The fingerprint of each window: its smallest hash of ``GRAM`` words."""
    gram = min(GRAM, window)
    return sliding_minimum(shingles(words, gram), window - gram + 1) if len(words) >= window else words[:0]


def _item_windows(items: DataFrame, window: int) -> DataFrame:
    """``item``, window hash, fingerprint and length of each window of the benchmark. An item
    of fewer words than ``window`` is one window, and that window its own fingerprint."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, marks, sizes = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                words = word_hashes(text.as_py(), ALPHANUMERIC)
                own = shingles(words, window)
                hashes.append(own)
                marks.append(_fingerprints(words, window) if len(words) >= window else own)
                rows.append(np.full(len(own), i))
                sizes.append(np.full(len(own), min(window, len(words))))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows), pa.int64()))]
                    + [pa.array(np.concatenate(x).view(np.int64)) for x in (hashes, marks)]
                    + [pa.array(np.concatenate(sizes), pa.int32())],
                    ["item", "hash", "mark", "size"],
                )

    return items.mapInArrow(cut, "item string, hash long, mark long, size int").distinct()


def _bit_table(windows: DataFrame) -> np.ndarray:
    """One bit per possible value of the fingerprints' low bits. Set bits are gathered on the
    executors; the driver gets at most ``TABLE_BITS`` / 64 rows."""
    slot = F.col("mark").bitwiseAND(F.lit(TABLE_BITS - 1))
    bit = F.expr("shiftleft(1L, cast(mark & 63 as int))")
    rows = windows.select(F.shiftright(slot, 6).alias("at"), bit.alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _held(table: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Positions of the fingerprints whose bit is set."""
    words = table[(marks & np.uint64(TABLE_BITS - 1)) >> np.uint64(6)]
    return np.flatnonzero((words >> (marks & np.uint64(63))) & np.uint64(1))


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Find every run of ``window`` words that a document shares with a benchmark item.

    Returns one row per row of ``docs``: the id, ``n_words``, ``spans`` (the hit words as
    sorted, disjoint ranges ``start`` to ``end``, exclusive, counted in words) and ``items``
    (sorted ids, as strings, of the items that it shares windows with).

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. An item
    of fewer than ``window`` words counts as one window; an item without words never hits.
    Texts that are null or empty have no words and no hits. Items that repeat an id count
    as one item; an item without an id is reported as an empty string. Rows of ``docs`` that
    repeat an id share the hits found in any of them; a row without an id gets none.
    """
    spark = docs.sparkSession
    known = items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
    windows = materialize(_item_windows(known, window), "windows")
    short = sorted(r["size"] for r in windows.where(F.col("size") < window).select("size").distinct().collect())
    table = spark.sparkContext.broadcast(_bit_table(windows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in batches:
            counts, starts, hashes, sizes = [], [], [], []
            for text in batch.column(1):
                words = word_hashes(text.as_py(), ALPHANUMERIC)
                at = _held(bits, _fingerprints(words, window))
                # Only the windows around known fingerprints are hashed whole.
                whole = shingles(words[np.arange(window)[:, None] + at], window)[0] if len(at) else words[:0]
                found = [(at, whole, window)]
                for size in short:
                    if len(words) >= size:
                        own = shingles(words, size)
                        at = _held(bits, own)
                        found.append((at, own[at], size))
                counts.append(len(words))
                starts.append(np.concatenate([x[0] for x in found]).astype(np.int32))
                hashes.append(np.concatenate([x[1] for x in found]).view(np.int64))
                sizes.append(np.concatenate([np.full(len(x[0]), x[2], np.int32) for x in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), list_column(starts, pa.int32()), list_column(hashes, pa.int64()), list_column(sizes, pa.int32())],
                ["id", "n_words", "starts", "hashes", "sizes"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    scanned = materialize(texts.mapInArrow(scan, f"id {kind}, n_words long, starts array<int>, hashes array<long>, sizes array<int>"), "scan")

    likely = scanned.where("size(starts) > 0 and id is not null").select("id", F.explode(F.arrays_zip("starts", "hashes", "sizes")).alias("x"))
    likely = likely.select("id", F.col("x.starts").alias("start"), F.col("x.hashes").alias("hash"), F.col("x.sizes").alias("size"))
    named = windows.select("hash", "size", "item").distinct()
    hit = likely.join(named.select("hash", "size").distinct(), ["hash", "size"], "left_semi").select("id", "start", (F.col("start") + F.col("size")).alias("end")).distinct()
    by_doc = Window.partitionBy("id").orderBy("start", "end")
    reach = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    runs = hit.withColumn("new", (F.col("start") > F.coalesce(reach, F.lit(-1))).cast("int")).withColumn("run", F.sum("new").over(by_doc))
    runs = runs.groupBy("id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = runs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    shared = likely.select("id", "hash", "size").distinct().join(named, ["hash", "size"]).groupBy("id").agg(F.sort_array(F.collect_set("item")).alias("items"))
    found = spans.join(shared, "id")
    return scanned.select("id", "n_words").join(found, "id", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("spans"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many of its words lie in ten-word windows of ``benchmark``
    items, and a digest of the items found."""
    overlap = benchmark_overlap(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return overlap.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
