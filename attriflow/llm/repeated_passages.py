"""Passages that occur in more than one document.

Two searches complement each other. Whole paragraphs (lines of at least ``min_words``
words) are compared by MinHash banding with exact Jaccard confirmation, which also finds
copies with small edits, and all but the first of a connected group are repeats. Copied
passages that start or end inside a paragraph have no such frame, so they are found by
their content, as runs of ``min_words`` words that documents share. To spare hashing and
comparing all of them, anchors are placed where a hash of three words is smallest among
its neighbours, and a shorter run after each anchor is looked up first. Anchors depend on
nearby words only, so the copies of a run of ``min_words`` words always share one whose
short run lies within; only the runs around shared short ones are compared. Together they
cover a copied passage from its first word to its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attriflow.llm.near_duplicates import list_column, near_duplicates
from attriflow.llm.words import folded, hashed_words, shingles, sliding_minimum, word_hashes
from attriflow.session import materialize, removes_stages

ANCHOR_WORDS = 3


def _paragraphs(texts: DataFrame, kind: str, min_words: int) -> DataFrame:
    """Lines of at least ``min_words`` words with their place: document and byte range."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, starts, ends, lines = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                at = 0
                for line in (text.as_py() or "").encode("utf-8", "replace").split(b"\n"):
                    if len(line) >= 2 * min_words - 1 and len(line.split(None, min_words)) >= min_words:
                        owners.append(i)
                        starts.append(at)
                        ends.append(at + len(line))
                        lines.append(line)
                    at += len(line) + 1
            place = pa.StructArray.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["doc", "start", "end"]
            )
            yield pa.RecordBatch.from_arrays([place, pa.array(lines, pa.binary()).cast(pa.string())], ["place", "text"])

    return texts.mapInArrow(cut, f"place struct<doc:{kind},start:int,end:int>, text string")


def _anchored_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Places of the anchors, hashes of the short runs after them, and the short runs' length."""
    window = min_words // 3
    length = min_words - window + 1
    if len(words) < min_words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), length
    grams = shingles(words, ANCHOR_WORDS)[: len(words) - length + 1]
    least = sliding_minimum(grams, window)
    # A position is an anchor if some window has its minimum there, that is, if the
    # largest minimum of the windows around it is its own value.
    edge = np.zeros(window - 1, np.uint64)
    at = np.flatnonzero(~sliding_minimum(~np.concatenate((edge, least, edge)), window) == grams)
    return at, shingles(words[np.arange(length)[:, None] + at], length)[0].view(np.int64), length


def _short_runs(texts: DataFrame, kind: str, min_words: int) -> DataFrame:
    """``doc`` and the hashes of the short runs after its anchors."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.unique(_anchored_runs(word_hashes(text.as_py()), min_words)[1]) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), list_column(keys, pa.int64())], ["doc", "key"])

    return texts.mapInArrow(runs, f"doc {kind}, key array<long>").where("size(key) > 0")


def _full_runs(texts: DataFrame, kind: str, min_words: int) -> DataFrame:
    """``doc``, byte range and hash of each run of ``min_words`` words around the short runs
    that ``texts`` lists in ``keys``."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends, keys = [], [], []
            for text, shared in zip(batch.column(1), batch.column(2)):
                words, first, last = hashed_words(folded(text.as_py()))
                at, short, length = _anchored_runs(words, min_words)
                at = at[np.isin(short, shared.values.to_numpy())]
                around = np.zeros(max(0, len(words) - min_words + 1), bool)
                for back in range(min_words - length + 1):
                    place = at - back
                    around[place[(place >= 0) & (place < len(around))]] = True
                at = np.flatnonzero(around)
                keys.append(shingles(words, min_words)[at].view(np.int64) if len(at) else at)
                starts.append(first[at].astype(np.int32))
                ends.append(last[at + min_words - 1].astype(np.int32) if len(at) else starts[-1])
            columns = [list_column(starts, pa.int32()), list_column(ends, pa.int32()), list_column(keys, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc", "start", "end", "key"])

    return texts.mapInArrow(runs, f"doc {kind}, start array<int>, end array<int>, key array<long>")


def _in_several(runs: DataFrame, stays: Column | None = None) -> DataFrame:
    """The keys that more than one document has, with the first of these whose run stays."""
    first = F.min("doc") if stays is None else F.min(F.when(stays, F.col("doc")))
    several = runs.groupBy("key").agg(first.alias("first"), F.min("doc").alias("low"), F.max("doc").alias("high"))
    # Written, because Spark splits a very common key only in joins of two plain shuffles.
    return materialize(several.where("low <> high and first is not null").select("key", "first"), "shared-runs")


@removes_stages
def _copied_paragraphs(texts: DataFrame, kind: str, min_words: int) -> DataFrame:
    """Byte ranges of the paragraphs that are much the same as an earlier document's, with
    that document: ``doc``, ``start``, ``end``, ``first``."""
    lines = materialize(_paragraphs(texts, kind, min_words), "paragraphs")
    # 10 bands of 3 coordinates miss a pair of similarity 0.8 with a chance of 8 in 10,000.
    groups = near_duplicates(lines, "place", "text", shingle=5, percent=80, bands=10, rows=3)
    return groups.where("place.doc <> component_id.doc").select("place.*", F.col("component_id.doc").alias("first"))


def _copied_runs(texts: DataFrame, paragraphs: DataFrame, kind: str, min_words: int) -> DataFrame:
    """Like :func:`_copied_paragraphs`, for runs of ``min_words`` words. What lies in one of the
    ``paragraphs`` goes with it, so it cannot be the place where a run stays."""
    short = materialize(_short_runs(texts, kind, min_words), "short-runs").select("doc", F.explode("key").alias("key"))
    hits = short.join(_in_several(short).select("key"), "key").groupBy("doc").agg(F.collect_set("key").alias("keys"))
    runs = _full_runs(texts.join(hits, "doc").select("doc", "text", "keys"), kind, min_words)
    runs = materialize(runs.select("doc", F.arrays_zip("start", "end", "key").alias("runs")), "runs")
    gone = paragraphs.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("gone"))
    stays = lambda run: F.coalesce(~F.exists("gone", lambda x: (run["start"] < x["end"]) & (run["end"] > x["start"])), F.lit(True))
    runs = runs.join(gone, "doc", "left").select("doc", F.transform("runs", lambda run: run.withField("stays", stays(run))).alias("runs"))
    # Written, because Spark splits a very common key only in joins of two plain shuffles.
    runs = materialize(runs, "runs").select("doc", F.explode("runs").alias("run")).select("doc", "run.*")
    inner = runs.join(_in_several(runs, F.col("stays")), "key").where("doc <> first")
    # No run is shorter than a stretch of this many bytes, so those that start in one overlap.
    stretch = F.floor(F.col("start") / (2 * min_words - 1))
    inner = inner.groupBy("doc", stretch.alias("stretch")).agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first"))
    return inner.select("doc", "start", "end", "first")


@removes_stages
def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Passages of ``min_words`` or more words that an earlier document holds as well.

    Returns one row per passage to remove: the id, its byte range ``start`` to ``end``
    (exclusive) in the UTF-8 text, and ``first_id``, the smallest id of a document with that
    passage, where it stays. Ranges of a document are disjoint and sorted. A document whose
    passages occur nowhere else has no row.

    Words are runs without ASCII white space, A-Z in lower case. Paragraphs count as the
    same from a Jaccard similarity of 0.8 on five-word shingles, through chains of such
    pairs; passages inside paragraphs have to agree word for word and are reported from their
    first common word to their last. Repeats within one document are left alone. Texts that
    are null, empty or shorter than ``min_words`` words have no passages. Rows without an id
    are ignored; rows that repeat an id count as one document.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc is not null")
    kind = texts.schema["doc"].dataType.simpleString()
    whole = _copied_paragraphs(texts, kind, min_words)
    inner = _copied_runs(texts, whole, kind, min_words)

    in_order = Window.partitionBy("doc").orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = whole.unionByName(inner).withColumn("new", (F.col("start") > F.coalesce(reach, F.lit(-1))).cast("int"))
    spans = spans.withColumn("span", F.sum("new").over(in_order)).groupBy("doc", "span")
    spans = spans.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first").alias("first_id"))
    return spans.select(F.col("doc").alias(id_col), "start", "end", "first_id")


def without_ranges(text: str | None, ranges: list | None) -> str | None:
    """The text without the given byte ranges. What touched them is joined by one space, or
    by a line break where a whole line went."""
    if text is None or not ranges:
        return text
    raw, at, kept = text.encode("utf-8", "replace"), 0, []
    for start, end in sorted((r["start"], r["end"]) for r in ranges):
        kept.append(raw[at:start])
        at = end
    kept.append(raw[at:])
    parts = [p.decode("utf-8", "ignore") for p in kept]
    out = parts[0]
    for part in parts[1:]:
        split = out.endswith("\n") or part.startswith("\n") or not out or not part
        out = out.rstrip(" ") + ("" if split else " ") + (part[1:] if out.endswith("\n") and part.startswith("\n") else part.lstrip(" "))
    return out


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of ``documents`` of 50 or more words that an earlier document holds too."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
