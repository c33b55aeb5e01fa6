"""Text quality by logistic regression on hashed word n-grams.

Words and runs of punctuation are tokens, letter case included. Single tokens and pairs of
neighbours are hashed into a fixed number of features, and a word that repeats the one
before it is one feature whatever the word. The weights are learned one text
after the other with follow-the-regularised-leader updates, which give each feature its
own step size and leave rare ones at zero; a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow.llm.near_duplicates import list_column
from attriflow.llm.samples import is_held_out, training_sample
from attriflow.llm.words import hashed_words, shingles

FEATURE_BITS = 18
# White space separates tokens; letters and digits form one kind, punctuation the other.
_KINDS = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)

_REPEAT = np.uint64(0x6A09E667F3BCC909)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text and their values: roots of the counts, scaled to length 1."""
    raw = (text or "").encode("utf-8", "replace")
    tokens, starts, _ = hashed_words(raw, _KINDS)
    words = tokens[_KINDS[np.frombuffer(raw, np.uint8)[starts]] == 1]
    repeats = np.full(np.count_nonzero(words[1:] == words[:-1]), _REPEAT)
    grams = np.concatenate((tokens, shingles(tokens, 2), repeats)) if len(tokens) > 1 else tokens
    places, counts = np.unique((grams >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), return_counts=True)
    values = np.sqrt(counts)
    return places, (values / np.sqrt(max(1, counts.sum()))).astype(np.float32)


def fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 5, rate: float = 0.5, l1: float = 0.05, l2: float = 0.1
) -> np.ndarray:
    """Weights by follow-the-regularised-leader; the last one belongs to a constant."""
    size = (1 << FEATURE_BITS) + 1
    sums, squares, random = np.zeros(size), np.zeros(size), np.random.default_rng(0)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(sums[at]) * l1 - sums[at]
        return np.where(np.abs(sums[at]) <= l1, 0.0, pull / ((1.0 + np.sqrt(squares[at])) / rate + l2))

    for _ in range(passes):
        for i in random.permutation(len(rows)):
            at, x = np.append(rows[i][0], size - 1), np.append(rows[i][1], 1.0)
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[i]) * x
            sums[at] += slope - (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate * w
            squares[at] += slope**2
    return weights(slice(None)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 6000) -> np.ndarray:
    """Fit on a bounded sample of the labelled rows that are not held out: at most half of
    ``sample_rows`` for each label. Without labels all weights are zero."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(~is_held_out("id") & F.col("label").isin(0, 1))
    # The sample has a fixed number of rows, so it can go to every task.
    chosen = F.broadcast(training_sample(known, sample_rows // 2).dropDuplicates(["id"]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [features(text.as_py()) for text in batch.column(2)]
            columns = [list_column([x[0] for x in made], pa.int32()), list_column([x[1] for x in made], pa.float32())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["id", "label", "at", "value"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.join(chosen, "id").select("id", F.col("label").cast("int"), "text")
    rows = rows.mapInArrow(extract, f"id {kind}, label int, at array<int>, value array<float>").toPandas().sort_values("id")
    return fit_weights(list(zip(rows["at"], rows["value"])), rows["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score`` of each row: how likely its whole text has label 1. A text that is
    null or empty gets the score of a text without any known feature."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w, sums = shared.value, []
            for text in batch.column(1):
                at, value = features(text.as_py())
                sums.append(float(w[at] @ value + w[-1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -35, 35))))], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double")


def document_quality(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, and whether the model was kept from its label."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    weights = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, weights).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
