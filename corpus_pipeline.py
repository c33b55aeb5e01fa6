"""From raw documents to training tokens.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and works on all
documents that the one before has kept; all but the last return the columns of the
documents they got. ``docs`` has to be a table read from files, where each row has a place
that identifies it, since ids may be missing or repeated. ``run`` applies them to the ``documents`` table of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow.llm.decontamination import benchmark_overlap
from attriflow.llm.language_id import fit_languages, with_known_language
from attriflow.llm.near_duplicates import near_duplicates
from attriflow.llm.repeated_passages import repeated_passages, without_ranges
from attriflow.llm.subwords import encode_texts, read_model
from attriflow.session import materialize


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which no two rows share. It sorts by ``doc_id``, missing ones last; among
    equal ids the text decides, so that the order does not depend on file names."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("text").alias("text"), place.alias("place"))
    return docs.withColumn("_row", key)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language; fill in the language where it is missing."""
    return with_known_language(docs, fit_languages(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id."""
    rows = with_row_key(docs)
    kept = near_duplicates(rows, "_row").where("kept").select("_row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages out that an earlier document holds; drop documents of nothing else."""
    rows = with_row_key(docs)
    spans = repeated_passages(rows, "_row").groupBy("_row").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    cut = F.udf(without_ranges, "string", useArrow=True)
    touched = rows.join(materialize(spans, "spans"), "_row", "left").withColumn("_cut", cut("text", "_spans"))
    touched = touched.where(F.col("_spans").isNull() | (F.trim("_cut") != ""))
    length = F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("_cut")).cast(docs.schema["n_chars"].dataType)
    return touched.withColumns({"text": F.col("_cut"), "n_chars": length}).select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    rows = with_row_key(docs)
    overlap = benchmark_overlap(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), "_row")
    return rows.join(overlap.where("size(items) > 0").select("_row"), "_row", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' texts as SentencePiece ids."""
    return encode_texts(docs, read_model())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", keep_uncontaminated),
    ("subword encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next one starts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
