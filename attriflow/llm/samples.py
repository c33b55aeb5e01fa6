"""Held-out folds and bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(id_col: str, folds: int = FOLDS, fold: int = 0) -> Column:
    """One document in ``folds`` by the checksum of its id; models never learn from these."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def training_sample(labelled: DataFrame, rows_per_label: int) -> DataFrame:
    """At most ``rows_per_label`` rows for each value of ``label``, those with the smallest
    hash of ``id``. Counts by hash range tell first how far the sample reaches, so only
    little more than the sample itself is ever sorted."""
    hashed = labelled.select("id", "label", F.xxhash64("id").alias("_hash")).withColumn("_range", F.shiftright("_hash", 52))
    before = F.sum("count").over(Window.partitionBy("label").orderBy("_range")) - F.col("count")
    reached = hashed.groupBy("label", "_range").count().withColumn("_before", before).where(F.col("_before") < rows_per_label)
    near = hashed.join(reached.select("label", "_range"), ["label", "_range"])
    order = Window.partitionBy("label").orderBy("_hash", "id")
    return near.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= rows_per_label).select("id", "label")
