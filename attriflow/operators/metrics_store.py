"""The metric store: one current record per model name, replayed from stored records.

Records are upserts keyed by the exact model name: a later ``recorded_at`` replaces the
whole entry (fields are never merged); on equal times the greater protocol text wins.
Identical repeated records are the same record.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType, TimestampType

METRIC_FIELDS = ("accuracy", "f1", "roc_auc", "pr_auc", "f1_opt", "thr_opt")
RECORD_FIELDS = ("model_name", "protocol", "run_id", *METRIC_FIELDS, "recorded_at")

ENTRY_TYPE = StructType(
    [StructField("protocol", StringType()), StructField("run_id", StringType())]
    + [StructField(m, DoubleType()) for m in METRIC_FIELDS]
    + [StructField("recorded_at", TimestampType())]
)
STORE_LINE = MapType(StringType(), ENTRY_TYPE)


def records(df: DataFrame) -> DataFrame:
    """Project metric records to the store layout; absent metric columns become null."""
    cols = []
    for f in RECORD_FIELDS:
        if f in df.columns:
            cols.append(F.col(f))
        elif f in METRIC_FIELDS:
            cols.append(F.lit(None).cast("double").alias(f))
        else:
            cols.append(F.lit(None).cast("timestamp" if f == "recorded_at" else "string").alias(f))
    return df.select(*cols)


def current_records(recs: DataFrame) -> DataFrame:
    """The winning record per exact model name (latest ``recorded_at``, then protocol)."""
    recs = records(recs)
    others = [f for f in RECORD_FIELDS if f != "model_name"]
    order = F.struct(F.col("recorded_at"), F.col("protocol"))
    won = recs.groupBy("model_name").agg(F.max_by(F.struct(*others), order).alias("_r"))
    return won.select("model_name", *[F.col("_r")[f].alias(f) for f in others])


def upsert(store: DataFrame, new_records: DataFrame) -> DataFrame:
    """Apply ``new_records`` to ``store``; entries of models not in the records are kept."""
    return current_records(records(store).unionByName(records(new_records)))


def current_thresholds(recs: DataFrame, default: float) -> DataFrame:
    """``(model_name, threshold)``: the current record's ``thr_opt``, else ``default``."""
    return current_records(recs).select(
        "model_name", F.coalesce(F.col("thr_opt"), F.lit(float(default))).alias("threshold")
    )


def write_store(store: DataFrame, path: str) -> None:
    """Write the store as JSON lines, each a one-entry map from model name to its metrics."""
    entry = F.struct(*[F.col(f) for f in RECORD_FIELDS if f != "model_name"])
    store.select(F.to_json(F.create_map(F.col("model_name"), entry)).alias("value")).coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store written by :func:`write_store`; missing or unreadable reads as empty."""
    try:
        lines = spark.read.text(path)
    except AnalysisException:
        return spark.createDataFrame([], records_schema())
    parsed = lines.select(F.explode(F.from_json("value", STORE_LINE)).alias("model_name", "_e"))
    return parsed.select("model_name", *[F.col("_e")[f].alias(f) for f in RECORD_FIELDS if f != "model_name"])


def records_schema() -> StructType:
    return StructType(
        [StructField("model_name", StringType()), StructField("protocol", StringType()), StructField("run_id", StringType())]
        + [StructField(m, DoubleType()) for m in METRIC_FIELDS]
        + [StructField("recorded_at", TimestampType())]
    )


def best_model(store: DataFrame, metric: str = "roc_auc") -> DataFrame:
    """The model with the highest ``metric``; ties go to the earliest recorded entry.
    No row when no model has the metric."""
    ranked = store.where(F.col(metric).isNotNull())
    best = ranked.agg(
        F.max_by(
            F.struct("model_name", "protocol", metric),
            F.struct(F.col(metric), (-F.unix_micros(F.col("recorded_at"))).alias("_first")),
        ).alias("b")
    )
    return best.where(F.col("b").isNotNull()).select("b.*")


def leaderboard(store: DataFrame) -> DataFrame:
    """Every stored model with all metrics, ranked by ROC-AUC (nulls last), then name.

    The ranking window runs over the store, which holds one row per model."""
    order = [F.col("roc_auc").desc_nulls_last(), F.col("model_name").asc()]
    return store.select(
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int").alias("rank"),
        "model_name",
        "protocol",
        *METRIC_FIELDS,
    )


def leaderboard_with_fallback(store: DataFrame, recs: DataFrame) -> DataFrame:
    """The leaderboard of ``store``, or, if it holds no model (as a missing or unreadable store
    does), that of the latest holdout records among ``recs``. ``source`` says which: ``store``
    or ``holdout``."""
    source = "store"
    if store.isEmpty():
        source, store = "holdout", current_records(recs.where(F.col("protocol") == "holdout"))
    return leaderboard(store).select(F.lit(source).alias("source"), "*")
