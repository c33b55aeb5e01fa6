"""Jobs on the HR system's CSV exports: the master table of employees, and new scores for those
who changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow import preset as P
from attriflow.operators import deliveries as D
from attriflow.operators import models as ML
from attriflow.operators import prep
from attriflow.plans.feature_table import build_features
from attriflow.plans.modeling import train_cv
from attriflow.plans.publishing import PREDICTIONS_SCHEMA, current_predictions, metric_store, publish_predictions
from attriflow.session import materialize, new_workspace, removes_stages
from attriflow.sources import inputs
from attriflow.sources.files import FILE_ORDER
from attriflow.sources.models import load_bundle
from attriflow.sources.publish import latest_version, read_slices, write_version

HR_COLUMNS = [name for name, _ in inputs.HR_LAYOUT]


def _export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HR export as the first state of the master table: the last row of each employee."""
    hr = inputs.read_hr(spark, data_dir, file_order=True).where(F.col(P.KEY).isNotNull())
    nowhere = {"delivered_at": "timestamp", "file_id": "bigint", "position": "int"}
    last = prep.dedup_by_key(hr, P.KEY, order_by=[FILE_ORDER])
    return last.select(*HR_COLUMNS, *[F.lit(None).cast(kind).alias(name) for name, kind in nowhere.items()])


@removes_stages
def merge_deliveries(spark: SparkSession, data_dir: str, tables: str) -> str:
    """Merge all delivered files into the tables ``master`` and ``quarantine`` under ``tables`` and
    return the folder of their new version. The first time, the master table starts with the HR
    export. The quarantine holds rejected files and records, once each, with the reason."""
    known = latest_version(spark, tables)
    master = spark.read.parquet(f"{known}/master") if known else _export_rows(spark, data_dir)
    records = materialize(D.read_records(inputs.read_deliveries(spark, data_dir), HR_COLUMNS, P.KEY), "records")
    rejected = records.where("reason is not null")
    if known:
        rejected = rejected.unionByName(spark.read.parquet(f"{known}/quarantine")).dropDuplicates(["file_id", "position"])
    merged = D.merge_rows(master, D.accepted_rows(records, inputs.HR_LAYOUT), P.KEY)
    return write_version({"master": merged, "quarantine": rejected}, tables)


def hr_delivery_merge(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Job: take in the HR system's CSV exports. Returns the merged master table: one row per
    employee with the file it comes from, which is null for employees that no file named."""
    folder = merge_deliveries(spark, data_dir, tables or new_workspace(spark, "hr_master"))
    return spark.read.parquet(f"{folder}/master").select(*HR_COLUMNS, "file_id")


def update_predictions(preds: DataFrame, tables: str, model_name: str) -> None:
    """Insert or replace single employees' rows of one model in the published predictions.
    All its other rows, and all other models, stay as they are."""
    own = read_slices(preds.sparkSession, tables, "predictions", PREDICTIONS_SCHEMA).where(F.col("model_name") == model_name)
    rest = own.join(preds.select("employee_number"), "employee_number", "left_anti")
    write_version({"predictions": rest.unionByName(preds.select(*own.columns))}, tables, slices="model_name")


@removes_stages
def score_deliveries(spark: SparkSession, data_dir: str, trained: str | None = None, tables: str | None = None, model_name: str = "LogReg") -> DataFrame:
    """Job: score the employees that CSV exports added or changed, and update only their
    published predictions.

    ``trained`` is the folder that :func:`~attriflow.plans.modeling.train_cv` left the model in;
    it is loaded, never refitted. Without one the model is trained first. ``tables`` holds the
    published tables; without one, new tables start with the logged runs of all models.
    ``previous_proba`` is the employee's score in the model's last logged run. A second run
    leaves the tables unchanged."""
    workspace = new_workspace(spark, "score_deliveries")
    if trained is None:
        trained = workspace
        train_cv(spark, data_dir, model_name, trained)
    logged = materialize(current_predictions(spark, data_dir), "logged")
    if tables is None:
        tables = f"{workspace}/tables"
        publish_predictions(logged, metric_store(spark, data_dir), tables)
    bundle = load_bundle(spark, f"{trained}/bundle_{model_name}")
    master = hr_delivery_merge(spark, data_dir, f"{workspace}/hr_master")
    changed = build_features(master.where("file_id is not null").drop("file_id"), inputs.read_survey(spark, data_dir))
    scored = ML.score(bundle.pipeline, changed, [P.KEY]).withColumnRenamed(P.KEY, "employee_number")
    scored = materialize(scored.withColumn("pred", (F.col("proba") >= bundle.threshold).cast("int")), "scored")
    published = scored.withColumns({"run_id": F.lit(None).cast("string"), "model_name": F.lit(model_name)})
    update_predictions(published, tables, model_name)

    exported = inputs.read_hr(spark, data_dir).select(F.col(P.KEY).alias("employee_number"), F.lit("changed").alias("change")).distinct()
    before = logged.where(F.col("model_name") == model_name).select("employee_number", F.col("proba").alias("previous_proba"))
    out = scored.join(exported, "employee_number", "left").join(before, "employee_number", "left")
    return out.select("employee_number", F.coalesce("change", F.lit("new")).alias("change"), "proba", "pred", "previous_proba")
