"""What one task sorts or writes stays bounded when a table grows."""

import pytest
from pyspark.sql import functions as F

from attriflow.operators import predictions as R
from attriflow.operators import ranking
from attriflow.operators import survey as S
from attriflow.operators.drift import compare_periods
from attriflow.plans import modeling, monitoring


def _largest_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(ranking, "TASK_ROWS", 100)


def test_repeated_submissions(spark, small_tasks):
    survey = spark.range(6000).select((F.col("id") % 3000).alias("response_id"), F.lit("w").alias("wave"))
    found = S.distinct_submissions(survey)
    assert found.count() == 3000 and _largest_task(found) < 150


def test_current_predictions(spark, small_tasks):
    scores = spark.range(4000).select(
        F.lit("m").alias("model_name"), F.lit("r").alias("run_id"), F.col("id").alias("employee_number"),
        F.lit(0.5).alias("proba"), F.current_timestamp().alias("scored_at"),
    )
    found = R.current_predictions(scores, spark.createDataFrame([("m", 0.4)], "model_name string, threshold double"), 0.5)
    assert found.count() == 4000 and _largest_task(found) < 200


def test_answers_known(spark, small_tasks):
    moments = spark.range(2000).select(F.lit("r").alias("run_id"), F.col("id").alias("employee"), F.lit(5).alias("at"))
    answers = spark.range(6000).select(
        F.col("id").alias("response_id"), (F.col("id") % 2000).alias("employee"), (F.col("id") % 7).alias("received_at"), F.col("id").alias("submitted_at")
    )
    found = S.latest_known(moments, answers, ["run_id", "employee"], "at", "employee", ["response_id", "submitted_at"])
    assert "hashpartitioning(employee" in found._jdf.queryExecution().toString() and ", 80)" in found._jdf.queryExecution().toString()
    rows = {r["employee"]: r for r in found.collect()}
    known = [i for i in range(3, 6000, 2000) if i % 7 <= 5]
    assert len(rows) == 2000 and (rows[3]["known_submissions"], rows[3]["response_id"]) == (len(known), max(known))


def test_design_matrix(spark, data_root, monkeypatch):
    monkeypatch.setattr(modeling, "TASK_VALUES", 4000)
    matrix = modeling.design_matrix(spark, f"{data_root}/sf0.001")
    width = matrix.select(F.size("features")).first()[0]
    assert _largest_task(matrix) * width < 2 * 4000


def test_answers_are_counted_without_a_sort(spark):
    binned = spark.range(100).select(F.lit("s").alias("source"), F.lit("n").alias("name"), F.col("id").cast("string").alias("period"), F.lit(1).alias("bin"))
    assert "SortAggregate" not in compare_periods(binned, 6)._jdf.queryExecution().toString()


def test_drift_of_scores(spark, data_root, small_tasks):
    plan = monitoring.drift_report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    rows = spark.read.parquet(f"{data_root}/sf0.001/score_log.parquet").count()
    assert "hashpartitioning(employee_number" in plan and f", {-(-rows // 100)})" in plan
