import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from attriflow.operators.calibrate import apply_fit, monotone_fit
from attriflow.operators.drift import compare_periods
from attriflow.plans import modeling, monitoring


def plain_fit(pairs):
    """Values at each score of the monotone fit, by the highest mean from below and the lowest
    from above."""
    scores = sorted({s for s, _ in pairs})
    means = lambda i, j: np.mean([y for s, y in pairs if scores[i] <= s <= scores[j]])
    n = len(scores)
    return {scores[k]: max(min(means(i, j) for j in range(k, n)) for i in range(k + 1)) for k in range(n)}


def test_fit_equals_plain_isotonic_regression(spark):
    r = random.Random(3)
    rows = [(run, round(r.random(), 2), None) for run in "ab" for _ in range(150)]
    rows = [(run, s, int(r.random() < s**2)) for run, s, _ in rows] + [("a", 0.501, None), ("a", 5.0, None), ("c", 0.5, None), ("a", -1.0, None)]
    scored = spark.createDataFrame(rows, "run string, proba double, label int").repartition(7)
    found = apply_fit(scored, monotone_fit(scored, "run"), "run", keep=["label"]).collect()
    for run in "ab":
        expected = plain_fit([(s, y) for x, s, y in rows if x == run and y is not None])
        own = [x for x in found if x["run"] == run]
        assert all(math.isclose(x["calibrated"], expected[x["proba"]], abs_tol=1e-12) for x in own if x["label"] is not None)
        known = [x for x in own if x["label"] is not None]
        assert math.isclose(sum(x["calibrated"] for x in known), sum(x["label"] for x in known))
        ordered = [x["calibrated"] for x in sorted(own, key=lambda x: x["proba"])]
        assert ordered == sorted(ordered)
    values = {x["proba"]: x["calibrated"] for x in found if x["run"] == "a"}
    assert values[5.0] == max(values.values()) and values[-1.0] == min(values.values())
    assert [x["calibrated"] for x in found if x["run"] == "c"] == [None]


def test_between_pools_the_fit_is_linear(spark):
    scored = spark.createDataFrame([("a", 0.2, 0), ("a", 0.6, 1), ("a", 0.3, None)], "run string, proba double, label int")
    found = {x["proba"]: x["calibrated"] for x in apply_fit(scored, monotone_fit(scored, "run"), "run").collect()}
    assert found[0.2] == 0 and found[0.6] == 1 and math.isclose(found[0.3], 0.25)


def test_calibrated_runs(spark, data_root, scratch):
    found = monitoring.calibrated_scores(spark, f"{data_root}/sf0.01", scratch)
    assert found.count() == found.select("run_id", "employee_number").distinct().count()
    errors = spark.read.parquet(f"{scratch}/calibration_error").collect()
    assert len(errors) == 4 and all(x["after"] < x["before"] for x in errors)


def test_swapping_periods_leaves_the_index_unchanged(spark):
    rows = [("s", "x", "p1", i % 3) for i in range(40)] + [("s", "x", "p2", i % 5) for i in range(90)]
    one = spark.createDataFrame(rows, "source string, name string, period string, bin int")
    other = one.withColumn("period", F.when(F.col("period") == "p1", "p3").otherwise(F.col("period")))
    (a,), (b,) = compare_periods(one, 6).collect(), compare_periods(other, 6).collect()
    assert (a["n"], a["previous_n"], b["n"], b["previous_n"]) == (90, 40, 40, 90)
    assert math.isclose(a["psi"], b["psi"]) and a["drifted"] == b["drifted"] == (a["psi"] > 0.2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_of_scores_and_answers(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    found = {(x["source"], x["name"], x["period"]): x for x in monitoring.drift_report(spark, folder).collect()}
    con = duckdb.connect()
    runs = con.execute(
        f"""SELECT model_name, run_id, min(scored_at) AS began, list(greatest(0, least(9, CAST(floor(p * 10) AS INT)))) AS bins
        FROM (SELECT run_id, employee_number, any_value(model_name) AS model_name, any_value(proba) AS p, min(scored_at) AS scored_at
              FROM '{folder}/score_log.parquet' GROUP BY ALL) GROUP BY ALL ORDER BY model_name, began, run_id"""
    ).fetchall()
    waves = con.execute(
        f"""SELECT 'Engagement', wave, 0, list(CASE WHEN a BETWEEN 1 AND 5 THEN a - 1 ELSE 5 END)
        FROM (SELECT DISTINCT ON (response_id) wave, CAST(trunc(TRY_CAST(trim(Engagement, ' ') AS DOUBLE)) AS INT) AS a
              FROM '{folder}/climate_survey.parquet') GROUP BY ALL ORDER BY wave"""
    ).fetchall()
    for source, k, periods in (("score", 10, runs), ("answer", 6, waves)):
        for before, now in zip(periods, periods[1:]):
            if before[0] == now[0]:
                a, b = ((np.bincount(x[3], minlength=k) + 0.5) / (len(x[3]) + 0.5 * k) for x in (now, before))
                row = found.pop((source, now[0], now[1]))
                assert row["previous_period"] == before[1] and row["n"] == len(now[3])
                assert math.isclose(row["psi"], ((a - b) * np.log(a / b)).sum(), abs_tol=1e-12)
    assert {key[1] for key in found} == {"Satisfaction", "WorkLifeBalanceSurvey", "ManagerRelationship", "RemoteWorkSatisfaction"}


def test_backtest_ends_with_the_model_of_today(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    rows = monitoring.survey_wave_backtest(spark, folder, scratch).orderBy("wave").collect()
    today = modeling.cv_train_logistic(spark, folder).first()
    assert all(math.isclose(rows[-1][name], today[name], rel_tol=1e-9) for name in ("roc_auc", "pr_auc", "f1_opt", "thr_opt"))
    assert [x["answered"] for x in rows] == sorted(x["answered"] for x in rows) and rows[0]["gain"] is None
    folds = [{(x["EmployeeNumber"], x["fold"]) for x in spark.read.parquet(f"{scratch}/oof_scores/{x['wave']}").collect()} for x in rows]
    assert all(x == folds[0] for x in folds) and len(folds[0]) == rows[0]["employees"]


def test_backtest_of_more_waves_takes_hardly_more_spark_jobs(spark, data_root, scratch):
    survey = spark.read.parquet(f"{data_root}/sf0.001/climate_survey.parquet")
    first = survey.agg({"wave": "min"}).first()[0]
    jobs, rows = [], []
    for name, part in (("all", survey), ("first", survey.where(survey.wave == first))):
        part.write.parquet(f"{scratch}/{name}/climate_survey.parquet")
        spark.read.parquet(f"{data_root}/sf0.001/hr_records.parquet").coalesce(1).write.parquet(f"{scratch}/{name}/hr_records.parquet")
        spark.sparkContext.setJobGroup(f"{scratch}/{name}", "backtest")
        try:
            rows.append(monitoring.survey_wave_backtest(spark, f"{scratch}/{name}", f"{scratch}/{name}/scores").orderBy("wave").collect())
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{scratch}/{name}")))
    assert len(rows[0]) == 4 and len(rows[1]) == 1 and 20 < jobs[0] < 1.5 * jobs[1]
    assert all(math.isclose(rows[0][0][c], rows[1][0][c], rel_tol=1e-9) for c in ("employees", "answered", "roc_auc", "pr_auc", "f1_opt", "thr_opt"))


def test_waves_fitted_in_groups_give_the_same_backtest(spark, data_root, scratch, monkeypatch):
    together = monitoring.survey_wave_backtest(spark, f"{data_root}/sf0.001", f"{scratch}/together").orderBy("wave").collect()
    monkeypatch.setattr(monitoring, "WAVES_AT_ONCE", 3)
    grouped = monitoring.survey_wave_backtest(spark, f"{data_root}/sf0.001", f"{scratch}/grouped").orderBy("wave").collect()
    assert [(x["wave"], x["employees"], x["answered"]) for x in grouped] == [(x["wave"], x["employees"], x["answered"]) for x in together]
    assert all(math.isclose(a["roc_auc"], b["roc_auc"], rel_tol=1e-9) for a, b in zip(grouped, together))
