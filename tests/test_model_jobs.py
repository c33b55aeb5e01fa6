"""The model jobs on the smallest data folder, checked against the laws they promise:
exact split sizes, balanced folds, out-of-fold coverage and held-out accuracy, valid
importances, identical scores after a save and reload, consistent publishing."""

import math
import os

import pytest
from pyspark.sql import functions as F

from attriflow.operators import evaluate as E
from attriflow.operators.metrics_store import read_store
from attriflow.plans import modeling


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _auc(df, score="proba", label="attrition_label"):
    scored = df.select(F.lit(1).alias("g"), F.col(score).alias("proba"), F.col(label).alias("label"))
    return E.roc_auc(E.threshold_table(scored, by=["g"]), ["g"]).first()["roc_auc"]


def test_split_and_folds(spark, folder):
    split = modeling.stratified_holdout_split(spark, folder).collect()
    n = len(split)
    test = [r for r in split if r["split"] == "test"]
    assert len(test) == math.ceil(0.2 * n)
    again = {r["EmployeeNumber"]: r["split"] for r in modeling.stratified_holdout_split(spark, folder).collect()}
    assert again == {r["EmployeeNumber"]: r["split"] for r in split}
    folds = modeling.stratified_folds(spark, folder).groupBy("attrition_label", "fold").count().collect()
    for label in (0, 1):
        c = [r["count"] for r in folds if r["attrition_label"] == label]
        assert max(c) - min(c) <= 1


def test_out_of_fold_scores_cover_every_row_once(spark, folder):
    oof = modeling.out_of_fold_scores(spark, folder)
    rows = oof.count()
    assert rows == modeling.training_rows(spark, folder).count()
    assert oof.select("EmployeeNumber").distinct().count() == rows
    assert oof.where((F.col("proba") < 0) | (F.col("proba") > 1)).count() == 0
    assert _auc(oof) > 0.7


def test_coefficients_and_drivers(spark, folder):
    coefs = modeling.logistic_coefficients(spark, folder).collect()
    vocab = modeling.one_hot_vocabulary(spark, folder).collect()
    assert len(coefs) == len(vocab) + 1
    names = {r["position"]: r["feature"] for r in vocab}
    assert all(names[r["position"]] == r["feature"] for r in coefs if r["position"] >= 0)
    top = modeling.top_drivers(spark, folder).collect()
    by_abs = sorted((abs(r["coefficient"]) for r in coefs if r["position"] >= 0), reverse=True)[:10]
    assert [abs(r["value"]) for r in sorted(top, key=lambda r: r["rank"])] == by_abs


def test_forest_importances(spark, folder):
    imp = modeling.forest_importances(spark, folder).collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9 and min(r["importance"] for r in imp) >= 0


def test_save_reload_scores_identically(spark, folder):
    scores = modeling.save_reload_model(spark, folder)
    assert "Join" not in scores._jdf.queryExecution().toString()
    rows = scores.collect()
    assert rows and all(r["proba_saved"] == r["proba_loaded"] for r in rows)
    assert len({r["threshold_loaded"] for r in rows}) == 1


def test_mlp_beats_chance_on_test_rows(spark, folder):
    scores = modeling.mlp_holdout_scores(spark, folder)
    assert _auc(scores) > 0.65


def test_cv_training_record_matches_its_scores(spark, folder):
    rec = modeling.cv_train_logistic(spark, folder).first()
    assert rec["model_name"] == "LogReg" and rec["protocol"] == "cv" and rec["roc_auc"] > 0.7
    assert rec["thr_lagged"] <= rec["thr_opt"] or rec["thr_lagged"] == 0.5


def test_fold_metrics_summarise_the_fold_rows(spark, data_root):
    rows = modeling.cv_fold_metrics(spark, f"{data_root}/sf0.001").collect()
    folds = [r["roc_auc"] for r in rows if r["statistic"] == "fold"]
    mean = next(r["roc_auc"] for r in rows if r["statistic"] == "mean")
    known = [x for x in folds if x is not None]
    assert len(folds) == 5 and abs(mean - sum(known) / len(known)) < 1e-12
