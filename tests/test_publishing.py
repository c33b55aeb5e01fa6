"""Metric store semantics and per-model replacement of published tables."""

import datetime as dt

import pytest

from attriflow.operators import metrics_store as M
from attriflow.operators import predictions as R

T = dt.datetime


def _recs(spark, rows):
    return spark.createDataFrame(
        rows,
        "model_name string, protocol string, run_id string, accuracy double, f1 double, roc_auc double, "
        "pr_auc double, f1_opt double, thr_opt double, recorded_at timestamp",
    )


def test_later_record_replaces_whole_entry(spark, scratch):
    recs = _recs(spark, [
        ("LR", "cv", None, None, None, 0.8, 0.5, 0.6, 0.7, T(2026, 1, 1)),
        ("LR", "cv", None, None, None, 0.7, None, None, None, T(2026, 2, 1)),
        ("LR ", "holdout", None, 0.9, 0.4, 0.75, None, None, None, T(2026, 1, 5)),
        ("RF", "cv", None, None, None, 0.75, None, None, 0.2, T(2026, 3, 1)),
        ("RF", "holdout", None, 0.8, None, 0.76, None, None, None, T(2026, 3, 1)),
    ])
    store = {r["model_name"]: r for r in M.current_records(recs).collect()}
    assert store["LR"]["roc_auc"] == 0.7 and store["LR"]["thr_opt"] is None
    assert "LR " in store and store["RF"]["protocol"] == "holdout"
    M.write_store(M.current_records(recs), f"{scratch}/store")
    back = {r["model_name"]: r for r in M.read_store(spark, f"{scratch}/store").collect()}
    assert back.keys() == store.keys() and back["RF"]["roc_auc"] == 0.76
    assert M.read_store(spark, f"{scratch}/missing").count() == 0
    best = M.best_model(M.current_records(recs)).first()
    assert best["model_name"] == "RF"
    shown = [tuple(r)[:4] for r in M.leaderboard_with_fallback(M.read_store(spark, f"{scratch}/store"), recs).collect()]
    assert shown == [("store", 1, "RF", "holdout"), ("store", 2, "LR ", "holdout"), ("store", 3, "LR", "cv")]
    shown = [tuple(r)[:4] for r in M.leaderboard_with_fallback(M.read_store(spark, f"{scratch}/missing"), recs).collect()]
    assert shown == [("holdout", 1, "RF", "holdout"), ("holdout", 2, "LR ", "holdout")]


def test_threshold_defaults_and_ties(spark):
    scores = spark.createDataFrame([("r1", "A", 1, 0.5), ("r1", "A", 2, 0.49), ("r2", "B", 1, 0.5)],
                                   "run_id string, model_name string, employee_number long, proba double")
    thr = spark.createDataFrame([("A", 0.5)], "model_name string, threshold double")
    out = {(r["model_name"], r["employee_number"]): (r["threshold"], r["pred"]) for r in R.apply_threshold(scores, thr, 0.5).collect()}
    assert out[("A", 1)] == (0.5, 1) and out[("A", 2)] == (0.5, 0) and out[("B", 1)] == (0.5, 1)


def _preds(spark, model, run, rows):
    return spark.createDataFrame([(e, p, int(p >= 0.5), run, model) for e, p in rows],
                                 "employee_number long, proba double, pred int, run_id string, model_name string")


def test_current_predictions_use_latest_run(spark):
    T0 = T(2026, 3, 1)
    scores = spark.createDataFrame([
        ("r1", "A", 1, 0.1, T0), ("r2", "A", 1, 0.9, T(2026, 9, 1)), ("r2", "A", 1, 0.9, T(2026, 9, 1)),
        ("r3", "B", 1, 0.3, T0),
    ], "run_id string, model_name string, employee_number long, proba double, scored_at timestamp")
    thr = spark.createDataFrame([], "model_name string, threshold double")
    cur = {(r["model_name"], r["run_id"]): r for r in R.current_predictions(scores, thr, 0.5).collect()}
    assert set(cur) == {("A", "r2"), ("B", "r3")} and cur[("A", "r2")]["pred"] == 1
    cat = {r["model_name"]: r for r in R.model_catalog(scores).collect()}
    assert cat["A"]["run_id"] == "r2" and cat["A"]["runs"] == 2 and cat["A"]["employees"] == 1


def test_histogram_has_every_bin(spark):
    preds = spark.createDataFrame([("A", 1.0), ("A", 0.0), ("A", 0.15)], "model_name string, proba double")
    h = {r["bin"]: r["n"] for r in R.score_histogram(preds, 10).collect()}
    assert len(h) == 10 and h[9] == 1 and h[0] == 1 and h[1] == 1 and sum(h.values()) == 3


def test_dimension_reload_is_repeatable(spark, scratch):
    from attriflow.plans.serving import feature_dimension, reload_dimension

    f = spark.createDataFrame(
        [(1, "Sales", 3000, 0.5), (None, "HR", 2000, 0.1), (2, None, None, None)],
        "EmployeeNumber long, Department string, MonthlyIncome int, tenure_ratio double",
    )
    dim = feature_dimension(f)
    assert dim.columns[0] == "employee_number" and len(dim.columns) == 16
    reload_dimension(dim, f"{scratch}/dim")
    first = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/dim").collect())
    reload_dimension(dim, f"{scratch}/dim")
    again = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/dim").collect())
    assert first == again and len(first) == 2
    row = [r for r in first if r[0] == 1][0]
    assert row[5] == 3000.0 and row[2] is None
