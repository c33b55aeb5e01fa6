"""Evaluation of published scoring runs against the known outcomes.

Scored rows are the distinct (run, employee) scores of the score log (repeated copies
count once), joined to the label of the feature table; rows without a label are left out.
Every per-run metric below is computed from those rows; curves and threshold searches go
through one threshold table per run (see :mod:`attriflow.operators.evaluate`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow import preset as P
from attriflow.operators import evaluate as E
from attriflow.plans.feature_table import FEATURE_TABLE_SQL, feature_table
from attriflow.session import materialize
from attriflow.sources import inputs

RUN = ["run_id"]


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (run, employee) of the score log; published copies are identical."""
    scores = inputs.read_scores(spark, data_dir).select("run_id", "model_name", "employee_number", "proba")
    return scores.dropDuplicates(["run_id", "employee_number"])


def known_outcomes(f: DataFrame) -> DataFrame:
    """``(employee_number, label)`` for feature-table rows with a label."""
    return f.where(F.col(P.LABEL).isNotNull()).select(
        F.col(P.KEY).alias("employee_number"), F.col(P.LABEL).alias("label")
    )


def scored_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(run_id, model_name, employee_number, proba, label)`` for every labelled score."""
    return distinct_scores(spark, data_dir).join(known_outcomes(feature_table(spark, data_dir)), "employee_number")


def run_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.threshold_table(scored_runs(spark, data_dir), by=RUN, score="proba", label="label")


def confusion_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_runs(spark, data_dir)
    return E.confusion_matrix(scored, P.DEFAULT_THRESHOLD, by=RUN).select(
        "run_id", F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("bigint")
    )


def point_metrics_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.point_metrics(scored_runs(spark, data_dir), P.DEFAULT_THRESHOLD, by=RUN)


def roc_curve_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_curve(run_thresholds(spark, data_dir), by=RUN)


def roc_auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(run_thresholds(spark, data_dir), by=RUN)


def pr_curve_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.pr_curve(run_thresholds(spark, data_dir), by=RUN)


def average_precision_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.average_precision(run_thresholds(spark, data_dir), by=RUN)


def best_f1_threshold_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.best_f1(run_thresholds(spark, data_dir), by=RUN)


def threshold_for_recall(spark: SparkSession, data_dir: str, target: float = P.RECALL_TARGET) -> DataFrame:
    return E.threshold_for_recall(run_thresholds(spark, data_dir), target, by=RUN)


def cost_thresholds(spark: SparkSession, data_dir: str, ratios: tuple[int, ...] = P.COST_RATIOS) -> DataFrame:
    """Each run's cheapest threshold, when a missed leaver costs as much as ``ratio`` needless
    retention talks."""
    return E.cost_thresholds(run_thresholds(spark, data_dir), ratios, by=RUN)


def summarize_scores(tt: DataFrame, by: list[str]) -> DataFrame:
    """ROC-AUC, average precision, best F1 with its threshold and the lagged threshold, per
    group, all from one threshold table (written once, then read by the four metrics)."""
    return summarize_thresholds(materialize(tt, "threshold_table"), by)


def summarize_thresholds(tt: DataFrame, by: list[str]) -> DataFrame:
    """:func:`summarize_scores` of a threshold table that is written already."""
    best = E.best_f1(tt, by).select(*by, F.col("best_f1").alias("f1_opt"), F.col("threshold").alias("thr_opt"))
    out = E.roc_auc(tt, by).join(E.average_precision(tt, by), by)
    out = out.join(best, by).join(E.lagged_threshold(tt, by), by)
    return out.select(
        *by,
        "roc_auc",
        F.col("average_precision").alias("pr_auc"),
        "f1_opt",
        "thr_opt",
        "thr_lagged",
    )


def score_summary_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    # A run belongs to one model, so the model name rides along as a group column.
    by = ["run_id", "model_name"]
    tt = E.threshold_table(scored_runs(spark, data_dir), by=by)
    return summarize_scores(tt, by).select("run_id", "model_name", "roc_auc", "pr_auc", "f1_opt", "thr_opt", "thr_lagged")


def approx_roc_auc_by_run(spark: SparkSession, data_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Binned ROC-AUC per run. Runs whose error bound exceeds ``tolerance`` (scores bunched
    into few bins) are computed exactly instead, so every value is within the tolerance."""
    scored = scored_runs(spark, data_dir)
    approx = materialize(E.binned_roc_auc(scored, by=RUN), "binned_auc")
    loose = approx.where(F.col("max_error") > F.lit(tolerance)).select("run_id")
    if loose.isEmpty():
        return approx.select("run_id", "rows", "roc_auc_approx")
    exact = E.roc_auc(E.threshold_table(scored.join(loose, "run_id", "left_semi"), by=RUN), RUN)
    return approx.join(exact, "run_id", "left").select(
        "run_id",
        "rows",
        F.when(F.col("max_error") > F.lit(tolerance), F.col("roc_auc")).otherwise(F.col("roc_auc_approx")).alias(
            "roc_auc_approx"
        ),
    )


# Reference SQL shared by the per-run metrics: labelled scores and the threshold table.
SCORED_RUNS_SQL = (
    FEATURE_TABLE_SQL
    + """,
scored AS (
  SELECT s.run_id, s.model_name, s.employee_number, s.proba, f.attrition_label AS label
  FROM (SELECT DISTINCT run_id, model_name, employee_number, proba FROM score_log) s
  JOIN f ON f.EmployeeNumber = s.employee_number
  WHERE f.attrition_label IS NOT NULL
),
tt AS (
  SELECT run_id, proba AS t, pos, neg,
         sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS idx,
         sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N,
         count(*) OVER (PARTITION BY run_id) AS m
  FROM (SELECT run_id, proba, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM scored GROUP BY run_id, proba)
  WINDOW w AS (PARTITION BY run_id ORDER BY proba DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""
)

CONFUSION_BY_RUN_SQL = SCORED_RUNS_SQL + """
SELECT r.run_id, c.actual, c.predicted,
       CAST(count(s.run_id) AS BIGINT) AS n
FROM (SELECT DISTINCT run_id FROM scored) r
CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(actual, predicted)
LEFT JOIN scored s ON s.run_id = r.run_id AND s.label = c.actual
     AND (CASE WHEN s.proba >= 0.5 THEN 1 ELSE 0 END) = c.predicted
GROUP BY r.run_id, c.actual, c.predicted
"""

POINT_METRICS_BY_RUN_SQL = SCORED_RUNS_SQL + """
SELECT run_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE (label = 1) = (proba >= 0.5)) AS DOUBLE) / count(*) AS accuracy,
       CASE WHEN 2 * count(*) FILTER (WHERE label = 1 AND proba >= 0.5) + count(*) FILTER (WHERE label = 0 AND proba >= 0.5)
                 + count(*) FILTER (WHERE label = 1 AND proba < 0.5) = 0 THEN 0.0
            ELSE 2.0 * count(*) FILTER (WHERE label = 1 AND proba >= 0.5)
                 / (2 * count(*) FILTER (WHERE label = 1 AND proba >= 0.5) + count(*) FILTER (WHERE label = 0 AND proba >= 0.5)
                    + count(*) FILTER (WHERE label = 1 AND proba < 0.5)) END AS f1
FROM scored GROUP BY run_id
"""

ROC_AUC_BY_RUN_SQL = SCORED_RUNS_SQL + """
SELECT run_id,
       CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
            ELSE sum(neg * (tp - pos / 2.0)) / (CAST(max(P) AS DOUBLE) * max(N)) END AS roc_auc
FROM tt GROUP BY run_id
"""

AVERAGE_PRECISION_BY_RUN_SQL = SCORED_RUNS_SQL + """
SELECT run_id,
       CASE WHEN max(P) = 0 THEN NULL
            ELSE sum(pos * (CAST(tp AS DOUBLE) / (tp + fp))) / max(P) END AS average_precision
FROM tt GROUP BY run_id
"""

BEST_F1_THRESHOLD_BY_RUN_SQL = SCORED_RUNS_SQL + """,
f1s AS (
  SELECT *, CASE WHEN tp > 0 THEN 2.0 * tp / (tp + fp + P) ELSE 0.0 END AS f1 FROM tt
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, t ASC) AS rk FROM f1s
)
SELECT run_id,
       CASE WHEN P > 0 THEN t END AS threshold,
       CASE WHEN P > 0 THEN f1 END AS best_f1,
       CASE WHEN P > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
       CASE WHEN P > 0 THEN CAST(tp AS DOUBLE) / P END AS recall
FROM best WHERE rk = 1
"""

THRESHOLD_FOR_RECALL_SQL = SCORED_RUNS_SQL + """,
hit AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY t DESC) AS rk
  FROM tt WHERE P > 0 AND CAST(tp AS DOUBLE) / P >= 0.8
)
SELECT run_id, t AS threshold, CAST(tp AS DOUBLE) / P AS recall, CAST(tp AS DOUBLE) / (tp + fp) AS precision,
       CAST(tp + fp AS BIGINT) AS flagged
FROM hit WHERE rk = 1
"""

COST_THRESHOLDS_SQL = SCORED_RUNS_SQL + """,
candidates AS (
  SELECT run_id, t, tp + fp AS flagged, P - tp AS missed, fp AS needless, P, N FROM tt
  UNION ALL SELECT run_id, NULL, 0, max(P), 0, max(P), max(N) FROM tt GROUP BY run_id
),
priced AS (SELECT *, ratio * missed + needless AS cost FROM candidates, (VALUES (1), (2), (5), (10), (20)) r(ratio))
SELECT run_id, ratio, t AS threshold, CAST(flagged AS BIGINT) AS flagged, CAST(missed AS BIGINT) AS missed,
       CAST(needless AS BIGINT) AS needless, CAST(cost AS BIGINT) AS cost, CAST(least(ratio * P, N) - cost AS BIGINT) AS saving
FROM priced QUALIFY row_number() OVER (PARTITION BY run_id, ratio ORDER BY cost, flagged) = 1
"""

PR_CURVE_BY_RUN_SQL = SCORED_RUNS_SQL + """
SELECT run_id, CAST(m - idx AS INTEGER) AS point, t AS threshold,
       CAST(tp AS DOUBLE) / (tp + fp) AS precision, CAST(tp AS DOUBLE) / P AS recall
FROM tt WHERE P > 0
UNION ALL
SELECT run_id, CAST(max(m) AS INTEGER), NULL, 1.0, 0.0 FROM tt WHERE P > 0 GROUP BY run_id
"""

ROC_CURVE_BY_RUN_SQL = SCORED_RUNS_SQL + """,
nb AS (
  SELECT *, lead(pos) OVER (PARTITION BY run_id ORDER BY idx) AS next_pos,
            lead(neg) OVER (PARTITION BY run_id ORDER BY idx) AS next_neg
  FROM tt WHERE P > 0 AND N > 0
),
kept AS (
  SELECT * FROM nb
  WHERE idx = 1 OR idx = m OR NOT (pos = next_pos AND neg = next_neg)
)
SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY idx) AS INTEGER) AS point, t AS threshold,
       CAST(fp AS DOUBLE) / N AS fpr, CAST(tp AS DOUBLE) / P AS tpr
FROM kept
UNION ALL
SELECT DISTINCT run_id, 0, NULL, 0.0, 0.0 FROM tt WHERE P > 0 AND N > 0
"""

SCORE_SUMMARY_BY_RUN_SQL = SCORED_RUNS_SQL + """,
f1s AS (
  SELECT *, CASE WHEN tp > 0 THEN 2.0 * tp / (tp + fp + P) ELSE 0.0 END AS f1,
         2 * (CAST(tp AS DOUBLE) / (tp + fp)) * (CASE WHEN P > 0 THEN CAST(tp AS DOUBLE) / P ELSE 0.0 END)
           / ((CAST(tp AS DOUBLE) / (tp + fp)) + (CASE WHEN P > 0 THEN CAST(tp AS DOUBLE) / P ELSE 0.0 END) + 1e-9) AS f1_lag
  FROM tt
),
best AS (
  SELECT run_id, t AS thr_opt, f1 AS f1_opt, P FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, t ASC) AS rk FROM f1s) WHERE rk = 1
),
lagmax AS (
  SELECT run_id, t AS t_star FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1_lag DESC, t ASC) AS rk FROM f1s) WHERE rk = 1
),
lagged AS (
  SELECT l.run_id, coalesce(max(tt.t) FILTER (WHERE tt.t < l.t_star), 0.5) AS thr_lagged
  FROM lagmax l JOIN tt ON tt.run_id = l.run_id GROUP BY l.run_id
),
auc AS (
  SELECT run_id,
         CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
              ELSE sum(neg * (tp - pos / 2.0)) / (CAST(max(P) AS DOUBLE) * max(N)) END AS roc_auc,
         CASE WHEN max(P) = 0 THEN NULL ELSE sum(pos * (CAST(tp AS DOUBLE) / (tp + fp))) / max(P) END AS pr_auc
  FROM tt GROUP BY run_id
),
models AS (SELECT run_id, min(model_name) AS model_name FROM scored GROUP BY run_id)
SELECT a.run_id, m.model_name, a.roc_auc, a.pr_auc,
       CASE WHEN b.P > 0 THEN b.f1_opt END AS f1_opt, CASE WHEN b.P > 0 THEN b.thr_opt END AS thr_opt, g.thr_lagged
FROM auc a JOIN models m USING (run_id) JOIN best b USING (run_id) JOIN lagged g USING (run_id)
"""
