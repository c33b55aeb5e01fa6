"""Current predictions per model from published scoring runs, and the dashboard queries
built on them.

A model's current predictions are the rows of its most recent run (runs ordered by their
earliest ``scored_at``), one per employee, with ``pred`` = 1 when the probability reaches
the model's stored threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attriflow.functions import band
from attriflow.operators.ranking import dense_rank_rows, spread


def run_catalog(scores: DataFrame) -> DataFrame:
    """Per (model, run): first and last ``scored_at`` and distinct employees."""
    return scores.groupBy("model_name", "run_id").agg(
        F.min("scored_at").alias("first_scored_at"),
        F.max("scored_at").alias("last_scored_at"),
        F.count_distinct("employee_number").alias("employees"),
    )


def model_catalog(scores: DataFrame) -> DataFrame:
    """Per model: its current run (latest first ``scored_at``) with that run's employee count
    and time span, and how many runs the model has."""
    runs = run_catalog(scores)
    per_model = runs.groupBy("model_name").agg(
        F.max_by(F.struct("run_id", "employees", "first_scored_at", "last_scored_at"), F.col("first_scored_at")).alias("_c"),
        F.count(F.lit(1)).alias("runs"),
    )
    return per_model.select("model_name", "_c.run_id", "_c.employees", "_c.first_scored_at", "_c.last_scored_at", "runs")


def latest_runs(scores: DataFrame) -> DataFrame:
    """``(model_name, run_id)`` of each model's current run."""
    first = scores.groupBy("model_name", "run_id").agg(F.min("scored_at").alias("_first"))
    return first.groupBy("model_name").agg(F.max_by("run_id", F.col("_first")).alias("run_id"))


def apply_threshold(scored: DataFrame, thresholds: DataFrame, default: float) -> DataFrame:
    """Add ``threshold`` (the model's, or ``default``) and ``pred`` = proba >= threshold.

    MLlib's own prediction column predicts 0 on a tie, so it is not used."""
    # There is one threshold a model; without the hint a model's rows may all go to one task.
    joined = scored.join(F.broadcast(thresholds), "model_name", "left")
    thr = F.coalesce(F.col("threshold"), F.lit(float(default)))
    return joined.withColumn("threshold", thr).withColumn("pred", (F.col("proba") >= thr).cast("int"))


def risk_changes(judged: DataFrame, runs: DataFrame) -> DataFrame:
    """Employees whose standing differs from the model's previous run: ``change`` is
    ``newly_at_risk`` or ``no_longer_at_risk``, with the scores of both runs.

    ``judged`` holds one row per model, run and employee with ``proba`` and ``pred``; ``runs``
    is the :func:`run_catalog`. An employee not scored in a run is not at risk in it. Every
    score counts once for its own run and once for the next, so one aggregate compares all
    runs."""
    order = Window.partitionBy("model_name").orderBy("first_scored_at", "run_id")
    links = runs.select("model_name", "run_id", F.lag("run_id").over(order).alias("before"), F.lead("run_id").over(order).alias("after"))
    rows = judged.join(links, ["model_name", "run_id"])
    ids, absent = ["model_name", "run_id", "employee_number"], F.lit(None)
    now = rows.where("before is not null").select(
        *ids, "proba", "pred", absent.cast("double").alias("previous_proba"), absent.cast("int").alias("previous_pred")
    )
    previous = rows.where("after is not null").select(
        "model_name", F.col("after").alias("run_id"), "employee_number", absent.cast("double").alias("proba"),
        absent.cast("int").alias("pred"), F.col("proba").alias("previous_proba"), F.col("pred").alias("previous_pred"),
    )
    both = now.unionByName(previous).groupBy(*ids).agg(
        *[F.max(c).alias(c) for c in ("proba", "previous_proba")], *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("pred", "previous_pred")]
    )
    change = F.when(F.col("pred") == 1, "newly_at_risk").otherwise("no_longer_at_risk")
    return both.where("pred <> previous_pred").select(*ids, change.alias("change"), "proba", "previous_proba")


def current_predictions(scores: DataFrame, thresholds: DataFrame, default: float) -> DataFrame:
    """``(employee_number, proba, pred, model_name, run_id, threshold)`` of each model's
    current run, one row per employee (repeated copies once)."""
    rows = scores.join(latest_runs(scores), ["model_name", "run_id"], "left_semi")
    rows = spread(rows.select("model_name", "run_id", "employee_number", "proba"), scores.count(), "employee_number")
    rows = rows.dropDuplicates(["model_name", "employee_number"])
    return apply_threshold(rows, thresholds, default)


def priority_list(preds: DataFrame, model_name: str, attributes: DataFrame) -> DataFrame:
    """Flagged employees of one model, riskiest first (then by employee number), ranked from
    1 with a balanced distributed ranking, and their department and role."""
    flagged = preds.where((F.col("model_name") == model_name) & (F.col("pred") == 1)).select("employee_number", "proba")
    ranked = dense_rank_rows(flagged, order=[F.col("proba").desc(), F.col("employee_number").asc()])
    return ranked.join(attributes, "employee_number", "left").select(
        F.col("rank").cast("bigint").alias("rank"), "employee_number", "proba", "Department", "JobRole"
    )


def _outcome_aggregates(label: str) -> list:
    return [
        F.count(F.lit(1)).alias("employees"),
        F.count_if(F.col("pred") == 1).alias("flagged"),
        F.avg("proba").alias("mean_proba"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    ]


def risk_summary(preds_with_labels: DataFrame, edges: Sequence[float], labels: Sequence[str], label: str) -> DataFrame:
    """Per model and risk band of the probability: employees, flagged, mean probability,
    observed leaving rate and the threshold used."""
    banded = preds_with_labels.withColumn("band", band("proba", edges, labels))
    return banded.groupBy("model_name", "band").agg(*_outcome_aggregates(label), F.first("threshold").alias("threshold"))


def score_histogram(preds: DataFrame, bins: int = 10) -> DataFrame:
    """Per model, ``bins`` equal-width bins over [0, 1] (1.0 goes into the last bin), all
    bins present with ``n`` = 0 when empty."""
    b = F.least(F.floor(F.col("proba") * F.lit(bins)), F.lit(bins - 1)).cast("int")
    counts = preds.groupBy("model_name", b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = preds.select("model_name").distinct().select("model_name", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["model_name", "bin"], "left")
    return out.select(
        "model_name",
        F.col("bin").cast("int"),
        (F.col("bin") / F.lit(float(bins))).alias("lower"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def risk_by(preds_with_attrs: DataFrame, groupings: Sequence[tuple[str, str, str | None]], label: str) -> DataFrame:
    """Outcome aggregates per model for several groupings at once: each grouping is
    ``(name, segment1 column, segment2 column or None)``; null attributes are segments.
    One scan: every row contributes one entry per grouping."""
    entries = [
        F.struct(
            F.lit(name).alias("grouping"),
            F.col(c1).alias("segment1"),
            (F.col(c2) if c2 else F.lit(None).cast("string")).alias("segment2"),
        )
        for name, c1, c2 in groupings
    ]
    long = preds_with_attrs.select("model_name", "proba", "pred", label, F.inline(F.array(*entries)))
    return long.groupBy("model_name", "grouping", "segment1", "segment2").agg(*_outcome_aggregates(label))
