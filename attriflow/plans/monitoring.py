"""Jobs that watch the models over time: calibrated probabilities, drift, and a backtest."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attriflow import preset as P
from attriflow.functions import parse_int
from attriflow.operators import features as V
from attriflow.operators import models as ML
from attriflow.operators import prep
from attriflow.operators.calibrate import apply_fit, monotone_fit
from attriflow.operators.drift import compare_periods
from attriflow.operators.evaluate import threshold_table
from attriflow.operators.ranking import spread
from attriflow.operators.survey import distinct_submissions, valid_answer
from attriflow.plans.feature_table import build_features, feature_table
from attriflow.plans.modeling import feature_lists
from attriflow.plans.run_evaluation import distinct_scores, known_outcomes, summarize_scores
from attriflow.session import materialize, new_workspace, removes_stages
from attriflow.sources import inputs
from attriflow.sources.files import write_parquet

# Each wave adds columns to the rows and models to every pass over them.
WAVES_AT_ONCE = 8


@removes_stages
def calibrated_scores(spark: SparkSession, data_dir: str, outputs: str | None = None) -> DataFrame:
    """Job: each run's scores as leaving probabilities that mean the same in every run, fitted
    on the known outcomes. Writes the table ``calibration_error`` under ``outputs``: per run the
    mean squared error against the outcome, before and after."""
    outcomes = known_outcomes(feature_table(spark, data_dir))
    scored = materialize(distinct_scores(spark, data_dir).join(outcomes, "employee_number", "left"), "scored")
    fit = monotone_fit(scored, "run_id")
    out = materialize(apply_fit(scored, fit, "run_id", keep=["employee_number", "model_name", "label"]), "calibrated")
    error = lambda name: F.avg((F.col(name) - F.col("label")) ** 2)
    errors = out.where("label is not null").groupBy("run_id").agg(F.count("*").alias("rows"), error("proba").alias("before"), error("calibrated").alias("after"))
    write_parquet(errors, f"{outputs or new_workspace(spark, 'calibrated_scores')}/calibration_error")
    return out.select("run_id", "employee_number", "model_name", "proba", "calibrated")


def drift_report(spark: SparkSession, data_dir: str, score_bins: int = 10) -> DataFrame:
    """Job: compare each survey wave's answers and each scoring run's probabilities with the
    wave or run before, and flag what has shifted."""
    survey = distinct_submissions(inputs.read_survey(spark, data_dir))
    # Answers from 1 to 5; anything else is one more bin.
    answers = [F.struct(F.lit(name).alias("name"), (F.coalesce(valid_answer(name), F.lit(6)) - 1).alias("bin")) for name in P.SURVEY_ANSWERS]
    answers = survey.select(F.lit("answer").alias("source"), F.col("wave").alias("period"), F.inline(F.array(*answers)))

    log = inputs.read_scores(spark, data_dir)
    scores = spread(log, log.count(), "employee_number").groupBy("run_id", "employee_number").agg(*[F.min(c).alias(c) for c in ("model_name", "proba", "scored_at")])
    place = F.greatest(F.least(F.floor(F.col("proba") * score_bins), F.lit(score_bins - 1)), F.lit(0))
    scores = scores.select(F.lit("score").alias("source"), F.col("model_name").alias("name"), F.col("run_id").alias("period"), place.alias("bin"), "scored_at")
    return compare_periods(answers, 6).unionByName(compare_periods(scores, score_bins, order="scored_at"))


@removes_stages
def survey_wave_backtest(spark: SparkSession, data_dir: str, outputs: str | None = None) -> DataFrame:
    """Job: how well the logistic model would have found leavers with only the survey waves
    answered by then. Writes the out-of-fold scores of every wave as ``oof_scores`` under
    ``outputs``.

    HR records and survey are reduced once, to the last record of each employee and their last
    answers as of each wave. Folds depend on employees and labels only, so they are dealt out once,
    and the models of :data:`WAVES_AT_ONCE` waves are fitted in the same passes."""
    outputs = outputs or new_workspace(spark, "survey_wave_backtest")
    survey = inputs.read_survey(spark, data_dir)
    waves = sorted(row["wave"] for row in survey.select("wave").distinct().collect())
    if not waves:
        return spark.createDataFrame([], "wave string, employees bigint, answered bigint, roc_auc double, pr_auc double, f1_opt double, thr_opt double, gain double")
    records = build_features(inputs.read_hr(spark, data_dir, file_order=True), survey.limit(0)).drop(*P.SURVEY_COLUMNS)
    records = materialize(records.where(F.col(P.LABEL).isNotNull()), "records")
    folded = V.stratified_folds(records, P.LABEL, P.KEY, P.FOLDS, P.SEED)
    known, scores = [], []
    for first in range(0, len(waves), WAVES_AT_ONCE):
        some = waves[first : first + WAVES_AT_ONCE]
        features = materialize(prep.enrich(folded, answers_by_wave(survey, some), P.KEY), "features")
        answered = [F.struct(F.lit(wave).alias("wave"), F.count("*").alias("employees"), F.count_if(F.coalesce(*_answers_of(i)).isNotNull()).alias("answered"))
                    for i, wave in enumerate(some)]
        known.append(features.agg(F.array(*answered).alias("waves")).select(F.inline("waves")))
        numeric, categorical = feature_lists(features.drop(*[c for i in range(len(some)) for c in _answers_of(i)]))
        columns = [[*numeric, *_answers_of(i)] for i in range(len(some))]
        found = ML.logistic_fold_scores_by_inputs(features, P.LABEL, P.KEY, "fold", P.FOLDS, columns, categorical, C=P.LOGISTIC_C)
        for wave, of_wave in zip(some, found):
            write_parquet(of_wave.select(F.lit(wave).alias("wave"), P.KEY, "fold", P.LABEL, "proba"), f"{outputs}/oof_scores/{wave}")
            scores.append(spark.read.parquet(f"{outputs}/oof_scores/{wave}"))
    scored = reduce(DataFrame.unionByName, scores).withColumnRenamed(P.LABEL, "label")
    metrics = summarize_scores(threshold_table(scored, by=["wave"]), ["wave"])
    # One row per wave.
    gain = F.col("roc_auc") - F.lag("roc_auc").over(Window.partitionBy(F.lit(0)).orderBy("wave"))
    return reduce(DataFrame.unionByName, known).join(metrics, "wave").select("wave", "employees", "answered", "roc_auc", "pr_auc", "f1_opt", "thr_opt", gain.alias("gain"))


def _answers_of(i: int) -> list[str]:
    return [f"{c}_{i}" for c in P.SURVEY_COLUMNS]


def answers_by_wave(survey: DataFrame, waves: Sequence[str]) -> DataFrame:
    """One row per employee with their latest answers as of each of ``waves``: for the wave at
    place ``i``, the columns ``survey_<answer>_<i>``."""
    submitted = F.struct("submitted_at", "response_id")
    answers = F.struct(*P.SURVEY_ANSWERS)
    latest = [F.max_by(answers, F.when(F.col("wave") <= wave, submitted)).alias(f"_{i}") for i, wave in enumerate(waves)]
    latest = survey.where(F.col(P.KEY).isNotNull()).groupBy(P.KEY).agg(*latest)
    # Only the answers that are kept need parsing.
    return latest.select(P.KEY, *[parse_int(f"_{i}.{c}").alias(name) for i in range(len(waves)) for c, name in zip(P.SURVEY_ANSWERS, _answers_of(i))])
