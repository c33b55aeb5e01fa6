"""Model jobs: sampling, preprocessing, training, cross-validation, explanation, bundles.

Training rows are the feature-table rows with a known label. Numeric features are F's
int, bigint and double columns except the key, the label and the two constant counts;
categorical features are its string columns except the constant ``Over18``.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow import preset as P
from attriflow.operators import evaluate as E
from attriflow.operators import features as V
from attriflow.operators import metrics_store as M
from attriflow.operators import models as ML
from attriflow.plans.feature_table import FEATURE_TABLE_SQL, feature_table, training_rows
from attriflow.plans.publishing import current_predictions, metric_store, publish_predictions, stored_records
from attriflow.plans.run_evaluation import summarize_scores, summarize_thresholds
from attriflow.session import materialize, new_workspace
from attriflow.sources.files import export_csv, write_parquet
from attriflow.sources.models import load_bundle, save_bundle
from attriflow.sources.publish import replace_table

NUMERIC_EXCLUDE = (P.KEY, P.LABEL, "EmployeeCount", "StandardHours", "fold")
CATEGORICAL_EXCLUDE = ("Over18", "split")
MODEL_NAMES = ("LogReg", "RF")
# Values of the design matrix that one task writes, at most.
TASK_VALUES = 250_000_000


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows, checkpointed once so every fit and fold reads the same rows."""
    return materialize(training_rows(spark, data_dir), "training_rows")


def feature_lists(df: DataFrame) -> tuple[list[str], list[str]]:
    return V.model_columns(df, NUMERIC_EXCLUDE, CATEGORICAL_EXCLUDE)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training_rows(spark, data_dir).select(P.KEY, P.LABEL)
    return V.stratified_split(rows, P.LABEL, P.KEY, P.TEST_FRACTION, P.SEED).select(P.KEY, P.LABEL, "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training_rows(spark, data_dir).select(P.KEY, P.LABEL)
    return V.stratified_folds(rows, P.LABEL, P.KEY, P.FOLDS, P.SEED).select(P.KEY, P.LABEL, "fold")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.balanced_weights(training_rows(spark, data_dir), P.LABEL).select(P.LABEL, "n_class", "weight")


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(spark, data_dir)
    numeric, _ = feature_lists(train)
    pre = V.fit_preprocessor(train, numeric, [])
    data = [(i, c, pre.impute[i], float(pre.scale[i])) for i, c in enumerate(numeric)]
    return spark.createDataFrame(data, "position int, feature string, impute_value double, scale double")


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(spark, data_dir)
    return V.one_hot_vocabulary(train, *feature_lists(train))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    train = labelled(spark, data_dir)
    pre = V.fit_preprocessor(train, *feature_lists(train))
    # A row has as many values as there are categories, so the rows a task can take get fewer.
    train = train.repartition(max(spark.sparkContext.defaultParallelism, math.ceil(train.count() * len(pre.feature_names()) / TASK_VALUES)))
    return pre.pipeline.transform(train).select(P.KEY, P.LABEL, vector_to_array("features").alias("features"))


def _memory_gb(spark: SparkSession) -> float:
    text = spark.conf.get("spark.driver.memory", "1g").strip().lower()
    units = {"k": 1 / (1 << 20), "m": 1 / 1024, "g": 1.0, "t": 1024.0}
    try:
        return float(text[:-1]) * units[text[-1]] if text[-1] in units else float(text) / (1 << 30)
    except ValueError:
        return 1.0


def fit_parallelism(spark: SparkSession, name: str, jobs: int) -> int:
    """How many fits of ``name`` to run at once. Forests keep large per-node statistics
    and large fitted models on the driver while they grow, so concurrent forest fits are
    bounded by the driver's memory (one per 6 GB); other models are light."""
    if name == "RF":
        return max(1, min(jobs, int(_memory_gb(spark) // 6)))
    return jobs


def _fit(name: str, train: DataFrame, trees: int = P.FOREST_TREES_CV, forest_rows: int | None = None) -> ML.FittedModel:
    numeric, categorical = feature_lists(train)
    if name == "LogReg":
        return ML.fit_logistic(train, P.LABEL, numeric, categorical, C=P.LOGISTIC_C)
    if name == "RF":
        return ML.fit_forest(train, P.LABEL, numeric, categorical, trees=trees, seed=P.SEED, max_rows=forest_rows)
    if name == "MLP":
        return ML.fit_mlp(train, P.LABEL, P.KEY, numeric, categorical, hidden=P.MLP_HIDDEN,
                          max_epochs=P.MLP_MAX_EPOCHS, seed=P.SEED)
    raise ValueError(f"unknown model name {name!r}; expected one of LogReg, RF, MLP")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return ML.coefficients(spark, _fit("LogReg", labelled(spark, data_dir)))


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return ML.importances(spark, _fit("RF", labelled(spark, data_dir), forest_rows=P.FOREST_CV_ROWS))


def fold_scores(train: DataFrame, name: str) -> DataFrame:
    """Out-of-fold probabilities: for each of the five folds, a model fitted (preprocessing
    included) on the other folds scores that fold. One row per training row."""
    folded = V.stratified_folds(train, P.LABEL, P.KEY, P.FOLDS, P.SEED)
    if name == "LogReg":
        return ML.logistic_fold_scores(folded, P.LABEL, P.KEY, "fold", P.FOLDS, *feature_lists(train), C=P.LOGISTIC_C)

    def fold(k: int) -> DataFrame:
        fitted = _fit(name, folded.where(F.col("fold") != k), forest_rows=P.FOREST_CV_ROWS)
        # Written right away, so that no later job carries this fold's model.
        return materialize(ML.score(fitted.pipeline, folded.where(F.col("fold") == k), [P.KEY, "fold", P.LABEL]), "fold_scores")

    # The fold fits are independent: submit their Spark jobs concurrently, as
    # CrossValidator does with its parallelism setting.
    with ThreadPoolExecutor(max_workers=fit_parallelism(train.sparkSession, name, P.FOLDS)) as pool:
        parts = list(pool.map(fold, range(P.FOLDS)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validate(train: DataFrame, name: str) -> tuple[DataFrame, ML.FittedModel]:
    """The scores of :func:`fold_scores` and the model fitted on all rows."""
    if name == "LogReg":
        folded = V.stratified_folds(train, P.LABEL, P.KEY, P.FOLDS, P.SEED)
        return ML.cross_validate_logistic(folded, P.LABEL, P.KEY, "fold", P.FOLDS, *feature_lists(train), C=P.LOGISTIC_C)
    return fold_scores(train, name), _fit(name, train, forest_rows=P.FOREST_CV_ROWS)


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_scores(labelled(spark, data_dir), "LogReg").select(P.KEY, "fold", P.LABEL, "proba")


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold ROC-AUC and F1 (probability above 0.5) of the logistic model's out-of-fold
    scores, then their mean and population deviation. The scores are written as well."""
    path = f"{new_workspace(spark, 'cv_fold_metrics')}/oof_scores"
    write_parquet(out_of_fold_scores(spark, data_dir), path)
    return E.cv_summary(spark.read.parquet(path), "fold", 0.5, strict=True, label=P.LABEL)


def cv_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold ROC-AUC and F1 (score > 0.5) of the fixed stand-in score, then mean and
    population deviation over the folds."""
    rows = training_rows(spark, data_dir).where(F.col(P.KEY).isNotNull() & F.col("TotalWorkingYears").isNotNull())
    score = ((F.lit(4) * (F.lit(20) - F.least(F.col("TotalWorkingYears"), F.lit(20))) + F.col(P.KEY) % 10).cast("double")
             / F.lit(100.0))
    scored = rows.select((F.col(P.KEY) % 5).cast("int").alias("fold"), score.alias("proba"), F.col(P.LABEL).alias("label"))
    return E.cv_summary(materialize(scored, "cv_stand_in"), "fold", 0.5, strict=True)


def mlp_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    train = labelled(spark, data_dir)
    split = V.stratified_split(train, P.LABEL, P.KEY, P.TEST_FRACTION, P.SEED)
    fitted = _fit("MLP", split.where(F.col("split") == "train"))
    return ML.score(fitted.pipeline, split.where(F.col("split") == "test"), [P.KEY, P.LABEL])


def pooled_summary(scores: DataFrame) -> DataFrame:
    """The cv metric record of pooled scores: ROC-AUC, average precision, best F1 and its
    threshold, and the lagged threshold, computed exactly from the scores."""
    scored = scores.select(F.lit(1).alias("_all"), "proba", F.col(P.LABEL).alias("label"))
    tt = E.threshold_table(scored, by=["_all"])
    return summarize_scores(tt, ["_all"]).drop("_all")


def _record(name: str, protocol: str, summary: DataFrame) -> DataFrame:
    cols = {c: F.col(c) for c in summary.columns}
    now = F.current_timestamp()
    return summary.select(
        F.lit(name).alias("model_name"),
        F.lit(protocol).alias("protocol"),
        F.lit(None).cast("string").alias("run_id"),
        *[cols.get(m, F.lit(None).cast("double")).alias(m) for m in M.METRIC_FIELDS],
        now.alias("recorded_at"),
    )


def train_cv(spark: SparkSession, data_dir: str, name: str, workspace: str) -> DataFrame:
    """Cross-validated training: out-of-fold scores and their metrics, curve tables, a refit
    on all rows saved with the tuned threshold, and the metric record upserted."""
    if name not in MODEL_NAMES:
        raise ValueError(f"unknown model name {name!r}; expected one of {', '.join(MODEL_NAMES)}")
    train = labelled(spark, data_dir)
    oof, fitted = cross_validate(train, name)
    write_parquet(oof, f"{workspace}/oof_scores")
    curve_rows = oof.select(F.lit(name).alias("model_name"), "proba", F.col(P.LABEL).alias("label"))
    tt = materialize(E.threshold_table(curve_rows, by=["model_name"]), "threshold_table")
    summary = materialize(summarize_thresholds(tt, ["model_name"]).drop("model_name"))
    write_parquet(E.roc_curve(tt, by=["model_name"]), f"{workspace}/roc_curve")
    write_parquet(E.pr_curve(tt, by=["model_name"]), f"{workspace}/pr_curve")
    thr = summary.first()["thr_opt"]
    save_bundle(spark, fitted.pipeline, f"{workspace}/bundle_{name}", name, thr)
    store_path = f"{workspace}/metric_store"
    store = M.upsert(M.read_store(spark, store_path), _record(name, "cv", summary))
    M.write_store(materialize(store), store_path)
    return summary.select(
        F.lit(name).alias("model_name"), F.lit("cv").alias("protocol"), "roc_auc", "pr_auc", "f1_opt", "thr_opt", "thr_lagged"
    )


def cv_train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_cv(spark, data_dir, "LogReg", new_workspace(spark, "cv_train_logistic"))


def cv_train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_cv(spark, data_dir, "RF", new_workspace(spark, "cv_train_forest"))


HOLDOUT_MODELS = (("logreg", "LogReg"), ("rf", "RF"), ("mlp", "MLP"))


def holdout_model_comparison(spark: SparkSession, data_dir: str, outputs: str | None = None, trees: int = P.FOREST_TREES_HOLDOUT) -> DataFrame:
    """Fit each model on the 80% split, compare on the 20% test rows, mark the best by
    ROC-AUC (first listed on a tie) and tune its threshold on the test scores. Writes the test
    scores, the best model and the metric records under ``outputs``."""
    workspace = outputs or new_workspace(spark, "holdout_comparison")
    train = labelled(spark, data_dir)
    split = V.stratified_split(train, P.LABEL, P.KEY, P.TEST_FRACTION, P.SEED)
    fit_rows, test_rows = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    def fit(item):
        order, (short, name) = item
        model = _fit(name, fit_rows, trees=trees, forest_rows=P.FOREST_CV_ROWS)
        s = ML.score(model.pipeline, test_rows, [P.KEY, P.LABEL]).select(
            F.lit(short).alias("model_name"), F.lit(order).alias("_order"), P.KEY, F.col(P.LABEL).alias("label"), "proba"
        )
        return short, model, s

    # The three fits are independent; the forest is the long one, so the others run
    # beside it when the driver has memory for it.
    workers = len(HOLDOUT_MODELS) if _memory_gb(spark) >= 6 else 1
    with ThreadPoolExecutor(max_workers=workers) as pool:
        results = list(pool.map(fit, enumerate(HOLDOUT_MODELS)))
    fitted = {short: model for short, model, _ in results}
    scored = results[0][2]
    for _, _, s in results[1:]:
        scored = scored.unionByName(s)
    scored = materialize(scored)
    write_parquet(scored, f"{workspace}/test_scores")
    by = ["model_name", "_order"]
    tt = E.threshold_table(scored, by=by)
    metrics = materialize(
        E.point_metrics(scored, P.DEFAULT_THRESHOLD, by=by)
        .join(E.roc_auc(tt, by), by)
        .join(E.average_precision(tt, by).withColumnRenamed("average_precision", "pr_auc"), by)
        .join(E.best_f1(tt, by), by)
    )
    best = metrics.agg(F.max(F.struct(F.col("roc_auc"), (-F.col("_order")).alias("_o"))).alias("b")).first()["b"]
    best_order = -best["_o"] if best is not None and best["roc_auc"] is not None else None
    is_best = F.col("_order") == F.lit(best_order) if best_order is not None else F.lit(False)
    out = materialize(metrics.select(
        "model_name", "accuracy", "f1", "roc_auc", "pr_auc", is_best.alias("is_best"),
        F.when(is_best, F.col("threshold")).alias("best_threshold"), F.when(is_best, F.col("best_f1")).alias("best_f1"),
    ))
    if best_order is not None:
        short = HOLDOUT_MODELS[best_order][0]
        thr = out.where(F.col("is_best")).first()["best_threshold"]
        save_bundle(spark, fitted[short].pipeline, f"{workspace}/best_bundle", short, thr)
    store_path = f"{workspace}/metric_store"
    recs = out.select("model_name", "accuracy", "f1", "roc_auc", "pr_auc")
    now = F.current_timestamp()
    recs = recs.withColumns({"protocol": F.lit("holdout"), "run_id": F.lit(None).cast("string"), "recorded_at": now})
    M.write_store(materialize(M.upsert(M.read_store(spark, store_path), recs)), store_path)
    return out


def _oof_threshold(train: DataFrame) -> float | None:
    return pooled_summary(fold_scores(train, "LogReg")).first()["thr_opt"]


def save_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save with name and tuned threshold, load back, and score with both copies."""
    workspace = new_workspace(spark, "bundle")
    features = materialize(feature_table(spark, data_dir), "features")
    train = features.where(F.col(P.LABEL).isNotNull())
    fitted = _fit("LogReg", train)
    thr = _oof_threshold(train)
    save_bundle(spark, fitted.pipeline, f"{workspace}/LogReg", "LogReg", thr)
    loaded = load_bundle(spark, f"{workspace}/LogReg")
    rows = features.where(F.col(P.KEY).isNotNull())
    # Both copies score a row while it is at hand, so nothing has to be joined.
    saved = ML.score(fitted.pipeline, rows, rows.columns).withColumnRenamed("proba", "proba_saved")
    both = ML.score(loaded.pipeline, saved, [P.KEY, "proba_saved"]).withColumnRenamed("proba", "proba_loaded")
    return both.withColumn("threshold_loaded", F.lit(loaded.threshold))


def publish_scores(spark: SparkSession, data_dir: str, model_name: str = "LogReg",
                   trained: str | None = None, tables: str | None = None) -> DataFrame:
    """Score every keyed employee with a saved model, apply the threshold of its current
    record, and replace its rows in the published predictions and metrics tables.

    ``trained`` is the folder that :func:`train_cv` left the model in; without one the model
    is trained first. ``tables`` holds the published tables, in which other models' rows stay
    as they are; without one, new tables start with the logged runs of all models. Publishing
    twice equals publishing once."""
    workspace = new_workspace(spark, "publish_scores")
    if trained is None:
        trained = workspace
        train_cv(spark, data_dir, model_name, trained)
    if tables is None:
        tables = f"{workspace}/tables"
        publish_predictions(current_predictions(spark, data_dir), metric_store(spark, data_dir), tables)
    store = materialize(M.upsert(stored_records(spark, data_dir), M.read_store(spark, f"{trained}/metric_store")), "store")
    bundle = load_bundle(spark, f"{trained}/bundle_{model_name}")
    rows = feature_table(spark, data_dir).where(F.col(P.KEY).isNotNull())
    scored = ML.score(bundle.pipeline, rows, [P.KEY]).select(
        F.col(P.KEY).alias("employee_number"), "proba", F.lit(model_name).alias("model_name")
    )
    thr = M.current_thresholds(store, P.DEFAULT_THRESHOLD)
    preds = materialize(scored.join(thr, "model_name", "left").select(
        "employee_number", "proba",
        (F.col("proba") >= F.coalesce(F.col("threshold"), F.lit(P.DEFAULT_THRESHOLD))).cast("int").alias("pred"),
        "model_name",
    ), "predictions")
    publish_predictions(preds.withColumn("run_id", F.lit(None).cast("string")), store, tables)
    return preds


def feature_effects(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    train = labelled(spark, data_dir)
    if model_name == "LogReg":
        table = ML.coefficients(spark, _fit("LogReg", train)).where(F.col("position") >= 0)
        value = F.col("coefficient")
    elif model_name == "RF":
        table = ML.importances(spark, _fit("RF", train, forest_rows=P.FOREST_CV_ROWS))
        value = F.col("importance")
    else:
        raise ValueError(f"unknown model name {model_name!r}")
    from pyspark.sql import Window

    order = [value.desc(), F.col("position").asc()]
    return table.select(
        "feature", value.alias("value"), F.lit(model_name).alias("model_name"),
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("int").alias("rank"),
    )


def feature_effects_publish(spark: SparkSession, data_dir: str, model_name: str = "LogReg") -> DataFrame:
    """Job: the feature-effects table of one model, written as one CSV with a header and
    as a table that is dropped and recreated."""
    workspace = new_workspace(spark, "feature_effects")
    effects = materialize(feature_effects(spark, data_dir, model_name))
    export_csv(effects, f"{workspace}/feature_effects_csv")
    replace_table(effects, f"{workspace}/feature_effects")
    return effects


def top_drivers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    coefs = ML.coefficients(spark, _fit("LogReg", labelled(spark, data_dir))).where(F.col("position") >= 0)
    from attriflow.operators.profile import top_k

    top = top_k(coefs, [F.abs(F.col("coefficient")).desc(), F.col("position").asc()], k)
    direction = (
        F.when(F.col("coefficient") > 0, "raises").when(F.col("coefficient") < 0, "lowers").otherwise("none")
    )
    return top.select("rank", "feature", F.col("coefficient").alias("value"), direction.alias("direction"))


BALANCED_CLASS_WEIGHTS_SQL = FEATURE_TABLE_SQL + """
SELECT attrition_label, count(*) AS n_class,
       sum(count(*)) OVER () / (2 * count(*)) AS weight
FROM f WHERE attrition_label IS NOT NULL GROUP BY attrition_label
"""

CV_FOLD_SUMMARY_SQL = FEATURE_TABLE_SQL + """,
s AS (
  SELECT CAST(EmployeeNumber % 5 AS INTEGER) AS fold, attrition_label AS label,
         CAST(4 * (20 - least(TotalWorkingYears, 20)) + EmployeeNumber % 10 AS DOUBLE) / 100.0 AS score
  FROM f WHERE attrition_label IS NOT NULL AND EmployeeNumber IS NOT NULL AND TotalWorkingYears IS NOT NULL
),
tt AS (
  SELECT fold, pos, neg, sum(pos) OVER w AS tp,
         sum(pos) OVER (PARTITION BY fold) AS P, sum(neg) OVER (PARTITION BY fold) AS N
  FROM (SELECT fold, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM s GROUP BY fold, score)
  WINDOW w AS (PARTITION BY fold ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
auc AS (
  SELECT fold, CASE WHEN max(P) = 0 OR max(N) = 0 THEN NULL
                    ELSE sum(neg * (tp - pos / 2.0)) / (CAST(max(P) AS DOUBLE) * max(N)) END AS roc_auc
  FROM tt GROUP BY fold
),
f1 AS (
  SELECT fold,
         CASE WHEN 2 * count(*) FILTER (WHERE label = 1 AND score > 0.5) + count(*) FILTER (WHERE label = 0 AND score > 0.5)
                   + count(*) FILTER (WHERE label = 1 AND score <= 0.5) = 0 THEN 0.0
              ELSE 2.0 * count(*) FILTER (WHERE label = 1 AND score > 0.5)
                   / (2 * count(*) FILTER (WHERE label = 1 AND score > 0.5) + count(*) FILTER (WHERE label = 0 AND score > 0.5)
                      + count(*) FILTER (WHERE label = 1 AND score <= 0.5)) END AS f1
  FROM s GROUP BY fold
),
per_fold AS (SELECT auc.fold, roc_auc, f1 FROM auc JOIN f1 USING (fold))
SELECT 'fold' AS statistic, fold, roc_auc, f1 FROM per_fold
UNION ALL SELECT 'mean', NULL, avg(roc_auc), avg(f1) FROM per_fold
UNION ALL SELECT 'std', NULL, stddev_pop(roc_auc), stddev_pop(f1) FROM per_fold
"""


def _scaler_sql() -> str:
    from attriflow.plans.feature_table import FEATURE_COLUMNS_AND_TYPES

    numeric = [c for c, t in FEATURE_COLUMNS_AND_TYPES if t in ("int", "bigint", "double") and c not in NUMERIC_EXCLUDE]
    parts = []
    for i, c in enumerate(numeric):
        parts.append(
            f"SELECT {i} AS position, '{c}' AS feature, avg({c}) AS impute_value, "
            f"coalesce(nullif(stddev_pop(coalesce(CAST({c} AS DOUBLE), m.v)), 0), 1.0) AS scale "
            f"FROM t, (SELECT avg({c}) AS v FROM t) m"
        )
    return FEATURE_TABLE_SQL + ", t AS (SELECT * FROM f WHERE attrition_label IS NOT NULL)\n" + "\nUNION ALL\n".join(parts)


def _vocabulary_sql() -> str:
    from attriflow.plans.feature_table import FEATURE_COLUMNS_AND_TYPES

    numeric = [c for c, t in FEATURE_COLUMNS_AND_TYPES if t in ("int", "bigint", "double") and c not in NUMERIC_EXCLUDE]
    categorical = [c for c, t in FEATURE_COLUMNS_AND_TYPES if t == "string" and c not in CATEGORICAL_EXCLUDE]
    parts = [f"SELECT {i} AS position, '{c}' AS feature, '{c}' AS source_column, NULL AS category" for i, c in enumerate(numeric)]
    slots = []
    for j, c in enumerate(categorical):
        slots.append(
            f"SELECT {j} AS block, 0 AS is_null, {c} AS v, '{c}' AS col FROM (SELECT DISTINCT {c} FROM t WHERE {c} IS NOT NULL)"
        )
        slots.append(f"SELECT {j}, 1, NULL, '{c}' FROM t WHERE {c} IS NULL HAVING count(*) > 0")
    cats = (
        f"SELECT CAST({len(numeric)} - 1 + row_number() OVER (ORDER BY block, is_null, v) AS INTEGER) AS position, "
        f"CASE WHEN is_null = 1 THEN col || '_{V.NULL_NAME}' ELSE col || '_' || v END AS feature, col AS source_column, "
        f"v AS category FROM (" + "\nUNION ALL\n".join(slots) + ")"
    )
    return (
        FEATURE_TABLE_SQL
        + ", t AS (SELECT * FROM f WHERE attrition_label IS NOT NULL)\n"
        + "\nUNION ALL\n".join(parts)
        + "\nUNION ALL\n"
        + cats
    )


SCALER_STATISTICS_SQL = _scaler_sql()
ONE_HOT_VOCABULARY_SQL = _vocabulary_sql()
