"""Exact ranking metrics, curves and thresholds over scored rows.

The operators take a table of ``(label, score)`` rows plus optional group columns (a run,
a model, a fold) and share one intermediate, the *threshold table*: one row per group and
distinct score ``t`` with the counts at that score and the cumulative ``tp``/``fp`` of rows
scoring at least ``t``. It is built with :func:`attriflow.operators.ranking.running_totals`,
so no group is ever sorted in a single task. ``P`` and ``N`` are the class totals.

Labels must be 0 or 1 and scores non-null; filter before calling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attriflow.operators.ranking import running_totals

D = "double"


def _d(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast(D)


def threshold_table(scored: DataFrame, by: Sequence[str] = (), score: str = "proba", label: str = "label") -> DataFrame:
    """Per group and distinct score: ``pos``, ``neg``, cumulative ``tp``, ``fp``, the score's
    1-based position ``idx`` in descending order, and group totals ``P``, ``N``, ``m``
    (number of distinct scores)."""
    by = list(by)
    counts = scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
        F.lit(1).alias("one"),
    )
    cum = running_totals(counts, order=[F.col(score).desc()], sums=["pos", "neg", "one"], by=by)
    return cum.select(
        *by,
        F.col(score).alias("t"),
        "pos",
        "neg",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        F.col("cum_one").alias("idx"),
        F.col("total_pos").alias("P"),
        F.col("total_neg").alias("N"),
        F.col("total_one").alias("m"),
    )


def precision(tt_tp: str = "tp", tt_fp: str = "fp") -> Column:
    return F.try_divide(_d(tt_tp), _d(F.col(tt_tp) + F.col(tt_fp)))


def recall() -> Column:
    return F.try_divide(_d("tp"), _d("P"))


def f1_at_threshold() -> Column:
    """Positive-class F1 when predicting 1 for scores >= t: 2tp / (tp + fp + P), 0 if tp is 0."""
    return F.when(F.col("tp") > 0, F.lit(2.0) * _d("tp") / _d(F.col("tp") + F.col("fp") + F.col("P"))).otherwise(
        F.lit(0.0)
    )


def roc_auc(tt: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the ROC curve: the chance a positive outscores a negative, ties
    counting one half. Null when a class is absent."""
    return tt.groupBy(*by).agg(
        F.try_divide(
            F.sum(_d("neg") * (_d("tp") - _d("pos") / F.lit(2.0))),
            F.first(_d("P")) * F.first(_d("N")),
        ).alias("roc_auc")
    )


def average_precision(tt: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Step-sum average precision: sum over distinct scores of recall gain times precision."""
    return tt.groupBy(*by).agg(
        F.try_divide(F.sum(_d("pos") * precision()), F.first(_d("P"))).alias("average_precision")
    )


def best_f1(tt: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The observed score with the highest F1 (the lowest such score on a tie), with its F1,
    precision and recall. All null when the group has no positives."""
    best = tt.groupBy(*by).agg(
        F.max(F.struct(f1_at_threshold().alias("f1"), (-F.col("t")).alias("neg_t"), "tp", "fp", "P")).alias("b"),
    )
    has_pos = F.col("b.P") > 0
    return best.select(
        *by,
        F.when(has_pos, -F.col("b.neg_t")).alias("threshold"),
        F.when(has_pos, F.col("b.f1")).alias("best_f1"),
        F.when(has_pos, F.try_divide(_d("b.tp"), _d(F.col("b.tp") + F.col("b.fp")))).alias("precision"),
        F.when(has_pos, F.try_divide(_d("b.tp"), _d("b.P"))).alias("recall"),
    )


def lagged_threshold(tt: DataFrame, by: Sequence[str] = (), default: float = 0.5) -> DataFrame:
    """The threshold an older report produced: over distinct scores in ascending order, F1 is
    ``2pr / (p + r + 1e-9)``; at its first maximum the *next lower* score is reported, or
    ``default`` when there is none. Kept for comparing with records written that way."""
    by = list(by)
    p = F.coalesce(precision(), F.lit(0.0))
    r = F.coalesce(recall(), F.lit(0.0))
    f1 = F.lit(2.0) * p * r / (p + r + F.lit(1e-9))
    first_max = tt.groupBy(*by).agg(F.max(F.struct(f1.alias("f1"), (-F.col("t")).alias("neg_t"))).alias("b"))
    first_max = first_max.select(*by, (-F.col("b.neg_t")).alias("_t_star"))
    if by:
        joined = tt.join(first_max, on=by, how="inner")
    else:
        joined = tt.withColumn("_t_star", first_max.select("_t_star").scalar())
    return joined.groupBy(*by).agg(
        F.coalesce(F.max(F.when(F.col("t") < F.col("_t_star"), F.col("t"))), F.lit(float(default))).alias(
            "thr_lagged"
        )
    )


def pr_curve(tt: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Precision and recall at every distinct score, ascending by threshold, then the end
    point (threshold null, precision 1, recall 0). Groups without positives give no rows."""
    pts = tt.where(F.col("P") > 0).select(
        *by,
        (F.col("m") - F.col("idx")).cast("int").alias("point"),
        F.col("t").alias("threshold"),
        precision().alias("precision"),
        recall().alias("recall"),
    )
    ends = (
        tt.where((F.col("P") > 0) & (F.col("idx") == 1))
        .select(
            *by,
            F.col("m").cast("int").alias("point"),
            F.lit(None).cast(D).alias("threshold"),
            F.lit(1.0).alias("precision"),
            F.lit(0.0).alias("recall"),
        )
    )
    return pts.unionByName(ends)


def roc_curve(tt: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ROC points (fpr, tpr) per distinct score in descending order, thinned like common
    plotting code: an inner point is dropped when both fp and tp change by the same amount
    before and after it. A start point (0, 0) with a null threshold comes first. Groups
    missing a class give no rows."""
    by = list(by)
    tt = tt.where((F.col("P") > 0) & (F.col("N") > 0))
    nxt = tt.select(
        *by,
        (F.col("idx") - 1).alias("idx"),
        F.col("pos").alias("_next_pos"),
        F.col("neg").alias("_next_neg"),
    )
    keys = [*by, "idx"]
    cond = [tt[k].eqNullSafe(nxt[k]) for k in keys]
    joined = tt.join(nxt, on=cond, how="left").select(tt["*"], "_next_pos", "_next_neg")
    inner = (F.col("idx") > 1) & (F.col("idx") < F.col("m"))
    same_step = (F.col("pos") == F.col("_next_pos")) & (F.col("neg") == F.col("_next_neg"))
    kept = joined.where(~(inner & same_step)).withColumn("_one", F.lit(1))
    numbered = running_totals(kept, order=[F.col("idx").asc()], sums=["_one"], by=by)
    points = numbered.select(
        *by,
        F.col("cum__one").cast("int").alias("point"),
        F.col("t").alias("threshold"),
        F.try_divide(_d("fp"), _d("N")).alias("fpr"),
        F.try_divide(_d("tp"), _d("P")).alias("tpr"),
    )
    starts = tt.where(F.col("idx") == 1).select(
        *by,
        F.lit(0).alias("point"),
        F.lit(None).cast(D).alias("threshold"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return starts.unionByName(points)


def cost_thresholds(tt: DataFrame, ratios: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """Per group and cost ratio: the threshold with the lowest ``cost``, where a missed positive
    costs ``ratio`` and a needlessly flagged negative 1. On a tie the one that flags fewest; a
    null threshold flags nobody. ``saving`` compares it with the cheaper of flagging all and none.

    All ratios are searched in one aggregate, combined before the shuffle."""

    def choice(ratio: int, threshold: Column, tp: Column, fp: Column) -> Column:
        missed = F.col("P") - tp
        return F.struct(
            (F.lit(ratio) * missed + fp).alias("cost"), (tp + fp).alias("flagged"), threshold.alias("threshold"), missed.alias("missed"), fp.alias("needless")
        )

    found = [F.min(choice(ratio, F.col("t"), F.col("tp"), F.col("fp"))).alias(f"best_{ratio}") for ratio in ratios]
    best = tt.groupBy(*by, "P", "N").agg(*found)
    none = F.lit(0).cast("bigint")
    options = [
        F.struct(F.lit(ratio).alias("ratio"), F.least(F.col(f"best_{ratio}"), choice(ratio, F.lit(None).cast(D), none, none)).alias("best"))
        for ratio in ratios
    ]
    saving = F.least(F.col("ratio") * F.col("P"), F.col("N")) - F.col("best.cost")
    return best.select(*by, "P", "N", F.inline(F.array(*options))).select(
        *by, "ratio", "best.threshold", "best.flagged", "best.missed", "best.needless", "best.cost", saving.alias("saving")
    )


def threshold_for_recall(tt: DataFrame, target: float, by: Sequence[str] = ()) -> DataFrame:
    """The highest score whose recall reaches ``target``, with recall, precision and the
    number of rows flagged there. Groups without positives give no row."""
    hit = tt.where((F.col("P") > 0) & (recall() >= F.lit(float(target))))
    best = hit.groupBy(*by).agg(F.max_by(F.struct("t", "tp", "fp", "P"), F.col("t")).alias("b"))
    return best.select(
        *by,
        F.col("b.t").alias("threshold"),
        F.try_divide(_d("b.tp"), _d("b.P")).alias("recall"),
        F.try_divide(_d("b.tp"), _d(F.col("b.tp") + F.col("b.fp"))).alias("precision"),
        (F.col("b.tp") + F.col("b.fp")).alias("flagged"),
    )


def confusion_matrix(scored: DataFrame, threshold: float | str | Column, by: Sequence[str] = (),
                     score: str = "proba", label: str = "label", strict: bool = False) -> DataFrame:
    """All four (actual, predicted) cells per group, empty cells as 0. Predicts 1 when the
    score is >= ``threshold`` (> with ``strict``). The threshold may be a column."""
    thr = F.col(threshold) if isinstance(threshold, str) else (threshold if isinstance(threshold, Column) else F.lit(float(threshold)))
    hit = (F.col(score) > thr) if strict else (F.col(score) >= thr)
    counts = scored.groupBy(*by).agg(
        F.count_if((F.col(label) == 0) & ~hit).alias("c00"),
        F.count_if((F.col(label) == 0) & hit).alias("c01"),
        F.count_if((F.col(label) == 1) & ~hit).alias("c10"),
        F.count_if((F.col(label) == 1) & hit).alias("c11"),
    )
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("n"))
            for a in (0, 1)
            for p in (0, 1)
        ]
    )
    return counts.select(*by, F.inline(cells))


def point_metrics(scored: DataFrame, threshold: float, by: Sequence[str] = (),
                  score: str = "proba", label: str = "label", strict: bool = False) -> DataFrame:
    """Rows, accuracy and positive-class F1 = 2tp / (2tp + fp + fn) (0 when undefined)."""
    thr = F.lit(float(threshold))
    hit = (F.col(score) > thr) if strict else (F.col(score) >= thr)
    c = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(((F.col(label) == 1) & hit) | ((F.col(label) == 0) & ~hit)).alias("correct"),
        F.count_if((F.col(label) == 1) & hit).alias("tp"),
        F.count_if((F.col(label) == 0) & hit).alias("fp"),
        F.count_if((F.col(label) == 1) & ~hit).alias("fn"),
    )
    den = F.lit(2) * F.col("tp") + F.col("fp") + F.col("fn")
    return c.select(
        *by,
        "rows",
        F.try_divide(_d("correct"), _d("rows")).alias("accuracy"),
        F.when(den > 0, F.lit(2.0) * _d("tp") / _d(den)).otherwise(F.lit(0.0)).alias("f1"),
    )


def binned_roc_auc(scored: DataFrame, by: Sequence[str] = (), bins: int = 1 << 16,
                   score: str = "proba", label: str = "label") -> DataFrame:
    """ROC-AUC from scores in [0, 1] binned into ``bins`` equal-width bins, pairs in the same
    bin counting one half. The bin table has at most ``bins`` rows per group, so the
    running sums over it are bounded whatever the input size. Also returns exact ``rows``
    and ``max_error``, a bound on the distance to the exact ROC-AUC."""
    b = F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    per_bin = scored.groupBy(*by, b.alias("bin")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    from pyspark.sql import Window

    group = [F.col(c) for c in by] or [F.lit(0)]
    w = Window.partitionBy(*group).orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    with_above = per_bin.select(
        *by,
        "pos",
        "neg",
        F.coalesce(F.sum("pos").over(w), F.lit(0)).alias("pos_above"),
        F.sum("pos").over(whole).alias("P"),
        F.sum("neg").over(whole).alias("N"),
    )
    pairs = F.first(_d("P")) * F.first(_d("N"))
    return with_above.groupBy(*by).agg(
        (F.first("P") + F.first("N")).alias("rows"),
        F.try_divide(F.sum(_d("neg") * (_d("pos_above") + _d("pos") / F.lit(2.0))), pairs).alias("roc_auc_approx"),
        # Only positive-negative pairs sharing a bin are uncertain, each by one half.
        F.try_divide(F.sum(_d("pos") * _d("neg")), F.lit(2.0) * pairs).alias("max_error"),
    )


def select_best(metrics: DataFrame, by: str = "roc_auc", order: str = "recorded_at", name: str = "model_name") -> DataFrame:
    """The row with the highest ``by``; ties go to the smallest ``order`` (first listed)."""
    ranked = metrics.where(F.col(by).isNotNull())
    best = ranked.agg(F.max(F.struct(F.col(by), (-F.col(order).cast("double")).alias("_o"), F.col(name))).alias("b"))
    return best.where(F.col("b").isNotNull()).select(F.col(f"b.{name}").alias(name))


def cv_summary(scored: DataFrame, fold: str, threshold: float = 0.5, strict: bool = False,
               score: str = "proba", label: str = "label") -> DataFrame:
    """Per-fold ROC-AUC and F1, then their mean and population deviation over the folds:
    rows ``(statistic, fold, roc_auc, f1)`` with statistic 'fold', 'mean' or 'std'."""
    tt = threshold_table(scored, by=[fold], score=score, label=label)
    auc = roc_auc(tt, [fold])
    f1 = point_metrics(scored, threshold, by=[fold], score=score, label=label, strict=strict).select(fold, "f1")
    per_fold = auc.join(f1, fold)
    folds = per_fold.select(F.lit("fold").alias("statistic"), F.col(fold).cast("int").alias("fold"), "roc_auc", "f1")
    summary = per_fold.agg(
        F.avg("roc_auc").alias("m_auc"), F.stddev_pop("roc_auc").alias("s_auc"),
        F.avg("f1").alias("m_f1"), F.stddev_pop("f1").alias("s_f1"),
    )
    none = F.lit(None).cast("int").alias("fold")
    mean = summary.select(F.lit("mean").alias("statistic"), none, F.col("m_auc").alias("roc_auc"), F.col("m_f1").alias("f1"))
    std = summary.select(F.lit("std").alias("statistic"), none, F.col("s_auc").alias("roc_auc"), F.col("s_f1").alias("f1"))
    return folds.unionByName(mean).unionByName(std)
