"""Operators over raw climate-survey submissions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attriflow.functions import parse_int
from attriflow.operators.ranking import spread


def valid_answer(col: str, low: int = 1, high: int = 5) -> Column:
    """The answer as an int when its trimmed, truncated number lies in [low, high], else null."""
    v = parse_int(col)
    return F.when((v >= low) & (v <= high), v)


def distinct_submissions(survey: DataFrame, id_col: str = "response_id") -> DataFrame:
    """Repeated deliveries of a submission are identical, so one row per id is kept."""
    return spread(survey, survey.count(), id_col).dropDuplicates([id_col])


def wave_summary(survey: DataFrame, answers: Sequence[tuple[str, str]], key: str, late_after_hours: int = 24) -> DataFrame:
    """Per wave: submissions, distinct respondents, late arrivals (received more than
    ``late_after_hours`` after answering) and the mean valid value of each answer."""
    subs = distinct_submissions(survey)
    late = F.col("received_at") > F.col("submitted_at") + F.expr(f"INTERVAL {int(late_after_hours)} HOURS")
    return subs.groupBy("wave").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct(F.col(key)).alias("respondents"),
        F.count_if(late).alias("late"),
        *[F.avg(valid_answer(src).cast("double")).alias(out) for src, out in answers],
    )


def first_last_change(survey: DataFrame, key: str, answer: str, period: str = "wave") -> DataFrame:
    """Per key: the valid ``answer`` of its first and last period (periods ordered by text)
    and the change, for keys with a winning submission in two or more periods. Within a
    (key, period), the latest submission with a valid answer wins (then highest id)."""
    subs = distinct_submissions(survey).where(F.col(key).isNotNull())
    subs = subs.withColumn("_v", valid_answer(answer)).where(F.col("_v").isNotNull())
    winners = subs.groupBy(key, period).agg(
        F.max_by(F.col("_v"), F.struct(F.col("submitted_at"), F.col("response_id"))).alias("_v")
    )
    per_key = winners.groupBy(key).agg(
        F.min(period).alias("first_wave"),
        F.max(period).alias("last_wave"),
        F.min_by("_v", F.col(period)).alias("first_engagement"),
        F.max_by("_v", F.col(period)).alias("last_engagement"),
        F.count(F.lit(1)).cast("int").alias("waves"),
    )
    return per_key.where(F.col("waves") >= 2).select(
        key,
        "first_wave",
        "last_wave",
        F.col("first_engagement").cast("int"),
        F.col("last_engagement").cast("int"),
        (F.col("last_engagement") - F.col("first_engagement")).cast("int").alias("delta"),
        "waves",
    )


def latest_known(moments: DataFrame, submissions: DataFrame, ids: Sequence[str], at: str, key: str, columns: Sequence[str]) -> DataFrame:
    """For each row of ``moments`` (named by ``ids``), what had been received by its time
    ``at``: ``known_submissions`` with the same ``key``, and ``columns`` of the latest of them
    (by ``submitted_at``, then ``response_id``), null if there is none.

    ``submissions`` holds each submission once. The submissions of a
    key are combined before the next shuffle; moments that nothing was known at come in
    through the union. Both sides of the join are dealt by key over as many tasks as their
    rows need, since a task sorts every pair of its moments and submissions."""
    rows = moments.count() + submissions.count()
    known = spread(moments, rows, key).join(spread(submissions, rows, key), key).where(F.col("received_at") <= F.col(at)).select(*ids, at, *columns)
    latest = F.max_by(F.struct(*columns), F.struct("submitted_at", "response_id"))
    found = known.groupBy(*ids).agg(F.max(at).alias(at), F.count("response_id").alias("known_submissions"), latest.alias("_latest"))
    nothing = moments.select(*ids, at, F.lit(0).cast("bigint").alias("known_submissions"), F.lit(None).cast(found.schema["_latest"].dataType).alias("_latest"))
    found = spread(found.unionByName(nothing), rows, *ids).groupBy(*ids).agg(
        F.max(at).alias(at), F.max("known_submissions").alias("known_submissions"), F.first("_latest", ignorenulls=True).alias("_latest")
    )
    return found.select(*ids, at, "known_submissions", "_latest.*")


def approx_respondents(survey: DataFrame, key: str, by: str = "wave", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per group (relative standard error
    ``rsd``) and the exact row count, in one aggregate with fixed-size state per group."""
    return survey.groupBy(by).agg(
        F.approx_count_distinct(F.col(key), rsd).alias("respondents_approx"),
        F.count(F.lit(1)).alias("submissions"),
    )
