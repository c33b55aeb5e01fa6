"""Jobs over raw survey submissions: wave summaries, engagement trends, respondent counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attriflow import preset as P
from attriflow.operators import survey as S
from attriflow.operators.ranking import spread
from attriflow.plans.feature_table import FEATURE_TABLE_SQL, clean_survey
from attriflow.sources import inputs

WAVE_MEANS = (
    ("Engagement", "mean_engagement"),
    ("Satisfaction", "mean_satisfaction"),
    ("WorkLifeBalanceSurvey", "mean_worklifebalance"),
    ("ManagerRelationship", "mean_manager"),
    ("RemoteWorkSatisfaction", "mean_remotework"),
)


def survey_wave_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.wave_summary(inputs.read_survey(spark, data_dir), WAVE_MEANS, P.KEY)


def engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.first_last_change(inputs.read_survey(spark, data_dir), P.KEY, "Engagement")


def approx_respondents_per_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_respondents(inputs.read_survey(spark, data_dir), P.KEY)


def answers_known_at_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each scoring run could know: every scored employee's latest survey answers among
    the submissions received before the score was made. Later arrivals never change it."""
    scores = inputs.read_scores(spark, data_dir).select("run_id", "employee_number", "scored_at")
    scores = spread(scores, scores.count(), "employee_number").dropDuplicates(["run_id", "employee_number"])
    submissions = S.distinct_submissions(clean_survey(inputs.read_survey(spark, data_dir)))
    submissions = submissions.withColumnRenamed(P.KEY, "employee_number")
    columns = ["response_id", "wave", "submitted_at", *P.SURVEY_COLUMNS]
    return S.latest_known(scores, submissions, ["run_id", "employee_number"], "scored_at", "employee_number", columns)


def _valid_sql(c: str) -> str:
    parsed = (
        f"CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({c}, ' ') AS DOUBLE)) AS INTEGER) END"
    )
    return f"CASE WHEN ({parsed}) BETWEEN 1 AND 5 THEN ({parsed}) END"


SURVEY_WAVE_SUMMARY_SQL = (
    "WITH s AS (SELECT DISTINCT * FROM climate_survey)\n"
    "SELECT wave, count(*) AS submissions, count(DISTINCT EmployeeNumber) AS respondents,\n"
    "       count(*) FILTER (WHERE received_at > submitted_at + INTERVAL 24 HOUR) AS late,\n"
    + ",\n".join(f"       avg({_valid_sql(src)}) AS {out}" for src, out in WAVE_MEANS)
    + "\nFROM s GROUP BY wave"
)

ENGAGEMENT_TREND_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM climate_survey WHERE EmployeeNumber IS NOT NULL),
v AS (SELECT EmployeeNumber, wave, submitted_at, response_id, {_valid_sql('Engagement')} AS e FROM s),
w AS (
  SELECT EmployeeNumber, wave, e FROM (
    SELECT *, row_number() OVER (PARTITION BY EmployeeNumber, wave ORDER BY submitted_at DESC, response_id DESC) AS rk
    FROM v WHERE e IS NOT NULL) WHERE rk = 1
)
SELECT EmployeeNumber, min(wave) AS first_wave, max(wave) AS last_wave,
       arg_min(e, wave) AS first_engagement, arg_max(e, wave) AS last_engagement,
       arg_max(e, wave) - arg_min(e, wave) AS delta, CAST(count(*) AS INTEGER) AS waves
FROM w GROUP BY EmployeeNumber HAVING count(*) >= 2
"""

ANSWERS_KNOWN_AT_SCORING_SQL = FEATURE_TABLE_SQL + """,
scores AS (SELECT DISTINCT run_id, employee_number, scored_at FROM score_log),
answers AS (
  SELECT DISTINCT p.*, c.wave, c.received_at
  FROM survey_parsed p JOIN climate_survey c ON c.response_id = p.response_id
),
known AS (
  SELECT s.*, a.* EXCLUDE (EmployeeNumber),
         count(a.response_id) OVER (PARTITION BY s.run_id, s.employee_number) AS known_submissions,
         row_number() OVER (PARTITION BY s.run_id, s.employee_number
                            ORDER BY a.submitted_at DESC NULLS LAST, a.response_id DESC) AS rk
  FROM scores s LEFT JOIN answers a ON a.EmployeeNumber = s.employee_number AND a.received_at <= s.scored_at
)
SELECT run_id, employee_number, scored_at, known_submissions, response_id, wave, submitted_at, survey_Engagement,
       survey_Satisfaction, survey_WorkLifeBalanceSurvey, survey_ManagerRelationship, survey_RemoteWorkSatisfaction
FROM known WHERE rk = 1
"""
