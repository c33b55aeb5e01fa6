"""Streaming jobs run to completion over the survey table's files (available-now
trigger), returning the tables they maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attriflow import preset as P
from attriflow.session import new_workspace
from attriflow.sources import inputs
from attriflow.streaming import survey as S


def _source(spark: SparkSession, data_dir: str):
    path = inputs.table_path(data_dir, inputs.SURVEY)
    return path, spark.read.parquet(path).schema


def survey_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    path, schema = _source(spark, data_dir)
    ws = new_workspace(spark, "survey_ingest")
    S.ingest_current_answers(spark, path, schema, f"{ws}/current_answers", f"{ws}/checkpoint")
    return S.current_answers(spark, f"{ws}/current_answers").select(
        P.KEY, "response_id", "wave", "submitted_at", *S.ANSWER_COLUMNS, "submissions"
    )


def survey_stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    path, schema = _source(spark, data_dir)
    ws = new_workspace(spark, "survey_validation")
    S.ingest_validated(spark, path, schema, f"{ws}/clean", f"{ws}/quarantine", f"{ws}/checkpoint")
    return S.validation_results(spark, f"{ws}/clean", f"{ws}/quarantine")


def daily_response_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path, schema = _source(spark, data_dir)
    ws = new_workspace(spark, "daily_counts")
    S.ingest_daily_counts(spark, path, schema, f"{ws}/daily", f"{ws}/checkpoint")
    return S.read_daily_counts(spark, f"{ws}/daily").select("day", "accepted", "dropped_late", "respondents")


def _parsed(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trunc(TRY_CAST(trim({c}, ' ') AS DOUBLE)) AS INTEGER) END"
    )


SURVEY_STREAM_INGEST_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM climate_survey WHERE EmployeeNumber IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY EmployeeNumber ORDER BY submitted_at DESC, response_id DESC) AS rk,
         count(*) OVER (PARTITION BY EmployeeNumber) AS submissions
  FROM s
)
SELECT EmployeeNumber, response_id, wave, submitted_at,
       {', '.join(f'{_parsed(a)} AS survey_{a}' for a in P.SURVEY_ANSWERS)}, submissions
FROM ranked WHERE rk = 1
"""


def _quarantine_sql() -> str:
    answers = list(P.SURVEY_ANSWERS)
    t = [f"trim({a}, ' ')" for a in answers]
    missing = " OR ".join(f"{x} IS NULL OR {x} = ''" for x in t)
    not_int = " OR ".join(f"NOT regexp_full_match({x}, '-?[0-9]+')" for x in t)
    out = " OR ".join(f"TRY_CAST({x} AS BIGINT) IS NULL OR TRY_CAST({x} AS BIGINT) NOT BETWEEN 1 AND 5" for x in t)
    reason = (
        f"CASE WHEN EmployeeNumber IS NULL THEN 'null_key' WHEN {missing} THEN 'missing_answer' "
        f"WHEN {not_int} THEN 'not_integer' WHEN {out} THEN 'out_of_range' END"
    )
    return (
        f"WITH s AS (SELECT DISTINCT * FROM climate_survey), r AS (SELECT *, {reason} AS reason FROM s)\n"
        "SELECT response_id, EmployeeNumber, CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, "
        "reason, received_at FROM r"
    )


SURVEY_STREAM_QUARANTINE_SQL = _quarantine_sql()

DAILY_RESPONSE_COUNTS_STREAM_SQL = """
WITH s AS (SELECT DISTINCT * FROM climate_survey),
d AS (
  SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, EmployeeNumber, received_at FROM s
),
a AS (
  SELECT *, epoch_us(received_at) <= (date_diff('day', DATE '1970-01-01', day) + 8) * 86400000000 AS ok FROM d
)
SELECT day, count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS dropped_late,
       count(DISTINCT EmployeeNumber) FILTER (WHERE ok) AS respondents
FROM a GROUP BY day
"""
