"""The feature build: clean, deduplicate and join the HR export with the climate survey,
derive the label and engineered features, and write the feature table F.

F is the input of every later job: one row per distinct HR key (a null key is one row),
the HR columns without the text target, the five survey answers as ``survey_*`` ints,
then ``attrition_label``, ``overtime_flag``, ``income_yearly`` and ``tenure_ratio``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow import preset as P
from attriflow.operators import prep
from attriflow.sources import inputs
from attriflow.sources.files import FILE_ORDER, read_parquet, write_parquet, write_report
from attriflow.session import new_workspace


def clean_survey(survey: DataFrame, key: str = P.KEY) -> DataFrame:
    """Survey rows with the key normalised, strings trimmed and answers parsed to ints,
    renamed ``survey_<answer>``; the submission columns are kept for deduplication."""
    survey = prep.normalize_key(survey, key)
    survey = prep.trim_strings(survey)
    survey = prep.cast_ints(survey, P.SURVEY_ANSWERS)
    return prep.prefix_columns(survey, P.SURVEY_ANSWERS, P.SURVEY_PREFIX)


def latest_answers(survey: DataFrame, key: str = P.KEY) -> DataFrame:
    """One row per non-null key: the answers of the latest submission (by ``submitted_at``,
    then ``response_id``). Null keys never match in the join, so they are dropped first."""
    answers = [c for c in (*P.SURVEY_COLUMNS, *P.SURVEY_ANSWERS) if c in survey.columns]
    order = [c for c in ("submitted_at", "response_id") if c in survey.columns]
    latest = prep.dedup_by_key(
        survey.where(F.col(key).isNotNull()).select(key, *answers, *order),
        key,
        order_by=order or None,
    )
    return latest.select(key, *answers)


def build_features(hr: DataFrame, survey: DataFrame, key: str = P.KEY) -> DataFrame:
    """The lazy plan of F from raw HR rows and survey submissions.

    ``hr`` may carry :data:`~attriflow.sources.files.FILE_ORDER`; then among rows sharing a
    key the last in file order wins, otherwise an arbitrary one does.
    """
    hr = prep.trim_strings(hr)
    order = [FILE_ORDER] if FILE_ORDER in hr.columns else None
    hr = prep.dedup_by_key(hr, key, order_by=order)
    if FILE_ORDER in hr.columns:
        hr = hr.drop(FILE_ORDER)
    # Only the answers that are kept need parsing.
    side = clean_survey(latest_answers(prep.normalize_key(survey, key), key), key)
    f = prep.enrich(hr, side, key, how="left")
    f = prep.encode_label(f, P.TARGET, P.LABEL, positive=P.POSITIVE, drop=True)
    f = prep.add_flag(f, "OverTime", "Yes", "overtime_flag")
    f = prep.annualize(f, "MonthlyIncome", "income_yearly", 12.0)
    return prep.add_ratio(f, "YearsAtCompany", "TotalWorkingYears", "tenure_ratio", 1e-9)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """F as a lazy plan over the raw tables in ``data_dir``."""
    hr = inputs.read_hr(spark, data_dir, file_order=True)
    survey = inputs.read_survey(spark, data_dir)
    return build_features(hr, survey)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of F with a known label: the population every model is fitted on."""
    return feature_table(spark, data_dir).where(F.col(P.LABEL).isNotNull())


def run_metrics(f: DataFrame, outdir: str, label: str = P.LABEL) -> DataFrame:
    """The run record of a written feature table, measured in one aggregate.

    ``attrition_rate`` divides by all rows (null labels included) and is null on an empty
    table; positives and rate are null when the table has no label column.
    """
    if label in f.columns:
        positives = F.count_if(F.col(label) == 1)
    else:
        positives = F.lit(None).cast("bigint")
    agg = f.agg(F.count(F.lit(1)).alias("rows"), positives.alias("attrition_positive"))
    return agg.select(
        "rows",
        "attrition_positive",
        F.try_divide(F.col("attrition_positive").cast("double"), F.col("rows").cast("double")).alias(
            "attrition_rate"
        ),
        F.array(*[F.lit(c) for c in f.columns]).alias("columns"),
        F.lit(outdir).alias("outdir"),
        F.current_timestamp().alias(
            "run_at"
        ),
    )


def write_feature_table(hr: DataFrame, survey: DataFrame, outdir: str) -> DataFrame:
    """Build F, overwrite ``outdir`` with it as Snappy Parquet and write the run record as
    JSON beside it (``<outdir>_run``). The record measures the written table, not a second
    run of the build. Returns the run record."""
    write_parquet(build_features(hr, survey), outdir)
    written = read_parquet(hr.sparkSession, outdir)
    record, path = run_metrics(written, outdir), outdir.rstrip("/") + "_run"
    write_report(record, path)
    return hr.sparkSession.read.schema(record.schema).json(path)


def _build(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> tuple[str, DataFrame]:
    outdir = new_workspace(spark, "feature_table") + "/features"
    hr = inputs.read_hr(spark, data_dir, file_order=True, file_format=file_format)
    survey = inputs.read_survey(spark, data_dir, file_format)
    record = write_feature_table(hr, survey, outdir)
    return outdir, record


def feature_table_build(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    """Job: write F and its run record; returns F as written. The exports in ``data_dir`` are
    Parquet or, with ``file_format="csv"``, ``hr_records.csv`` and ``climate_survey.csv``."""
    outdir, _ = _build(spark, data_dir, file_format)
    return read_parquet(spark, outdir)


def etl_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: write F and return the run record written beside it."""
    _, record = _build(spark, data_dir)
    return record


# Reference SQL of F for checking the feature build (DuckDB over the raw tables).
# HR rows keep the last copy in file order; survey answers are the latest submission's.
FEATURE_TABLE_SQL = """
WITH hr_pos AS (
  SELECT *, row_number() OVER () AS _pos FROM hr_records
),
hr_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY EmployeeNumber ORDER BY _pos DESC) AS _rk FROM hr_pos
  ) WHERE _rk = 1
),
hr AS (
  SELECT EmployeeNumber, Age, trim(Attrition, ' ') AS Attrition, trim(BusinessTravel, ' ') AS BusinessTravel,
         DailyRate, trim(Department, ' ') AS Department, DistanceFromHome, Education,
         trim(EducationField, ' ') AS EducationField, EmployeeCount, EnvironmentSatisfaction,
         trim(Gender, ' ') AS Gender, HourlyRate, JobInvolvement, JobLevel, trim(JobRole, ' ') AS JobRole,
         JobSatisfaction, trim(MaritalStatus, ' ') AS MaritalStatus, MonthlyIncome, MonthlyRate,
         NumCompaniesWorked, trim(Over18, ' ') AS Over18, trim(OverTime, ' ') AS OverTime,
         PercentSalaryHike, PerformanceRating, RelationshipSatisfaction, StandardHours, StockOptionLevel,
         TotalWorkingYears, TrainingTimesLastYear, WorkLifeBalance, YearsAtCompany, YearsInCurrentRole,
         YearsSinceLastPromotion, YearsWithCurrManager
  FROM hr_last
),
survey_parsed AS (
  SELECT EmployeeNumber, submitted_at, response_id,
    CASE WHEN regexp_full_match(trim(Engagement, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(trim(Engagement, ' ') AS DOUBLE)) AS INTEGER) END AS survey_Engagement,
    CASE WHEN regexp_full_match(trim(Satisfaction, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(trim(Satisfaction, ' ') AS DOUBLE)) AS INTEGER) END AS survey_Satisfaction,
    CASE WHEN regexp_full_match(trim(WorkLifeBalanceSurvey, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(trim(WorkLifeBalanceSurvey, ' ') AS DOUBLE)) AS INTEGER) END
         AS survey_WorkLifeBalanceSurvey,
    CASE WHEN regexp_full_match(trim(ManagerRelationship, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(trim(ManagerRelationship, ' ') AS DOUBLE)) AS INTEGER) END
         AS survey_ManagerRelationship,
    CASE WHEN regexp_full_match(trim(RemoteWorkSatisfaction, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trunc(TRY_CAST(trim(RemoteWorkSatisfaction, ' ') AS DOUBLE)) AS INTEGER) END
         AS survey_RemoteWorkSatisfaction
  FROM climate_survey WHERE EmployeeNumber IS NOT NULL
),
survey AS (
  SELECT * EXCLUDE (submitted_at, response_id, _rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY EmployeeNumber ORDER BY submitted_at DESC, response_id DESC) AS _rk
    FROM survey_parsed
  ) WHERE _rk = 1
),
f AS (
  SELECT hr.* EXCLUDE (Attrition),
         s.survey_Engagement, s.survey_Satisfaction, s.survey_WorkLifeBalanceSurvey,
         s.survey_ManagerRelationship, s.survey_RemoteWorkSatisfaction,
         CASE WHEN hr.Attrition IS NULL THEN NULL WHEN hr.Attrition = 'Yes' THEN 1 ELSE 0 END AS attrition_label,
         CASE WHEN hr.OverTime IS NULL THEN NULL WHEN hr.OverTime = 'Yes' THEN 1 ELSE 0 END AS overtime_flag,
         CAST(hr.MonthlyIncome AS DOUBLE) * 12.0 AS income_yearly,
         CAST(hr.YearsAtCompany AS DOUBLE) / (CAST(hr.TotalWorkingYears AS DOUBLE) + 1e-9) AS tenure_ratio
  FROM hr LEFT JOIN survey s ON hr.EmployeeNumber = s.EmployeeNumber
)
"""

FEATURE_TABLE_BUILD_SQL = FEATURE_TABLE_SQL + "SELECT * FROM f"

ETL_RUN_METRICS_SQL = (
    FEATURE_TABLE_SQL
    + """
SELECT count(*) AS rows, count(*) FILTER (WHERE attrition_label = 1) AS attrition_positive,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE attrition_label = 1) AS DOUBLE) / count(*) END AS attrition_rate
FROM f
"""
)

# Columns of F with their types, in table order.
FEATURE_COLUMNS_AND_TYPES = (
    ("EmployeeNumber", "bigint"), ("Age", "int"), ("BusinessTravel", "string"), ("DailyRate", "int"),
    ("Department", "string"), ("DistanceFromHome", "int"), ("Education", "int"), ("EducationField", "string"),
    ("EmployeeCount", "int"), ("EnvironmentSatisfaction", "int"), ("Gender", "string"), ("HourlyRate", "int"),
    ("JobInvolvement", "int"), ("JobLevel", "int"), ("JobRole", "string"), ("JobSatisfaction", "int"),
    ("MaritalStatus", "string"), ("MonthlyIncome", "int"), ("MonthlyRate", "int"), ("NumCompaniesWorked", "int"),
    ("Over18", "string"), ("OverTime", "string"), ("PercentSalaryHike", "int"), ("PerformanceRating", "int"),
    ("RelationshipSatisfaction", "int"), ("StandardHours", "int"), ("StockOptionLevel", "int"),
    ("TotalWorkingYears", "int"), ("TrainingTimesLastYear", "int"), ("WorkLifeBalance", "int"),
    ("YearsAtCompany", "int"), ("YearsInCurrentRole", "int"), ("YearsSinceLastPromotion", "int"),
    ("YearsWithCurrManager", "int"), ("survey_Engagement", "int"), ("survey_Satisfaction", "int"),
    ("survey_WorkLifeBalanceSurvey", "int"), ("survey_ManagerRelationship", "int"),
    ("survey_RemoteWorkSatisfaction", "int"), ("attrition_label", "int"), ("overtime_flag", "int"),
    ("income_yearly", "double"), ("tenure_ratio", "double"),
)
