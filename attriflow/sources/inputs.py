"""The raw inputs of the attrition workload, read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attriflow.sources.files import read_csv, read_table, with_file_order

HR = "hr_records"
SURVEY = "climate_survey"
SCORES = "score_log"
METRICS = "model_metrics"
DELIVERIES = "hr_deliveries"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def _read_export(spark: SparkSession, data_dir: str, name: str, layout: tuple, file_format: str) -> DataFrame:
    if file_format == "parquet":
        return read_input(spark, data_dir, name)
    if file_format == "csv":
        schema = ", ".join(f"`{column}` {kind}" for column, kind in layout)
        return read_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", schema, multiline=True)
    raise ValueError(f"unknown file format {file_format!r}; expected parquet or csv")


def read_hr(spark: SparkSession, data_dir: str, file_order: bool = False, file_format: str = "parquet") -> DataFrame:
    """The HR export, as Parquet or as CSV with quoted notes over several lines; with
    ``file_order`` it carries each row's position in the export."""
    df = _read_export(spark, data_dir, HR, HR_LAYOUT, file_format)
    return with_file_order(df) if file_order else df


def read_survey(spark: SparkSession, data_dir: str, file_format: str = "parquet") -> DataFrame:
    return _read_export(spark, data_dir, SURVEY, SURVEY_LAYOUT, file_format)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, SCORES)


def read_metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, METRICS)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV exports of new and changed HR records, one whole file a row."""
    return read_input(spark, data_dir, DELIVERIES)


# Raw column layouts of the two inputs, in file order (name, Spark SQL type).
HR_LAYOUT = (
    ("EmployeeNumber", "bigint"), ("Age", "int"), ("Attrition", "string"), ("BusinessTravel", "string"),
    ("DailyRate", "int"), ("Department", "string"), ("DistanceFromHome", "int"), ("Education", "int"),
    ("EducationField", "string"), ("EmployeeCount", "int"), ("EnvironmentSatisfaction", "int"),
    ("Gender", "string"), ("HourlyRate", "int"), ("JobInvolvement", "int"), ("JobLevel", "int"),
    ("JobRole", "string"), ("JobSatisfaction", "int"), ("MaritalStatus", "string"), ("MonthlyIncome", "int"),
    ("MonthlyRate", "int"), ("NumCompaniesWorked", "int"), ("Over18", "string"), ("OverTime", "string"),
    ("PercentSalaryHike", "int"), ("PerformanceRating", "int"), ("RelationshipSatisfaction", "int"),
    ("StandardHours", "int"), ("StockOptionLevel", "int"), ("TotalWorkingYears", "int"),
    ("TrainingTimesLastYear", "int"), ("WorkLifeBalance", "int"), ("YearsAtCompany", "int"),
    ("YearsInCurrentRole", "int"), ("YearsSinceLastPromotion", "int"), ("YearsWithCurrManager", "int"),
)
SURVEY_LAYOUT = (
    ("response_id", "bigint"), ("EmployeeNumber", "bigint"), ("Engagement", "string"),
    ("Satisfaction", "string"), ("WorkLifeBalanceSurvey", "string"), ("ManagerRelationship", "string"),
    ("RemoteWorkSatisfaction", "string"), ("wave", "string"), ("submitted_at", "timestamp"),
    ("received_at", "timestamp"),
)
