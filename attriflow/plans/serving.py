"""The employees_features serving table: 16 columns of the feature table with lower-case
names and fixed types, reloaded (truncate and load) on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow import preset as P
from attriflow.plans.feature_table import FEATURE_TABLE_SQL, feature_table
from attriflow.session import new_workspace
from attriflow.sources import jdbc
from attriflow.sources.files import read_parquet

SQL_TYPES = {"int": "INTEGER", "double": "DOUBLE PRECISION", "string": "VARCHAR(255)"}


def feature_dimension(f: DataFrame) -> DataFrame:
    """One row per keyed feature-table row; absent source columns become typed nulls."""
    cols = []
    for src, out, typ in P.FEATURE_DIMENSION:
        c = F.col(src).try_cast(typ) if src in f.columns else F.lit(None).cast(typ)
        cols.append(c.alias(out))
    return f.where(F.col(P.KEY).isNotNull()).select(*cols)


def reload_dimension(dim: DataFrame, path: str) -> None:
    """Truncate-and-load into a Parquet table: the table is replaced as a whole by one
    write, so a rerun leaves the same table. The key is unique because the feature table
    has one row per key."""
    dim.write.mode("overwrite").parquet(path)


def reload_dimension_jdbc(dim: DataFrame, url: str, table: str = "employees_features",
                          properties: dict[str, str] | None = None) -> None:
    """The same reload into a relational database: create the table with its primary key
    if absent, empty it, and insert all rows in batches of 500."""
    types = {out: SQL_TYPES[typ] for _, out, typ in P.FEATURE_DIMENSION}
    types["employee_number"] = "INTEGER NOT NULL"
    jdbc.reload_table(dim, url, table, types, "employee_number", properties)


def feature_dimension_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_workspace(spark, "employees_features") + "/employees_features"
    dim = feature_dimension(feature_table(spark, data_dir))
    reload_dimension(dim, path)
    return read_parquet(spark, path)


FEATURE_DIMENSION_RELOAD_SQL = FEATURE_TABLE_SQL + """
SELECT CAST(EmployeeNumber AS INTEGER) AS employee_number, Department AS department, JobRole AS jobrole,
       Gender AS gender, Age AS age, CAST(MonthlyIncome AS DOUBLE) AS monthlyincome, YearsAtCompany AS yearsatcompany,
       OverTime AS overtime, survey_Engagement AS survey_engagement, survey_Satisfaction AS survey_satisfaction,
       survey_WorkLifeBalanceSurvey AS survey_worklifebalancesurvey,
       survey_ManagerRelationship AS survey_managerrelationship,
       survey_RemoteWorkSatisfaction AS survey_remoteworksatisfaction, overtime_flag, income_yearly, tenure_ratio
FROM f WHERE EmployeeNumber IS NOT NULL
"""
