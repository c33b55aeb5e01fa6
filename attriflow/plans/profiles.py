"""Exploratory profile and dashboard KPI jobs over the feature table F."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow import preset as P
from attriflow.functions import band, band_order
from attriflow.operators import profile
from attriflow.plans.feature_table import FEATURE_TABLE_SQL, feature_table
from attriflow.session import materialize, new_workspace
from attriflow.sources.files import export_csv, read_parquet

SEGMENT_KPIS = (("jobrole", "JobRole"), ("department", "Department"), ("overtime", "OverTime"))


def kpi_rates(f: DataFrame, label: str = P.LABEL) -> DataFrame:
    """The six KPI tables as one long table ``(kpi, segment, band_order, n, positives,
    attrition_rate)`` from a single scan of F: every row contributes one entry per KPI
    and a single aggregate counts them all."""
    entries = [F.struct(F.lit("overview").alias("kpi"), F.lit(None).cast("string").alias("segment"),
                        F.lit(None).cast("int").alias("band_order"))]
    for kpi, col in SEGMENT_KPIS:
        entries.append(F.struct(F.lit(kpi).alias("kpi"), F.col(col).alias("segment"), F.lit(None).cast("int").alias("band_order")))
    entries.append(F.struct(F.lit("income_band").alias("kpi"), band("income_yearly", P.INCOME_EDGES, P.INCOME_LABELS).alias("segment"),
                            band_order("income_yearly", P.INCOME_EDGES).alias("band_order")))
    entries.append(F.struct(F.lit("tenure_band").alias("kpi"), band("YearsAtCompany", P.TENURE_EDGES, P.TENURE_LABELS).alias("segment"),
                            band_order("YearsAtCompany", P.TENURE_EDGES).alias("band_order")))
    long = f.select(F.col(label), F.inline(F.array(*entries)))
    grouped = long.groupBy("kpi", "segment", "band_order").agg(*profile.rate_aggregates(label))
    segments = grouped.where(F.col("kpi") != "overview")
    totals = grouped.where(F.col("kpi") == "overview").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("positives"), F.lit(0)).alias("positives")
    )
    overview = totals.select(
        F.lit("overview").alias("kpi"),
        F.lit(None).cast("string").alias("segment"),
        F.lit(None).cast("int").alias("band_order"),
        F.col("n").cast("bigint").alias("n"),
        F.col("positives").cast("bigint").alias("positives"),
        F.coalesce(F.try_divide(F.col("positives").cast("double"), F.col("n").cast("double")), F.lit(0.0)).alias("attrition_rate"),
    )
    return overview.unionByName(segments)


def kpi_tables(spark: SparkSession, data_dir: str, features: str | None = None) -> DataFrame:
    """Job: the six dashboard KPI tables, each also written as one CSV file with a header
    (``kpi=<name>/`` folders under the job's workspace). ``features`` is the path of a
    written feature table; without one it is built from the exports in ``data_dir``."""
    f = read_parquet(spark, features) if features else feature_table(spark, data_dir)
    rates = materialize(kpi_rates(f))
    export_csv(rates, new_workspace(spark, "kpi_tables") + "/kpi", single_file=True, partition_by=["kpi"])
    return rates


def null_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_ranking(feature_table(spark, data_dir), 10)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_balance(feature_table(spark, data_dir), P.LABEL)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    f = materialize(feature_table(spark, data_dir))
    return profile.describe_numeric(f)


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quantiles(feature_table(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(feature_table(spark, data_dir), P.CORRELATION_COLUMNS)


def income_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feature_table(spark, data_dir).select("MonthlyIncome", "income_yearly", P.LABEL)
    return profile.box_stats(f, ["MonthlyIncome", "income_yearly"], P.LABEL)


def top_roles_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = profile.rate_by(feature_table(spark, data_dir), ["JobRole"], P.LABEL)
    order = [F.col("attrition_rate").desc_nulls_last(), F.col("n").desc(), F.col("JobRole").asc_nulls_last()]
    return profile.top_k(rates, order, 10).select("JobRole", "n", "attrition_rate", "rank")


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview(feature_table(spark, data_dir), P.KEY, 5)


def attrition_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feature_table(spark, data_dir).withColumn("income_band", band("income_yearly", P.INCOME_EDGES, P.INCOME_LABELS))
    return profile.rate_rollup(f, ["Department", "OverTime", "income_band"], P.LABEL)


def retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long employees stay: the share still employed after each year at the company,
    overall and by department, role and overtime."""
    return profile.retention_curves(feature_table(spark, data_dir), [("all", None), *SEGMENT_KPIS], "YearsAtCompany", P.LABEL)


def survey_answer_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.answer_rates(feature_table(spark, data_dir), P.SURVEY_COLUMNS, P.LABEL)


RATE_SQL = ("count(*) AS n, CAST(count(*) FILTER (WHERE attrition_label = 1) AS BIGINT) AS positives, "
            "avg(attrition_label) AS attrition_rate")

INCOME_BAND_SQL = ("CASE WHEN income_yearly < 40000 THEN '<40k' WHEN income_yearly < 60000 THEN '40–60k' "
                   "WHEN income_yearly < 80000 THEN '60–80k' WHEN income_yearly < 100000 THEN '80–100k' ELSE '>=100k' END")
INCOME_ORDER_SQL = ("CASE WHEN income_yearly < 40000 THEN 1 WHEN income_yearly < 60000 THEN 2 "
                    "WHEN income_yearly < 80000 THEN 3 WHEN income_yearly < 100000 THEN 4 ELSE 5 END")
TENURE_BAND_SQL = ("CASE WHEN YearsAtCompany < 2 THEN '0–2' WHEN YearsAtCompany < 5 THEN '2–5' "
                   "WHEN YearsAtCompany < 10 THEN '5–10' ELSE '>=10' END")
TENURE_ORDER_SQL = ("CASE WHEN YearsAtCompany < 2 THEN 1 WHEN YearsAtCompany < 5 THEN 2 "
                    "WHEN YearsAtCompany < 10 THEN 3 ELSE 4 END")

KPI_TABLES_SQL = FEATURE_TABLE_SQL + f"""
SELECT 'overview' AS kpi, NULL AS segment, CAST(NULL AS INTEGER) AS band_order, count(*) AS n,
       CAST(count(*) FILTER (WHERE attrition_label = 1) AS BIGINT) AS positives,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE attrition_label = 1) AS DOUBLE) / count(*) END
FROM f
UNION ALL SELECT 'jobrole', JobRole, NULL, {RATE_SQL} FROM f GROUP BY JobRole
UNION ALL SELECT 'department', Department, NULL, {RATE_SQL} FROM f GROUP BY Department
UNION ALL SELECT 'overtime', OverTime, NULL, {RATE_SQL} FROM f GROUP BY OverTime
UNION ALL SELECT 'income_band', {INCOME_BAND_SQL}, {INCOME_ORDER_SQL}, {RATE_SQL} FROM f GROUP BY 2, 3
UNION ALL SELECT 'tenure_band', {TENURE_BAND_SQL}, {TENURE_ORDER_SQL}, {RATE_SQL} FROM f GROUP BY 2, 3
"""

CLASS_BALANCE_SQL = FEATURE_TABLE_SQL + """
SELECT attrition_label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM f GROUP BY attrition_label
"""

TOP_ROLES_BY_RATE_SQL = FEATURE_TABLE_SQL + f"""
SELECT JobRole, n, attrition_rate,
       CAST(row_number() OVER (ORDER BY attrition_rate DESC NULLS LAST, n DESC, JobRole ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT JobRole, {RATE_SQL} FROM f GROUP BY JobRole)
ORDER BY rank LIMIT 10
"""

ATTRITION_RATE_CUBE_SQL = FEATURE_TABLE_SQL + f"""
SELECT CAST(3 - (grouping(Department) + grouping(OverTime) + grouping(income_band)) AS INTEGER) AS level,
       Department, OverTime, income_band, {RATE_SQL}
FROM (SELECT *, {INCOME_BAND_SQL} AS income_band FROM f)
GROUP BY ROLLUP (Department, OverTime, income_band)
"""

SURVEY_ANSWER_ATTRITION_SQL = FEATURE_TABLE_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{q}' AS question, {q} AS answer, {RATE_SQL} FROM f GROUP BY {q}" for q in P.SURVEY_COLUMNS
)

CORRELATION_MATRIX_SQL = FEATURE_TABLE_SQL + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{x}' AS x, '{y}' AS y,
       CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0
            THEN {'1.0' if x == y else f'regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))'} END AS r
FROM f"""
    for x in P.CORRELATION_COLUMNS
    for y in P.CORRELATION_COLUMNS
)

RETENTION_CURVES_SQL = FEATURE_TABLE_SQL + """,
known AS (SELECT * FROM f WHERE attrition_label IS NOT NULL AND YearsAtCompany IS NOT NULL),
long AS (
  SELECT 'all' AS grouping, CAST(NULL AS VARCHAR) AS segment, YearsAtCompany AS years, attrition_label AS label FROM known
  UNION ALL SELECT 'department', Department, YearsAtCompany, attrition_label FROM known
  UNION ALL SELECT 'jobrole', JobRole, YearsAtCompany, attrition_label FROM known
  UNION ALL SELECT 'overtime', OverTime, YearsAtCompany, attrition_label FROM known
),
counts AS (SELECT grouping, segment, years, count(*) AS n, count(*) FILTER (WHERE label = 1) AS gone FROM long GROUP BY ALL),
risks AS (SELECT *, sum(n) OVER (PARTITION BY grouping, segment ORDER BY years DESC) AS at_risk FROM counts)
SELECT grouping, segment, years, CAST(at_risk AS BIGINT) AS at_risk, gone AS "left",
       product(1.0::DOUBLE - gone::DOUBLE / at_risk) OVER (PARTITION BY grouping, segment ORDER BY years) AS retained
FROM risks
"""

FEATURE_PREVIEW_SQL = FEATURE_TABLE_SQL + """
SELECT *, (SELECT count(*) FROM f) AS total_rows FROM f ORDER BY EmployeeNumber ASC NULLS LAST LIMIT 5
"""


def _numeric_feature_columns():
    from attriflow.plans.feature_table import FEATURE_COLUMNS_AND_TYPES

    return [c for c, t in FEATURE_COLUMNS_AND_TYPES if t in ("int", "bigint", "double")]


def _describe_sql():
    parts = []
    for c in _numeric_feature_columns():
        parts.append(
            f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min,
       quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
       CAST(max({c}) AS DOUBLE) AS max FROM f"""
        )
    return FEATURE_TABLE_SQL + "\nUNION ALL\n".join(parts)


def _null_ranking_sql():
    from attriflow.plans.feature_table import FEATURE_COLUMNS_AND_TYPES

    parts = [
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) END AS fraction FROM f"
        for c, _ in FEATURE_COLUMNS_AND_TYPES
    ]
    return (
        FEATURE_TABLE_SQL
        + ", counts AS (\n"
        + "\nUNION ALL\n".join(parts)
        + '\n)\nSELECT "column", nulls, fraction, CAST(row_number() OVER (ORDER BY nulls DESC, "column" ASC) AS INTEGER) AS rank '
        "FROM counts ORDER BY rank LIMIT 10"
    )


def _box_sql():
    parts = []
    for c in ("MonthlyIncome", "income_yearly"):
        parts.append(
            f"""SELECT '{c}' AS "column", attrition_label, CAST({c} AS DOUBLE) AS value FROM f
WHERE attrition_label IS NOT NULL AND {c} IS NOT NULL"""
        )
    return (
        FEATURE_TABLE_SQL
        + ", long AS (\n"
        + "\nUNION ALL\n".join(parts)
        + """
),
q AS (
  SELECT "column", attrition_label, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY "column", attrition_label
),
w AS (
  SELECT q."column", q.attrition_label, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
         min(value) FILTER (WHERE value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
         max(value) FILTER (WHERE value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
  FROM q JOIN long l ON l."column" = q."column" AND l.attrition_label = q.attrition_label
  GROUP BY ALL
)
SELECT w.*, count(*) FILTER (WHERE l.value < w.lower_whisker OR l.value > w.upper_whisker) AS outliers
FROM w JOIN long l ON l."column" = w."column" AND l.attrition_label = w.attrition_label
GROUP BY ALL
"""
    )


DESCRIBE_NUMERIC_SQL = _describe_sql()
NULL_RANKING_SQL = _null_ranking_sql()
INCOME_BOX_STATS_SQL = _box_sql()
