"""Quality jobs on the raw HR export and survey, run before any cleaning."""

from __future__ import annotations

import argparse
import json
import sys
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attriflow import preset as P
from attriflow.operators import quality
from attriflow.operators.profile import with_scalars
from attriflow.session import new_workspace
from attriflow.sources import inputs
from attriflow.sources.files import write_report

HR_NAME, SURVEY_NAME = "hr", "survey"


def gate_report(checks: DataFrame, params: dict) -> DataFrame:
    """The gate's JSON report as one row: parameters, UTC time, status, the four fixed hints
    and every check row."""
    status = checks.where(F.col("check") == "status").select(F.when(F.col("failed"), "FAIL").otherwise("PASS").alias("status"))
    rows = checks.where(F.col("check") != "status").agg(
        F.collect_list(F.struct("input", "check", "column", "value", "failed")).alias("checks")
    )
    base = with_scalars(status, rows)
    return base.select(
        F.lit(datetime.now(timezone.utc).isoformat()).alias("timestamp"),
        F.lit(json.dumps(params["inputs"])).alias("inputs"),
        F.lit(params["key"]).alias("key"),
        F.lit(float(params["max_null_frac"])).alias("max_null_frac"),
        F.struct(F.col("status"), F.array(*[F.lit(h) for h in P.QUALITY_HINTS]).alias("hints")).alias("summary"),
        "checks",
    )


def run_gate(spark: SparkSession, hr: DataFrame, survey: DataFrame, report_path: str | None,
             params: dict, max_missing: float = P.MAX_MISSING_FRACTION) -> DataFrame:
    checks = quality.quality_gate(
        {HR_NAME: hr, SURVEY_NAME: survey},
        P.KEY,
        max_missing,
        domains={HR_NAME: {P.TARGET: P.TARGET_DOMAIN}},
    )
    if report_path:
        write_report(gate_report(checks, params), report_path)
    return checks


def raw_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the gate's check rows; also writes the JSON report to the job's workspace."""
    hr = inputs.read_hr(spark, data_dir)
    survey = inputs.read_survey(spark, data_dir)
    params = {
        "inputs": {HR_NAME: inputs.table_path(data_dir, inputs.HR), SURVEY_NAME: inputs.table_path(data_dir, inputs.SURVEY)},
        "key": P.KEY,
        "max_null_frac": P.MAX_MISSING_FRACTION,
    }
    return run_gate(spark, hr, survey, new_workspace(spark, "quality_gate") + "/report", params)


def main(argv: list[str] | None = None) -> int:
    """Command line: check two raw tables; exit 0 on PASS, 1 on FAIL, 2 if unusable."""
    ap = argparse.ArgumentParser(description="Quality gate on the raw HR export and survey")
    ap.add_argument("--hr", required=True)
    ap.add_argument("--survey", required=True)
    ap.add_argument("--report", required=True)
    ap.add_argument("--max-null-frac", type=float, default=P.MAX_MISSING_FRACTION)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    from attriflow.sources.files import read_table

    try:
        hr = read_table(spark, args.hr)
        survey = read_table(spark, args.survey)
        params = {"inputs": {HR_NAME: args.hr, SURVEY_NAME: args.survey}, "key": P.KEY, "max_null_frac": args.max_null_frac}
        checks = run_gate(spark, hr, survey, args.report, params, args.max_null_frac)
    except quality.QualityGateError as e:
        print(f"quality gate cannot run: {e}", file=sys.stderr)
        return quality.QualityGateError.status
    except Exception as e:
        print(f"quality gate cannot read its inputs: {e}", file=sys.stderr)
        return quality.QualityGateError.status
    failed = checks.where(F.col("check") == "status").first()["failed"]
    return 1 if failed else 0


def duplicate_key_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    hr = quality.duplicate_key_detail(inputs.read_hr(spark, data_dir), HR_NAME, P.KEY)
    survey = quality.duplicate_key_detail(inputs.read_survey(spark, data_dir), SURVEY_NAME, P.KEY)
    return hr.unionByName(survey)


def hr_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.version_conflicts(inputs.read_hr(spark, data_dir), P.KEY)


def attrition_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_audit(inputs.read_hr(spark, data_dir), P.TARGET, P.TARGET_DOMAIN, P.POSITIVE)


def survey_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.coverage_gaps(inputs.read_hr(spark, data_dir), inputs.read_survey(spark, data_dir), P.KEY, "response_id")


def _missing_sql(table: str, name: str, layout) -> str:
    parts = []
    for c, t in layout:
        cond = f"{c} IS NULL OR trim({c}, ' ') = ''" if t == "string" else f"{c} IS NULL"
        parts.append(
            f"SELECT '{name}' AS input, 'missing' AS \"check\", '{c}' AS \"column\", "
            f"CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) FILTER (WHERE {cond}) AS DOUBLE) / count(*) END AS value "
            f"FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def _gate_sql() -> str:
    body = []
    for table, name in ((inputs.HR, HR_NAME), (inputs.SURVEY, SURVEY_NAME)):
        body.append(
            f"SELECT '{name}' AS input, 'null_keys' AS \"check\", 'EmployeeNumber' AS \"column\", "
            f"CAST(count(*) FILTER (WHERE EmployeeNumber IS NULL) AS DOUBLE) AS value FROM {table}"
        )
        body.append(
            f"SELECT '{name}', 'duplicate_keys', 'EmployeeNumber', CAST(count(*) AS DOUBLE) FROM "
            f"(SELECT EmployeeNumber FROM {table} GROUP BY EmployeeNumber HAVING count(*) > 1)"
        )
    body.append(_missing_sql(inputs.HR, HR_NAME, inputs.HR_LAYOUT))
    body.append(_missing_sql(inputs.SURVEY, SURVEY_NAME, inputs.SURVEY_LAYOUT))
    body.append(
        "SELECT 'hr', 'domain', 'Attrition', CAST(count(DISTINCT Attrition) FILTER "
        "(WHERE Attrition IS NOT NULL AND Attrition NOT IN ('Yes', 'No')) AS DOUBLE) FROM hr_records"
    )
    return (
        "WITH c AS (\n" + "\nUNION ALL\n".join(body) + "\n),\n"
        "checks AS (SELECT input, \"check\", \"column\", value, CASE WHEN \"check\" IN ('null_keys', 'duplicate_keys') "
        "THEN value > 0 WHEN \"check\" = 'missing' THEN value > 0.25 ELSE false END AS failed FROM c)\n"
        "SELECT * FROM checks UNION ALL SELECT 'all', 'status', NULL, CASE WHEN bool_or(failed) THEN 1.0 ELSE 0.0 END, "
        "bool_or(failed) FROM checks"
    )


RAW_QUALITY_GATE_SQL = _gate_sql()


def _all_columns(layout) -> str:
    return ", ".join(c for c, _ in layout)


DUPLICATE_KEY_DETAIL_SQL = f"""
SELECT 'hr' AS input, EmployeeNumber, sum(copies) AS rows, count(*) AS versions
FROM (SELECT {_all_columns(inputs.HR_LAYOUT)}, count(*) AS copies FROM hr_records GROUP BY ALL)
GROUP BY EmployeeNumber HAVING sum(copies) > 1
UNION ALL
SELECT 'survey', EmployeeNumber, sum(copies), count(*)
FROM (SELECT {_all_columns(inputs.SURVEY_LAYOUT)}, count(*) AS copies FROM climate_survey GROUP BY ALL)
GROUP BY EmployeeNumber HAVING sum(copies) > 1
"""


def _conflicts_sql() -> str:
    others = [c for c, _ in inputs.HR_LAYOUT if c != "EmployeeNumber"]
    flags = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) + (CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN 1 ELSE 0 END) > 1 "
        f"THEN '{c}' END" for c in others
    )
    return f"""
WITH v AS (SELECT DISTINCT * FROM hr_records WHERE EmployeeNumber IS NOT NULL)
SELECT EmployeeNumber, count(*) AS versions, list_sort(list_filter([{flags}], lambda x: x IS NOT NULL)) AS differing_columns
FROM v GROUP BY EmployeeNumber HAVING count(*) > 1
"""


HR_VERSION_CONFLICTS_SQL = _conflicts_sql()

ATTRITION_VALUE_AUDIT_SQL = """
SELECT Attrition, count(*) AS rows,
       CASE WHEN Attrition IS NULL THEN NULL ELSE Attrition IN ('Yes', 'No') END AS in_domain,
       CASE WHEN Attrition IS NULL THEN NULL WHEN trim(Attrition, ' ') = 'Yes' THEN 1 ELSE 0 END AS label
FROM hr_records GROUP BY Attrition
"""

SURVEY_COVERAGE_GAPS_SQL = """
WITH hk AS (SELECT DISTINCT EmployeeNumber FROM hr_records WHERE EmployeeNumber IS NOT NULL),
     sk AS (SELECT EmployeeNumber, count(DISTINCT response_id) AS n FROM climate_survey
            WHERE EmployeeNumber IS NOT NULL GROUP BY EmployeeNumber)
SELECT 'no_survey' AS kind, EmployeeNumber, CAST(0 AS BIGINT) AS survey_rows FROM hk
WHERE EmployeeNumber NOT IN (SELECT EmployeeNumber FROM sk)
UNION ALL
SELECT 'unknown_employee', EmployeeNumber, n FROM sk WHERE EmployeeNumber NOT IN (SELECT EmployeeNumber FROM hk)
"""


if __name__ == "__main__":
    sys.exit(main())
