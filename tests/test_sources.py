"""Sources and sinks: multi-line CSV input, the gate's command line, CSV exports and the
feature build's run record."""

import glob
import os

from pyspark.sql import functions as F

from attriflow.plans import feature_table, profiles, quality_checks
from attriflow.plans.profiles import kpi_rates
from attriflow.sources.files import export_csv, read_csv, read_parquet, with_file_order

HR_HEADER = "EmployeeNumber,Attrition,OverTime,MonthlyIncome,YearsAtCompany,TotalWorkingYears,EducationField,JobRole\n"
# Made-up HR rows for the test: a quoted note spans two lines, key 2 is exported twice.
HR_ROWS = (
    '1, Yes ,No,3000,2,0,"Life Sciences",Manager\n'
    '2,No,Yes,5000,5,10,"Note on\ntwo lines",Sales Executive\n'
    '3,,No,,1,1,Medical,\n'
    '2,Yes,Yes,5500,6,11,Medical,Manager\n'
)
SURVEY = (
    "response_id,employeeNumber,Engagement,Satisfaction,WorkLifeBalanceSurvey,ManagerRelationship,"
    "RemoteWorkSatisfaction,wave,submitted_at,received_at\n"
    "10,1, 4 ,3.7,abc,5,,2026-Q1,2026-02-02 09:00:00,2026-02-02 09:01:00\n"
    "11,1,2,2,2,2,2,2026-Q1,2026-02-01 09:00:00,2026-02-02 09:02:00\n"
    "12,9,5,5,5,5,5,2026-Q1,2026-02-03 09:00:00,2026-02-03 09:02:00\n"
)


def _files(scratch):
    hr, survey = os.path.join(scratch, "hr.csv"), os.path.join(scratch, "survey.csv")
    with open(hr, "w") as fh:
        fh.write(HR_HEADER + HR_ROWS)
    with open(survey, "w") as fh:
        fh.write(SURVEY)
    return hr, survey


def test_feature_build_from_multiline_csv(spark, scratch):
    hr_path, survey_path = _files(scratch)
    hr = with_file_order(read_csv(spark, hr_path, multiline=True))
    survey = read_csv(spark, survey_path)
    assert hr.count() == 4
    f = {r["EmployeeNumber"]: r for r in feature_table.build_features(hr, survey).collect()}
    assert set(f) == {1, 2, 3}
    assert f[2]["MonthlyIncome"] == 5500 and f[2]["attrition_label"] == 1
    assert f[1]["attrition_label"] == 1 and f[3]["attrition_label"] is None
    assert f[1]["survey_Engagement"] == 4 and f[1]["survey_Satisfaction"] == 3 and f[1]["survey_WorkLifeBalanceSurvey"] is None
    assert f[3]["survey_Engagement"] is None
    assert f[1]["tenure_ratio"] > 1e9 and f[2]["income_yearly"] == 66000.0


def test_feature_build_writes_table_and_run_record(spark, scratch):
    hr_path, survey_path = _files(scratch)
    hr = with_file_order(read_csv(spark, hr_path, multiline=True))
    record = feature_table.write_feature_table(hr, read_csv(spark, survey_path), f"{scratch}/features").first()
    assert record["rows"] == read_parquet(spark, f"{scratch}/features").count() == 3
    assert record["attrition_positive"] == 2 and abs(record["attrition_rate"] - 2 / 3) < 1e-12
    assert record["columns"][-1] == "tenure_ratio"
    assert spark.read.json(f"{scratch}/features_run").first()["rows"] == 3
    empty = feature_table.run_metrics(read_parquet(spark, f"{scratch}/features").where("false"), "x").first()
    assert empty["rows"] == 0 and empty["attrition_rate"] is None


def test_jobs_read_csv_exports_and_a_written_feature_table(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    for name in ("hr_records", "climate_survey"):
        table = spark.read.parquet(f"{folder}/{name}.parquet").coalesce(1)
        table.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/{name}.csv")
    from_csv = feature_table.feature_table_build(spark, scratch, file_format="csv")
    built = feature_table.feature_table_build(spark, folder)
    assert from_csv.schema == built.schema and built.count() == from_csv.count()
    assert built.exceptAll(from_csv).count() == 0

    path = os.path.dirname(built.inputFiles()[0])
    stored = profiles.kpi_tables(spark, folder, features=path)
    assert stored.exceptAll(profiles.kpi_tables(spark, folder)).count() == 0 and stored.count() > 6


def test_gate_command_line_exit_codes(spark, scratch):
    hr_path, survey_path = _files(scratch)
    argv = ["--hr", hr_path, "--survey", survey_path, "--report", f"{scratch}/report"]
    assert quality_checks.main(argv) == 2
    fixed = os.path.join(scratch, "survey_fixed.csv")
    with open(fixed, "w") as fh:
        fh.write(SURVEY.replace("employeeNumber", "EmployeeNumber"))
    assert quality_checks.main(["--hr", hr_path, "--survey", fixed, "--report", f"{scratch}/report"]) == 1
    report = spark.read.json(f"{scratch}/report").first()
    assert report["summary"]["status"] == "FAIL" and len(report["summary"]["hints"]) == 4


def test_kpi_tables_export_one_csv_each(spark, scratch):
    f = spark.createDataFrame(
        [(1, "Sales", "Manager", "Yes", 50000.0, 3), (2, None, "Manager", "No", None, None)],
        "attrition_label int, Department string, JobRole string, OverTime string, income_yearly double, YearsAtCompany int",
    )
    rates = kpi_rates(f)
    export_csv(rates, f"{scratch}/kpi", single_file=True, partition_by=["kpi"])
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/kpi/kpi=*"))
    assert folders == ["kpi=department", "kpi=income_band", "kpi=jobrole", "kpi=overtime", "kpi=overview", "kpi=tenure_band"]
    for folder in folders:
        files = glob.glob(f"{scratch}/kpi/{folder}/*.csv")
        assert len(files) == 1 and open(files[0]).readline().startswith("segment")
    top = {r["segment"]: r for r in rates.where(F.col("kpi") == "tenure_band").collect()}
    assert top[">=10"]["n"] == 1 and top["2–5"]["n"] == 1
