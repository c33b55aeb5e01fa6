"""The CSV exports here are made up for the tests, their faults included."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from attriflow.operators.deliveries import accepted_rows, merge_rows, parse_csv, read_records
from attriflow.plans import deliveries
from attriflow.sources import inputs

LAYOUT = (("EmployeeNumber", "bigint"), ("Age", "int"), ("JobRole", "string"))


@pytest.mark.parametrize(
    "text, records",
    [
        ("a,b\n1,2\n", [["a", "b"], ["1", "2"]]),
        ("a,b\r\n1,2", [["a", "b"], ["1", "2"]]),
        ('a\n\n"x ""y"", z\r\nnext"\n\r\n', [["a"], ['x "y", z\r\nnext']]),
        ("a,b\n1,", [["a", "b"], ["1", ""]]),
        ('a\n""\n', [["a"], [""]]),
        ("a\n1\r2\n", [["a"], ["1\r2"]]),
        ("", []),
        ('a\nx"y\n', None),
        ('a\n"x"y\n', None),
        ('a\n"x\n', None),
        ('a\n"x""', None),
    ],
)
def test_parse_csv(text, records):
    assert parse_csv(text) == records


def test_sound_files_read_like_any_csv(spark, data_root):
    for row in inputs.read_deliveries(spark, f"{data_root}/sf0.01").collect():
        if (found := parse_csv(row["content"])) is not None:
            assert found == [x for x in csv.reader(io.StringIO(row["content"], newline="")) if x]


def files(spark, contents):
    rows = [(i, f"2026-03-0{day} 10:00:00", text) for i, day, text in contents]
    return spark.createDataFrame(rows, "file_id bigint, at string, content string").withColumn("delivered_at", F.col("at").cast("timestamp"))


def test_faulty_files_and_records_are_set_aside(spark):
    records = read_records(
        files(
            spark,
            [
                (1, 1, "JobRole,EmployeeNumber,Other\n clerk ,7,x\n,8,x\nboss,9\nboss,x7,\nboss,,\nboss,99999999999999999999,\n"),
                (2, 1, 'EmployeeNumber,JobRole\n7,"cl'),
                (3, 1, "7,8\n"),
                (4, 1, "EmployeeNumber,Age,Age\n1,2,3\n"),
                (5, 1, ""),
                (6, 1, "EmployeeNumber,Age\n 11 , 30 \n-12,+5\n13,4.0\n14,3000000000\n"),
            ],
        ),
        [name for name, _ in LAYOUT],
        "EmployeeNumber",
    )
    reasons = {(r["file_id"], r["position"]): r["reason"] for r in records.where("reason is not null").collect()}
    assert reasons == {
        (1, 3): "2 fields instead of 3",
        **{(1, i): "EmployeeNumber is no integer" for i in (4, 5, 6)},
        (2, None): "broken quoting",
        (3, None): "no EmployeeNumber in the header",
        (4, None): "repeated name in the header",
        (5, None): "no EmployeeNumber in the header",
    }
    rows = accepted_rows(records, LAYOUT).select("EmployeeNumber", "Age", "JobRole").collect()
    assert sorted(map(tuple, rows)) == [(-12, None, None), (7, None, " clerk "), (8, None, None), (11, 30, None), (13, None, None), (14, None, None)]


def test_last_arrival_wins_and_merging_again_changes_nothing(spark):
    name, key = [name for name, _ in LAYOUT], "EmployeeNumber"
    read = lambda *x: accepted_rows(read_records(files(spark, x), name, key), LAYOUT)
    first = read((5, 2, "EmployeeNumber,Age\n1,30\n1,31\n2,40\n"), (4, 2, "EmployeeNumber,Age\n1,99\n"))
    master = spark.createDataFrame([(1, 20, "a"), (3, 50, "b"), (None, 1, "c")], "EmployeeNumber bigint, Age int, JobRole string")
    master = master.select("*", *[F.lit(None).cast(first.schema[c].dataType).alias(c) for c in ("delivered_at", "file_id", "position")])
    merged = merge_rows(master, first, key)
    rows = lambda df: sorted(map(tuple, df.select(*name, "file_id").collect()))
    assert rows(merged) == [(1, 31, None, 5), (2, 40, None, 5), (3, 50, "b", None)]
    assert rows(merge_rows(merged, first, key)) == rows(merged)
    # A file that comes late but is older changes nothing either.
    assert rows(merge_rows(merged, read((9, 1, "EmployeeNumber,Age\n2,1\n")), key)) == rows(merged)


def test_first_master_table_keeps_whole_last_rows(spark, scratch):
    kinds = ", ".join(f"{name} {kind}" for name, kind in inputs.HR_LAYOUT)
    rows = [tuple({"EmployeeNumber": key, "Age": age}.get(name) for name, _ in inputs.HR_LAYOUT) for key, age in ((1, 30), (2, 40), (1, None), (None, 50))]
    spark.createDataFrame(rows, kinds).coalesce(1).write.parquet(f"{scratch}/hr_records.parquet")
    first = deliveries._export_rows(spark, scratch)
    assert "SortAggregate" not in first._jdf.queryExecution().toString()
    assert {(r["EmployeeNumber"], r["Age"]) for r in first.collect()} == {(1, None), (2, 40)}
