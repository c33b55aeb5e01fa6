"""Streaming jobs over small submission files written here: restarts lose nothing and
count nothing twice, and the results equal the same rules applied to the whole input."""

import datetime as dt

from pyspark.sql import functions as F

from attriflow.streaming import survey as S

SCHEMA = (
    "response_id bigint, EmployeeNumber bigint, Engagement string, Satisfaction string, "
    "WorkLifeBalanceSurvey string, ManagerRelationship string, RemoteWorkSatisfaction string, wave string, "
    "submitted_at timestamp, received_at timestamp"
)
D = dt.datetime


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


# Made-up survey submissions for the test; answers include junk text on purpose.
FIRST = [
    (1, 10, "4", "3", "2", "5", "1", "2026-Q1", D(2026, 2, 2, 9), D(2026, 2, 2, 9, 1)),
    (1, 10, "4", "3", "2", "5", "1", "2026-Q1", D(2026, 2, 2, 9), D(2026, 2, 2, 9, 1)),
    (2, 10, "3.7", "3", "2", "5", "1", "2026-Q1", D(2026, 2, 3, 9), D(2026, 2, 3, 9, 1)),
    (3, None, "4", "4", "4", "4", "4", "2026-Q1", D(2026, 2, 3, 9), D(2026, 2, 3, 9, 2)),
    (4, 11, " 04 ", "abc", "2", "5", "1", "2026-Q1", D(2026, 2, 3, 10), D(2026, 2, 3, 10, 2)),
]
SECOND = [
    (5, 11, "6", "3", "", "5", "1", "2026-Q2", D(2026, 5, 4, 9), D(2026, 5, 4, 9, 1)),
    (6, 10, "2", "2", "2", "2", "2", "2026-Q1", D(2026, 2, 2, 8), D(2026, 3, 20, 8)),
]


def test_current_answers_survive_a_restart(spark, scratch):
    src, table, ck = f"{scratch}/in", f"{scratch}/current", f"{scratch}/ck"
    schema = spark.createDataFrame([], SCHEMA).schema
    _write(spark, FIRST, src, "part1")
    S.ingest_current_answers(spark, src, schema, table, ck)
    _write(spark, SECOND, src, "part2")
    S.ingest_current_answers(spark, src, schema, table, ck)
    S.ingest_current_answers(spark, src, schema, table, ck)
    cur = {r["EmployeeNumber"]: r for r in S.current_answers(spark, table).collect()}
    assert set(cur) == {10, 11}
    assert cur[10]["response_id"] == 2 and cur[10]["survey_Engagement"] == 3 and cur[10]["submissions"] == 3
    assert cur[11]["response_id"] == 5 and cur[11]["survey_Engagement"] == 6 and cur[11]["submissions"] == 2


def test_validation_reasons(spark, scratch):
    src = f"{scratch}/in"
    schema = spark.createDataFrame([], SCHEMA).schema
    _write(spark, FIRST + SECOND, src, "all")
    S.ingest_validated(spark, src, schema, f"{scratch}/clean", f"{scratch}/q", f"{scratch}/ck")
    S.ingest_validated(spark, src, schema, f"{scratch}/clean", f"{scratch}/q", f"{scratch}/ck")
    out = {r["response_id"]: (r["status"], r["reason"]) for r in S.validation_results(spark, f"{scratch}/clean", f"{scratch}/q").collect()}
    assert out == {
        1: ("valid", None), 2: ("quarantined", "not_integer"), 3: ("quarantined", "null_key"),
        4: ("quarantined", "not_integer"), 5: ("quarantined", "missing_answer"), 6: ("valid", None),
    }


def test_daily_counts_apply_the_lateness_window(spark, scratch):
    src = f"{scratch}/in"
    schema = spark.createDataFrame([], SCHEMA).schema
    _write(spark, FIRST, src, "p1")
    _write(spark, SECOND, src, "p2")
    S.ingest_daily_counts(spark, src, schema, f"{scratch}/daily", f"{scratch}/ck")
    days = {str(r["day"]): (r["accepted"], r["dropped_late"], r["respondents"]) for r in S.read_daily_counts(spark, f"{scratch}/daily").collect()}
    assert days["2026-02-02"] == (1, 1, 1)
    assert days["2026-02-03"] == (3, 0, 2)
    assert days["2026-05-04"] == (1, 0, 1)


def _streamed(spark, source, out):
    schema = spark.createDataFrame([], SCHEMA).schema
    S.ingest_current_answers(spark, source, schema, f"{out}/current", f"{out}/ck1", 2)
    S.ingest_validated(spark, source, schema, f"{out}/clean", f"{out}/q", f"{out}/ck2", 2)
    S.ingest_daily_counts(spark, source, schema, f"{out}/daily", f"{out}/ck3", max_files_per_trigger=2)
    tables = S.current_answers(spark, f"{out}/current"), S.validation_results(spark, f"{out}/clean", f"{out}/q"), S.read_daily_counts(spark, f"{out}/daily")
    return [sorted(map(str, t.collect())) for t in tables]


def test_results_do_not_depend_on_the_order_of_files(spark, scratch):
    rows = FIRST + SECOND
    _write(spark, rows, f"{scratch}/one", "all")
    for i, row in enumerate(sorted(rows, key=lambda r: r[-1], reverse=True)):
        _write(spark, [row], f"{scratch}/newest_first", f"part{i}")
    assert _streamed(spark, f"{scratch}/one", f"{scratch}/a") == _streamed(spark, f"{scratch}/newest_first", f"{scratch}/b")
