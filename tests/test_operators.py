"""Column functions, cleaning, ranking, quantiles and the metric operators on small tables
built here, with brute-force or hand-computed answers."""

import random

import pytest
from pyspark.sql import functions as F

from attriflow.functions import band, flag_equals, parse_int
from attriflow.operators import evaluate as E
from attriflow.operators import prep, profile, quality
from attriflow.operators.ranking import dense_rank_rows, exact_quantiles, running_totals


def test_parse_int_reads_plain_numbers_only(spark):
    # Made-up answer texts for the test, junk included on purpose.
    rows = [("4",), ("3.7",), ("abc",), (" 4 ",), ("4d",), ("-1",), ("",), (None,), ("\t4",), ("5 - very good",), ("6",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(parse_int("v")).collect()]
    assert got == [4, 3, None, 4, None, -1, None, None, None, None, 6]


def test_label_rule_is_exact_after_trimming_spaces(spark):
    df = spark.createDataFrame([(" Yes ",), ("yes",), (None,), ("Yes",), ("No",)], "a string")
    got = [r[0] for r in prep.trim_strings(df).select(flag_equals("a", "Yes")).collect()]
    assert got == [1, 0, None, 1, 0]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([(" a\t ",), (" b ",)], "a string")
    assert [r[0] for r in prep.trim_strings(df).collect()] == ["a\t", " b"]


def test_income_bands_are_closed_below_and_null_goes_top(spark):
    df = spark.createDataFrame([(39999.0,), (40000.0,), (100000.0,), (None,)], "x double")
    labels = ("<40k", "40–60k", "60–80k", "80–100k", ">=100k")
    got = [r[0] for r in df.select(band("x", (40000, 60000, 80000, 100000), labels)).collect()]
    assert got == ["<40k", "40–60k", ">=100k", ">=100k"]


def test_dedup_keeps_last_row_per_key_and_one_null_key(spark):
    df = spark.createDataFrame(
        [(1, "a", 0), (1, "b", 1), (1, "c", 2), (None, "x", 3), (None, "y", 4), (2, "z", 5)], "k long, v string, o int"
    )
    out = {(r["k"], r["v"]) for r in prep.dedup_by_key(df, "k", order_by=["o"]).collect()}
    assert out == {(1, "c"), (None, "y"), (2, "z")}


def test_normalize_key_and_join_clash(spark):
    side = prep.normalize_key(spark.createDataFrame([(1, 2)], "employeeNumber long, x int"), "EmployeeNumber")
    assert side.columns == ["EmployeeNumber", "x"]
    main = spark.createDataFrame([(1, 5)], "EmployeeNumber long, x int")
    with pytest.raises(ValueError):
        prep.enrich(main, side, "EmployeeNumber")


def test_ratio_rule(spark):
    df = spark.createDataFrame([(0, 0), (5, 10), (None, 3)], "a int, b int")
    got = [r[0] for r in prep.add_ratio(df, "a", "b", "r").select("r").collect()]
    assert got[0] == 0.0 and got[1] == pytest.approx(0.5, abs=1e-9) and got[1] < 0.5 and got[2] is None


def test_running_totals_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), i, rnd.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    out = running_totals(df, order=[F.col("o").desc()], sums=["v"], by=["g"], blocks=7).collect()
    for r in out:
        same = [x for x in rows if x[0] == r["g"]]
        assert r["cum_v"] == sum(x[2] for x in same if x[1] >= r["o"])
        assert r["total_v"] == sum(x[2] for x in same)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    r = exact_quantiles(df, "v", [0.25, 0.5, 0.75]).first()
    assert (r["n"], r["q25"], r["q50"], r["q75"]) == (4, 1.75, 2.5, 3.25)


def test_missing_fraction_limit_is_strict(spark):
    quarter = spark.createDataFrame([(1, "a"), (2, ""), (3, "b"), (4, "c")], "EmployeeNumber long, t string")
    half = spark.createDataFrame([(1, "a"), (2, " "), (3, None), (4, "c")], "EmployeeNumber long, t string")
    gate = {r["input"] + r["column"]: r for r in quality.quality_gate({"q": quarter, "h": half}, "EmployeeNumber", 0.25).collect() if r["check"] == "missing"}
    assert gate["qt"]["value"] == 0.25 and not gate["qt"]["failed"]
    assert gate["ht"]["value"] == 0.5 and gate["ht"]["failed"]


def test_duplicate_keys_count_values_not_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,), (2,)], "EmployeeNumber long")
    checks = {r["check"]: r for r in quality.check_rows(df, "t", "EmployeeNumber", 0.25).collect()}
    assert checks["null_keys"]["value"] == 2 and checks["duplicate_keys"]["value"] == 2
    assert quality.duplicated_key_count(df, "EmployeeNumber").first()[0] == 2


def test_gate_stops_without_the_key(spark):
    with pytest.raises(quality.QualityGateError):
        quality.require_key({"s": spark.createDataFrame([(1,)], "employeeNumber long")}, "EmployeeNumber")


# Scores with ties, and their threshold-by-threshold metrics worked out by hand.
TIES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.4, 0), (0.4, 0), (0.3, 1), (0.1, 0)]


@pytest.fixture()
def tied(spark):
    return spark.createDataFrame([("r", s, y) for s, y in TIES], "run string, proba double, label int")


def test_metrics_on_tied_scores(tied):
    tt = E.threshold_table(tied, by=["run"])
    assert E.roc_auc(tt, ["run"]).first()["roc_auc"] == pytest.approx(0.71875)
    assert E.average_precision(tt, ["run"]).first()["average_precision"] == pytest.approx(0.747024, abs=1e-6)
    best = E.best_f1(tt, ["run"]).first()
    assert best["threshold"] == 0.6 and best["best_f1"] == pytest.approx(0.75)
    assert E.lagged_threshold(tt, ["run"]).first()["thr_lagged"] == 0.4
    rec = E.threshold_for_recall(tt, 0.8, ["run"]).first()
    assert rec["threshold"] == 0.3 and rec["flagged"] == 7


def test_pr_curve_points(tied):
    pts = sorted(E.pr_curve(E.threshold_table(tied, by=["run"]), ["run"]).collect(), key=lambda r: r["point"])
    assert [p["threshold"] for p in pts] == [0.1, 0.3, 0.4, 0.6, 0.8, 0.9, None]
    assert pts[-1]["precision"] == 1.0 and pts[-1]["recall"] == 0.0
    assert pts[3]["precision"] == pytest.approx(0.75) and pts[3]["recall"] == pytest.approx(0.75)


def test_roc_curve_drops_collinear_points(spark):
    # Brute force: build all candidate points, drop inner points with equal steps.
    rnd = random.Random(3)
    rows = [("r", round(rnd.random(), 2), rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "run string, proba double, label int")
    got = sorted(E.roc_curve(E.threshold_table(df, by=["run"]), ["run"]).collect(), key=lambda r: r["point"])
    scores = sorted({s for _, s, _ in rows}, reverse=True)
    P = sum(y for _, _, y in rows)
    N = len(rows) - P
    tp = [sum(1 for _, s, y in rows if s >= t and y == 1) for t in scores]
    fp = [sum(1 for _, s, y in rows if s >= t and y == 0) for t in scores]
    keep = [0] + [
        i for i in range(1, len(scores) - 1)
        if not (tp[i] - tp[i - 1] == tp[i + 1] - tp[i] and fp[i] - fp[i - 1] == fp[i + 1] - fp[i])
    ] + [len(scores) - 1]
    expected = [(None, 0.0, 0.0)] + [(scores[i], fp[i] / N, tp[i] / P) for i in keep]
    assert [(r["threshold"], r["fpr"], r["tpr"]) for r in got] == [(t, pytest.approx(a), pytest.approx(b)) for t, a, b in expected]


def test_confusion_counts_equal_threshold_as_positive(spark):
    df = spark.createDataFrame([("r", 0.5, 1), ("r", 0.5, 0), ("r", 0.2, 0)], "run string, proba double, label int")
    cells = {(r["actual"], r["predicted"]): r["n"] for r in E.confusion_matrix(df, 0.5, by=["run"]).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 1}


def test_one_class_has_null_auc(spark):
    df = spark.createDataFrame([("r", 0.5, 1), ("r", 0.2, 1)], "run string, proba double, label int")
    assert E.roc_auc(E.threshold_table(df, by=["run"]), ["run"]).first()["roc_auc"] is None


def test_binned_auc_is_close_to_exact(spark):
    rnd = random.Random(11)
    rows = [("r", rnd.random(), int(rnd.random() < 0.3)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "run string, proba double, label int")
    exact = E.roc_auc(E.threshold_table(df, by=["run"]), ["run"]).first()["roc_auc"]
    approx = E.binned_roc_auc(df, by=["run"]).first()
    assert approx["rows"] == 2000 and abs(approx["roc_auc_approx"] - exact) < 0.005


def test_rollup_counts_sum_by_level(spark):
    df = spark.createDataFrame([("a", "Yes", 1), ("a", None, 0), ("b", "No", None)], "d string, o string, attrition_label int")
    out = profile.rate_rollup(df, ["d", "o"], "attrition_label").collect()
    by_level = {}
    for r in out:
        by_level[r["level"]] = by_level.get(r["level"], 0) + r["n"]
    assert by_level == {0: 3, 1: 3, 2: 3}
    assert any(r["level"] == 2 and r["o"] is None and r["d"] == "a" for r in out)


def test_correlation_of_constant_is_null_and_symmetric(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.5, 5.0), (3.0, 5.0, 5.0)], "x double, y double, c double")
    r = {(a["x"], a["y"]): a["r"] for a in profile.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert r[("x", "c")] is None and r[("c", "c")] is None and r[("x", "x")] == 1.0
    assert r[("x", "y")] == r[("y", "x")]


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([(v, 1) for v in vals], "m double, g int")
    r = profile.box_stats(df, ["m"], "g").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert r["upper_whisker"] == 4.0 and r["lower_whisker"] == 1.0 and r["outliers"] == 1


def test_last_row_wins_across_files(spark, scratch):
    from attriflow.sources.files import FILE_ORDER, with_file_order

    spark.createDataFrame([(1, "old"), (2, "only")], "k long, v string").coalesce(1).write.parquet(f"{scratch}/a")
    spark.createDataFrame([(1, "new")], "k long, v string").coalesce(1).write.parquet(f"{scratch}/b")
    df = with_file_order(spark.read.parquet(f"{scratch}/a", f"{scratch}/b"))
    out = {r["k"]: r["v"] for r in prep.dedup_by_key(df, "k", order_by=[FILE_ORDER]).collect()}
    assert out == {1: "new", 2: "only"}


def test_profile_and_domain_operators(spark):
    df = spark.createDataFrame([("Yes", " "), ("No", "a"), ("yes", None), (None, "b")], "Attrition string, t string")
    prof = {r["column"]: r for r in quality.missing_profile(df).collect()}
    assert prof["t"]["missing"] == 2 and prof["t"]["fraction"] == 0.5 and prof["Attrition"]["missing"] == 1
    assert [r["column"] for r in quality.columns_over_threshold(quality.missing_profile(df), 0.25).collect()] == ["t"]
    d = quality.domain_check(df, "Attrition", ["Yes", "No"]).first()
    assert d["present"] and d["valid"] is False and d["invalid_values"] == ["yes"]
    assert quality.domain_check(df, "Missing", ["Yes"]).first()["valid"] is None
    assert prep.filter_rows(df, "Attrition = 'Yes'").count() == 1


def test_cv_summary(spark):
    rows = [(0, 0.9, 1), (0, 0.1, 0), (0, 0.8, 1), (0, 0.2, 0), (1, 0.5, 1), (1, 0.5, 0)]
    out = {(r["statistic"], r["fold"]): r for r in E.cv_summary(spark.createDataFrame(rows, "fold int, proba double, label int"), "fold").collect()}
    assert out[("fold", 0)]["roc_auc"] == 1.0 and out[("fold", 1)]["roc_auc"] == 0.5
    assert out[("mean", None)]["roc_auc"] == 0.75 and out[("std", None)]["roc_auc"] == 0.25


def test_profiles_of_an_empty_table_keep_every_column(spark):
    empty = spark.createDataFrame([], "a int, b double")
    d = {r["column"]: r for r in profile.describe_numeric(empty).collect()}
    assert set(d) == {"a", "b"} and d["a"]["count"] == 0 and d["a"]["mean"] is None
    r = profile.correlation_matrix(empty, ["a", "b"]).collect()
    assert len(r) == 4 and all(x["r"] is None for x in r)


def test_binned_auc_reports_its_error_bound(spark):
    # All scores in one bin: the estimate is 0.5 and the bound says so.
    rows = [("r", 0.5 + k * 1e-9, k % 2) for k in range(100)]
    df = spark.createDataFrame(rows, "run string, proba double, label int")
    approx = E.binned_roc_auc(df, by=["run"]).first()
    exact = E.roc_auc(E.threshold_table(df, by=["run"]), ["run"]).first()["roc_auc"]
    assert approx["roc_auc_approx"] == 0.5 and abs(exact - 0.5) <= approx["max_error"] + 1e-12


def test_dedup_deals_out_only_the_last_row_of_a_hot_key(spark):
    # Many rows without a key: each partition passes on one of them.
    rows = spark.range(0, 4000, 1, 4).select(F.when(F.col("id") % 100 == 0, F.col("id")).alias("k"), F.col("id").alias("o"), F.col("id").cast("string").alias("v"))
    out = prep.dedup_by_key(rows, "k", order_by=["o"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Final") < plan.index("Exchange") < plan.index("Partial") and "SortAggregate" not in plan
    assert out.count() == 41 and out.where("k is null").first()["v"] == "3999"


def test_rows_are_numbered_without_moving_them_again(spark):
    rows = [(k % 3 or None, (k * 7919) % 1000, "x") for k in range(1000)]
    df = spark.createDataFrame(rows, "g int, v int, other string")
    ranked = dense_rank_rows(df, order=[F.col("v").desc()], by=["g"])
    assert "Exchange hashpartitioning" not in ranked._jdf.queryExecution().executedPlan().toString()
    got = {(r["g"], r["v"]): r["rank"] for r in ranked.collect()}
    for g in (None, 1, 2):
        values = sorted((v for h, v, _ in rows if h == g), reverse=True)
        assert [got[g, v] for v in values] == list(range(1, len(values) + 1))
