"""Sampling, preprocessing and model properties on small generated tables."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from attriflow.operators import features as V


def test_class_quotas_share_out_the_test_size():
    assert V.class_quotas({0: 1233, 1: 237}, 0.2) == {0: 247, 1: 47}
    q = V.class_quotas({0: 5, 1: 5}, 0.25)
    assert sum(q.values()) == 3 and sorted(q.values()) == [1, 2]


@pytest.fixture()
def labelled_rows(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(1470):
        y = int(k % 31 < 5 or k in (3, 7, 11))
        rows.append((k + 1, y))
    return spark.createDataFrame(rows, "EmployeeNumber long, attrition_label int")


def test_split_is_exact_and_stable_under_repartitioning(labelled_rows):
    a = V.stratified_split(labelled_rows, "attrition_label", "EmployeeNumber", 0.2, 42)
    b = V.stratified_split(labelled_rows.repartition(7), "attrition_label", "EmployeeNumber", 0.2, 42)
    n = labelled_rows.count()
    pos = labelled_rows.where("attrition_label = 1").count()
    test = a.where("split = 'test'")
    assert test.count() == -(-n // 5)
    quotas = V.class_quotas({1: pos, 0: n - pos}, 0.2)
    assert test.where("attrition_label = 1").count() == quotas[1]
    key = lambda df: sorted((r[0], r[1]) for r in df.select("EmployeeNumber", "split").collect())
    assert key(a) == key(b)


def test_folds_balance_each_class(labelled_rows):
    folds = V.stratified_folds(labelled_rows, "attrition_label", "EmployeeNumber", 5, 42)
    counts = folds.groupBy("attrition_label", "fold").count().collect()
    for label in (0, 1):
        c = [r["count"] for r in counts if r["attrition_label"] == label]
        assert len(c) == 5 and max(c) - min(c) <= 1


def test_balanced_weights_equalise_classes(labelled_rows):
    w = {r["attrition_label"]: r for r in V.balanced_weights(labelled_rows, "attrition_label").collect()}
    assert w[0]["n_class"] * w[0]["weight"] == pytest.approx(w[1]["n_class"] * w[1]["weight"])


def test_preprocessor_scaling_and_one_hot(spark):
    train = spark.createDataFrame(
        [(1.0, 5.0, "b", None), (3.0, 5.0, "a", "x"), (None, 5.0, "c", "x")], "n double, k double, c string, d string"
    )
    pre = V.fit_preprocessor(train, ["n", "k"], ["c", "d"])
    assert pre.impute == [2.0, 5.0]
    assert pre.scale[0] == pytest.approx(np.std([1.0, 3.0, 2.0])) and pre.scale[1] == 1.0
    assert [f for f, _, _ in pre.feature_names()] == ["n", "k", "c_a", "c_b", "c_c", "d_x", "d_(null)"]
    unseen = spark.createDataFrame([(None, 5.0, "z", None)], "n double, k double, c string, d string")
    x = pre.pipeline.transform(unseen).select(vector_to_array("features")).first()[0]
    assert x == [pytest.approx(2.0 / np.std([1.0, 3.0, 2.0])), 5.0, 0.0, 0.0, 0.0, 0.0, 1.0]


@pytest.fixture()
def planted(spark):
    rng = np.random.default_rng(1)
    n = 400
    a = rng.normal(size=n)
    b = rng.normal(size=n)
    cat = rng.choice(["u", "v", "w"], size=n)
    logit = 1.5 * a - 1.0 * b + (cat == "u") * 0.8 - 1.0
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(i, float(a[i]), float(b[i]), str(cat[i]), int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "EmployeeNumber long, a double, b double, c string, attrition_label int")
