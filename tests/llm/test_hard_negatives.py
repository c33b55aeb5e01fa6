import numpy as np
import pytest

from attriflow.llm import hard_negatives as module
from attriflow.llm.hard_negatives import CoverTree, hard_negatives

SCHEMA = "id long, label int, vector array<double>, rank string"


def expected(rows, asks, positives=5, negatives=5, percent=80):
    sound = [r for r in rows if r[0] is not None and r[1] is not None and r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    sound = sorted({r[0]: r for r in sorted(sound, key=lambda r: r[:3], reverse=True)}.values())
    out = set()
    for own in filter(lambda r: asks(r[0]), sound):
        order = sorted((-float(np.dot(own[2], r[2])), r[0], r[1]) for r in sound if r[0] != own[0])
        for score, positive, _ in [x for x in order if x[2] == own[1]][:positives]:
            fit = [x for x in order if x[2] != own[1] and percent * -score <= 100 * -x[0] <= 100 * -score]
            out |= {(own[0], positive, rank, x[1], -score, -x[0]) for rank, x in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize("shard_rows", [40, 10_000])
def test_same_as_comparing_with_every_row(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(module, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(module, "LEAF", 8)
    random = np.random.default_rng(5)
    rows = [(i, int(random.integers(4)), random.integers(-9, 10, 5).astype(float).tolist(), "clash") for i in range(500)]
    rows += [(500 + i, i % 3, [5.0, 4.0, 3.0, 2.0, 1.0], None) for i in range(150)]  # copies of one vector
    rows += [(700, None, [1.0] * 5, None), (701, 1, None, None), (702, 1, [1.0, None, 1.0, 1.0, 1.0], None), (703, 1, [float("nan")] * 5, None)]
    rows += [(None, 1, [1.0] * 5, None), (704, 1, [], None), (0, 3, [9.0] * 5, None), (20, 0, [0.0] * 5, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in hard_negatives(df, df["id"] % 20 == 0, "id", "vector", "label").collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, lambda i: i % 20 == 0)


def test_tree_bounds_hold():
    random = np.random.default_rng(1)
    vectors = random.normal(size=(1500, 6))
    tree = CoverTree(np.arange(1500), np.zeros(1500), vectors, float((vectors**2).sum(axis=1).max()))
    query = random.normal(size=6)
    least, most = tree.balls.bounds(query)

    def scores(node):
        start, end, children = tree.nodes[node]
        return np.concatenate([tree.vectors[start:end] @ query, *map(scores, children)])

    for node in range(len(tree.nodes)):
        assert least[node] <= scores(node).min() and scores(node).max() <= most[node]
    assert len(scores(0)) == 1500


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(df, df["id"] > 0, "id", "vector", "label").count() == 0
