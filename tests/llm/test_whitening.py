"""Whitening, against numpy on made-up vectors."""

import numpy as np
import pytest

from aerostar.llm import whitening


def plain(vectors: np.ndarray, components: int):
    x = np.floor(vectors * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    best = np.argsort(-values)[:components]
    return (n, ((n * x - sums) ** 2).sum(1), (x - sums / n) @ axes[:, best] / np.sqrt(values[best]),
            values[best] / values.sum())


def test_whitening_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)  # many blocks
    monkeypatch.setattr(whitening, "BLOCKS_A_TASK", 2)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) * [9, 5, 3, 2, 1, .5] @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors[100:200] = vectors[7]  # a third of all rows are equal
    table = spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>, whitened string").repartition(5)
    found = whitening.whiten(table)
    rows = found.rows.orderBy("vec_id").collect()
    n, deviation, whitened, explained = plain(vectors.astype(float), 4)
    assert [r["vec_id"] for r in rows] == [*range(300)] and found.n == n == 200
    assert [r["deviation"] for r in rows] == deviation.tolist()
    ours = np.array([r["whitened"] for r in rows])
    assert np.abs(ours * np.sign(ours[0]) - whitened * np.sign(whitened[0])).max() < 1e-8
    assert found.explained == pytest.approx(explained) and found.identity_error < 1e-9


def test_unusable_vectors_are_dropped(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (7, [5.0]), (8, [2.0, 4.5]),
            (None, [2.0, 4.5])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    # Two distinct points vary in one direction only.
    assert {r["vec_id"]: [round(abs(c), 9) for c in r["whitened"]] for r in found.rows.collect()} == {1: [1], 8: [1], None: [1]}
    assert found.n == 2 and found.explained == pytest.approx([1.0])


@pytest.mark.parametrize("rows", [[], [(1, [3.0, 4.0])], [(1, None)]])
def test_without_variance_nothing_is_returned(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.rows.count() == 0 and found.explained == [] and found.identity_error == 0
