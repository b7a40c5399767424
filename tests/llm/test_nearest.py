"""Cross-polytope search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from weftgraph.llm import nearest, queries


def _true(rows: dict[int, list[float]], own: int, k: int) -> list[tuple[int, float]]:
    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(x * x for x in b))

    scores = [(i, cosine(rows[own], v)) for i, v in rows.items() if i != own]
    return sorted(scores, key=lambda x: (-round(x[1], 12), x[0]))[:k]


def _table(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, rank string")


def test_hadamard_rotation_keeps_lengths_and_angles():
    x = np.random.default_rng(0).standard_normal((5, 24))
    turned = nearest.rotated(x, 3)
    assert turned.shape == (5, 32)
    assert np.allclose(turned @ turned.T, x @ x.T)
    axis = nearest.nearest_axes(x, 0, 1, 4)
    along = np.concatenate((nearest.rotated(x, 0), -nearest.rotated(x, 0)), axis=1)
    assert (np.take_along_axis(along, axis, 1)[:, 0] == along.max(axis=1)).all()


def test_two_axes_are_probed_by_their_sum():
    x = nearest.unit(np.random.default_rng(1).standard_normal((20, 8)))
    first, second = (np.concatenate((t, -t), axis=1) for t in (nearest.rotated(x, 0), nearest.rotated(x, 1)))
    total = (first[:, :, None] + second[:, None, :]).reshape(20, -1)
    found = nearest.nearest_axes(x, 0, 2, 10)
    assert np.allclose(np.take_along_axis(total, found, 1), -np.sort(-total, axis=1)[:, :10])


def test_recall_on_random_vectors(spark, data_root):
    found = queries.approximate_neighbours(spark, str(data_root / "sf0.01")).collect()
    table = spark.read.parquet(str(data_root / "sf0.01" / "embeddings.parquet")).select("vec_id", "embedding").collect()
    rows = {r.vec_id: r.embedding for r in table}
    asked = [i for i in rows if i % 50 == 0]
    true = {(i, j) for i in asked for j, _ in _true(rows, i, 5)}
    assert len(found) == 5 * len(asked)
    assert len({(r.query_id, r.vec_id) for r in found} & true) >= 0.9 * len(true)


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = {1: [1.0, 0.0], 2: [2.0, 0.0], 3: [0.0, 1.0], 4: [-1.0, 0.0], 5: [1.0, 1.0], 6: [1.0], 9: [4.0, 0.0]}
    bad = [(10, None), (11, []), (12, [0.0, 0.0]), (13, [nan, 1.0]), (14, [inf, 1.0]), (15, [None, 1.0]), (None, [1.0, 0.0])]
    table = _table(spark, [*rows.items(), (9, [4.0, 0.0]), *bad])
    found = nearest.nearest(table.where("vec_id in (1, 5, 12)"), table, k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(1, 1, 2), (1, 2, 6), (1, 3, 9), (5, 1, 1), (5, 2, 2), (5, 3, 3)]
    assert found[0].score == 1.0


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_vectors_come_back_whole(spark, n):
    table = _table(spark, [(i, [1.0, float(i)]) for i in range(n)])
    assert nearest.nearest(table, table).count() == n * (n - 1)


def test_large_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PART", 7)
    rng = np.random.default_rng(2)
    rows = {i: [1.0, *(rng.standard_normal(7) * 0.01 * (i % 3)).tolist()] for i in range(90)}  # a third are equal
    found = nearest.nearest(_table(spark, list(rows.items())), _table(spark, list(rows.items()))).collect()
    same = [r for r in found if r.query_id % 3 == 0]
    assert {(r.query_id, r.vec_id) for r in same} == {(i, j) for i in range(0, 90, 3) for j in [x for x in range(0, 18, 3) if x != i][:5]}
