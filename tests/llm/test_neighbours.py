"""Nearest vectors against brute force, with rows that take no part."""

import numpy as np

from punctus.llm import neighbours
from punctus.llm.neighbours import nearest_neighbours


def test_recall_scores_ties_and_odd_rows(spark):
    draw = np.random.default_rng(1)
    matrix = draw.normal(size=(3000, 8)) * draw.uniform(0.5, 2, size=(3000, 1))
    matrix[100:160] = matrix[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    rows += [(9000, None), (9020, [0.0] * 8), (9040, [1.0, None] + [0.0] * 6), (9060, [float("nan")] * 8), (9080, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for q, got in found.items():
        scores = matrix @ matrix[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(9)))[:20]
        hits += len({r.vec_id for r in got} & set(best.tolist()))
        assert [r.rank for r in got] == list(range(1, 21))
        assert np.allclose([r.score for r in got], scores[[r.vec_id for r in got]])
    assert hits >= 0.9 * 20 * len(found)


def test_recall_holds_with_hundreds_of_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_LENGTH", 25)  # 400 lists
    matrix = np.random.default_rng(3).normal(size=(10_000, 64))
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).collect()
    assert len(found) == 20 * 500
    scores = matrix[::20] @ matrix.T
    scores[np.arange(500), np.arange(0, 10_000, 20)] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert sum(r.vec_id in true[r.query_id // 20] for r in found) >= 0.9 * len(found)


def test_small_and_empty_tables(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [0.7, 1.0])], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in rows] == [(1, 2), (2, 1)]
    assert nearest_neighbours(vectors.where("false"), vectors).count() == 0
