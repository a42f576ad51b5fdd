"""The search tree against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.llm.neighbours import nearest_neighbours, similar_vectors


def _plain(ids: np.ndarray, x: np.ndarray, query: int, n: int = 20) -> list[tuple[int, float]]:
    score = (x * x[np.flatnonzero(ids == query)[0]]).sum(1)
    order = [k for k in np.lexsort((ids, -score)) if ids[k] != query]
    return [(int(ids[k]), float(score[k])) for k in order[:n]]


def _found(df, name: str = "id") -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list] = {}
    for x in df.orderBy("query_id", "rank").collect():
        out.setdefault(x.query_id, []).append((x[name], x.score))
        assert x.rank == len(out[x.query_id])
    return out


@pytest.fixture(scope="module")
def points():
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 12))
    x = centres[draw.integers(0, 40, 3000)] + 0.2 * draw.normal(size=(3000, 12))
    x[5:900] = 3 * x[5]  # one vector makes up a third of all
    x[1000] *= 50
    return np.arange(3000), x


def test_most_true_neighbours_are_found_with_few_visits(spark, points):
    ids, x = points
    rows = spark.createDataFrame([(int(k), v.tolist(), "own") for k, v in zip(ids, x)], "id long, vector array<double>, leaf string")
    found = _found(nearest_neighbours(rows, rows.where("id % 20 = 0"), leaf_rows=16, part_rows=300))
    assert set(found) == set(range(0, 3000, 20)) and all(len(y) == 20 for y in found.values())
    truth = {k: _plain(ids, x, k) for k in found}
    assert np.mean([len({i for i, _ in found[k]} & {i for i, _ in truth[k]}) / 20 for k in found]) >= 0.9
    copies = [i for i, _ in found[20] if 5 <= i < 900]
    assert len(copies) > 10 and copies == [i for i in range(5, 26) if i != 20][: len(copies)]  # the smallest ids
    for k, near in found.items():
        assert near == sorted(near, key=lambda y: (-y[1], y[0]))
        assert np.allclose([s for _, s in near], [x[i] @ x[k] for i, _ in near], rtol=1e-12)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0]), (8, []), (9, [-1.0, 0.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<float>")
    assert _found(nearest_neighbours(vectors, vectors)) == {0: [(1, 2.0), (9, -1.0)], 1: [(0, 2.0), (9, -2.0)], 9: [(0, -1.0), (1, -2.0)]}
    assert nearest_neighbours(vectors.where("id = 3"), vectors).count() == 0 == nearest_neighbours(vectors, vectors.limit(0)).count()


def test_recall_on_a_whole_table(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").where(F.col("embedding").isNotNull()).toPandas()
    ids, x = table.vec_id.to_numpy(), np.array(table.embedding.tolist(), np.float64)
    found = _found(similar_vectors(spark, small_dir), "vec_id")
    assert set(found) == {k for k in ids.tolist() if k % 20 == 0}
    assert np.mean([len({i for i, _ in near} & {i for i, _ in _plain(ids, x, k)}) / 20 for k, near in found.items()]) >= 0.9
