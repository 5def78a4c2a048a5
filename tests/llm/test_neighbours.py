"""The vector search against a comparison with all vectors."""

from __future__ import annotations

import math

import numpy as np

from blotter.llm.neighbours import nearest, nearest_cells

SCHEMA = "id long, vector array<float>"


def compared(rows: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    found = sorted((math.sqrt(((v - rows[query]) ** 2).sum()), i) for i, v in rows.items() if i != query)
    return [(i, d) for d, i in found[:k]]


def test_cells_come_by_summed_distance():
    first, second = np.random.default_rng(0).random((2, 9))
    cells = list(nearest_cells(first, second))
    sums = [first[i] + second[j] for i, j in cells]
    assert sums == sorted(sums) and len(set(cells)) == 81


def test_finds_nine_of_ten_neighbours_in_a_part_of_the_cells(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(60, 16))
    vectors = (centres[draw.integers(0, 60, 12_000)] + draw.normal(scale=0.4, size=(12_000, 16))).astype(np.float32)
    rows = {i: v.astype(np.float64) for i, v in enumerate(vectors)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = nearest(table, table.where("id % 300 = 0"), k=10, centroids=16, fit_rows=3_000).collect()
    hits = sum(len({r["id"] for r in found if r["query_id"] == q} & {i for i, _ in compared(rows, q, 10)}) for q in range(0, 12_000, 300))
    assert len(found) == 400 and hits >= 0.9 * 400


def test_ties_copies_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.0, 0.0, 0.0]) for i in range(1, 30)] + [(0, [1.0, 0.5, 0.0, 0.0]), (50, [0.0, 0.0, 0.0, 3.0])]
    unusable = [(90, None), (91, [0.0] * 4), (92, [1.0, None, 0.0, 0.0]), (93, [float("nan"), 1.0, 0.0, 0.0]), (94, [float("inf")] * 4), (95, [1.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows + unusable + rows[:3], SCHEMA)
    found = nearest(table, table, k=5)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    assert got.keys() == {i for i, _ in rows}
    assert got[0] == [(i, 0.5) for i in range(1, 6)] and got[1] == [(i, 0.0) for i in range(2, 7)]
    assert got[50] == compared({i: np.array(v) for i, v in rows}, 50, 5)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 2.0])], SCHEMA)
    assert [tuple(r) for r in nearest(table, table, k=10).orderBy("query_id").collect()] == [(1, 1, 2, 1.0), (2, 1, 1, 1.0)]
    assert nearest(table.where("id > 2"), table, k=10).collect() == []
