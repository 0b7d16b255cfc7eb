"""Exact search against all scores sorted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm import vector_search
from shelfwise.llm.vector_search import best_in_shelf, nearest_vectors


def by_sorting(vectors: dict[int, list[int]], queries: list[int], k: int) -> dict[tuple[int, int], tuple[int, int]]:
    found = {}
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=False)), i) for i, v in vectors.items() if i != q)
        found |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def test_search_equals_sorting(spark):
    draw = np.random.default_rng(2)
    vectors = {i * 3: draw.integers(-3, 4, 6).tolist() for i in range(700)}  # few values, so many ties
    vectors[9], vectors[12] = [5], [2**40, 1, -(2**35), 0, 0, 0]
    rows = [(i, v, 1) for i, v in vectors.items()] + [(30, vectors[30], 1), (5, None, 1), (7, [1, None], 1), (None, [1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, score int")
    found = nearest_vectors(table, F.col("vec_id") % 10 == 0).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == by_sorting(vectors, [i for i in vectors if i % 10 == 0], 5)
    assert nearest_vectors(table.where("vec_id in (0, 3)"), F.col("vec_id") == 0).count() == 1
    assert nearest_vectors(table.where("false"), F.lit(True)).count() == 0


def test_bounds_skip_blocks_without_changing_results():
    draw = np.random.default_rng(4)
    centres = np.repeat(draw.integers(-200, 200, (20, 16)), 128, axis=0)
    vectors, ids = centres + draw.integers(-5, 6, centres.shape), np.arange(len(centres))
    rows, found, scores = best_in_shelf(ids[::100], vectors[::100], ids, vectors, 5)
    table = {int(i): v for i, v in zip(ids, vectors.tolist(), strict=True)}
    expected = by_sorting(table, ids[::100].tolist(), 5)
    got = sorted(zip(rows.tolist(), (-scores).tolist(), found.tolist(), strict=True))
    assert [(i, -s) for _, s, i in got] == [expected[q, r] for q in ids[::100].tolist() for r in range(1, 6)]


def test_grid_of_several_parts_equals_sorting(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 100)
    monkeypatch.setattr(vector_search, "RANGE_ROWS", 300)
    draw = np.random.default_rng(6)
    vectors = {i: draw.integers(-9, 10, 8).tolist() for i in range(1_000)}
    vectors |= {i: vectors[500] for i in range(100, 900, 3)}  # many copies of one vector: ties to the smaller ids
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    found = nearest_vectors(table, F.col("vec_id") % 4 == 0).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found} == by_sorting(vectors, list(range(0, 1_000, 4)), 5)
