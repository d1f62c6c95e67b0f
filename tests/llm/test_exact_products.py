"""Greatest inner products against all products. The vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from chargelake.llm import exact_products


def _ranked(points, queries, k):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in points}
    for query in queries:
        found = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query and len(v) == len(whole[query])]
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1))


@pytest.mark.parametrize("slices, size, at_once", [(2, 1.0, 8192), (3, 1e4, 9), (1, 3e6, 8192)])
def test_products_match_brute_force(spark, slices, size, at_once):
    rng = np.random.default_rng(8)
    points = [(i, (rng.normal(size=7) * size).tolist()) for i in range(700)]
    points[300:500] = [(i, points[3][1]) for i in range(300, 500)]  # more copies than are asked for
    points += [(700, [0.0] * 7), (720, [-size] * 7), (740, [1.0, 2.0]), (741, [1.0, 3.0]), (760, [])]
    bad = [(780, None), (800, [math.nan] * 7), (820, [math.inf] * 7), (840, [1.0, None] * 3 + [1.0]), (None, [9.0] * 7)]
    table = spark.createDataFrame([(i, v, "x") for i, v in points + bad], "vec_id long, embedding array<double>, score string").repartition(4)
    rows = exact_products.whole_components(table, 64)
    found = exact_products.greatest_products(rows, rows.where("id % 20 = 0"), 20, slices, at_once)
    queries = [i for i, _ in points if i % 20 == 0]
    assert sorted(map(tuple, found.collect())) == sorted(_ranked(points, queries, 20))


def test_few_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (2, [2.0]), (3, [-1.0])], "vec_id long, embedding array<float>")
    rows = exact_products.whole_components(table, 1)
    found = exact_products.greatest_products(rows, rows.where("id < 3"), 3).orderBy("query_id", "rank").collect()
    assert list(map(tuple, found)) == [(1, 1, 2, 2), (1, 2, 2, 2), (1, 3, 3, -1), (2, 1, 1, 2), (2, 2, 3, -2)]
    assert exact_products.greatest_products(rows.limit(0), rows).count() == 0
    assert exact_products.greatest_products(rows, rows.limit(0)).count() == 0
