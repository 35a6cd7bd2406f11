"""Search and clustering of vectors against plain versions, with odd rows: nulls, other lengths, ties, repeats."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.llm import centroid_clustering, impact_search

SCHEMA = "vec_id long, embedding array<double>, query string, x string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(1)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(40)]  # ties
    rows += [(400, [0.0] * 6), (401, [9.0, -9.0, 0.0, 0.0, 0.0, 0.0]), (402, [0.5]), (403, []), (100, rows[100][1])]
    return rows + [(500, None), (501, [None] * 6), (600, [float("nan")] * 6), (700, [float("inf")] * 6), (None, [1.0] * 6)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3)


def whole(rows, factor):
    return [(i, [int(np.floor(factor * c)) for c in v]) for i, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)]


@pytest.mark.parametrize("cells", [1 << 20, 12])
def test_search_finds_the_highest_products(vectors, rows, monkeypatch, cells):
    monkeypatch.setattr(impact_search, "QUERY_CELLS", cells)
    monkeypatch.setattr(impact_search, "_BLOCK", 50)
    base = [r for r in whole(rows, 1024) if r[0] is not None]
    want = []
    for i, q in base:
        if i % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, x)), j) for j, x in base if j != i)
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:7], 1)]
    got = impact_search.highest_products(vectors, vectors.filter("vec_id % 100 = 0"), 7)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_search_in_few_or_no_vectors(vectors):
    few = vectors.filter("vec_id < 3")
    assert impact_search.highest_products(few, few).count() == 6
    assert impact_search.highest_products(few, few.limit(0)).count() == 0
    assert impact_search.highest_products(few.limit(0), few).count() == 0


def test_clusters_equal_a_plain_version(vectors, rows):
    kept = [(i, np.array(x)) for i, x in whole(rows, 64) if len(x) == 6]

    def order(row):
        return row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1].tolist()

    centres = [x for _, x in sorted(kept, key=order)[:5]]
    for last in (False, False, True):
        found = [min((int(((x - c) ** 2).sum()), n) for n, c in enumerate(centres)) for _, x in kept]
        for n in range(5):
            if not last and (mine := [x for (_, x), f in zip(kept, found) if f[1] == n]):
                centres[n] = sum(mine) // len(mine)
    got, centroids = centroid_clustering.clustered(vectors, 5, 2, width=6)
    assert centroids.tolist() == [c.tolist() for c in centres]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(((i, n, d) for (i, _), (d, n) in zip(kept, found)), key=repr)


def test_tree_gives_ties_to_the_smaller_number():
    draw = np.random.default_rng(2)
    points = draw.integers(-3, 4, (60, 3))  # many are equal
    x = draw.integers(-4, 5, (500, 3))
    squares = ((x[:, None] - points) ** 2).sum(axis=2)
    found, best = centroid_clustering.VantagePointTree(points).nearest(x)
    assert np.array_equal(found, squares.argmin(axis=1)) and np.array_equal(best, squares.min(axis=1))


def test_clusters_of_few_or_no_vectors(vectors):
    few, centroids = centroid_clustering.clustered(vectors.filter("vec_id < 3"), width=6)
    assert len(centroids) == 3 and {r.distance for r in few.collect()} == {0}
    assert centroid_clustering.clustered(vectors.filter(F.lit(False)), width=6)[0].count() == 0
