"""Clusters and exact search over whole-number vectors, against brute force."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import exact_search
from tablewright.llm.centroid_clustering import Tournament, cluster_vectors
from tablewright.llm.exact_search import exact_nearest

SCHEMA = "vec_id long, embedding array<float>, point int, score string"
UNSOUND = [None, [], [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1e30] * 8]


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1, "2") for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def made_up(n, size=8, copies=0):
    vectors = np.random.default_rng(n).normal(size=(n, size)).astype(np.float32)
    vectors[: copies] = vectors[0]
    return vectors


def test_winner_is_nearest_and_ties_go_to_the_smaller_number():
    points = np.random.default_rng(1).integers(-3, 4, (3000, 3))
    centroids = np.random.default_rng(2).integers(-3, 4, (9, 3))
    distances = ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    game = Tournament(centroids.tolist())
    winners = game.winners(points)
    assert (winners == distances.argmin(axis=1)).all()
    assert (game.distances(points, winners) == distances.min(axis=1)).all()


def test_clusters(spark):
    vectors = made_up(400, copies=130)
    rows = [*enumerate(vectors), *((1000 + i, v) for i, v in enumerate(UNSOUND)), (3, vectors[3])]
    found, centroids = cluster_vectors(table(spark, rows), 5, rounds=4, size=8)
    points = np.floor(np.vstack([vectors, vectors[3]]).astype(float) * 1024).astype(np.int64)
    ids = [*range(400), 3]
    first = sorted(range(401), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:5]
    expected = points[first]
    nearest = lambda: ((points[:, None, :] - expected[None, :, :]) ** 2).sum(axis=2)
    for _ in range(4):
        winners = nearest().argmin(axis=1)
        expected = np.array([points[winners == i].sum(axis=0) // (winners == i).sum() if (winners == i).any() else c for i, c in enumerate(expected)])
    assert centroids == expected.tolist()
    wanted = sorted(zip(ids, nearest().argmin(axis=1).tolist(), nearest().min(axis=1).tolist()))
    assert sorted(tuple(r) for r in found.collect()) == wanted


def test_fewer_vectors_than_centroids(spark):
    found, centroids = cluster_vectors(table(spark, enumerate(made_up(3))), 8, size=8)
    assert len(centroids) == 3 and {r["distance"] for r in found.collect()} == {0}
    found, centroids = cluster_vectors(table(spark, []), 8, size=8)
    assert centroids == [] and found.count() == 0


@pytest.mark.parametrize("bins, blocks", [(1024, (8192, 512)), (7, (50, 3))])
def test_exact_search(spark, monkeypatch, bins, blocks):
    monkeypatch.setattr(exact_search, "BINS", bins)
    monkeypatch.setattr(exact_search, "VECTORS", blocks[0])
    monkeypatch.setattr(exact_search, "QUERIES", blocks[1])
    vectors = made_up(300, copies=100)
    rows = [*enumerate(vectors), *((1000 + 50 * i, v) for i, v in enumerate(UNSOUND)), (None, vectors[0]), (7, vectors[7])]
    rows += [(2000, [1.0, 2.0]), (2001, [0.5, 0.5]), (2002, [3.0, -1.0])]  # another size, with fewer than k others
    found = exact_nearest(table(spark, rows), F.col("vec_id") % 50 == 0, k=5).collect()
    points, wanted = np.floor(vectors.astype(float) * 256).astype(np.int64), []
    for query in range(0, 300, 50):
        scores = points @ points[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        wanted += [(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    wanted += [(2000, 1, 2001, 98304), (2000, 2, 2002, 65536)]
    assert sorted(tuple(r) for r in found) == wanted


def test_no_vectors(spark):
    assert exact_nearest(table(spark, []), F.col("vec_id") % 50 == 0).count() == 0
