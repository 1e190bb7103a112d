"""K-means over whole-number vectors, the nearest centroid found by a tournament of bisectors.

The points as near to centroid i as to centroid j lie on a plane. Its normal and threshold are whole numbers and
are computed once per round of moves. One sign test against the plane eliminates one of the two centroids, so k - 1
tests leave the nearest; a zero favours the smaller number. Only the winner's distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.integer_vectors import as_matrix, sound, whole_numbers
from tablewright.llm.storage import stored

MOST_CENTROIDS = 1024  # the planes of all pairs are held by the driver and each task


class Tournament:
    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, np.int64)
        lengths = (self.centroids**2).sum(axis=1)
        self.normals = 2 * (self.centroids[None, :, :] - self.centroids[:, None, :])
        self.thresholds = lengths[None, :] - lengths[:, None]

    def winners(self, points: np.ndarray) -> np.ndarray:
        """The number of each point's nearest centroid."""
        best = np.zeros(len(points), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", points, self.normals[best, rival]) - self.thresholds[best, rival]
            best[side > 0] = rival
        return best

    def distances(self, points: np.ndarray, winners: np.ndarray) -> np.ndarray:
        return ((points - self.centroids[winners]) ** 2).sum(axis=1)


def integer_points(vectors: DataFrame, scale: int, size: int) -> DataFrame:
    """vec_id and ``point`` of all vectors with ``size`` finite components."""
    taking_part = vectors.where((F.size("embedding") == size) & sound("embedding", scale))
    return stored(taking_part.select("vec_id", whole_numbers("embedding", scale).alias("point")), "points")


def first_centroids(points: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` points whose ids have the smallest SHA-256 together with the seed (fewer, if there are fewer)."""
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return [row["point"] for row in points.select("point", code.alias("code")).orderBy(F.asc_nulls_last("code"), "point").limit(k).collect()]


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid's mean of the points nearest to it, rounded down; centroids without points stay.

    A task sends one row of sums per centroid; only their totals, k rows, come to the driver.
    """
    tournament, size = Tournament(centroids), len(centroids[0])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch.column(0), size)
            winners = tournament.winners(matrix)
            for cluster in np.unique(winners):
                chosen = matrix[winners == cluster]
                yield pa.record_batch([pa.array([cluster]), pa.array([len(chosen)]), pa.array([chosen.sum(axis=0)])], ["cluster", "n", "total"])

    parts = points.select("point").mapInArrow(sums, "cluster long, n long, total array<long>")
    totals = parts.select("cluster", "n", F.posexplode("total").alias("place", "part")).groupBy("cluster", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    means = [list(c) for c in centroids]
    for row in totals.collect():
        means[row["cluster"]][row["place"]] = int(row["total"]) // row["n"]
    return means


def cluster_vectors(vectors: DataFrame, k: int, *, rounds: int = 10, scale: int = 1024, size: int = 64, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors`` (vec_id, embedding). Returns vec_id, cluster and distance (squared) of every vector, and the centroids.

    Components times ``scale`` are rounded down to whole numbers, so results don't depend on the order of sums.
    Vectors that are null, have another size, or hold null or non-finite components take no part, nor do those so
    large that squared distances exceed 64 bits. Repeated rows are points of their own; equal distances go to the
    centroid with the smaller number. With fewer than ``k`` vectors there are as many centroids; an empty table
    gives an empty result. More columns are ignored.
    """
    if k > MOST_CENTROIDS:
        raise ValueError(f"at most {MOST_CENTROIDS} centroids")
    points = integer_points(vectors, scale, size)
    centroids = first_centroids(points, k, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(points, centroids)
    kind = points.schema["vec_id"].dataType.simpleString()
    tournament = Tournament(centroids) if centroids else None

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch.column(1), size)
            winners = tournament.winners(matrix)
            yield pa.record_batch([batch.column(0), pa.array(winners.astype(np.int32)), pa.array(tournament.distances(matrix, winners))], ["vec_id", "cluster", "distance"])

    return stored(points.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters"), centroids
