"""Exact top-k search by inner product, with histograms of scores instead of sorted scores.

All scores are computed in blocks of queries and vectors. A pass counts each query's scores in equal bins of a
range, from which the bin of its k-th best score follows; the next pass counts inside that bin, until bins are one
number wide. The last pass returns the scores above the k-th and as many of its ties as are wanted, by smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.integer_vectors import as_matrix, sound, whole_numbers
from tablewright.llm.storage import stored

BINS = 1024
VECTORS, QUERIES = 8192, 512  # rows of a block
HELD = 16  # blocks of queries whose counts a task adds up before it passes them on


def _blocks(rows: DataFrame, size: int, most: int) -> DataFrame:
    """Pack rows into blocks: one row with the bytes of all ids, of all vectors, and of each further column."""
    names = rows.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), most):
                part = batch.slice(first, most)
                values = [as_matrix(c, size) if pa.types.is_list(c.type) else c.to_numpy() for c in part.columns]
                yield pa.record_batch([pa.array([v.tobytes()], pa.binary()) for v in values], names)

    return stored(rows.mapInArrow(pack, ", ".join(f"{c} binary" for c in names)), "blocks")


class _Pair:
    """A block of queries and one of vectors: ``scores`` has a row per query; a query's own vector has no score."""

    def __init__(self, row: dict, size: int, kind: type):
        self.queries, self.ids = np.frombuffer(row["query_id"], np.int64), np.frombuffer(row["id"], np.int64)
        asked, held = (np.frombuffer(row[c], np.int64).reshape(-1, size).astype(kind) for c in ("query", "vector"))
        self.scores = (asked @ held.T).astype(np.int64)
        self.low = np.frombuffer(row["low"], np.int64)
        order = np.argsort(self.queries)
        place = np.minimum(np.searchsorted(self.queries, self.ids, sorter=order), len(order) - 1)
        own = np.flatnonzero(self.queries[order[place]] == self.ids)
        self.scores[order[place[own]], own] = np.iinfo(np.int64).min


def _search(rows: DataFrame, size: int, k: int) -> DataFrame:
    """The search among vectors of one size; ``rows`` has id, vector and asks.

    Each query is at ``low``, the lower end of its range, and has ``above`` scores beyond the range.
    """
    largest = rows.select(F.max(F.array_max(F.transform("vector", lambda x: F.abs(x))))).first()[0] or 0
    most = size * largest * largest  # no score is beyond this
    kind = np.float64 if most < 2**53 else np.int64  # floating-point products are exact up to there
    blocks = _blocks(rows.select("id", "vector"), size, VECTORS)
    queries = rows.where("asks").select(F.col("id").alias("query_id"), F.col("vector").alias("query"), F.lit(-most).cast("long").alias("low"), F.lit(0).cast("long").alias("above"))
    width = 2 * most + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, np.ndarray] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            """Only the upper bins that hold k scores: the k-th best of all can't be below the k-th best of a part."""
            for ids, counts in held.items():
                before = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
                query, bin = np.nonzero((counts > 0) & (before < k))
                yield pa.record_batch([pa.array(np.frombuffer(ids, np.int64)[query]), pa.array(bin), pa.array(counts[query, bin])], ["query_id", "bin", "n"])
            held.clear()

        for batch in batches:
            for row in batch.to_pylist():
                pair = _Pair(row, size, kind)
                inside = (pair.scores >= pair.low[:, None]) & (pair.scores < pair.low[:, None] + width)
                bins = (pair.scores - pair.low[:, None]) // step + BINS * np.arange(len(pair.queries))[:, None]
                counts = np.bincount(bins[inside], minlength=len(pair.queries) * BINS).reshape(-1, BINS)
                if row["query_id"] not in held and len(held) == HELD:
                    yield from passed_on()
                held[row["query_id"]] = held.get(row["query_id"], 0) + counts
        yield from passed_on()

    while width > 1:
        step = -(-width // BINS)
        asked = _blocks(queries.select("query_id", "query", "low"), size, QUERIES)
        counts = blocks.crossJoin(asked).mapInArrow(count, "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
        bins = counts.join(queries.select("query_id", "above"), "query_id").withColumn("upto", F.col("above") + upto)
        chosen = bins.where((F.col("upto") >= k) & (F.col("upto") - F.col("n") < k)).select("query_id", "bin", (F.col("upto") - F.col("n")).alias("better"))
        # A query with fewer than k scores keeps the lowest bound, so all of them count.
        queries = stored(queries.join(chosen, "query_id", "left").select(
            "query_id", "query", (F.col("low") + F.coalesce("bin", F.lit(0)) * step).alias("low"), F.coalesce("better", "above").alias("above")), "bounds")
        width = step

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pair = _Pair(row, size, kind)
                query, vector = np.nonzero(pair.scores >= pair.low[:, None])
                own = pair.scores[query, vector] == np.iinfo(np.int64).min
                query, vector = query[~own], vector[~own]
                order = np.lexsort((pair.ids[vector], -pair.scores[query, vector], query))
                query, vector = query[order], vector[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k  # of many ties, those with the smallest ids
                query, vector = query[best], vector[best]
                yield pa.record_batch([pa.array(pair.queries[query]), pa.array(pair.ids[vector]), pa.array(pair.scores[query, vector])], ["query_id", "vec_id", "score"])

    asked = _blocks(queries.select("query_id", "query", "low"), size, QUERIES)
    return blocks.crossJoin(asked).mapInArrow(select, "query_id long, vec_id long, score long")


def exact_nearest(vectors: DataFrame, is_query: Column, k: int = 5, *, scale: int = 256) -> DataFrame:
    """For each query row of ``vectors`` (vec_id, embedding) the ``k`` rows with the largest inner product.

    Returns query_id, rank (from 1), vec_id and score, the inner product of components times ``scale``, rounded down.
    Equal scores rank by id. Every row but the query's own takes part, so a query among fewer than k others gets all
    of them. Vectors that are null or empty or hold null or non-finite components take no part, nor do those so large
    that scores exceed 64 bits, nor rows without an id. Of several vectors with one id the least counts. Vectors of
    different sizes aren't compared. An empty table gives an empty result. More columns are ignored.
    """
    numbers = vectors.where(F.col("vec_id").isNotNull() & sound("embedding", scale)).select(
        F.col("vec_id").cast("long").alias("id"), whole_numbers("embedding", scale).alias("vector"), is_query.alias("asks"))
    rows = stored(numbers.groupBy("id").agg(F.min("vector").alias("vector"), F.bool_or("asks").alias("asks")), "vectors")
    sizes = [r[0] for r in rows.where("asks").select(F.size("vector")).distinct().collect()]
    empty = rows.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    found = empty
    for size in sizes:
        found = found.union(_search(rows.where(F.size("vector") == size), size, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
