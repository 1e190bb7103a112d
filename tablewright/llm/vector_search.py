"""Nearest vectors by inner product, found with randomly rotated one-bit codes.

Each vector is normalised, rotated at random and reduced to the signs of its components, packed in bits. With
a correction scalar per vector, the signs give an unbiased estimate of an inner product and a bound of its
error. Only vectors whose upper bound reaches the k-th best lower bound are ranked with their originals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS, QUERIES = 8192, 512  # rows of a cell
ERRORS = 3.5  # standard deviations that the bounds allow for


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same for each call."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, the correction scalar (inner product of code and vector) and the length of each vector."""
    length = np.sqrt((vectors**2).sum(axis=1))
    turned = vectors / length[:, None] @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1]), length


def bounds(bits: np.ndarray, correction: np.ndarray, length: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the inner products of ``queries`` (rows) with coded vectors (columns)."""
    size = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    middle = (queries @ rotation(size)).astype(np.float32) @ signs.T / np.float32(np.sqrt(size)) * (length / correction).astype(np.float32)
    spread = ERRORS * np.sqrt(np.maximum(0, 1 - correction**2) / max(1, size - 1)) / correction * length + 1e-5 * length
    wide = np.sqrt((queries**2).sum(axis=1))[:, None].astype(np.float32) * spread.astype(np.float32)
    return middle - wide, middle + wide


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, *, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query row, its ``k`` nearest rows: query_id, rank (from 1), vec_id and score, the exact inner product.

    Every row but the query's own takes part; equal scores rank by id. Vectors that are null, zero, or hold
    null or non-finite components take no part, nor do rows without an id. Repeated rows count once. Vectors
    of different lengths aren't compared with each other.

    Queries and vectors are dealt to a grid of cells of bounded size, so no task holds all of either.
    """
    value = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = (
        vectors.select(F.col(id_column).alias("id"), value.alias("vector"), is_query.alias("asks"))
        .where(F.col("id").isNotNull() & sound).withColumn("size", F.size("vector")).distinct()
    )
    n, asked = rows.select(F.count(F.lit(1)), F.count_if("asks")).first()
    down, across = max(1, -(-n // VECTORS)), max(1, -(-asked // QUERIES))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                bits, correction, length = encode(part.column(1).flatten().to_numpy().reshape(len(part), size))
                yield pa.record_batch(
                    [*part.columns, pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(correction), pa.array(length)],
                    ["id", "vector", "size", "bits", "correction", "length"],
                )

    coded = rows.select("id", "vector", "size").mapInArrow(code, "id long, vector array<double>, size int, bits binary, correction double, length double")
    place = lambda cells: F.pmod(F.xxhash64("id"), F.lit(cells)).cast("int")
    stock = coded.withColumns({"row": place(down), "column": F.explode(F.sequence(F.lit(0), F.lit(across - 1)))})
    queries = rows.where("asks").select("id", "vector", "size").withColumns({"column": place(across), "row": F.explode(F.sequence(F.lit(0), F.lit(down - 1)))})

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(held):
            own, ids = asking["id"].to_numpy(), held["id"].to_numpy()
            q, v = np.stack(asking["vector"]), np.stack(held["vector"])
            bits = np.stack([np.frombuffer(b, np.uint8) for b in held["bits"]])
            low, high = bounds(bits, held["correction"].to_numpy(), held["length"].to_numpy(), q)
            same = own[:, None] == ids[None, :]
            low[same] = high[same] = -np.inf
            few = min(k, len(ids))
            floor = np.partition(low, len(ids) - few, axis=1)[:, len(ids) - few]
            for i, query in enumerate(q):
                chosen = np.flatnonzero((high[i] >= floor[i]) & ~same[i])
                score = (v[chosen] * query).sum(axis=1)
                best = np.lexsort((ids[chosen], -score))[:k]
                found.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[chosen][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    cells = ["size", "row", "column"]
    found = queries.groupBy(*cells).cogroup(stock.groupBy(*cells)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
