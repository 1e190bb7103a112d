"""Nearest vectors against the inner products of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import vector_search
from tablewright.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, bits int, score int"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, 2) for i, v in vectors], SCHEMA).repartition(4)


@pytest.mark.parametrize("cells", [(8192, 512), (300, 20)])
def test_recall_and_exact_scores(spark, monkeypatch, cells):
    monkeypatch.setattr(vector_search, "VECTORS", cells[0])
    monkeypatch.setattr(vector_search, "QUERIES", cells[1])
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 48))
    vectors = (centres[rng.integers(0, 20, 1500)] + 0.5 * rng.standard_normal((1500, 48))).astype(np.float32)
    vectors[700:760] = vectors[700]  # ties
    found = nearest_vectors(table(spark, enumerate(vectors)), F.col("vec_id") % 20 == 0).toPandas()
    wide, hits = vectors.astype(float), 0
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        score = wide @ wide[query]
        assert np.allclose(rows["score"], score[rows["vec_id"]], rtol=1e-12)
        order = [i for i in np.lexsort((np.arange(1500), -score.round(9))) if i != query][:20]
        assert rows["rank"].tolist() == list(range(1, 21))
        hits += len(set(order) & set(rows["vec_id"]))
    assert found["query_id"].nunique() == 75
    assert hits >= 0.99 * 20 * 75


def test_unsound_vectors_take_no_part(spark):
    odd = [(0, [1, 0, 0]), (1, [0, 0, 0]), (2, None), (3, [1, None, 1]), (4, [float("nan"), 1, 1]), (5, [float("inf"), 1, 1]), (6, []), (7, [2, 1, 0]), (8, [1, 1]), (9, [2, 0, 5]), (9, [2, 0, 5]), (None, [1, 1, 1])]
    found = nearest_vectors(table(spark, odd), F.col("vec_id") % 20 == 0).collect()
    assert [tuple(r) for r in sorted(found, key=lambda r: r["rank"])] == [(0, 1, 7, 2.0), (0, 2, 9, 2.0)]


def test_empty_table(spark):
    assert nearest_vectors(table(spark, []), F.col("vec_id") % 20 == 0).count() == 0
