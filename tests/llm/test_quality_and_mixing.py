"""The quality model by its accuracy on texts it hasn't seen; the mix by what the rates add up to."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.mixing import mix_to_targets
from tablewright.llm.quality_model import fit_additive_model, learn_quality, quality_scorer
from tests.llm.texts import ODD, as_table, words

TARGETS = {"north": 0.6, "south": 0.3, "west": 0.1}


def test_pairs_explain_what_single_measures_cannot():
    rng = np.random.default_rng(3)
    values = rng.random((4000, 14))
    labels = ((values[:, 2] > 0.5) != (values[:, 5] > 0.5)).astype(float)
    model = fit_additive_model(values[:3000], labels[:3000], rounds=40)
    assert ((model.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    rows = []
    for i in range(400):
        good = " ".join(words(rng, 60)).capitalize() + "."
        rows.append((i, good if i % 2 else "".join(rng.choice("!#$%&*<>@x ") for _ in range(300))))
    documents = as_table(spark, rows + [(1000 + i, t) for i, t in enumerate(ODD)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None), (9999, 0)], "doc_id long, quality int")
    score = quality_scorer(learn_quality(documents, labels))
    found = {r[0]: r[1] for r in documents.select("doc_id", score("text")).collect()}
    assert len(found) == 400 + len(ODD) and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[i] > 0.5) == i % 2 for i in range(200, 400)]) > 0.97


def test_each_labelled_id_counts_once(spark):
    """An id that most rows have weighs no more than any other."""
    rng = random.Random(10)
    rows = [(i, " ".join(words(rng, 20))) for i in range(20)] + [(3, " ".join(words(rng, 20))) for _ in range(100)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    assert learn_quality(as_table(spark, rows), labels).start == pytest.approx(0)


def test_quality_without_labels(spark):
    documents = as_table(spark, [(1, "a b"), (2, None)])
    score = quality_scorer(learn_quality(documents, spark.createDataFrame([], "doc_id long, quality int")))
    assert {r[0] for r in documents.select(score("text")).collect()} == {0.5}
    assert documents.limit(0).select(score("text")).count() == 0


def domain_rows(n=300):
    rng = random.Random(8)
    return [(i, " ".join(f"{d}{rng.randrange(50)}" for _ in range(rng.randrange(5, 200)))) for i, d in zip(range(n), [*TARGETS, "north"] * n, strict=False)]


def labelled(spark, rows):
    return spark.createDataFrame([(i, t, t.rstrip("0123456789").split()[0].rstrip("0123456789")) for i, t in rows], "doc_id long, text string, domain string")


def test_rates_reach_the_targets(spark):
    rows = domain_rows()
    found = mix_to_targets(as_table(spark, rows + [(1000 + i, t) for i, t in enumerate(ODD)]), labelled(spark, rows[:100]), TARGETS)
    assert found.count() == len(rows) + len(ODD) and found.where("rate is null or rate < 0").count() == 0
    sums = found.select(*[F.sum(F.col("rate") * F.col("n_tokens") * F.col("shares")[d]).alias(d) for d in TARGETS], F.sum("n_tokens").alias("all")).first()
    for domain, share in TARGETS.items():
        assert sums[domain] == pytest.approx(share * sums["all"], rel=0.01)


def test_a_target_without_documents_is_named(spark):
    rows = domain_rows(60)
    found = mix_to_targets(as_table(spark, rows), labelled(spark, rows), {**TARGETS, "nowhere": 0.2})
    assert found.count() == 60 and all("nowhere" in r["missed"] for r in found.select("missed").collect())
    assert {tuple(r["missed"]) for r in mix_to_targets(as_table(spark, rows), labelled(spark, rows), TARGETS).select("missed").collect()} == {()}


def test_empty_mix(spark):
    assert mix_to_targets(as_table(spark, []), labelled(spark, domain_rows(8)), TARGETS).count() == 0
    assert mix_to_targets(as_table(spark, [(1, None)]), labelled(spark, domain_rows(8)).limit(0), TARGETS).count() == 1
