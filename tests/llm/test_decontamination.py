"""Benchmark passages in documents, exact and with edits, against an alignment at every place."""

import random

import numpy as np

from tablewright.llm import decontamination
from tablewright.llm.decontamination import benchmark_passages, plain_characters
from tests.llm.texts import ODD, as_table, words


def least_edits(passage, text):
    """Edits between the passage and the part of the text that is most like it, by the full table."""
    row = np.zeros(len(text) + 1, int)
    for i, character in enumerate(passage, 1):
        new = np.minimum(row[1:] + 1, row[:-1] + (text != character))
        row = np.concatenate([[i], new])
        row = np.minimum.accumulate(row - np.arange(len(row))) + np.arange(len(row))
    return int(row.min())


def test_places_match_full_alignment(spark):
    rng = random.Random(4)
    items = [" ".join(words(rng, n)) for n in (3, 8, 20, 40, 60)] + ["tiny", "", None]
    texts = list(ODD)
    for i in range(60):
        body = words(rng, rng.randrange(0, 150))
        if i % 4:
            leak = list(items[i % 5])
            for _ in range(rng.randrange(0, 9)):
                at = rng.randrange(len(leak))
                leak[at : at + rng.randrange(2)] = rng.choice(["", "z", "Q!"])
            body.insert(rng.randrange(len(body) + 1), "".join(leak).upper() if i % 7 == 0 else "".join(leak))
        texts.append((", " if i % 3 else " ").join(body))
    texts.append("a tiny thing")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_passages(as_table(spark, list(enumerate(texts))), benchmark).collect()}
    plain, passages = plain_characters([t or "" for t in texts]), plain_characters([t or "" for t in items])
    expected = set()
    for item, passage in enumerate(passages):
        budget = int(len(passage) * 0.05)
        expected |= {(i, item) for i, text in enumerate(plain) if len(passage) and len(text) and least_edits(passage, text) <= budget}
    assert found == expected and {item for _, item in found} >= {2, 3, 4, 5}


def test_word_places(spark):
    benchmark = spark.createDataFrame([(1, "Which river runs through the old town of the north?")], "item_id long, text string")
    documents = as_table(spark, [(1, "He asked: which river runs through the OLD town of the north"), (1, None), (2, "nothing here")])
    assert [tuple(r)[2:] for r in benchmark_passages(documents, benchmark).collect()] == [(1, 0, 2, 11)]


def test_neighbouring_documents_are_searched_apart(spark):
    passage = "which river runs through the old town of the north and who built its bridge"
    texts = [f"one {passage[:38]}", f"{passage[38:]} two", passage[:-2], passage[2:], f"{passage[:30]}", "short"]
    benchmark = spark.createDataFrame([(1, passage), (2, "short passages too 9")], "item_id long, text string")
    for seed in range(4):
        rows = list(enumerate([*texts, "a short passages to 9"]))
        random.Random(seed).shuffle(rows)
        documents = as_table(spark, rows).coalesce(1)
        assert sorted((r["doc_id"], r["item_id"]) for r in benchmark_passages(documents, benchmark).collect()) == [(2, 1), (3, 1), (6, 2)]


def test_phrase_that_many_passages_share(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 500)
    items = [f"which of the following statements about number {i * 7919} is right" for i in range(90)]
    found = benchmark_passages(as_table(spark, list(enumerate(items[:9]))), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), edit_share=0.01)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(9)]


def test_passages_without_item_id(spark):
    texts = ["which river runs through the old town", "who built the bridge behind the northern mill", "who sold the mill"]
    benchmark = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (3, texts[0])], "item_id long, text string")
    found = benchmark_passages(as_table(spark, list(enumerate(texts))), benchmark).collect()
    assert sorted(((r["doc_id"], r["item_id"]) for r in found), key=str) == [(0, 3), (0, None), (1, None)]


def test_blocks_are_searched_one_after_the_other(spark, monkeypatch):
    """All blocks are searched, and the result's plan holds none of their indexes."""
    rng = random.Random(7)
    texts = [" ".join(words(rng, 20)) for _ in range(12)]
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 400)
    found = benchmark_passages(as_table(spark, list(enumerate(texts))), spark.createDataFrame(list(enumerate(texts)), "item_id long, text string"))
    assert "MapInArrow" not in found._jdf.queryExecution().toString()
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(12)]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "some passage of a benchmark")], "item_id long, text string")
    assert benchmark_passages(as_table(spark, []), benchmark).count() == 0
    assert benchmark_passages(as_table(spark, [(1, "some passage of a benchmark")]), benchmark.limit(0)).count() == 0
