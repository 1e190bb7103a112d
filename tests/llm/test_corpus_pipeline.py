"""The pipeline over a small invented folder of tables: what has to go goes, clean documents stay."""

import random

import pytest

import corpus_pipeline
from tests.llm.texts import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, rng = tmp_path_factory.mktemp("corpus"), random.Random(11)
    languages = {"en": "e", "de": "d", "es": "s", "fr": "f"}
    texts = [(lang, " ".join(letter + w for w in words(rng, 120)).capitalize() + ".") for _ in range(40) for lang, letter in languages.items()]
    junk = [("en", "".join(rng.choice("!#$%&*<>@x ") for _ in range(600))) for _ in range(60)]
    question = "What did the old miller give to the three brothers when they left the valley for good"
    shared = " ".join(words(rng, 80))
    planted = [texts[0], ("en", texts[4][1].replace("e", "E", 1)), ("en", f"{texts[8][1][:300]} {question}?"), ("en", texts[12][1][:400] + shared), ("en", texts[16][1][:400] + shared)]
    rows = [(i, t, lang, "web", len(t)) for i, (lang, t) in enumerate(texts + junk + planted)]
    spark.createDataFrame([*rows, rows[5], (9000, None, None, None, None), (9001, "", "en", "web", 0)], SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < len(texts)), 0) for i in range(0, len(texts) + len(junk), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root), len(texts), len(junk), shared


def test_stages(spark, folder):
    root, clean, junk, shared = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).checkpoint()
        kept[name] = docs.toPandas()
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
    copy, near, leak, *passages = range(clean + junk, clean + junk + 5)
    ids = {name: rows["doc_id"].tolist() for name, rows in kept.items()}
    assert not set(range(clean, clean + junk)) & set(ids["quality"]) and set(range(clean)) <= set(ids["quality"])
    assert {copy, near}.isdisjoint(ids["near_duplicates"]) and ids["near_duplicates"].count(5) == 1 and set(range(clean)) <= set(ids["near_duplicates"])
    texts = kept["repeated_passages"].set_index("doc_id")["text"]
    assert shared[:50] not in texts[passages[0]] and len(texts) == len(ids["near_duplicates"])
    assert leak not in ids["benchmark_leaks"] and set(range(clean)) <= set(ids["benchmark_leaks"])
    assert kept["language_mix"]["rate"].ge(0).all()


def test_unrelated_texts_with_missing_or_repeated_ids_stay(spark):
    rng = random.Random(12)
    texts = [" ".join(words(rng, 60)) for _ in range(30)]
    rows = [(None if i % 3 == 0 else i // 6, t) for i, t in enumerate(texts)]
    copies = [(None, texts[1]), (99, texts[0]), rows[2], rows[3]]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in [*rows, *copies, (None, ""), (None, None)]], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    expected = [(99, texts[0]), *rows[1:], (None, ""), (None, None)]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_empty_documents(spark, folder, tmp_path):
    root = folder[0]
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
