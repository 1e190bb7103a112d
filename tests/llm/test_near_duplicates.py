"""Near-duplicate groups against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewright.llm.arrays import text_chunks
from tablewright.llm.near_duplicates import first_arrivals, near_duplicate_groups, possibly_among, weighted_shingles
from tests.llm.texts import ODD, as_table, words


def shingles(text, size=5):
    found = (text or "").split()
    return Counter(tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))) if found else Counter()


def similarity(a, b):
    """The chance that the first arrival of both sets, with the weights as rates, is the same element."""
    return sum(1 / sum(max(a[e] / a[d], b[e] / b[d]) for e in a | b) for d in a if d in b)


def groups(rows, least=0.8):
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and top(a) != top(b) and similarity(sets[a], sets[b]) >= least:
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {rows[i][0]: rows[top(i)][0] for i in range(len(rows))}


def near_copies(seed=3):
    rng = random.Random(seed)
    texts = [t for t in ODD if t is None or "<" not in t]
    for _ in range(12):
        text = words(rng, rng.choice([4, 30, 80, 300]))
        for _ in range(rng.randrange(1, 8)):
            copy = list(text)
            for _ in range(rng.choice([0, 0, 1, 2, len(text) // 25])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    many = words(rng, 40)
    texts += [" ".join(many + ["again"] * i) for i in range(12)]
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [3, 4])
def test_groups_match_all_pairs(spark, seed):
    rows = near_copies(seed)
    found = near_duplicate_groups(as_table(spark, rows))
    assert {r["doc_id"]: r["group_id"] for r in found.collect()} == groups(rows)


def test_large_group_spans_blocks(spark):
    """Several hundred near copies of one text, more than one block holds, are one group."""
    rng = random.Random(1)
    text = words(rng, 120)
    rows = [(i, " ".join([*text[: i % 110], f"x{i}", *text[i % 110 + 1 :]])) for i in range(700)]
    assert {r["group_id"] for r in near_duplicate_groups(as_table(spark, rows)).collect()} == {0}


def test_repeated_rows_and_missing_ids(spark):
    text = "one two three four five six seven"
    found = near_duplicate_groups(as_table(spark, [(4, text), (4, text), (None, text), (9, ""), (8, None)])).collect()
    assert sorted((r["doc_id"] or 0, r["group_id"]) for r in found) == [(0, 4), (4, 4), (4, 4), (8, 8), (9, 9)]


def test_unrelated_texts_with_the_same_id_are_different_groups(spark):
    rng = random.Random(9)
    texts = [" ".join(words(rng, 40)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (6, texts[4]), (None, texts[4] + " more"), (None, ""), (None, "")]
    found = near_duplicate_groups(as_table(spark, rows)).collect()
    assert len(found) == 8 and len({r["group_code"] for r in found}) == 7
    assert len({r["group_code"] for r in found if r["group_id"] == 6}) == 1


def test_empty_table(spark):
    assert near_duplicate_groups(as_table(spark, [])).count() == 0


def test_registers_agree_as_often_as_the_similarity_says():
    rng = random.Random(2)
    base = words(rng, 150) * 2
    other = base[:220] + words(rng, 60)
    rows = pa.record_batch([pa.array([" ".join(base), " ".join(other)])], ["text"])
    row, codes, weights = weighted_shingles(next(text_chunks(iter([rows]))), 5)
    owner = first_arrivals(row, codes, weights, 2, 20_000)
    expected = similarity(shingles(" ".join(base)), shingles(" ".join(other)))
    assert float(np.mean(owner[0] == owner[1])) == pytest.approx(expected, abs=0.02)


def test_rows_without_a_partner_stay_where_they_are(spark):
    rows = spark.range(20000).select("id", F.xxhash64("id").alias("node"))
    kept = {r["id"] for r in possibly_among(rows, rows.where("id % 10 = 0").select("node"), "node").collect()}
    assert set(range(0, 20000, 10)) <= kept and len(kept) < 2100
