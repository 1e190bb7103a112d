"""Removal of repeated bytes and of copied word passages against plain loops over every window."""

import re
from collections import Counter

import pytest

from tablewright.llm.substring_dedup import remove_copied_passages
from tablewright.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.texts import as_table, corpus


def without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    kept = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept.append(bytes(c for c, g in zip(d, gone, strict=True) if not g))
    return kept


def without_copies(rows, length):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, found in split:
        for at in range(len(found) - length + 1):
            key = tuple(found[at : at + length])
            first[key] = min(i, first.get(key, i))
    kept = {}
    for i, found in split:
        gone = set()
        for at in range(len(found) - length + 1):
            if first[tuple(found[at : at + length])] < i:
                gone.update(range(at, at + length))
        kept[i] = " ".join(w for at, w in enumerate(found) if at not in gone)
    return kept


@pytest.mark.parametrize("length", [40, 200])
def test_repeated_bytes(spark, length):
    rows = corpus()
    found = {r["doc_id"]: r for r in remove_repeated_bytes(as_table(spark, rows), length).collect()}
    expected = without_repeats([t for _, t in rows], length)
    assert len(found) == len(rows)
    assert [bytes(found[i]["kept"]) for i, _ in rows] == expected
    for i, text in rows:
        size = len((text or "").encode())
        assert found[i]["n_bytes"] == size
        assert sum(s["end"] - s["start"] for s in found[i]["spans"]) == size - len(found[i]["kept"])


def test_repeated_rows_remove_each_other(spark):
    text = " ".join(map(str, range(200)))
    found = remove_repeated_bytes(as_table(spark, [(1, text), (1, text), (None, text), (None, "short")])).collect()
    assert sorted(bytes(r["kept"]) for r in found) == [b"", b"", b"", b"short"]


def test_kept_text_and_carried_columns(spark):
    shared = "é" * 150
    rows = [(1, "a" + shared), (2, "bc" + shared), (3, None)]
    found = remove_repeated_bytes(as_table(spark, rows), as_text=True, carry=["node", "found"]).collect()
    assert {r["doc_id"]: r["kept"] for r in found} == {1: "a", 2: "bc", 3: ""}
    assert {tuple(r["carried"]) for r in found} == {("n", 1)}


@pytest.mark.parametrize("length", [12, 50])
def test_copied_passages(spark, length):
    rows = corpus(9)
    found = {r["doc_id"]: r for r in remove_copied_passages(as_table(spark, rows), length).collect()}
    assert {i: r["kept"] for i, r in found.items()} == without_copies(rows, length)


def test_copies_with_equal_or_missing_ids(spark):
    text = " ".join(map(str, range(100)))
    found = remove_copied_passages(as_table(spark, [(5, text), (5, text), (7, text), (None, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["kept"] == text) for r in found) == [(0, False), (5, True), (5, True), (7, False)]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_copied_passages])
def test_empty_table(spark, operator):
    assert operator(as_table(spark, [])).count() == 0
