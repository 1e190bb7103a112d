"""License phrases against a plain search of words, and notices with edits."""

import random
import re

import pytest

from tablewright.llm.license_scan import NOTICES, PHRASES, scan_licenses
from tests.llm.texts import ODD, as_table

TEXTS = [
    "Under the MIT License. mit  license; MIT-license smit license mit licenses", "The Apache\nLicense and the GNU General Public License",
    "é mit license é", "mit license", "mit license", "general public mit license general public license", "x" * 5000 + " MIT license",
]


def exact(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(found)) if found[at : at + len(phrase.split())] == phrase.split()]
    return len(found), sorted(places)


def test_phrases(spark):
    rows = list(enumerate(ODD + TEXTS))
    found = {r["doc_id"]: r for r in scan_licenses(as_table(spark, rows)).collect()}
    for i, text in rows:
        assert (found[i]["n_words"], sorted((p["word"], p["label"]) for p in found[i]["places"])) == exact(text), text
        assert 0 <= found[i]["score"] <= 1


@pytest.mark.parametrize("notice", NOTICES)
def test_notice_with_a_wrong_letter_is_found(spark, notice):
    wrong = notice.replace("e", "3", 1)
    rows = [(1, f"Some words, {notice.upper()}."), (2, f"more {wrong} more"), (3, notice[: len(notice) // 2]), (4, "Plain prose about nothing at all.")]
    found = {r["doc_id"]: r for r in scan_licenses(as_table(spark, rows)).collect()}
    assert [(n["label"], n["edits"]) for n in found[1]["notices"]] == [(NOTICES[notice], 0)]
    assert [n["label"] for n in found[2]["notices"]] == [NOTICES[notice]] and found[2]["notices"][0]["edits"] == 1
    assert not found[3]["notices"] and not found[4]["notices"] and found[4]["score"] == 0
    span = found[1]["notices"][0]
    assert span["end"] - span["start"] == len(notice)


def test_neighbours_do_not_matter(spark):
    texts = ["x", "leased under the mit license", "released under", "the mit license", "licensed under the apache license versio 2 0", ""]
    alone = {}
    for i, text in enumerate(texts):
        row = scan_licenses(as_table(spark, [(i, text)])).first()
        alone[i] = (row["notices"], row["score"])
    assert alone[1][0] and alone[4][0] and not alone[2][0]
    for seed in range(4):
        rows = list(enumerate(texts))
        random.Random(seed).shuffle(rows)
        found = scan_licenses(as_table(spark, rows).coalesce(1)).collect()
        assert {r["doc_id"]: (r["notices"], r["score"]) for r in found} == alone


def test_empty_table(spark):
    assert scan_licenses(as_table(spark, [])).count() == 0
