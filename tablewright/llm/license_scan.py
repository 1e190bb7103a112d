"""License notices in texts, also where a few characters differ.

A notice that stands in a text with at most k edits has, if it is split in k + 1 parts, one part without any
edit. The parts are searched as they are, which is fast; only around the places found does the regex library
match the whole notice with bounded errors. Exact phrases are found on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import plain_words, text_chunks

#: Phrases that name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices as they are usually written, in plain words, and their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license version": "gpl",
    "redistribution and use in source and binary forms": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by": "cc",
    "licensed under a creative commons attribution": "cc",
    "this work is dedicated to the public domain": "public domain",
}
CHARACTERS_PER_EDIT = 14

FOUND = (
    "doc_id long, n_words long, places array<struct<label: string, word: int>>, "
    "notices array<struct<label: string, start: int, end: int, edits: int>>, score double"
)


@dataclass(frozen=True)
class Notice:
    text: bytes
    label: str
    edits: int
    seeds: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern

    @classmethod
    def of(cls, text: str, label: str) -> Notice:
        data, edits = text.encode(), len(text) // CHARACTERS_PER_EDIT
        cuts = [len(data) * i // (edits + 1) for i in range(edits + 2)]
        seeds = tuple((a, data[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))
        return cls(data, label, edits, seeds, regex.compile(b"(?b)(?:%s){e<=%d}" % (regex.escape(data), edits)))


def places_of(part: bytes, text: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def fuzzy_matches(notice: Notice, text: bytes) -> Iterator[tuple[int, int, int]]:
    """Start, end and edits of each place where the notice stands. Texts are lines; each is searched for itself."""
    near = sorted({(at - offset, at) for offset, seed in notice.seeds for at in places_of(seed, text)})
    done = 0
    for start, at in near:
        low = max(done, start - notice.edits, text.rfind(b"\n", 0, at) + 1)
        high = min(start + len(notice.text) + notice.edits, text.find(b"\n", at))
        if low < high and (found := notice.pattern.search(text, low, high)):
            yield found.start(), found.end(), sum(found.fuzzy_counts)
            done = found.end()


def scan_licenses(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return doc_id, n_words, places, notices and score of every row.

    ``places`` are those where a phrase stands word for word (label and first word, from 0), ``notices`` those
    where a notice stands with few edits (offsets in the plain words of the text). The score is the best
    share of a notice that is right: 1 for an exact phrase, 0 if nothing was found. Null and empty texts have
    no words. Repeated rows keep their rows; extra columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = [Notice.of(*x) for x in NOTICES.items()]
        for chunk in text_chunks(batches):
            text, bounds = plain_words(chunk)
            data = np.frombuffer(text, np.uint8)
            inside = data > 32
            words = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
            first = np.searchsorted(words, bounds)
            n = len(chunk.rows)
            places: list[list[dict]] = [[] for _ in range(n)]
            found: list[list[dict]] = [[] for _ in range(n)]
            score = [0.0] * n
            row_at = lambda at: int(np.searchsorted(bounds, at, "right")) - 1
            for phrase, label in PHRASES.items():
                part = phrase.encode()
                for at in places_of(part, text):
                    if (at == 0 or text[at - 1] <= 32) and text[at + len(part)] <= 32:
                        row = row_at(at)
                        places[row].append({"label": label, "word": int(np.searchsorted(words, at) - first[row])})
                        score[row] = 1.0
            for notice in notices:
                for start, end, edits in fuzzy_matches(notice, text):
                    row = row_at(start)
                    found[row].append({"label": notice.label, "start": start - int(bounds[row]), "end": end - int(bounds[row]), "edits": edits})
                    score[row] = max(score[row], 1 - edits / len(notice.text))
            kinds = [pa.list_(pa.struct([("label", pa.string()), *((k, pa.int32()) for k in names)])) for names in (["word"], ["start", "end", "edits"])]
            yield pa.record_batch(
                [chunk.rows.column(0), pa.array(np.diff(first), pa.int64()), pa.array(places, kinds[0]), pa.array(found, kinds[1]), pa.array(score)],
                ["doc_id", "n_words", "places", "notices", "score"],
            )

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(scan, FOUND)
