"""Benchmark passages in documents, by the q-gram lemma.

If a passage of m characters stands in a text with at most e edits, the two share at least m + 1 - q (e + 1)
q-grams whose places differ by nearly the same amount. So shared q-grams are counted in overlapping diagonal
bands, and only bands that reach this number are aligned, within the band.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import RunCodes, mix, plain_words, text_chunks
from tablewright.llm.storage import stored
from tablewright.sources.versioned import new_work_root

BLOCK_CHARACTERS = 1 << 20
HITS_AT_ONCE = 1 << 21  # shared q-grams that are held at once; a phrase that many passages have makes many
HITS = "doc_id long, text_code long, item_id long, edits int, first_word int, last_word int"


def characters(plain: bytes) -> np.ndarray:
    return np.frombuffer(plain.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), np.uint32)


def plain_characters(texts: Sequence[str]) -> list[np.ndarray]:
    rows = pa.record_batch([pa.array(texts, pa.string())], ["text"])
    found = []
    for chunk in text_chunks(iter([rows])):
        plain, bounds = plain_words(chunk)
        found += [characters(plain[a:b].strip()) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return found


@dataclass
class PassageIndex:
    """The q-grams of some passages: sorted codes with the passage and place of each."""

    items: list[int | None]
    passages: list[np.ndarray]
    edits: np.ndarray
    q: int

    def __post_init__(self) -> None:
        codes = [self.grams(p) for p in self.passages]
        passage = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        place = np.concatenate([np.arange(len(c)) for c in codes]) if codes else passage
        code = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
        order = np.argsort(code)
        self.codes, self.passage, self.place = code[order], passage[order], place[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.codes >> np.uint64(42)] = True
        size = np.array([len(p) for p in self.passages], np.int64)
        self.needed = np.maximum(1, size + 1 - self.q * (self.edits + 1))

    def grams(self, text: np.ndarray) -> np.ndarray:
        return RunCodes(mix(text.astype(np.uint64) + np.uint64(1))).windows(self.q)

    def bands(self, text: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Document, passage, lowest diagonal and width of each band with enough shared q-grams.

        ``text`` holds documents one after the other and ``ends`` where each ends; each has bands of its own.
        """
        codes = self.grams(text)
        at = np.flatnonzero(self.seen[codes >> np.uint64(42)])
        low, high = (np.searchsorted(self.codes, codes[at], side) for side in ("left", "right"))
        at, low, count = (x[high > low] for x in (at, low, high - low))
        shared = np.zeros((3, 0), np.int64)  # key of passage and band, document, number of q-grams
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(count) // HITS_AT_ONCE)) + 1):
            n = count[part]
            place, entry = np.repeat(at[part], n), np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
            passage = self.passage[entry]
            step = 2 * self.edits[passage] + 1
            key = passage * (1 << 40) + (place - self.place[entry] + 2 * step) // step  # diagonals can be a little below 0
            document = np.searchsorted(ends, place)
            both = np.stack([np.concatenate([key, key - 1]), np.tile(document, 2), np.ones(2 * len(key), np.int64)])  # each diagonal is in two bands
            shared = added_up(np.concatenate([shared, both], axis=1))
        passage = shared[0] >> 40
        for i in np.flatnonzero(shared[2] >= self.needed[passage]).tolist():
            step = 2 * int(self.edits[passage[i]]) + 1
            yield int(shared[1, i]), int(passage[i]), (int(shared[0, i] & ((1 << 40) - 1)) - 2) * step, 2 * step


def added_up(counts: np.ndarray) -> np.ndarray:
    """Columns that are equal in the first two rows made one, with the sum of the third."""
    counts = counts[:, np.lexsort(counts[1::-1])]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(counts[:2]) != 0).any(axis=0)])) if counts.size else np.zeros(0, int)
    return np.stack([counts[0, first], counts[1, first], np.add.reduceat(counts[2], first)]) if len(first) else counts


def banded_edits(passage: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Least edits between the passage and any part of the text on the diagonals from ``low`` on, and where that part ends."""
    padded = np.zeros(len(passage) + width, np.uint32)  # 0 equals no character
    first, last = max(0, low), min(len(text), low + len(padded))
    padded[first - low : last - low] = text[first:last]
    steps = np.arange(width)
    cost = np.zeros(width, np.int64)
    for i, character in enumerate(passage):
        change = cost + (padded[i : i + width] != character)
        change[:-1] = np.minimum(change[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(change - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), low + len(passage) + best


def apart(places: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Of places (document, passage, first word, last word, edits) that overlap, keep the one with the fewest edits."""
    kept: list[tuple[int, int, int, int, int]] = []
    for place in places:
        if kept and kept[-1][:2] == place[:2] and place[2] <= kept[-1][3]:
            kept[-1] = min(kept[-1], place, key=lambda x: x[4])
        else:
            kept.append(place)
    return kept


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, q: int = 12, *, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """Return each place where a document has a benchmark text: doc_id, text_code, item_id, edits, first_word, last_word.

    Case, punctuation and white space don't count; besides, up to ``edit_share`` of a passage's characters may
    differ. Null and empty texts have no place, on either side; a passage without an item_id is searched like others.
    ``q`` is smaller for passages too short for it. A document's neighbours don't matter. Repeated rows bring their
    own places; extra columns are ignored.

    The benchmark is read in blocks of about a million characters. Each block is sent to all tasks and takes
    one pass over the documents, whose result is written before the next block is read. So the size of a
    block bounds what a task and the driver hold, whatever the benchmark's size.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_code"), text.alias("text"))

    def search(index: PassageIndex) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                whole = characters(plain_words(chunk)[0])
                ends = np.flatnonzero(whole == 10)
                gaps = np.flatnonzero((whole == 32) | (whole == 10))
                hits = set()
                for row, passage, low, width in index.bands(whole, ends):
                    size, begin = len(index.passages[passage]), int(ends[row - 1]) + 1 if row else 0
                    edits, end = banded_edits(index.passages[passage], whole[begin : ends[row]], low - begin, width)
                    if edits <= index.edits[passage]:
                        word = lambda at, begin=begin: int(np.searchsorted(gaps, begin + at) - np.searchsorted(gaps, begin))
                        hits.add((row, passage, word(max(0, end - size)), word(max(0, min(end, ends[row] - begin) - 1)), edits))
                if hits:
                    row, passage, first, last, edits = zip(*apart(sorted(hits)), strict=True)
                    rest = [index.items[i] for i in passage], edits, first, last
                    ids = chunk.rows.select(["doc_id", "text_code"]).take(pa.array(row))
                    yield pa.record_batch(
                        [*ids.columns, pa.array(rest[0], pa.int64()), *(pa.array(x, pa.int32()) for x in rest[1:])],
                        ["doc_id", "text_code", "item_id", "edits", "first_word", "last_word"],
                    )

        return rows.mapInArrow(find, HITS)

    passages = stored(benchmark.select(F.col(item_column).alias("item_id"), "text").where("text is not null").distinct(), "passages")
    blocks = passages.select(F.ceil(F.sum(F.length("text")) / BLOCK_CHARACTERS)).first()[0] or 0
    found = new_work_root(documents.sparkSession, "passage-places")
    documents.sparkSession.createDataFrame([], HITS).write.parquet(found)
    for number in range(blocks):
        block = passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).toArrow()
        items, plain = block["item_id"].to_pylist(), plain_characters(block["text"].to_pylist())
        budgets = [int(len(p) * edit_share) for p in plain]
        sizes = [min(q, len(p) // (e + 1)) for p, e in zip(plain, budgets)]  # so short that one q-gram survives all edits
        for size in sorted(set(sizes) - {0}):
            own = [i for i, s in enumerate(sizes) if s == size]
            index = PassageIndex([items[i] for i in own], [plain[i] for i in own], np.array([budgets[i] for i in own]), size)
            search(index).write.mode("append").parquet(found)
    return documents.sparkSession.read.schema(HITS).parquet(found)
