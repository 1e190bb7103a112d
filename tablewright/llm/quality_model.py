"""A document quality classifier that can be read: a generalised additive model with pairwise interactions.

A text is described by some measures of its characters, words and repetition. Each measure is cut into bins,
and the model holds one table of log-odds per measure and per chosen pair of measures. The tables are
learned by boosting shallow trees, one measure after the other in cycles, and each tree is added to its
table. A score is then the sum of one entry of each table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import NOT_SPACE, Chunk, RunCodes, row_of, text_chunks, word_codes, word_spans

MEASURES = [
    "log_bytes", "log_words", "word_length", "upper", "digit", "punctuation", "symbol", "non_ascii", "line_feed",
    "distinct_words", "repeated_words", "distinct_triples", "sentence_length", "odd_endings",
]
SAMPLE = 20_000
BINS = 32


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_UPPER, _DIGIT = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789")
_PUNCTUATION, _SYMBOL, _STOP = _bytes(".,;:?'\"()-"), _bytes("!#$%&*+/<=>@[\\]^_`{|}~"), _bytes(".?!")
_OTHER = np.arange(256) > 127


def measures(chunk: Chunk) -> np.ndarray:
    """One row of ``MEASURES`` per text; all but the first two are shares or means, 0 where there is nothing to share."""
    n, data = len(chunk.rows), chunk.data
    size = np.diff(chunk.offsets)

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[chunk.offsets])

    starts, ends, bounds = word_spans(chunk, NOT_SPACE)
    words, row = np.diff(bounds), row_of(bounds)
    codes = word_codes(chunk, starts, ends)

    def distinct(codes: np.ndarray, row: np.ndarray) -> np.ndarray:
        order = np.lexsort((codes, row))
        codes, row = codes[order], row[order]
        return np.bincount(row[np.concatenate([[True], (np.diff(row) != 0) | (codes[1:] != codes[:-1])])] if len(row) else row, minlength=n)

    after = np.flatnonzero((row[1:] == row[:-1]) & (codes[1:] == codes[:-1]))
    triples = np.flatnonzero(row[2:] == row[:-2])
    odd = _SYMBOL[data[ends - 1]] if len(ends) else np.zeros(0, bool)
    share = lambda part, whole: part / np.maximum(1, whole)
    return np.column_stack([
        np.log1p(size), np.log1p(words), share(np.bincount(row, ends - starts, n), words),
        *(share(count(t), size) for t in (_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _OTHER, _bytes("\n"))),
        share(distinct(codes, row), words), share(np.bincount(row[after], minlength=n), words),
        share(distinct(RunCodes(codes).of(triples, triples + 3), row[triples]), np.maximum(0, words - 2)),
        share(words, count(_STOP)), share(np.bincount(row, odd, n), words),
    ])


@dataclass
class AdditiveModel:
    """``edges`` cut the measures into bins; ``tables`` holds log-odds by one measure (i,) or by a pair (i, j)."""

    edges: list[np.ndarray]
    start: float
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, values[:, i], "right") for i, e in enumerate(self.edges)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of measures."""
        bins, total = self.bins(values), np.full(len(values), self.start)
        for key, table in self.tables.items():
            total += table[tuple(bins[:, i] for i in key)]
        return 1 / (1 + np.exp(-total))


def _gains(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """What each cut of the last axis gains."""
    left, heavy = np.cumsum(slope, axis=-1), np.cumsum(weight, axis=-1)
    right, light = left[..., -1:] - left, heavy[..., -1:] - heavy
    return (left**2 / (heavy + 1) + right**2 / (light + 1))[..., :-1]


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of two levels as a table: bins, or rows and then columns of a pair's bins, are cut where it helps most."""
    table = np.zeros(slope.shape)
    if slope.ndim == 1:
        cut = int(_gains(slope, weight).argmax()) + 1
    else:  # the cut of rows that leaves the best cuts of columns on both its sides
        s, w = np.cumsum(slope, axis=0), np.cumsum(weight, axis=0)
        cut = int((_gains(s[:-1], w[:-1]).max(axis=-1) + _gains(s[-1] - s[:-1], w[-1] - w[:-1]).max(axis=-1)).argmax()) + 1
    for half in (slice(0, cut), slice(cut, None)):
        s, w = (x[half] if x.ndim == 1 else x[half].sum(axis=0) for x in (slope, weight))
        inner = int(_gains(s, w).argmax()) + 1 if len(s) > 1 else len(s)
        for part in (slice(0, inner), slice(inner, None)):
            value = s[part].sum() / (w[part].sum() + 1)
            if slope.ndim == 1:
                table[half][part] = value
            else:
                table[half, part] = value
    return table


def fit_additive_model(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Boost the measures' tables in cycles, then those of the pairs that explain most of what is left."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    mean = min(max(labels.mean(), 0.001), 0.999) if len(labels) else 0.5
    model = AdditiveModel([np.unique(np.quantile(c, quantiles)) if len(c) else np.zeros(0) for c in values.T], float(np.log(mean / (1 - mean))))
    bins, total = model.bins(values), np.full(len(values), model.start)

    def gradient(key: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        shape = tuple(len(model.edges[i]) + 1 for i in key)
        chance = 1 / (1 + np.exp(-total))
        flat = np.ravel_multi_index(tuple(bins[:, i] for i in key), shape)
        return tuple(np.bincount(flat, x, int(np.prod(shape))).reshape(shape) for x in (labels - chance, chance * (1 - chance)))

    def boost(keys: list[tuple[int, ...]]) -> None:
        for _ in range(rounds):
            for key in keys:
                slope, weight = gradient(key)
                step = rate * np.clip(_tree(slope, weight), -4, 4)
                model.tables[key] = model.tables.get(key, 0) + step
                total[:] += step[tuple(bins[:, i] for i in key)]

    useful = [i for i, e in enumerate(model.edges) if len(e)]
    if len(np.unique(labels)) > 1:
        boost([(i,) for i in useful])

        def gain(key: tuple[int, int]) -> float:
            slope, weight = gradient(key)
            return float((slope * _tree(slope, weight)).sum())

        boost(sorted(combinations(useful, 2), key=gain, reverse=True)[:pairs])
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Fit the model to the text of labelled rows: ``labels`` has doc_id and quality (0 or 1), one label for an id.

    At most ``sample`` labels are used, picked by a hash of the id, so their ids can be sent to all tasks and
    their measures to the driver. Where rows have a labelled id in common, the text with the smallest hash
    stands for it. Rows without an id, label or document are skipped; ids with two different labels count as
    the higher one. Without labels of both kinds, all texts get the same score.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            table = pa.array(list(measures(chunk)), pa.list_(pa.float64()))
            yield pa.record_batch([*chunk.rows.columns[:3], table], ["doc_id", "quality", "text_code", "measures"])

    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", F.xxhash64("text").alias("text_code"), "text")
    measured = texts.mapInArrow(measure, "doc_id long, quality double, text_code long, measures array<double>")
    one = measured.groupBy("doc_id").agg(F.min_by(F.struct("quality", "measures"), "text_code").alias("row"))
    found = one.select("doc_id", "row.*").toPandas().sort_values("doc_id")
    values = np.stack(found["measures"]) if len(found) else np.zeros((0, len(MEASURES)))
    return fit_additive_model(values, found["quality"].to_numpy())


def quality_scorer(model: AdditiveModel) -> Callable:
    """A column function that scores texts; null counts as empty."""

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        rows = pa.record_batch([text], ["text"])
        return pa.array(np.concatenate([model.score(measures(chunk)) for chunk in text_chunks(iter([rows]))] or [np.zeros(0)]))

    return score
