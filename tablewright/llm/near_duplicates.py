"""Groups of near-duplicate documents by ProbMinHash over weighted word shingles.

A document is a weighted set: its shingles of five words, each with the number of times it occurs. Every
shingle sends arrivals to the document's registers, at a rate equal to its weight; a register keeps the
shingle that arrives first. Two documents agree in a register with a chance equal to their probability
Jaccard similarity. Arrivals of a shingle stop as soon as they come later than all that is held.

Bands of registers that agree put documents in a bucket. Buckets are linked by their least member only;
whatever they connect is then compared exactly, in blocks of bounded size, so a link that the similarity
allows isn't lost because two documents met through a third.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import NOT_SPACE, Chunk, RunCodes, mix, row_of, text_chunks, word_codes, word_spans
from tablewright.llm.components import connected_components
from tablewright.llm.storage import stored
from tablewright.operators.matching import possibly_among

BANDS, BAND_ROWS = 40, 8  # finds a pair of similarity 0.8 with a chance of 0.9994
BLOCK = 256


def weighted_shingles(chunk: Chunk, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, code and weight of each distinct shingle; a text with fewer words is one shingle."""
    starts, ends, bounds = word_spans(chunk, NOT_SPACE)
    runs = RunCodes(word_codes(chunk, starts, ends))
    row, place = row_of(bounds), np.arange(len(starts))
    stop = np.minimum(place + words, bounds[1:][row]) if len(row) else place
    whole = (stop - place == words) | (place == bounds[:-1][row]) if len(row) else place.astype(bool)
    row, codes = row[whole], runs.of(place[whole], stop[whole])
    order = np.lexsort((codes, row))
    row, codes = row[order], codes[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (codes[1:] != codes[:-1])])) if len(row) else np.zeros(0, int)
    return row[new], codes[new], np.diff(np.append(new, len(row)))


def first_arrivals(row: np.ndarray, codes: np.ndarray, weights: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """For each text and register, the code of the shingle that arrives first."""
    held = np.full((texts, registers), np.inf)
    owner = np.zeros((texts, registers), np.uint64)
    times = np.zeros(len(codes))
    latest = np.full(texts, np.inf)
    turn = 0
    while len(codes):
        turn += 1
        draw = mix(codes + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        times = times - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights
        register = (mix(draw) % np.uint64(registers)).astype(np.int64)
        sooner = np.flatnonzero(times < held[row, register])
        sooner = sooner[np.argsort(-times[sooner])]  # where several arrive at one register, the first is written last
        held[row[sooner], register[sooner]] = times[sooner]
        owner[row[sooner], register[sooner]] = codes[sooner]
        there = row[np.concatenate([[True], np.diff(row) != 0])]
        latest[there] = held[there].max(axis=1)
        going = times < latest[row]
        row, codes, weights, times = row[going], codes[going], weights[going], times[going]
    return owner


def probability_jaccard(a: dict[int, int], b: dict[int, int]) -> float:
    """Sum over common elements d of 1 / sum over all e of max(a[e] / a[d], b[e] / b[d])."""
    pairs, counts = np.unique(np.array([(a.get(k, 0), b.get(k, 0)) for k in a.keys() | b.keys()], float), axis=0, return_counts=True)
    common = (pairs > 0).all(axis=1)
    ratios = np.maximum(pairs[None, :, 0] / pairs[common, None, 0], pairs[None, :, 1] / pairs[common, None, 1])
    return float((counts[common] / (ratios @ counts)).sum())


def linked(sets: list[tuple[np.ndarray, np.ndarray]], least: float) -> np.ndarray:
    """For each weighted set, the number of the first one that it is connected to by similarities of at least ``least``."""
    n = len(sets)
    row = np.repeat(np.arange(n), [len(c) for c, _ in sets])
    _, column, spread = np.unique(np.concatenate([c for c, _ in sets]), return_inverse=True, return_counts=True)
    weight = np.concatenate([w for _, w in sets]).astype(np.float32)
    total = np.bincount(row, weight, n)
    simple = np.bincount(row, weight > 1, n) == 0
    several = spread[column] > 1  # the others are in one set only
    row, weight = row[several], weight[several]
    column = np.unique(column[several], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column, weight = row[order], column[order], weight[order]
    shared = np.zeros((n, n))  # weight in the first set of what both have
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        table = np.zeros((n, 4096), np.float32)
        table[row[part], column[part] - low] = weight[part]
        shared += table @ (table > 0).astype(np.float32).T
    # No similarity is above the share of either set that is common.
    able = np.minimum(shared / total[:, None], shared.T / total[None, :]) >= least - 1e-9
    plain = shared / (total[:, None] + total[None, :] - shared) >= least - 1e-9
    named: dict[int, dict[int, int]] = {}

    def close(a: int, b: int) -> bool:
        if simple[a] and simple[b]:
            return bool(plain[a, b])
        for i in (a, b):
            if i not in named:
                named[i] = dict(zip(sets[i][0].tolist(), sets[i][1].tolist(), strict=True))
        return probability_jaccard(named[a], named[b]) >= least - 1e-9

    root = np.full(n, -1)
    for first in range(n):
        if root[first] < 0:
            root[first], queue = first, [first]
            while queue:
                a = queue.pop()
                near = [b for b in np.flatnonzero(able[a] & (root < 0)).tolist() if close(a, b)]
                root[near] = first
                queue += near
    return root


def _candidates(rows: DataFrame, words: int) -> DataFrame:
    """Clusters of distinct texts that buckets connect: (node, root), roots included."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            row, codes, weights = weighted_shingles(chunk, words)
            texts = np.unique(row)
            owner = first_arrivals(np.searchsorted(texts, row), codes, weights, len(texts), BANDS * BAND_ROWS)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), BANDS)).copy()
            for i in range(BAND_ROWS):
                bands = mix(bands + owner.reshape(len(texts), BANDS, BAND_ROWS)[:, :, i])
            node = np.repeat(chunk.rows.column(0).to_numpy(zero_copy_only=False)[texts], BANDS)
            yield pa.record_batch([pa.array(bands.view(np.int64).ravel()), pa.array(node, pa.int64())], ["bucket", "node"])

    members = stored(rows.select("node", "text").mapInArrow(sign, "bucket long, node long"), "bands")
    # Written first, so that Spark can deal the members of one large bucket to several tasks; so are other tables per key below.
    heads = stored(members.groupBy("bucket").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last"), "bucket-heads")
    links = members.join(heads, "bucket").where("node <> head").select(F.col("node").alias("a"), F.col("head").alias("b"))
    found = stored(connected_components(links), "clusters")
    return found.union(found.select("root", "root").distinct())


def has_words(text: Column) -> Column:
    """If a text has anything but ASCII white space; null has not."""
    return F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]")


def near_duplicate_groups(documents: DataFrame, least: float = 0.8, words: int = 5, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return doc_id, text_code, group_id and group_code of every row; rows of one group are connected by similarities of at least ``least``.

    ``group_code`` names the group. ``group_id`` is the smallest id in it, which groups have in common where
    ids are missing or repeated. Equal texts are one group. A text without words resembles none, so each such
    row is a group of its own. Repeated rows keep their rows; extra columns are ignored.
    """
    text = F.coalesce(text_column, F.lit(""))
    rows = documents.select(F.col(id_column).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("node"))
    clusters = _candidates(rows, words)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            row, codes, weights = weighted_shingles(chunk, words)
            bounds = np.searchsorted(row, np.arange(len(chunk.rows) + 1))
            cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            yield pa.record_batch([chunk.rows.column(0), chunk.rows.column(1), cut(codes), cut(weights.astype(np.uint32))], ["root", "node", "codes", "weights"])

    texts = stored(rows.groupBy("node").agg(F.min("doc_id").alias("first")), "distinct-texts")
    clustered = stored(texts.join(clusters, "node").select("node", "first", "root"), "clustered-texts")
    one = possibly_among(rows, clustered, "node").join(clustered, "node").where(F.col("doc_id").eqNullSafe(F.col("first")))
    sets = stored(one.select("root", "node", "text").mapInArrow(shingle, "root long, node long, codes binary, weights binary"), "shingles")
    sets = sets.dropDuplicates(["node"])
    parts = stored(sets.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts")), "cluster-sizes")
    dealt = (
        sets.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        if len(block) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        block = block.sort_values("node")
        node = block["node"].to_numpy()
        pairs = zip(block["codes"], block["weights"], strict=True)
        first = linked([(np.frombuffer(c, np.uint64), np.frombuffer(w, np.uint32)) for c, w in pairs], least)
        return pd.DataFrame({"a": node, "b": node[first]}).query("a != b")

    links = dealt.groupBy("root", "low", "high").applyInPandas(compare, "a long, b long")
    groups = connected_components(links)
    classes = texts.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = classes.groupBy("root").agg(F.min("first").alias("group_id"))
    named = classes.join(smallest, "root").select("node", "root", "group_id")
    own = F.when(~has_words(F.col("text")), F.monotonically_increasing_id())
    return (
        rows.select("doc_id", "node", own.alias("own")).join(named, "node")
        .select(
            "doc_id", F.col("node").alias("text_code"), F.when(F.col("own").isNotNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
            F.coalesce("own", "root").alias("group_code"),
        )
    )
