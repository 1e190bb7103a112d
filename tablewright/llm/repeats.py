"""Windows of a fixed length that stand more than once in a corpus, found without listing every window.

Each text is cut into blocks: neighbouring windows that share an anchor, the place within them whose
first symbols have the smallest code. Equal windows have equal anchors wherever they stand, so

1. a window can only repeat if the symbols at its anchor do (few anchors survive this);
2. if a whole block repeats, so do all its windows;
3. only where blocks with the same anchor differ are they cut into parts of some windows each, at fixed
   distances from the anchor, and parts are judged like blocks: by what all their windows share, then as a
   whole, and window by window where that differs. Each distinct block and part is cut once.

Every step counts or takes a minimum per key, which Spark does before it shuffles, or joins on a key.
A passage that stands in a third of all documents is therefore never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import BYTE_CODES, NOT_SPACE, Chunk, RunCodes, text_chunks, word_codes, word_spans
from tablewright.llm.storage import stored

PLACE = ["doc_id", "text_code", "start", "windows", "anchor"]
BLOCKS = "doc_id long, text_code long, start int, windows int, anchor int, head long, next long, code long"
PARTS = "doc_id long, text_code long, start int, windows int, anchor int, head long, code long, unit long, offset int, mark long"


@dataclass(frozen=True)
class WindowKind:
    """``length`` symbols (words or bytes) a window; anchors are told apart by twice ``step`` symbols."""

    length: int
    step: int
    words: bool

    @property
    def reach(self) -> int:
        """How many places of a window can be its anchor."""
        return self.length - 2 * self.step + 1

    @property
    def part(self) -> int:
        """How many windows a part of a block has, at most."""
        return max(2, self.reach // 10)


def symbols(chunk: Chunk, kind: WindowKind) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the symbols of a chunk, and where each text's symbols begin."""
    if not kind.words:
        return BYTE_CODES[chunk.data], chunk.offsets
    starts, ends, bounds = word_spans(chunk, NOT_SPACE)
    return word_codes(chunk, starts, ends), bounds


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """For each position, the least of the ``width`` values that begin there."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :])


def cut_blocks(codes: np.ndarray, bounds: np.ndarray, kind: WindowKind) -> dict[str, np.ndarray]:
    """The blocks of each text: where they start, how many windows they have, and the codes that name them."""
    places = np.arange(len(codes))
    starts = places[np.repeat(bounds[1:], np.diff(bounds)) - places >= kind.length]
    if not len(starts):
        return {}
    runs = RunCodes(codes)
    order = (runs.windows(kind.step) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(codes) - kind.step + 1, dtype=np.uint64)
    anchors = (sliding_minimum(order, kind.reach)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(bounds, starts, "right") - 1
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(text) != 0)]))
    count = np.diff(np.append(new, len(starts)))
    first, anchor, text = starts[new], anchors[new], text[new]
    middle = anchor + kind.step
    return {
        "text": text, "start": first - bounds[text], "windows": count, "anchor": anchor - first,
        "head": runs.of(anchor, middle), "next": runs.of(middle, middle + kind.step),
        "code": runs.of(first, first + count - 1 + kind.length),
    }


def text_blocks(documents: DataFrame, kind: WindowKind) -> DataFrame:
    """Blocks of every text of ``documents`` (doc_id, text_code, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            if found := cut_blocks(*symbols(chunk, kind), kind):
                rows = chunk.rows.select(["doc_id", "text_code"]).take(pa.array(found["text"]))
                yield pa.record_batch(
                    [*rows.columns, *(pa.array(found[k].astype(np.int32)) for k in PLACE[2:]), *(pa.array(found[k].view(np.int64)) for k in ("head", "next", "code"))],
                    [*PLACE, "head", "next", "code"],
                )

    return documents.select("doc_id", "text_code", "text").mapInArrow(cut, BLOCKS)


def cut_parts(units: DataFrame, documents: DataFrame, kind: WindowKind, size: int) -> DataFrame:
    """Cut blocks or parts (``PLACE``, code, mark) into parts of up to ``size`` windows.

    ``head`` is the code of what all windows of a part share, ``code`` that of the whole part, and ``offset``
    tells where in its ``unit`` the part begins.
    """
    wanted = units.groupBy("doc_id", "text_code").agg(F.collect_list(F.struct("start", "windows", "anchor", "code", "mark")).alias("wanted"))
    # Repeated rows of a document would give the same parts again.
    same = documents.doc_id.eqNullSafe(wanted.doc_id) & (documents.text_code == wanted.text_code)
    texts = documents.join(wanted, same).select(wanted.doc_id, wanted.text_code, "text", "wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            codes, bounds = symbols(chunk, kind)
            runs, lists = RunCodes(codes), chunk.rows.column(3)
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            start, count, anchor, unit, mark = (lists.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(5))
            last, first = anchor // size, (anchor - count + 1) // size  # parts are numbered by their distance before the anchor
            number = last - first + 1
            each = np.repeat(np.arange(len(start)), number)
            part = last[each] - (np.arange(len(each)) - np.repeat(np.cumsum(number) - number, number))
            before, width = anchor[each], count[each]
            low, high = np.maximum(0, before - (part + 1) * size + 1), np.minimum(width - 1, before - part * size)
            at = bounds[row[each]] + start[each]
            whole = runs.of(at + low, at + high + kind.length)
            common = runs.of(at + before - part * size, at + before - (part + 1) * size + 1 + kind.length)
            ids = chunk.rows.select(["doc_id", "text_code"])
            for i in range(0, len(each), 100_000):
                cut = slice(i, i + 100_000)
                numbers = (start[each] + low, high - low + 1, before - low)
                yield pa.record_batch(
                    [*ids.take(pa.array(row[each[cut]])).columns, *(pa.array(x[cut].astype(np.int32)) for x in numbers), *(pa.array(x[cut].view(np.int64)) for x in (common, whole)),
                     pa.array(unit[each[cut]]), pa.array(low[cut].astype(np.int32)), pa.array(mark[each[cut]])],
                    [*PLACE, "head", "code", "unit", "offset", "mark"],
                )

    return texts.mapInArrow(cut, PARTS)


def distinct_units(rows: DataFrame, mark: Column) -> DataFrame:
    """Each distinct block or part once: head, code, mark, the number of rows, and a place where it stands."""
    return rows.groupBy("head", "code").agg(mark.alias("mark"), F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in PLACE])


def shared_runs(units: DataFrame, documents: DataFrame, kind: WindowKind, sizes: Sequence[int], merge: Callable[[str], Column]) -> DataFrame:
    """Runs of windows that distinct ``units`` have in common: unit, offset, windows and their merged mark."""
    differing = units.groupBy("head").agg(F.count(F.lit(1)).alias("units")).where("units > 1").select("head")
    parts = stored(cut_parts(units.join(differing, "head", "left_semi"), documents, kind, sizes[0]), "parts")
    kinds = distinct_units(parts, merge("mark"))
    if len(sizes) > 1:
        kinds = stored(kinds, "distinct-parts")
    shared = kinds.where("n > 1").select("head", "code", F.col("mark").alias("merged"))
    runs = parts.join(shared, ["head", "code"]).select("unit", "offset", "windows", F.col("merged").alias("mark"))
    if len(sizes) > 1:
        inner = shared_runs(kinds, documents, kind, sizes[1:], merge).withColumnsRenamed({"unit": "code", "offset": "further"})
        within = parts.select("unit", "offset", "code").join(inner, "code")
        runs = runs.union(within.select("unit", (F.col("offset") + F.col("further")).alias("offset"), "windows", "mark"))
    return runs


def repeated_starts(
    documents: DataFrame, blocks: DataFrame, kind: WindowKind, *, mark: Column, merge: Callable[[str], Column], repeats: Callable[[Column], Column]
) -> DataFrame:
    """Where the repeated windows of each document start: (doc_id, text_code, found), a list of (start, windows).

    ``blocks`` are those whose anchors repeat. ``mark`` sums up the rows of a block, ``merge`` the marks of
    equal windows, and ``repeats`` tells from a mark (and doc_id) if a window counts as repeated there.
    """
    kinds = stored(distinct_units(blocks, mark), "blocks")
    runs = shared_runs(kinds, documents, kind, [kind.part, 1], merge)
    listed = runs.groupBy("unit").agg(F.collect_set(F.struct("offset", "windows", "mark")).alias("runs"))  # no more than twice the block's windows
    marked = blocks.join(kinds.select("code", "mark"), "code").join(listed.withColumnRenamed("unit", "code"), "code", "left")
    run = lambda start, windows: F.struct(start.cast("int").alias("start"), windows.cast("int").alias("windows"))
    some = F.transform(F.filter("runs", lambda x: repeats(x["mark"])), lambda x: run(F.col("start") + x["offset"], x["windows"]))
    found = F.when(repeats(F.col("mark")), F.array(run(F.col("start"), F.col("windows")))).otherwise(some)
    return (
        marked.select("doc_id", "text_code", found.alias("found")).where(F.size("found") > 0)
        .groupBy("doc_id", "text_code").agg(F.flatten(F.collect_set("found")).alias("found"))
    )


def covered(found: pa.Scalar, size: int, length: int) -> np.ndarray:
    """Which of a text's ``size`` symbols the windows of ``found`` cover."""
    edges = np.zeros(size + 1, np.int64)
    if found.is_valid:
        start, windows = (found.values.field(i).to_numpy() for i in range(2))
        np.add.at(edges, start, 1)
        np.add.at(edges, start + windows - 1 + length, -1)
    return np.cumsum(edges[:-1]) > 0


def runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def with_text_code(documents: DataFrame, id_column: str, text_column: str, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, text, a code of the text and other columns as a struct; id and code name a row also where ids repeat."""
    text = F.coalesce(text_column, F.lit(""))
    carried = F.struct(*carry) if carry else F.struct(F.lit(None).cast("int").alias("none"))
    return documents.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_code"), carried.alias("carried"))


def joined_back(documents: DataFrame, found: DataFrame) -> DataFrame:
    """doc_id, text, found (null where nothing repeats) and carried of every row."""
    same = documents.doc_id.eqNullSafe(found.doc_id) & (documents.text_code == found.text_code)
    return documents.join(found, same, "left").select(documents.doc_id, documents.text, found.found, documents.carried)
