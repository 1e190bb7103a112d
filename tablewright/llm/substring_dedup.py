"""Removal of word passages that an earlier document has, by relative Lempel-Ziv parsing.

The corpus is its own reference: its texts are cut into blocks by content (see ``repeats``), and an index
holds each distinct block with the smallest document that has it. A document is parsed greedily from left
to right; a factor goes on for as long as the following blocks are in the index under a smaller document.
As equal passages are cut at equal places, this finds every reference without trying positions. A factor
need not end where a block does, so the blocks at its boundaries are checked window by window. Factors of
at least one window are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.arrays import NOT_SPACE, text_chunks, word_spans
from tablewright.llm.repeats import WindowKind, covered, joined_back, repeated_starts, runs_of, text_blocks, with_text_code
from tablewright.llm.storage import stored

PARSED = "doc_id long, n_words long, factors array<struct<start: int, end: int>>, kept string"


def remove_copied_passages(documents: DataFrame, length: int = 50, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each word covered by a window of ``length`` words that also starts in a document with a smaller id.

    Words stand between ASCII white space. Returns doc_id, n_words, the removed ``factors`` (word offsets)
    and the ``kept`` words joined by one space, for every row. Null and empty texts have no words. Rows with
    equal ids never remove each other's text; a null id is larger than all others and refers to none.
    Extra columns are ignored.
    """
    kind = WindowKind(length, max(1, length // 12), words=True)
    rows = with_text_code(documents, id_column, text_column)
    blocks = text_blocks(rows, kind)
    shared = blocks.groupBy("head", "next").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    indexed = stored(blocks.join(shared, ["head", "next"]).withColumn("head", F.xxhash64("head", "next")).drop("next"), "reference-blocks")
    found = repeated_starts(
        rows, indexed, kind,
        mark=F.min("doc_id"), merge=F.min, repeats=lambda first: F.coalesce(first < F.col("doc_id"), F.col("doc_id").isNull() & first.isNotNull()),
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            starts, ends, bounds = word_spans(chunk, NOT_SPACE)
            factors, kept = [], []
            for i, where in enumerate(chunk.rows.column(2)):
                first, last = bounds[i], bounds[i + 1]
                copied = covered(where, last - first, length)
                factors.append([{"start": a, "end": b} for a, b in zip(*runs_of(copied), strict=True)])
                data, base = chunk.text(i), chunk.offsets[i]
                own = np.flatnonzero(~copied) + first
                kept.append(b" ".join(data[a:b] for a, b in zip((starts[own] - base).tolist(), (ends[own] - base).tolist(), strict=True)).decode())
            yield pa.record_batch(
                [chunk.rows.column(0), pa.array(np.diff(bounds), pa.int64()), pa.array(factors, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "factors", "kept"],
            )

    return joined_back(rows, found).mapInArrow(parse, PARSED)
