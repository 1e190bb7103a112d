"""Removal of byte strings that stand more than once in a corpus, by sorting suffixes with prefix doubling.

Suffixes are ranked by their first bytes. Each round pairs a suffix's rank with that of the bytes that
follow, groups equal pairs, drops suffixes whose pair is unique and ranks the rest anew by twice as many
bytes. Suffixes are taken at anchors only (see ``repeats``): a string of the threshold's length that stands
twice has its anchor at the same place both times, so the other suffixes need no row. What is left when
the rounds near the threshold is compared at the full length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.repeats import WindowKind, covered, joined_back, repeated_starts, runs_of, text_blocks, with_text_code
from tablewright.llm.storage import stored

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def double_prefixes(suffixes: DataFrame) -> DataFrame:
    """Drop suffixes that are unique by their first bytes, then by twice as many.

    ``head`` is the rank by the first bytes and ``next`` that of as many bytes behind them.
    """
    before = None
    for pair in (["head"], ["head", "next"]):
        shared = suffixes.groupBy(*pair).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
        before = suffixes = stored(suffixes.join(shared, pair), "suffixes", replaces=before)
    return suffixes.withColumn("head", F.xxhash64("head", "next")).drop("next")


def remove_repeated_bytes(
    documents: DataFrame, length: int = 200, *, as_text: bool = False, carry: Sequence[str] = (), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Returns doc_id, n_bytes, the removed ``spans`` (byte offsets), the ``kept`` bytes and, as the struct
    ``carried``, the columns named by ``carry`` of every row. With ``as_text``, ``kept`` is a string, without
    the rests of characters that a span cuts in two. Texts
    are compared as UTF-8 and never run into each other. Null and empty texts, and those shorter than
    ``length``, keep what they have. Repeated rows count as separate documents, so each removes the other's
    text. Other columns are ignored.
    """
    kind = WindowKind(length, max(1, length // 8), words=False)
    rows = with_text_code(documents, id_column, text_column, carry)
    found = repeated_starts(
        rows, double_prefixes(text_blocks(rows, kind)), kind,
        mark=F.count(F.lit(1)), merge=F.sum, repeats=lambda mark: mark > 1,
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                sizes, spans, kept = [], [], []
                for text, where in zip(part.column(1), part.column(2), strict=True):
                    data = text.as_buffer().to_pybytes()
                    starts, ends = runs_of(covered(where, len(data), length))
                    sizes.append(len(data))
                    spans.append([{"start": s, "end": e} for s, e in zip(starts, ends, strict=True)])
                    rest = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True))
                    kept.append(rest.decode("utf-8", "ignore") if as_text else rest)
                yield pa.record_batch(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(spans, SPANS), pa.array(kept, pa.string() if as_text else pa.binary()), part.column(3)],
                    ["doc_id", "n_bytes", "spans", "kept", "carried"],
                )

    joined = joined_back(rows, found)
    carried = joined.schema["carried"].dataType.simpleString()
    kept = "string" if as_text else "binary"
    return joined.mapInArrow(remove, f"doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept {kept}, carried {carried}")
