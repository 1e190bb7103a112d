"""Tokens per document, from the pieces of each distinct pre-token.

A byte-level BPE tokenizer first splits a text into pre-tokens and then merges each of them on its own,
so a text has as many tokens as its pre-tokens together. Natural text repeats its pre-tokens: the merges
run once for each distinct one, and a join carries the counts to the documents.

A row for each document and pre-token would be larger than the texts. So some megabytes of documents make a
block, whose rows are packed: the distinct pre-tokens, dealt to buckets by a checksum, and for each document
how often it has which of them. A bucket holds all equal pre-tokens of the corpus.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.arrays import text_chunks
from tablewright.llm.storage import stored

BLOCK_BYTES = 8 << 20
#: The byte-level split pattern that the tokenizer files use.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_token_counts(text: str, specials: regex.Pattern | None, find=regex.compile(PRE_TOKEN).findall) -> Counter:
    """How often each pre-token stands in a text. Special strings are pre-tokens of their own."""
    if specials is None or not specials.search(text):
        return Counter(find(text))
    counts: Counter = Counter(specials.findall(text))
    for part in specials.split(text):
        counts.update(find(part))
    return counts


def pack(numbers: np.ndarray) -> bytes:
    """Compress whole numbers from 0 on; small ones take little space."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def count_tokens(documents: DataFrame, definition: str, limit: int = 512, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return id, n_bytes, n_tokens and over_limit (n_tokens > ``limit``) of every row.

    ``definition`` is the JSON of a byte-level BPE tokenizer. Null and empty texts have 0 tokens. Repeated
    rows each keep their row; extra columns are ignored.
    """
    special = [t.content for t in load_tokenizer(definition).get_added_tokens_decoder().values()]
    pattern = "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        specials = regex.compile(pattern) if pattern else None
        for number, chunk in enumerate(text_chunks(batches, size=BLOCK_BYTES)):
            block = (TaskContext.get().partitionId() << 32) + number
            found = [pre_token_counts(chunk.text(i).decode(), specials) for i in range(len(chunk.rows))]
            dealt: dict[int, list[str]] = {}
            for token in set().union(*found):
                dealt.setdefault(zlib.crc32(token.encode()) % buckets, []).append(token)
            names = sorted(dealt)
            place = {token: i for i, token in enumerate(token for b in names for token in dealt[b])}
            keys = np.concatenate([np.fromiter(map(place.__getitem__, c), np.int64, len(c)) + i * len(place) for i, c in enumerate(found)])
            counts = np.concatenate([np.fromiter(c.values(), np.int64, len(c)) for c in found])
            order = np.argsort(keys)
            ids = pa.ListArray.from_arrays(pa.array([0, len(chunk.rows)], pa.int32()), chunk.rows.column(0))
            packed = [np.diff(chunk.offsets), np.diff(keys[order], prepend=0), counts[order]]
            none = [None] * len(names)
            yield pa.record_batch(
                [pa.array([block] * (1 + len(names))), pa.array([None, *names], pa.int32()), pa.array([None, *(zstandard.compress(json.dumps(dealt[b], ensure_ascii=False).encode()) for b in names)], pa.binary()),
                 pa.concat_arrays([ids, pa.nulls(len(names), ids.type)]), *(pa.array([pack(x), *none], pa.binary()) for x in packed)],
                ["block", "bucket", "pre_tokens", "ids", "sizes", "places", "counts"],
            )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = load_tokenizer(definition), {}
        for batch in batches:
            found = []
            for packed in batch.column(2).to_pylist():
                tokens = json.loads(zstandard.decompress(packed))
                new = [t for t in tokens if t not in known]
                known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
                found.append(pack(np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["block", "bucket", "pieces"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, *packed, found = (batch.column(k)[i] for k in range(5))
                sizes, places, counts = (unpack(x.as_py()) for x in packed)
                each = np.concatenate([unpack(x["pieces"]) for x in found.as_py() or []] or [np.zeros(0, np.int64)])
                text, place = np.divmod(np.cumsum(places), max(1, len(each)))
                tokens = np.bincount(text, each[place] * counts, len(sizes)).astype(np.int64)
                yield pa.record_batch([ids.values, pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)], [id_column, "n_bytes", "n_tokens", "over_limit"])

    stated = f"block long, bucket int, pre_tokens binary, ids array<{kind}>, sizes binary, places binary, counts binary"
    shares = stored(rows.mapInArrow(frequencies, stated), "pre-tokens")
    dealt = shares.where("bucket is not null").select("block", "bucket", "pre_tokens").repartition("bucket")
    # a block has as many rows here as there are buckets, at most
    sizes = dealt.mapInArrow(pieces, "block long, bucket int, pieces binary").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "pieces"))).alias("pieces"))
    blocks = shares.where("bucket is null").join(sizes, "block", "left").select("ids", "sizes", "places", "counts", "pieces")
    return blocks.mapInArrow(total, f"{id_column} {kind}, n_bytes long, n_tokens long, over_limit boolean")
