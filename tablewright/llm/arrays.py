"""Numpy views of text batches: bytes, words and codes of any run of symbols.

A run of symbols (bytes or words) gets a 64-bit code from prefix sums of ``symbol * R**position``
modulo 2**64, so the code of every window of a text costs a few array operations, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Chunk:
    """Some consecutive rows of a batch: ``rows`` and their UTF-8 bytes; text i is data[offsets[i]:offsets[i+1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def text_chunks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut batches so that each chunk holds about ``size`` bytes of text, or one longer text. Null counts as empty."""
    for batch in batches:
        column = pc.fill_null(batch.column(batch.schema.get_field_index(text)).cast(pa.large_string()), "")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        body = column.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            yield Chunk(batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    x = codes ^ (codes >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(16, int(n).bit_length()))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class RunCodes:
    """Codes of runs of ``symbols``, 64-bit numbers that stand for bytes or words."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = powers(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[: len(symbols)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The code of the window that begins at each position, as far as there are whole windows."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)


def word_spans(chunk: Chunk, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, and where each text's words begin. ``inside``: for each byte value, if it belongs to words."""
    flags = inside[chunk.data]
    before = np.zeros(len(flags) + 1, bool)
    before[1:] = flags
    before[chunk.offsets] = False  # no word crosses from one text to the next
    after = np.zeros(len(flags) + 1, bool)
    after[:-1] = flags
    after[chunk.offsets] = False
    starts = np.flatnonzero(flags & ~before[:-1])
    ends = np.flatnonzero(flags & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, chunk.offsets)


#: Words are whatever stands between ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def word_codes(chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return RunCodes(BYTE_CODES[chunk.data]).of(starts, ends)


def row_of(bounds: np.ndarray) -> np.ndarray:
    """For each item, the text it belongs to, from where each text's items begin."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _letters() -> np.ndarray:
    table = np.full(256, 32, np.uint8)
    for first, last in ((48, 57), (97, 122), (128, 255)):
        table[first : last + 1] = np.arange(first, last + 1)
    table[65:91] = np.arange(97, 123)
    return table


_PLAIN = _letters()


def plain_words(chunk: Chunk) -> tuple[bytes, np.ndarray]:
    """All texts of a chunk with A-Z in lower case, words joined by one space, and a line feed behind each text.

    Words are runs of letters, digits and non-ASCII characters. Also returns where each text begins.
    """
    joined = np.frombuffer(b"\n".join(chunk.text(i) for i in range(len(chunk.rows))) + b"\n", np.uint8)
    ends = chunk.offsets[1:] + np.arange(len(chunk.rows))
    plain = _PLAIN[joined]
    inside = plain != 32
    keep = inside.copy()
    keep[1:] |= inside[:-1]  # the first separator behind each word
    plain[ends], keep[ends] = 10, True
    return plain[keep].tobytes(), np.concatenate([[0], np.cumsum(keep)[ends]])
