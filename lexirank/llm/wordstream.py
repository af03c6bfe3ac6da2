"""Words of many texts at once, as arrays of 64-bit word codes.

A batch of texts is one run of UTF-8 bytes.  Words are maximal runs of bytes
that are no separators, and each gets a code: a polynomial hash of its bytes,
mixed so that every bit depends on every byte.  Codes of equal words are equal;
codes of different words differ but for a chance of about one in 2**64 a pair.
All steps are array operations, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte but digits and letters.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_BLOCK_BYTES = 4 << 20


class Words(NamedTuple):
    """Words of consecutive texts: codes[first[i]:first[i + 1]] are those of text i."""

    codes: np.ndarray
    first: np.ndarray
    #: Byte position of each word's first byte in ``data``.
    starts: np.ndarray
    data: np.ndarray
    #: Byte position where each text begins, and the end of the last.
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values: a bijection whose output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown as needed."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            for i, base in enumerate(self.bases):
                steps = np.full(max(n, 1 << 16), base, np.uint64)
                steps[0] = 1
                self.tables[i] = np.multiply.accumulate(steps)
        return self.tables[0][:n], self.tables[1][:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def _byte_values(separators: bytes, fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


def split_words(data: np.ndarray, offsets: np.ndarray, separators: bytes, fold_case: bool) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]`` (UTF-8 bytes)."""
    if not len(data):
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), np.empty(0, np.int64), data, offsets)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][offsets[:-1] < len(data)]
    begins[at] = inside[at]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), first, starts, data, offsets)
    powers, inverse = _BYTE_POWERS.upto(len(data))
    values = _byte_values(separators, fold_case)[data]
    values *= powers
    codes = mix(np.add.reduceat(values, starts) * inverse[starts])
    return Words(codes, first, starts, data, offsets)


def word_beginnings(words: Words, separators: bytes, fold_case: bool, sizes: range):
    """Codes of the words' first bytes: for each size, the words that are longer, and their codes."""
    values = _byte_values(separators, fold_case)[words.data]
    lengths = np.add.reduceat((values != 0).astype(np.int64), words.starts) if len(words.starts) else words.starts
    powers, inverse = _BYTE_POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    for size in sizes:
        longer = np.flatnonzero(lengths > size)
        at = words.starts[longer]
        yield longer, mix((sums[at + size] - sums[at]) * inverse[at] + np.uint64(size))


def windows(codes: np.ndarray, n: int) -> np.ndarray:
    """A code for each run of ``n`` consecutive words; runs may cross texts."""
    if len(codes) < n:
        return np.empty(0, np.uint64)
    powers, inverse = _WORD_POWERS.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:-1], out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * inverse[:len(codes) - n + 1])


def text_blocks(column: pa.Array, block_bytes: int = _BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column (null: empty) into blocks of whole texts of about ``block_bytes``.

    Yields first row, row after the last, the bytes and the texts' offsets in them.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, stop, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def small_batches(batches: Iterator[pa.RecordBatch], most_bytes: int = 12 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have at most ``most_bytes``, or one row."""
    for batch in batches:
        for row, stop, _, _ in text_blocks(batch.column("text"), most_bytes):
            yield batch.slice(row, stop - row)


def word_blocks(column: pa.Array, separators: bytes, fold_case: bool) -> Iterator[tuple[int, int, Words]]:
    """``split_words`` over ``text_blocks``."""
    for row, stop, data, offsets in text_blocks(column):
        yield row, stop, split_words(data, offsets, separators, fold_case)
