"""How common 64-bit codes are over all documents, kept in fixed space."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from .wordstream import small_batches

_CODES_PER_PART = 4_000_000


class Levels(NamedTuple):
    """The level of a code is the number of bitmaps in which its bit is set.

    Level 1 begins at a count of two, and each further level at four times as many.
    Codes share bits, so some seem more common than they are, never less.
    """

    bitmaps: list[np.ndarray]

    def of(self, codes: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(codes), np.int64)
        for bitmap in self.bitmaps:
            at = (codes >> np.uint64(64 - (8 * len(bitmap) - 1).bit_length())).astype(np.int64)
            levels += (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        return levels


def count_levels(documents: DataFrame, codes_of: Callable[[pa.RecordBatch], np.ndarray], total: int,
                 bits: tuple[int, ...], most_bits: int = 30) -> Levels:
    """Count the codes that ``codes_of`` finds in batches of ``documents``; ``total`` is about how many.

    ``bits`` gives each level's least size as a power of two.  Sizes grow with ``total``, to
    ``most_bits`` (128 MB) for the first level and in proportion for the others.  Codes
    travel as differences in sorted order, about two bytes each after compression.
    """
    grown = max(0, min(most_bits, (total // 8).bit_length()) - bits[0])
    bits = tuple(width + grown for width in bits)
    top = min((total // _CODES_PER_PART).bit_length(), min(bits) - 3)

    def pack(batches):
        for batch in small_batches(batches):
            codes = np.sort(codes_of(batch))
            ends = np.searchsorted(codes >> np.uint64(1), np.arange((1 << top) + 1, dtype=np.uint64) << np.uint64(63 - top))
            rest = ((codes << np.uint64(top)) >> np.uint64(32)).astype(np.uint32)
            parts = np.flatnonzero(np.diff(ends))
            steps = [np.diff(rest[ends[p]:ends[p + 1]], prepend=np.uint32(0)).tobytes() for p in parts]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(steps, pa.binary())], ["part", "steps"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rest = np.sort(np.concatenate([np.cumsum(np.frombuffer(x, np.uint32), dtype=np.uint32) for x in rows["steps"]]))
        begin = np.flatnonzero(np.concatenate([[True], rest[1:] != rest[:-1]]))
        times = np.diff(np.append(begin, len(rest)))
        maps = []
        for level, width in enumerate(bits):
            found = np.zeros(1 << (width - top), np.uint8)
            found[rest[begin][times >= 2 << (2 * level)] >> np.uint32(32 - (width - top))] = 1
            maps.append(np.packbits(found, bitorder="little").tobytes())
        return pd.DataFrame({"part": rows["part"].iloc[:1], "maps": [maps]})

    packed = documents.select("text").mapInArrow(pack, "part int, steps binary")
    bitmaps = [np.zeros(1 << (width - 3), np.uint8) for width in bits]
    for part, maps in packed.groupBy("part").applyInPandas(count, "part int, maps array<binary>").toLocalIterator():
        for bitmap, found in zip(bitmaps, maps):
            bitmap[part * len(found):(part + 1) * len(found)] = np.frombuffer(found, np.uint8)
    return Levels(bitmaps)
