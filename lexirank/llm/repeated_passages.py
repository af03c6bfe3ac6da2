"""Remove passages that stand in more than one place, by hashes of 35-word windows.

A window that occurs twice is a passage that repeats; longer repeats are chains of such
windows.  No suffix tree is built.

Documents are taken in small blocks.  A block sends each of its windows once, as a hash,
to the part that the hash belongs to.  There, equal hashes of different blocks meet, and
the block gets one bit back for each: does it stand elsewhere?  Parts have about the same
size whatever repeats, their number grows with the input, and nothing passes the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import saved, whole_text, without
from .wordstream import WHITE_SPACE, mix, windows, word_blocks

_HASHES_PER_PART = 4_000_000
_ROWS_PER_BLOCK = 128


class _Windows:
    """Windows of ``depth`` words in a column of texts, by hash: a part of ``2**bits`` and 64 bits more."""

    def __init__(self, texts: pa.Array, depth: int, bits: int):
        found = [(np.empty(0, np.uint32), np.empty(0, np.uint64), np.empty(0, np.int32), np.empty(0, np.int32))]
        for row, _, words in word_blocks(texts, WHITE_SPACE, False):
            text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
            at = np.flatnonzero(text[:max(0, len(text) - depth + 1)] == text[depth - 1:])
            part = (windows(words.codes, depth)[at] >> np.uint64(32)).astype(np.uint32) >> np.uint32(32 - bits) if bits else np.zeros(len(at), np.uint32)
            rest = windows(mix(words.codes + np.uint64(depth)), depth)[at]
            found.append((part, rest, (text[at] + row).astype(np.int32), (at - words.first[text[at]]).astype(np.int32)))
        part, rest, text, place = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((rest, part))
        #: Sorted by hash: where each window stands.
        self.text, self.place = text[order], place[order]
        part, rest = part[order], rest[order]
        first = np.ones(len(order), bool)
        first[1:] = (part[1:] != part[:-1]) | (rest[1:] != rest[:-1])
        begin = np.flatnonzero(first)
        #: The distinct hashes, and how often each occurs.
        self.part, self.rest, self.times = part[begin], rest[begin], np.diff(np.append(begin, len(order)))

    def by_part(self) -> Iterator[tuple[int, slice]]:
        ends = np.append(np.flatnonzero(np.diff(self.part)) + 1, len(self.part)) if len(self.part) else []
        begin = 0
        for end in ends:
            yield int(self.part[begin]), slice(begin, int(end))
            begin = int(end)


def _pack(rest: np.ndarray) -> bytes:
    """Sorted numbers as differences, byte by byte, so that their leading zeros compress."""
    return np.diff(rest, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """The texts of each block, which may span batches."""
    block, held = None, []
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        begins = np.flatnonzero(np.diff(blocks, prepend=blocks[:1] - 1)) if len(blocks) else []
        for begin, end in zip(begins, [*begins[1:], len(blocks)]):
            if blocks[begin] != block:
                if held:
                    yield block, pa.concat_arrays(held)
                block, held = int(blocks[begin]), []
            held.append(batch.column("text").slice(begin, end - begin))
    if held:
        yield block, pa.concat_arrays(held)


def _met_elsewhere(rows: pd.DataFrame) -> pd.DataFrame:
    """For each block in one part, which of its hashes other blocks have too, as bits."""
    hashes = [_unpack(x) for x in rows["hashes"]]
    rest = np.concatenate(hashes)
    order = np.argsort(rest)
    same = rest[order][1:] == rest[order][:-1]
    met = np.zeros(len(rest), bool)
    met[order[1:][same]] = met[order[:-1][same]] = True
    ends = np.cumsum([len(x) for x in hashes])
    masks = [met[end - len(x):end] for end, x in zip(ends, hashes)]
    some = [i for i, mask in enumerate(masks) if mask.any()]
    return pd.DataFrame({"block": rows["block"].iloc[some], "part": rows["part"].iloc[some], "size": [len(masks[i]) for i in some],
                         "met": [np.packbits(masks[i]).tobytes() for i in some]})


def _split(text: str) -> list[str]:
    """Words between ASCII white space; str.split() alone would split at other spaces too."""
    return [w for w in text.translate(_TO_SPACE).split(" ") if w]


_TO_SPACE = {c: " " for c in WHITE_SPACE}


def _keep(words: list[str], places: np.ndarray, depth: int) -> tuple[int, str]:
    """How many words the windows at ``places`` cover, and the others."""
    ends = np.zeros(len(words) + 1, np.int64)
    np.add.at(ends, places, 1)
    np.add.at(ends, places + depth, -1)
    removed = np.cumsum(ends[:-1]) > 0
    return int(removed.sum()), " ".join(w for w, gone in zip(words, removed.tolist()) if not gone)


def remove_repeated_passages(documents: DataFrame, depth: int = 35, hashes_per_part: int = _HASHES_PER_PART) -> DataFrame:
    """Take out every word inside a passage of ``depth`` words that begins anywhere else too.

    Adds ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space, to
    documents with a ``text``.  Words are split at white space and compared as they
    are.  All passages are judged on the input: every copy of a passage goes, also within
    one document.  Null, empty and short texts lose nothing.  Repeated rows are copies of
    each other.  Input columns with the names of results are replaced.

    ``documents`` is read twice and must have the same rows in the same order both times,
    as files and written tables do.
    """
    total = (documents.agg(F.sum(F.length("text"))).first()[0] or 0) // 6
    bits = min(32, (total // hashes_per_part).bit_length())
    block = F.shiftright(F.monotonically_increasing_id(), _ROWS_PER_BLOCK.bit_length() - 1).alias("block")
    results = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, texts in _whole_blocks(batches):
            found = _Windows(texts, depth, bits)
            parts = list(found.by_part())
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in parts], pa.int64()), pa.array([number] * len(parts), pa.int64()), pa.array([_pack(found.rest[s]) for _, s in parts], pa.binary())],
                ["part", "block", "hashes"])

    sent = documents.select(block, whole_text().alias("text")).mapInArrow(send, "part long, block long, hashes binary")
    answers = saved(sent.groupBy("part").applyInPandas(_met_elsewhere, "block long, part long, size long, met binary"), "repeated_windows")

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        texts = rows.column("_text").combine_chunks()
        found = _Windows(texts, depth, bits)
        repeats = found.times > 1
        slices = dict(found.by_part())
        for part, size, met in zip(*(answers.column(c).to_pylist() for c in ("part", "size", "met"))):
            at = slices.get(part, slice(0, 0))
            if at.stop - at.start != size:
                raise RuntimeError("documents had other rows when they were read again")
            repeats[at] |= np.unpackbits(np.frombuffer(met, np.uint8), count=size).astype(bool)
        repeats = np.repeat(repeats, found.times)
        text, place = found.text[repeats], found.place[repeats].astype(np.int64)
        order = np.argsort(text, kind="stable")
        ends = np.searchsorted(text[order], np.arange(len(texts) + 1))
        out = []
        for i, value in enumerate(texts.to_pylist()):
            words = _split(value)
            places = place[order[ends[i]:ends[i + 1]]]
            out.append((len(words), *(_keep(words, places, depth) if len(places) else (0, " ".join(words)))))
        rows = rows.drop_columns(["_block", "_text"])
        for field, values in zip(results, zip(*out)):
            rows = rows.append_column(field.name, pa.array(values, pa.string() if field.name == "kept" else pa.int64()))
        return rows

    kept = without(documents, [f.name for f in results])
    rows = documents.select(*(F.col(f"`{c}`") for c in kept.columns), block.alias("_block"), whole_text().alias("_text"))
    return rows.groupBy("_block").cogroup(answers.groupBy("block")).applyInArrow(cut, T.StructType([*kept.schema.fields, *results]))
