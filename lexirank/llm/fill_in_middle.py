"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix at two places drawn from a hash of its id,
and the middle moves to the end; marks say which part begins.  Texts travel as pieces
of bounded length keyed by document and place in the output.  One shuffle sorts them by
that key, and whoever reads a partition meets each output in order, piece by piece, so
that no task holds more than one piece for digests.  To read texts back, the same
partitions are sorted again by the order that the marks tell.

Pieces are keyed by a number of their row in the input, so ids may be null or repeated.
Documents should come from files or a written table: rows of these have the same numbers
when a lost executor's tasks run again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Parts in the order of the original text.
MARKS = (PREFIX, MIDDLE, SUFFIX)
#: Code points of text in one piece.
UNIT = 1 << 14
#: A piece of an output, and what is known of its document.  Ids travel as strings.
PIECES = pa.schema([("row", pa.int64()), ("place", pa.int64()), ("piece", pa.string()), ("doc_id", pa.string()), ("n", pa.int64()),
                    ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])
SUMMARIES = pa.schema([*list(PIECES)[3:], ("output_sha256", pa.string()), ("restored_sha256", pa.string())])
OUTPUTS = pa.schema([("doc_id", pa.string()), ("form", pa.string()), ("output", pa.string())])
#: Percent of texts that stay as they are, and percent of the others whose suffix comes first.
PLAIN, SUFFIX_FIRST = 10, 20


def layout(doc_id, text: str, seed: int = 1) -> tuple[str, list[tuple[str, int, int]]]:
    """The form of a document's output, and its parts in order: mark, begin and end in ``text``.

    Empty texts and those that contain a mark stay plain.
    """
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, suffix_first = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or plain % 100 >= 100 - PLAIN or any(mark in text for mark in MARKS):
        return "plain", [("", 0, n)]
    a, b = sorted((first % (n + 1), second % (n + 1)))
    prefix, suffix, middle = (PREFIX, 0, a), (SUFFIX, b, n), (MIDDLE, a, b)
    return ("spm", [suffix, prefix, middle]) if suffix_first % 100 < SUFFIX_FIRST else ("psm", [prefix, suffix, middle])


def _rowwise(df: DataFrame, step: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema, most_rows: int = 2048) -> DataFrame:
    """Apply ``step`` to the rows of each partition in their order, in small batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in step(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            held.append(row)
            size += sum(len(x) for x in row if isinstance(x, str))
            if len(held) == most_rows or size > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    return df.mapInArrow(run, ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in schema))


def output_pieces(documents: DataFrame, seed: int = 1, unit: int = UNIT) -> DataFrame:
    """Pieces of all outputs (``PIECES``), those of one document together and in order.

    Null texts count as empty.  ``prefix_chars`` and ``middle_chars`` are null in plain texts.
    """

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row, doc_id, text in rows:
            text = text or ""
            form, parts = layout(doc_id, text, seed)
            chars = {mark: end - begin for mark, begin, end in parts}
            starts = [(mark, begin, end, at) for mark, begin, end in parts for at in range(begin, max(end, begin + 1), unit)]
            for place, (mark, begin, end, at) in enumerate(starts):
                piece = (mark if at == begin else "") + text[at:min(at + unit, end)]
                yield row, place, piece, doc_id, len(text), form, chars.get(PREFIX), chars.get(MIDDLE)

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), "text")
    return _rowwise(numbered, cut, PIECES).repartition("row").sortWithinPartitions("row", "place")


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """One row per document: ``doc_id``, ``form`` and ``output``, the text to train on."""

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, pieces in groupby(rows, itemgetter(0)):
            parts = list(pieces)
            yield parts[0][3], parts[0][5], "".join(part[2] for part in parts)

    outputs = _rowwise(output_pieces(documents, seed), join, OUTPUTS)
    return outputs.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def summaries(documents: DataFrame, seed: int = 1, unit: int = UNIT) -> DataFrame:
    """One row per document: lengths and form, and digests of the output and of the text read back from it."""

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        """Digest each output; pass its pieces on with their places in the original text, behind the digest."""
        for row, pieces in groupby(rows, itemgetter(0)):
            digest, part = hashlib.sha256(), 0
            for _, place, piece, *about in pieces:
                digest.update(piece.encode())
                if about[2] != "plain" and piece[:3] in MARKS:
                    part, piece = MARKS.index(piece[:3]), piece[3:]
                yield row, part << 40 | place, piece, *about
            yield row, -1, digest.hexdigest(), *about

    def rebuild(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, pieces in groupby(rows, itemgetter(0)):
            _, _, output, *about = next(pieces)
            digest = hashlib.sha256()
            for piece in pieces:
                digest.update(piece[2].encode())
            yield *about, output, digest.hexdigest()

    moved = _rowwise(output_pieces(documents, seed, unit), read, PIECES).sortWithinPartitions("row", "place")
    found = _rowwise(moved, rebuild, SUMMARIES)
    return found.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
