"""Count the tokens of texts under a byte-pair vocabulary without making any tokens.

A word's characters are a linked list and its adjacent pairs a heap by rank.  The
pair of lowest rank is merged until no pair is in the vocabulary.  Each merge leaves
one symbol less, so the count is the number of characters less the merges; characters
outside the vocabulary count one for each of their bytes.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import whole_text, without

#: Stands for a space in the vocabulary's pieces.
SPACE = "\u2581"
#: No piece goes on after a word, so every run of spaces with its word is counted alone.
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_REMEMBERED = 400_000


def piece_ranks(model_file: str) -> dict[str, int]:
    """Pieces of a SentencePiece byte-pair model, by order of merging; equal scores share a rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    order = {score: rank for rank, score in enumerate(sorted({model.get_score(i) for i in pieces}, reverse=True))}
    ranks = {model.id_to_piece(i): order[model.get_score(i)] for i in pieces}
    if any(SPACE in piece.lstrip(SPACE) for piece in ranks):
        raise ValueError("the vocabulary has pieces that span words")
    return ranks


def count_symbols(chunk: str, ranks: dict[str, int]) -> int:
    """Tokens of one word with the spaces before it."""
    n = len(chunk)
    ends = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(chunk[i:i + 2])) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, left, end = heapq.heappop(heap)
        middle = ends[left]
        # An entry is stale when either symbol has changed since.
        if middle <= left or middle >= n or ends[middle] != end:
            continue
        merges += 1
        ends[left], ends[middle] = end, -1
        if end < n:
            before[end] = left
            if (rank := ranks.get(chunk[left:ends[end]])) is not None:
                heapq.heappush(heap, (rank, left, ends[end]))
        if (previous := before[left]) >= 0 and (rank := ranks.get(chunk[previous:end])) is not None:
            heapq.heappush(heap, (rank, previous, end))
    unknown = sum(len(c.encode()) - 1 for c in chunk if c > "\x7f" and c not in ranks)
    return n - merges + unknown


class _Counts(dict):
    """Counts of words seen before; forgotten when there are too many."""

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, chunk: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        count = count_symbols(chunk, self.ranks)
        if len(chunk) <= 64:
            self[chunk] = count
        return count


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to documents with a ``text``.

    The counts equal those of the SentencePiece library with the same model, without
    tokens for begin and end.  Whole texts are counted; markers of special tokens
    inside a text are plain text.  A null text counts as empty and has no tokens.
    The vocabulary is read where the job starts and sent to the executors.  Input
    columns with the names of results are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(piece_ranks(model_file))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _Counts(shared.value)
        for texts in batches:
            yield pd.Series([
                sum(map(counts.__getitem__, _CHUNK.findall(SPACE + text.replace(" ", SPACE)))) if text else 0
                for text in texts])

    return without(documents, ["n_bytes", "n_tokens", "over_limit"]).withColumns({
        "n_bytes": F.octet_length(whole_text()).cast("long"), "n_tokens": tokens(whole_text()),
    }).withColumn("over_limit", F.col("n_tokens") > limit)
