"""Find passages of benchmark items in documents by Wu-Manber multi-pattern search.

The patterns are all runs of ``window`` words of each benchmark item; an item of
fewer words is one pattern.  The search steps through a text by the last two
words of the current position: a shift table says how many words can be skipped
because no pattern has that pair so near its end.  Where nothing can be skipped,
the patterns that end in this pair are compared with the text word by word.

Many positions advance at once: the words of a block of texts are cut into lanes,
and each array operation moves every lane by its own shift.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import without
from .wordstream import NOT_ALPHANUMERIC, split_words, windows, word_blocks

_TABLE_BITS = 18
_LANE_WORDS = 256
RESULTS = ("n_words", "n_hit", "items", "contaminated")


class Patterns(NamedTuple):
    """Patterns of one length, ordered by the code of their last block."""

    length: int
    block: int
    shifts: np.ndarray
    suffixes: np.ndarray
    words: np.ndarray
    items: np.ndarray


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def compile_patterns(texts: list[str | None], window: int) -> list[Patterns]:
    """Shift tables and suffix buckets for the items' patterns, by pattern length.

    ``items`` of the result are positions in ``texts``.  Items without words have none.
    """
    encoded = [(t or "").encode() for t in texts]
    offsets = np.cumsum([0, *map(len, encoded)])
    words = split_words(np.frombuffer(b"".join(encoded), np.uint8), offsets, NOT_ALPHANUMERIC, True)
    sizes = np.diff(words.first)
    found = []
    for length in np.unique(np.minimum(sizes, window)):
        if not length:
            continue
        of = np.flatnonzero(np.minimum(sizes, window) == length)
        counts = sizes[of] - length + 1
        item = np.repeat(of, counts)
        begin = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(words.first[of], counts)
        patterns = words.codes[begin[:, None] + np.arange(length)]
        block = min(2, int(length))
        blocks = windows(words.codes, block)
        shifts = np.full(1 << _TABLE_BITS, length - block + 1, np.int64)
        for at in range(length - block + 1):
            np.minimum.at(shifts, _slots(blocks[begin + at]), length - block - at)
        suffixes = blocks[begin + length - block]
        order = np.argsort(suffixes, kind="stable")
        found.append(Patterns(int(length), block, shifts, suffixes[order], patterns[order], item[order]))
    return found


def search(patterns: Patterns, codes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and item of each occurrence in ``codes``; none crosses from one text to the next."""
    length, block = patterns.length, patterns.block
    if len(codes) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    blocks = windows(codes, block)
    at = np.arange(length - block, len(blocks), _LANE_WORDS)
    stop = np.minimum(at + _LANE_WORDS, len(blocks))
    stopped = []
    while len(at):
        shift = patterns.shifts[_slots(blocks[at])]
        stopped.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        on = at < stop
        at, stop = at[on], stop[on]
    at = np.concatenate(stopped)
    low = np.searchsorted(patterns.suffixes, blocks[at], "left")
    counts = np.searchsorted(patterns.suffixes, blocks[at], "right") - low
    begin = np.repeat(at - (length - block), counts)
    tested = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
    same = text_of[begin] == text_of[begin + length - 1]
    for k in range(length):
        begin, tested = begin[same], tested[same]
        same = codes[begin + k] == patterns.words[tested, k]
    return begin[same], patterns.items[tested[same]]


def _marker(shared, window: int, first: bool):
    """Search the texts of Arrow batches, adding to what an earlier pass found."""

    def run(batches):
        names, compiled = shared.value
        for batch in batches:
            n_words, hits, items = [], [], []
            for _, _, words in word_blocks(batch.column("text"), NOT_ALPHANUMERIC, True):
                n_texts = len(words.first) - 1
                text_of = np.repeat(np.arange(n_texts), np.diff(words.first))
                hit, named = [[] for _ in range(n_texts)], [set() for _ in range(n_texts)]
                covered = np.zeros(len(words.codes) + 1, np.int64)
                for patterns in compiled:
                    begin, item = search(patterns, words.codes, text_of)
                    np.add.at(covered, begin, 1)
                    np.add.at(covered, begin + patterns.length, -1)
                    for text, name in np.unique(np.stack([text_of[begin], item], 1), axis=0) if len(begin) else ():
                        if names[name] is not None:
                            named[text].add(names[name])
                for at in np.flatnonzero(np.cumsum(covered[:-1])):
                    hit[text_of[at]].append(int(at - words.first[text_of[at]]))
                n_words += np.diff(words.first).tolist()
                hits += hit
                items += [sorted(x) for x in named]
            if not first:
                hits = [sorted({*a, *b}) for a, b in zip(hits, batch.column("hit_words").to_pylist())]
                items = [sorted({*a, *b}) for a, b in zip(items, batch.column("items").to_pylist())]
            kept = [i for i, c in enumerate(batch.schema.names) if c not in ("n_words", "hit_words", "items")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(n_words, pa.int64()),
                 pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                [*(batch.schema.names[i] for i in kept), "n_words", "hit_words", "items"])

    return run


def mark_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                       min_share: float = 0.05, items_per_pass: int = 100_000) -> DataFrame:
    """Add to each document what it has in common with ``benchmark(item_id, text)``.

    ``n_words`` and ``n_hit`` count its words (letters, digits and characters above
    ASCII; ASCII case ignored) and those inside an occurrence of a pattern; ``items``
    lists the items found, as sorted strings; ``contaminated`` is true where hits
    make up ``min_share`` of the words.

    Null texts have no words; items without words match nothing; an item without an
    id marks words but isn't listed.  An empty benchmark marks nothing.  Input columns
    with the names of results are replaced.  All other rows and columns stay as they are.

    The patterns are broadcast.  A pass takes at most ``items_per_pass`` items; more
    items take more passes over the same rows, one after another in the same tasks.
    """
    spark = documents.sparkSession
    out = without(documents, [*RESULTS, "hit_words"])
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    passes = max(1, -(-items.count() // items_per_pass))
    # Twice the passes, so that uneven hashing doesn't make a pass too large.
    passes = passes if passes == 1 else 2 * passes
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for number in range(passes):
        rows = items.where(part == number).distinct().collect()
        names = [r.item_id for r in rows]
        shared = spark.sparkContext.broadcast((names, compile_patterns([r.text for r in rows], window)))
        fields = [f for f in out.schema.fields if f.name not in ("n_words", "hit_words", "items")]
        schema = T.StructType([*fields, T.StructField("n_words", T.LongType()),
                               T.StructField("hit_words", T.ArrayType(T.IntegerType())),
                               T.StructField("items", T.ArrayType(T.StringType()))])
        out = out.mapInArrow(_marker(shared, window, number == 0), schema)
    n_hit = F.size("hit_words").cast("long")
    return out.withColumns({
        "n_hit": n_hit,
        "contaminated": (n_hit > 0) & (n_hit >= F.col("n_words") * min_share),
    }).drop("hit_words")
