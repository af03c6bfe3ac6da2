"""Group spelling variants: words that differ by one letter, under the most frequent form.

Of two words one letter apart, the difference lies in one half, so the other half is equal.
Half by half, a word is looked up in an index of the vocabulary: one half must match
exactly, and the search goes on across the other with one error allowed.  The index is an
FM-index: suffixes of the delimited vocabulary are sorted, every step of a search narrows
an interval of their ranks, and a step needs only the letters before the suffixes.  A
search extends in one direction from a word's end, so each index serves one direction:
words are indexed as they are for equal first halves, and backwards for equal second ones.

The vocabulary is dealt out by the letters that words with an equal half must share, so no
task indexes all of it.  Where too many words share them, they are cut into slices, and
each slice is looked up in each.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import saved, whole_text

#: Maximal runs of letters of the Latin alphabet and its Latin-1 supplement, A-Z put in lower case.
LETTERS = r"[a-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

WORDS_PER_INDEX = 25_000
_WORDS_AT_ONCE = 8192


def text_words(text: str = "text") -> Column:
    """The words of a text (null: none), with A-Z in lower case."""
    # lower() also changes letters beyond ASCII, so it is used only where there are none that it could change.
    t = whole_text(text)
    return F.regexp_extract_all(F.when(t.rlike(r"[^\x00-\xBF\xDF-\xFF]"), F.translate(t, _UPPER, _LOWER)).otherwise(F.lower(t)), F.lit(LETTERS), 0)


class Codes(NamedTuple):
    """Letters of several words as numbers from 1, with a 0 before, between and behind them."""

    letters: np.ndarray
    #: Where each word begins, and the end.
    first: np.ndarray


def encode(words: list[str], alphabet: np.ndarray) -> Codes:
    points = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)
    letters = np.where(points == 0, 0, np.searchsorted(alphabet, points) + 1)
    return Codes(letters, np.flatnonzero(letters == 0) + 1)


class SuffixIndex:
    """An FM-index of ``words`` that matches letters from left to right."""

    def __init__(self, words: list[str], alphabet: np.ndarray):
        text = encode(words, alphabet).letters[::-1]
        n, ranks, step = len(text), text, 1
        while True:  # sort by twice as many letters each time
            keys = ranks * np.int64(n + len(alphabet) + 1) + np.roll(ranks, -step)
            order = np.argsort(keys, kind="stable")
            ranks = np.empty(n, np.int64)
            ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
            if ranks[order[-1]] == n - 1:
                break
            step *= 2
        self.size, self.letters = n, len(alphabet)
        # A letter's occurrences before a rank, and all lesser letters, are counted by one binary search.
        self.steps = np.sort(text[order - 1] * np.int64(n) + np.arange(n))
        self.ends = order[:len(words) + 1]
        self.delimiters = np.flatnonzero(text == 0)

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of what ``low`` to ``high`` stand for, followed by ``letters``."""
        return np.searchsorted(self.steps, letters * self.size + low), np.searchsorted(self.steps, letters * self.size + high)

    def words_at(self, ranks: np.ndarray) -> np.ndarray:
        """Positions in ``words`` of those matched from delimiter to delimiter."""
        return len(self.delimiters) - 2 - np.searchsorted(self.delimiters, self.ends[ranks])


def one_error(index: SuffixIndex, asked: Codes, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of asked and indexed words that differ by one letter behind the first ``exact`` ones of the asked word."""
    n = len(exact)
    ask, at = np.arange(n), asked.first[:n]
    low, high = np.zeros(n, np.int64), np.full(n, len(index.delimiters))
    changed, found, depth = [], [], 0
    while len(ask):
        letter = asked.letters[at]
        open_ = np.flatnonzero(exact[ask] <= depth)
        if len(open_):
            inner = open_[letter[open_] > 0]
            changed.append((ask[inner], at[inner] + 1, low[inner], high[inner]))  # left out
            of = np.repeat(open_, index.letters)
            other = np.tile(np.arange(1, index.letters + 1), len(open_))
            begin, end = index.extend(other, low[of], high[of])
            some = end > begin
            of, other, begin, end = of[some], other[some], begin[some], end[some]
            changed.append((ask[of], at[of], begin, end))  # put in
            differs = (letter[of] > 0) & (letter[of] != other)
            of, begin, end = of[differs], begin[differs], end[differs]
            changed.append((ask[of], at[of] + 1, begin, end))  # replaced
        low, high = index.extend(letter, low, high)
        on = (letter > 0) & (high > low)
        ask, at, low, high, depth = ask[on], at[on] + 1, low[on], high[on], depth + 1
    ask, at, low, high = (np.concatenate(x) for x in zip(*changed)) if changed else (np.empty(0, np.int64),) * 4
    while len(ask):
        letter = asked.letters[at]
        low, high = index.extend(letter, low, high)
        some = high > low
        whole = some & (letter == 0)
        found.append(np.stack([ask[whole], index.words_at(low[whole])]))
        on = some & (letter > 0)
        ask, at, low, high = ask[on], at[on] + 1, low[on], high[on]
    pairs = np.unique(np.concatenate(found, 1), axis=1) if found else np.empty((2, 0), np.int64)
    return pairs[0], pairs[1]


def _near(rows: pd.DataFrame) -> pd.DataFrame:
    """For each asked word of a group: how many near words of the group's index it has, and the best."""
    backwards = bool(rows["backwards"].iloc[0])
    alphabet = np.unique(np.frombuffer("".join(rows["spelt"]).encode("utf-32-le"), np.uint32))
    indexed, asked = rows[rows["indexed"]], rows[rows["asked"]]
    words, n = indexed["spelt"].tolist(), indexed["n"].to_numpy()
    if not words:
        return pd.DataFrame({"word": [], "n_near": [], "near": [], "near_n": []})
    index = SuffixIndex(words, alphabet)
    # The best near word comes first by this rank: most occurrences, then code-point order.
    names = [w[::-1] for w in words] if backwards else words
    by_rank = np.array(sorted(range(len(words)), key=lambda i: (-n[i], names[i])))
    rank = np.argsort(by_rank)
    results = []
    for begin in range(0, len(asked), _WORDS_AT_ONCE):
        some = asked["spelt"].iloc[begin:begin + _WORDS_AT_ONCE].tolist()
        lengths = np.array([len(w) for w in some])
        exact = lengths - lengths // 2 if backwards else lengths // 2
        ask, word = one_error(index, encode(some, alphabet), exact)
        if backwards:  # pairs with equal first halves are found forwards
            new = np.array([not words[j].endswith(some[i][exact[i]:]) for i, j in zip(ask.tolist(), word.tolist())], bool)
            ask, word = ask[new], word[new]
        best = np.full(len(some), len(words))
        np.minimum.at(best, ask, rank[word])
        hit = np.flatnonzero(best < len(words))
        of = by_rank[best[hit]]
        results += zip([some[i][::-1] if backwards else some[i] for i in hit], np.bincount(ask, minlength=len(some))[hit], [names[i] for i in of], n[of])
    return pd.DataFrame(results, columns=["word", "n_near", "near", "near_n"])


def near_words(vocabulary: DataFrame, shortest: int, words_per_index: int = WORDS_PER_INDEX) -> DataFrame:
    """Words of ``vocabulary`` (``word``, ``n``) with near words: ``word, n_near, near_n, near``.

    ``near`` is the one with most occurrences, the smallest of several.  Words have at
    least ``shortest`` letters, so equal halves share at least half as many.
    """
    sides = F.explode(F.array(F.struct(F.lit(False).alias("backwards"), F.col("word").alias("spelt")),
                              F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("spelt")))).alias("s")
    spelt = saved(vocabulary.select("n", sides).select("s.*", "n", F.substring("s.spelt", 1, shortest // 2).alias("letters")), "spelt_words")
    counts = spelt.groupBy("backwards", "letters").agg(F.count(F.lit(1)).alias("size"))
    parts = max(1, math.ceil(spelt.count() / 2 / words_per_index))
    slices = F.ceil(F.col("size") / words_per_index).cast("int")
    dealt = spelt.join(counts, ["backwards", "letters"]).withColumn("slices", slices).withColumn("slice", F.pmod(F.xxhash64("spelt"), "slices").cast("int"))
    # Each slice is indexed once for every slice of words to look up there.
    whole = F.array(F.struct(F.lit(0).alias("of"), F.lit(0).alias("by"), F.lit(True).alias("indexed"), F.lit(True).alias("asked")))
    others = F.sequence(F.lit(0), F.col("slices") - 1)
    cut = F.concat(F.transform(others, lambda k: F.struct(F.col("slice").alias("of"), k.alias("by"), F.lit(True).alias("indexed"), (k == F.col("slice")).alias("asked"))),
                   F.transform(F.filter(others, lambda k: k != F.col("slice")),
                               lambda k: F.struct(k.alias("of"), F.col("slice").alias("by"), F.lit(False).alias("indexed"), F.lit(True).alias("asked"))))
    part = F.when(F.col("slices") == 1, F.pmod(F.xxhash64("letters"), F.lit(parts)).cast("string")).otherwise(F.concat(F.lit("="), "letters"))
    groups = dealt.select("backwards", "spelt", "n", part.alias("part"), F.explode(F.when(F.col("slices") == 1, whole).otherwise(cut)).alias("g"))
    found = groups.select("backwards", "spelt", "n", "part", "g.*").groupBy("backwards", "part", "of", "by").applyInPandas(
        _near, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("neg_n"), "near")).alias("b")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("b.neg_n")).alias("near_n"), "b.near")


def spelling_variants(words: DataFrame, shortest: int = 6, least: int = 5, times: int = 5, words_per_index: int = WORDS_PER_INDEX) -> DataFrame:
    """Group the words of a corpus under their most frequent spelling.

    ``words`` has one row per occurrence, in column ``word``; null is no word.  Words of at least
    ``shortest`` letters and ``least`` occurrences (``n``) count.  Two are near if they differ by one letter that is put in,
    left out or replaced.  A word's ``form`` is its most frequent near word if that occurs
    at least ``times`` as often, else null; ``root`` is the last form that following forms
    leads to, or the word itself.  Returns ``word, form, root, n, n_near, form_n``.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    vocabulary = saved(counted, "vocabulary")
    near = near_words(vocabulary, shortest, words_per_index)
    is_form = F.col("near_n") >= times * F.col("n")
    formed = saved(vocabulary.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "word_forms")
    # Occurrences grow ``times``-fold with every step, which bounds the steps; each join doubles those taken.
    most = formed.agg(F.max("n")).first()[0] or least
    links = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most / least + 1, times)))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("last"))
        links = saved(links.join(further, "root", "left").select("word", F.coalesce("last", "root").alias("root")), "word_roots")
    return formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
