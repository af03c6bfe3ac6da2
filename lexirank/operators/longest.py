"""Longest words: per-group winners, tie rules, ranking and top-k.

The winner of a group is the word of greatest length; ties go to the smallest
word in code-point order.  It is computed as the minimum of ``struct(-length,
word)``: first per row (``array_min`` over the row's words, so each line shrinks
to one candidate before anything moves), then per group with map-side partial
aggregation.  A shuffle therefore carries at most one row per group per task,
however large or skewed the corpus is, and repeated rows cannot change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tx


def longest_word(corpus: DataFrame, by=("language",), text: str = "text", unit="codepoint", exclude=(),
                 word_array: Column | None = None) -> DataFrame:
    """One row per group with a word: ``*by, word, length``.

    ``exclude`` drops words containing any of these literal substrings; ``unit``
    is ``"codepoint"`` or ``"utf16"``; ``word_array`` replaces the row's words
    (for example by their lower-case forms).  Groups without any word are absent.
    """
    by = list(by)
    arr = tx.without_substrings(tx.words(text) if word_array is None else word_array, exclude)
    # Rows without words give a null candidate, which ``min`` ignores; groups are
    # filtered after the aggregate.  (A filter on the candidate before it would be
    # pushed into the scan and evaluate the tokeniser twice.)
    best = (
        corpus.select(*by, tx.longest_in_array(arr, unit).alias("b"))
        .groupBy(*by)
        .agg(F.min("b").alias("b"))
        .where(F.col("b").isNotNull())
    )
    return best.select(*by, F.col("b.word").alias("word"), (-F.col("b.neg_length")).cast("int").alias("length"))


def longest_of_words(words: DataFrame, by=("language",), length: str | Column | None = None) -> DataFrame:
    """Winner per group over a frame that already has one word per row."""
    by = list(by)
    ln = F.length("word").cast("int") if length is None else tx.col_(length)
    best = words.groupBy(*by).agg(F.min(F.struct((-ln).alias("neg_length"), F.col("word"))).alias("b"))
    return best.select(*by, F.col("b.word").alias("word"), (-F.col("b.neg_length")).cast("int").alias("length"))


def first_longest_word(corpus: DataFrame, order_by=("path", "line_no"), by=("language",), text: str = "text",
                       exclude=(), unit="codepoint") -> DataFrame:
    """Winner per group where a tie goes to the first occurrence in reading order.

    Reading order is ``order_by`` then the word's position in its row; ``unit`` is
    ``"codepoint"`` or ``"utf16"``.  Returns
    ``*by, word, length, *order_by, pos``.
    """
    by, order_by = list(by), list(order_by)
    arr = tx.without_substrings(tx.words(text), exclude)
    per_row = corpus.select(*by, *order_by, tx.first_longest_in_array(arr, unit).alias("r"))
    key = F.struct(F.col("r.neg_length").alias("neg_length"), *[F.col(c) for c in order_by],
                   F.col("r.pos").alias("pos"), F.col("r.word").alias("word"))
    best = per_row.groupBy(*by).agg(F.min(F.when(F.col("r").isNotNull(), key)).alias("b")).where(
        F.col("b").isNotNull()
    )
    return best.select(
        *by,
        F.col("b.word").alias("word"),
        (-F.col("b.neg_length")).cast("int").alias("length"),
        *[F.col(f"b.{c}").alias(c) for c in order_by],
        F.col("b.pos").alias("pos"),
    )


def rank_languages(result: DataFrame, partition=(), with_rank: bool = True) -> DataFrame:
    """Order winners by length descending, then language ascending (nulls last).

    ``rank`` is 1-based without gaps.  The input holds one row per language (per
    ``partition``), so the window is over a frame bounded by the number of
    languages, not by the corpus.
    """
    order = [F.desc("length"), F.asc_nulls_last("language")]
    if not with_rank:
        return result.orderBy(*[F.col(p) for p in partition], *order)
    w = Window.partitionBy(*partition).orderBy(*order)
    return result.withColumn("rank", F.row_number().over(w).cast("int"))


def overall_longest_word(result: DataFrame) -> DataFrame:
    """The top row of the ranking: the corpus's longest word and its language."""
    return result.orderBy(F.desc("length"), F.asc_nulls_last("language"), F.asc("word")).limit(1)


def keep_empty_languages(result: DataFrame, languages: DataFrame) -> DataFrame:
    """Report every language of ``languages`` (column ``language``); those without a
    word get the empty word and length 0."""
    return languages.join(result, "language", "left").select(
        "language", F.coalesce("word", F.lit("")).alias("word"), F.coalesce("length", F.lit(0)).cast("int").alias("length")
    )


def one_language_per_length(result: DataFrame) -> DataFrame:
    """For each winning length keep only the language with the greatest name."""
    best = result.groupBy("length").agg(F.max(F.struct("language", "word")).alias("b"))
    return best.select(F.col("b.language").alias("language"), F.col("b.word").alias("word"), "length")


def select_languages(corpus: DataFrame, languages) -> DataFrame:
    """Restrict a corpus to the given languages; the list is a set, empty means none."""
    langs = [x for x in dict.fromkeys(languages) if x is not None]
    if not langs:
        return corpus.limit(0)
    return corpus.where(F.col("language").isin(langs))


def skip_empty_languages(languages: DataFrame, corpus: DataFrame) -> DataFrame:
    """Keep the requested languages that have at least one corpus row."""
    return languages.join(corpus.select("language").distinct(), "language", "left_semi")


def top_k_per_group(df: DataFrame, k: int, partition, order) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them ``rank``.

    Spark plans ``row_number() <= k`` with a group limit before the shuffle, so
    each task sends at most ``k`` rows per group and a huge group never lands
    whole in one task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
