"""Words, vocabularies and frequencies.

Input frames carry a ``language`` and a ``text`` column (one row per line or per
document).  Tokenising is a per-row expression; everything after it is a grouped
aggregate keyed by ``(language, word)``, which spreads evenly over the cluster
even when one language holds most of the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx


def tokenize(corpus: DataFrame, keep=("language",), text: str = "text", with_position: bool = True) -> DataFrame:
    """One row per word occurrence: ``*keep, [pos,] word``; ``pos`` is 0-based in its row."""
    keep = list(keep)
    if with_position:
        return corpus.select(*keep, F.posexplode(tx.words(text)).alias("pos", "word"))
    return corpus.select(*keep, F.explode(tx.words(text)).alias("word"))


def exclude_words(words: DataFrame, substrings=()) -> DataFrame:
    """Drop word rows whose word contains any of the literal ``substrings``."""
    cond = F.lit(True)
    for s in dict.fromkeys(substrings):
        if s is not None:
            cond = cond & ~F.col("word").contains(F.lit(s))
    return words.where(cond)


def vocabulary(corpus: DataFrame, by=("language",), text: str = "text") -> DataFrame:
    """Distinct words per group, case-sensitive: ``*by, word``.

    Repeated rows cannot change a set, so ``corpus`` need not be de-duplicated.
    Each row's words are de-duplicated before the shuffle to shrink it.
    """
    by = list(by)
    return corpus.select(*by, F.explode(F.array_distinct(tx.words(text))).alias("word")).distinct()


def word_lengths(vocab: DataFrame) -> DataFrame:
    """Add ``length`` (code points) and ``length_utf16`` (UTF-16 code units)."""
    return vocab.withColumn("length", tx.word_length("word")).withColumn("length_utf16", tx.utf16_length("word"))


def word_frequencies(tokens: DataFrame, by=("language",), unit_col: str = "file_id") -> DataFrame:
    """Per ``(*by, word)``: ``occurrences`` and ``n_files`` (distinct ``unit_col``).

    Counted in two grouped stages, ``(*by, word, file)`` then ``(*by, word)``, both
    combined map-side, instead of a distinct count that expands every row.
    """
    by = list(by)
    per_file = tokens.groupBy(*by, "word", unit_col).agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(*by, "word").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("n_files")
    )


def language_set_counts(vocab: DataFrame) -> DataFrame:
    """Group words by the set of languages that use them: ``langs, n_words``.

    Pairwise overlaps follow from these counts without joining every shared word
    with every other language: there are far fewer distinct language sets than
    words, and each set is bounded by the number of languages.
    """
    return (
        vocab.groupBy("word")
        .agg(F.array_sort(F.collect_set("language")).alias("langs"))
        .groupBy("langs")
        .agg(F.count(F.lit(1)).alias("n_words"))
    )


def pair_overlaps(vocab: DataFrame) -> DataFrame:
    """Shared distinct words of every pair of groups that share at least one word.

    Returns ``language_a < language_b, shared, size_a, size_b``.  Vocabulary sizes
    are summed from the same language-set counts, so the vocabulary is built once.
    """
    sets = language_set_counts(vocab)
    sizes = sets.select(F.explode("langs").alias("language"), "n_words").groupBy("language").agg(
        F.sum("n_words").alias("size")
    )
    pairs = sets.where(F.size("langs") >= 2).select(
        F.explode(
            F.flatten(
                F.transform(
                    "langs",
                    lambda a, i: F.transform(
                        F.slice("langs", i + 2, F.size("langs")), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("p"),
        "n_words",
    )
    shared = pairs.groupBy(F.col("p.a").alias("language_a"), F.col("p.b").alias("language_b")).agg(
        F.sum("n_words").alias("shared")
    )
    return (
        shared.join(sizes.select(F.col("language").alias("language_a"), F.col("size").alias("size_a")), "language_a")
        .join(sizes.select(F.col("language").alias("language_b"), F.col("size").alias("size_b")), "language_b")
        .select("language_a", "language_b", "shared", "size_a", "size_b")
    )
