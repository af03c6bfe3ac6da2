"""The longest-word operators applied to the shared documents table.

Any table with a language column and a text column is a corpus; here the
``documents`` table is used with its ``lang`` column as the language.  Each job
exposes one operator of the ranking pipeline on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import longest, reports, words
from ..sources import corpus, tables

DEFAULT_SELECTION = ("de", "fr")
DEFAULT_REQUEST = ("de", "en", "xx")
DEFAULT_EXCLUSIONS = ("tion", "sch")


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return corpus.documents_corpus(spark, root)


def longest_word(spark: SparkSession, root: str) -> DataFrame:
    """One longest word per language, unordered, ties to the smallest word."""
    return longest.longest_word(_docs(spark, root)).select("language", "word", "length")


def select_languages(spark: SparkSession, root: str, languages=DEFAULT_SELECTION) -> DataFrame:
    """Longest words of the requested languages only (a set; empty gives nothing)."""
    return longest.longest_word(longest.select_languages(_docs(spark, root), languages)).select("language", "word", "length")


def skip_empty_languages(spark: SparkSession, root: str, languages=DEFAULT_REQUEST) -> DataFrame:
    """The requested languages that have at least one document."""
    requested = spark.createDataFrame([(x,) for x in dict.fromkeys(languages)], "language string")
    return longest.skip_empty_languages(requested, _docs(spark, root))


def exclude_words(spark: SparkSession, root: str, substrings=DEFAULT_EXCLUSIONS) -> DataFrame:
    """Longest words after dropping words that contain any of ``substrings``."""
    return longest.longest_word(_docs(spark, root), exclude=substrings).select("language", "word", "length")


def one_language_per_length(spark: SparkSession, root: str) -> DataFrame:
    """For each winning length only the language with the greatest name."""
    return longest.one_language_per_length(longest.longest_word(_docs(spark, root)))


def rank_languages(spark: SparkSession, root: str) -> DataFrame:
    """Winners ranked by length, then language, with a 1-based ``rank``."""
    return longest.rank_languages(longest.longest_word(_docs(spark, root))).select(
        "language", "word", "length", "rank"
    )


def report_ranked(spark: SparkSession, root: str) -> DataFrame:
    """``<language> - <word> - <length>`` lines, longest word first; ``?`` is a language without a name."""
    ranked = longest.rank_languages(longest.longest_word(_docs(spark, root)))
    return reports.report_ranked(ranked).orderBy("rank").select("line")


def report_labelled(spark: SparkSession, root: str) -> DataFrame:
    """German-labelled report lines."""
    return reports.report_labelled(longest.longest_word(_docs(spark, root))).select("line")


def documents_vocabulary_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct words and word occurrences per language of the documents table."""
    docs = _docs(spark, root).dropDuplicates(["doc_id"])
    occ = words.tokenize(docs, with_position=False).groupBy("language").agg(F.count(F.lit(1)).alias("n_words"))
    distinct = words.vocabulary(docs).groupBy("language").agg(F.count(F.lit(1)).alias("n_distinct"))
    # A null language is its own group, so the groups are matched null-safely.
    o, d = occ.alias("o"), distinct.alias("d")
    return o.join(d, F.col("o.language").eqNullSafe(F.col("d.language")), "full").select(
        F.coalesce("o.language", "d.language").alias("language"), "n_words", "n_distinct"
    )


def longest_words_by_source(spark: SparkSession, root: str) -> DataFrame:
    """The documents ranking within each source, to compare corpora of different origin.

    One row per (source, language) with a word; ``rank`` counts within the source
    by length descending, then language ascending (nulls last).
    """
    docs = tables.documents(spark, root).select("source", F.col("lang").alias("language"), "text")
    winners = longest.longest_word(docs, by=("source", "language"))
    return longest.rank_languages(winners, partition=["source"]).select("source", "rank", "language", "word", "length")
