"""Approximate answers from mergeable sketches.

Every sketch is built per task and merged map-side, so a shuffle carries one small
sketch per language per task instead of the words themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators import words
from ..sources import corpus

# HyperLogLog++ relative standard deviation: 1% gives a 5% bound with a wide margin.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the rank error is at most N / accuracy.
QUANTILE_ACCURACY = 1000
# Frequent-items sketch size; its count error is about 3.5 N / size.
TOP_ITEMS_TRACKED = 16384
# Theta-sketch nominal entries (log2): about 0.8% relative error at 2^14.
THETA_LG_ENTRIES = 14


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct words per language (HyperLogLog++), within 5%."""
    tokens = words.tokenize(corpus.corpus_lines(spark, root, dedupe=False), with_position=False)
    return tokens.groupBy("language").agg(
        F.approx_count_distinct("word", DISTINCT_RSD).cast("double").alias("approx_distinct")
    )


def approx_word_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile word length per language, within 1% rank."""
    tokens = words.tokenize(corpus.corpus_lines(spark, root), with_position=False)
    q = F.percentile_approx(tx.word_length("word"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return tokens.groupBy("language").agg(q.alias("q")).select(
        "language", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_frequent_words(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Frequent words per language from a frequent-items sketch.

    Returns every word whose estimated count is at least ``0.75 * share`` of the
    language's occurrences: with a count error far below ``0.25 * share`` of them,
    all words above ``share`` are returned and none below ``share / 2``.
    """
    tokens = words.tokenize(corpus.corpus_lines(spark, root), with_position=False)
    k = int(2 / share)
    agg = tokens.groupBy("language").agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(TOP_ITEMS_TRACKED)).alias("top"),
    )
    items = agg.select("language", "n", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.lit(0.75 * share) * F.col("n")).select(
        "language", F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("est_count")
    )


def approx_vocabulary_similarity(spark: SparkSession, root: str, min_jaccard: float = 0.075) -> DataFrame:
    """Estimated vocabulary Jaccard similarity of language pairs from theta sketches.

    One sketch per language is built from the word occurrences; pairs are formed
    on that per-language table (one row per language), and the estimate is the
    sketch intersection over the sketch union.  Pairs estimated below
    ``min_jaccard`` are left out.
    """
    tokens = words.tokenize(corpus.corpus_lines(spark, root, dedupe=False), with_position=False)
    sk = tokens.groupBy("language").agg(F.theta_sketch_agg("word", THETA_LG_ENTRIES).alias("s"))
    a, b = sk.alias("a"), sk.alias("b")
    pairs = a.join(b, F.col("a.language") < F.col("b.language")).select(
        F.col("a.language").alias("language_a"), F.col("b.language").alias("language_b"),
        F.theta_sketch_estimate(F.theta_intersection("a.s", "b.s")).alias("inter"),
        F.theta_sketch_estimate(F.theta_union("a.s", "b.s", THETA_LG_ENTRIES)).alias("union"),
    )
    est = F.when(F.col("union") > 0, F.col("inter") / F.col("union")).otherwise(F.lit(0.0))
    return pairs.select("language_a", "language_b", est.cast("double").alias("approx_jaccard")).where(
        F.col("approx_jaccard") >= min_jaccard
    )
