"""Matching words against a list of substrings (a blocklist).

A word matches a term when the term occurs in it as a case-sensitive substring.
Two exact plans are used, chosen by the checked size of the term list:

* small lists (the usual case) are passed to every task as one literal array
  and tested with ``exists(..., contains)`` on the distinct words only;
* large lists are matched by an equi-join: every substring of each word with a
  length that some term has is joined to the terms, so no list has to fit in
  one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TERM_LITERAL_LIMIT = 10000


def distinct_terms(terms: DataFrame) -> DataFrame:
    return terms.where(F.col("term").isNotNull()).select("term").distinct()


def term_matches(vocab: DataFrame, terms: DataFrame, spark: SparkSession, literal_limit: int = TERM_LITERAL_LIMIT) -> DataFrame:
    """All ``(*vocab columns, term)`` pairs where ``term`` occurs in ``word``."""
    uniq = distinct_terms(terms)
    if uniq.count() <= literal_limit:
        values = sorted(r.term for r in uniq.collect())
        if not values:
            return vocab.withColumn("term", F.lit(None).cast("string")).limit(0)
        arr = F.array(*[F.lit(v) for v in values])
        hits = F.filter(arr, lambda t: F.col("word").contains(t))
        return vocab.withColumn("term", F.explode(hits))
    # Distinct term lengths are bounded by the longest term, so they are few.
    lengths = sorted(r.n for r in uniq.select(F.length("term").alias("n")).distinct().collect())
    probes = (
        vocab.withColumn("n", F.explode(F.filter(F.array(*[F.lit(n) for n in lengths if n > 0]),
                                                 lambda n: n <= F.length("word"))))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("word") - F.col("n") + 1)))
        .withColumn("term", F.expr("substring(word, start, n)"))
        .drop("start", "n")
    )
    matched = probes.join(uniq, "term", "left_semi").select(*vocab.columns, "term").distinct()
    if 0 in lengths:
        matched = matched.unionByName(vocab.withColumn("term", F.lit("")))
    return matched
