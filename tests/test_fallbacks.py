"""The plans used above size limits give the same rows as the small-side plans."""

import os

from lexirank.operators import blocklist, words
from lexirank.plans import compare, profiles, ranking
from lexirank.plans.reference_sql import RANKED_LONGEST_WORDS
from lexirank.sources import corpus, tables


def test_shuffle_join_above_broadcast_limit(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    spark.conf.set("lexirank.broadcastRowLimit", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = ranking.ranked_longest_words(spark, root)
        assert compare.diff(df, root, RANKED_LONGEST_WORDS) is None
        plan = corpus.corpus_lines(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
    finally:
        for k in ("lexirank.broadcastRowLimit", "spark.sql.autoBroadcastJoinThreshold",
                  "spark.sql.adaptive.autoBroadcastJoinThreshold"):
            spark.conf.unset(k)


def test_blocklist_join_path(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    vocab = words.vocabulary(corpus.corpus_lines(spark, root, dedupe=False))
    terms = tables.junk_substrings(spark, root)
    small = blocklist.term_matches(vocab, terms, spark)
    large = blocklist.term_matches(vocab, terms, spark, literal_limit=0)
    key = ["language", "word", "term"]
    a = sorted(tuple(r) for r in small.select(*key).collect())
    b = sorted(tuple(r) for r in large.select(*key).collect())
    assert a == b and len(a) > 0


def test_blocklist_with_empty_term(spark):
    vocab = spark.createDataFrame([("x", "abc"), ("x", "de")], "language string, word string")
    terms = spark.createDataFrame([(1, ""), (2, "bc"), (3, None)], "term_id bigint, term string")
    for limit in (10, 0):
        got = sorted(tuple(r) for r in blocklist.term_matches(vocab, terms, spark, literal_limit=limit).collect())
        assert got == [("x", "abc", ""), ("x", "abc", "bc"), ("x", "de", "")]


def test_blocklist_hits_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = {r.term_id: (r.n_words, r.n_languages) for r in profiles.blocklist_hits(spark, root).collect()}
    null_ids = [r.term_id for r in tables.junk_substrings(spark, root).where("term IS NULL").collect()]
    for i in null_ids:
        assert rows[i] == (0, 0)


def test_requested_runs_beyond_candidates(spark, data_dir, monkeypatch):
    from lexirank.plans.reference_sql import REQUESTED_LONGEST_WORDS

    monkeypatch.setattr(ranking, "RUN_CANDIDATES", 1)
    for scale in ("sf0.001", "odd"):
        root = os.path.join(data_dir, scale)
        problem = compare.diff(ranking.requested_longest_words(spark, root), root, REQUESTED_LONGEST_WORDS)
        assert problem is None, problem


def test_blocklisted_beyond_candidates(spark, data_dir, monkeypatch):
    from lexirank.plans.reference_sql import BLOCKLISTED_LONGEST_WORDS

    monkeypatch.setattr(ranking, "RUN_CANDIDATES", 1)
    for scale in ("sf0.001", "odd"):
        root = os.path.join(data_dir, scale)
        problem = compare.diff(ranking.blocklisted_longest_words(spark, root), root, BLOCKLISTED_LONGEST_WORDS)
        assert problem is None, problem
