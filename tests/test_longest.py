"""Longest-word operators: tie rules, empty languages, ranking, plan shape."""

from pyspark.sql import functions as F

from lexirank.operators import longest, reports, words

ROWS = [
    (1, "aa", "zebra apple"),
    (2, "aa", "mango"),
    (3, "bb", "lemon fig"),
    (4, "cc", "watermelon kiwi"),
    (5, "dd", "123 !!"),
    (6, "ee", None),
]


def corpus(spark):
    return spark.createDataFrame(ROWS, "doc_id bigint, language string, text string")


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_ranked(spark):
    ranked = longest.rank_languages(longest.longest_word(corpus(spark))).orderBy("rank")
    assert rows(ranked, "language", "word", "length", "rank") == [
        ("cc", "watermelon", 10, 1), ("aa", "apple", 5, 2), ("bb", "lemon", 5, 3)]


def test_overall(spark):
    top = longest.overall_longest_word(longest.longest_word(corpus(spark)))
    assert rows(top, "language", "word", "length") == [("cc", "watermelon", 10)]


def test_first_occurrence_wins(spark):
    first = longest.first_longest_word(corpus(spark), order_by=("doc_id",))
    got = {r.language: r.word for r in first.collect()}
    assert got == {"aa": "zebra", "bb": "lemon", "cc": "watermelon"}


def test_keep_empty(spark):
    langs = spark.createDataFrame([(x,) for x in ["aa", "bb", "cc", "dd", "ee"]], "language string")
    res = longest.keep_empty_languages(longest.longest_word(corpus(spark)), langs)
    got = {r.language: (r.word, r.length) for r in res.collect()}
    assert got["dd"] == ("", 0) and got["ee"] == ("", 0) and got["cc"] == ("watermelon", 10)


def test_one_language_per_length(spark):
    res = longest.one_language_per_length(longest.longest_word(corpus(spark)))
    assert sorted(rows(res, "language", "word", "length")) == [("bb", "lemon", 5), ("cc", "watermelon", 10)]


def test_exclude_and_select(spark):
    tokens = words.exclude_words(words.tokenize(corpus(spark)), ["melon"])
    assert "watermelon" not in {r.word for r in tokens.collect()}
    sel = longest.longest_word(longest.select_languages(corpus(spark), ["aa", "aa"]))
    assert rows(sel, "language", "word", "length") == [("aa", "apple", 5)]
    assert longest.select_languages(corpus(spark), []).count() == 0


def test_skip_empty(spark):
    langs = spark.createDataFrame([("aa",), ("zz",)], "language string")
    assert rows(longest.skip_empty_languages(langs, corpus(spark)), "language") == [("aa",)]


def test_utf16_unit(spark):
    df = spark.createDataFrame([("x", "\U0001d400\U0001d401 abcd")], "language string, text string")
    assert rows(longest.longest_word(df), "word") == [("abcd",)]
    assert rows(longest.longest_word(df, unit="utf16"), "length") == [(4,)]


def test_reports(spark):
    res = longest.longest_word(corpus(spark)).where(F.col("language") == "cc")
    assert reports.report_ranked(res).first().line == "cc - watermelon - 10"
    assert reports.report_labelled(res).first().line == "Sprache:cc Längstes Wort:watermelon Länge: 10"


def test_invariant_to_repeats_and_partitioning(spark):
    base = sorted(rows(longest.longest_word(corpus(spark)), "language", "word", "length"))
    doubled = corpus(spark).unionByName(corpus(spark)).repartition(7)
    assert sorted(rows(longest.longest_word(doubled), "language", "word", "length")) == base


def test_plan_has_one_exchange_and_no_python(spark):
    plan = longest.longest_word(corpus(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_top_k_limits_before_shuffle(spark):
    vocab = words.word_lengths(words.vocabulary(corpus(spark)))
    top = longest.top_k_per_group(vocab, 1, ["language"], [F.desc("length"), F.asc("word")])
    assert sorted(rows(top, "language", "word")) == [("aa", "apple"), ("bb", "lemon"), ("cc", "watermelon")]
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()


def test_scans_are_spread_on_request(spark):
    from lexirank.sources.tables import spread

    small = spark.range(10).coalesce(1)
    assert spread(small, spark) is small
    spark.conf.set("lexirank.spreadScans", "true")
    try:
        assert spread(small, spark).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.unset("lexirank.spreadScans")


def test_first_longest_word_in_utf16_units(spark):
    # Two letters above U+FFFF are four UTF-16 code units.
    df = spark.createDataFrame([("x", "p", 1, "abc \U00010400\U00010401")], "language string, path string, line_no int, text string")
    assert [r.word for r in longest.first_longest_word(df).collect()] == ["abc"]
    assert [(r.word, r.length) for r in longest.first_longest_word(df, unit="utf16").collect()] == [("\U00010400\U00010401", 4)]
