"""Jobs without reference SQL, checked against plain-Python brute force on built tables."""

import collections
import itertools
import re

import regex

from lexirank.plans import history, models, profiles, sketches
from tests.corpus_builder import build

WORD = regex.compile(r"\p{L}+")

# Invented text for the tests: short "books" in a few folders, with copies,
# edited copies, a boilerplate line and a junk run of one letter.
BOOK = [f"line {i} of the tale about stones and rivers number {chr(97 + i % 26)}" for i in range(20)]
FILES = {
    "en/TXT/a.txt": BOOK,
    "en/TXT/a copy.txt": BOOK,
    "en/TXT/a edited.txt": BOOK[:19] + ["a changed ending"],
    "en/TXT/b.txt": ["sunflowerseed sunflower seed", "bookcase book case", "zzzzzzzzzzzzzzzzwow"],
    "de/TXT/c.txt": ["Haustür Haus Tür", "Donaudampfschiff Donau dampf schiff", "* * *"],
    "de/TXT/d.txt": ["ganz andere Zeilen hier", "* * *", None],
    "fr/TXT/e.txt": ["bonjour le monde", "* * *"],
    "fr/OTHER/f.txt": ["* * *", "la mer"],
    "es/TXT/g.txt": ["* * *", "hola"],
}


def lines_by_file(files):
    return {p: [t for t in texts] for p, texts in files.items()}


def test_months_of_empty_files_count(spark, tmp_path):
    build(tmp_path, {"A/TXT/a.txt": ["one two"], **{f"A/TXT/b{i:02}.txt": [] for i in range(31)}})
    got = sorted((str(r.month), r.new_words, r.total_words) for r in history.vocabulary_growth_by_month(spark, str(tmp_path)).collect())
    assert got == [("2020-01-01", 2, 2), ("2020-02-01", 0, 2)]


def vocab_of(files):
    v = collections.defaultdict(set)
    for p, texts in files.items():
        parts = p.split("/")
        if len(parts) == 3 and parts[2].endswith(".txt"):
            for t in texts:
                if t:
                    v[parts[0]].update(WORD.findall(t))
    return v


def is_compound(w, vocab):
    n = len(w)
    reach = [True] + [False] * n
    for s in range(n):
        if reach[s]:
            for e in range(s + 3, n + 1):
                if (s, e) != (0, n) and w[s:e] in vocab:
                    reach[e] = True
    return reach[n]


def test_junk_runs(spark, tmp_path):
    build(tmp_path, FILES)
    got = [tuple(r) for r in profiles.junk_run_words(spark, str(tmp_path)).collect()]
    assert got == [("en", "zzzzzzzzzzzzzzzzwow", "z", 16, 1)]


def test_sketch_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    exact = {r.language: r.n_distinct for r in profiles.language_summary(spark, root).collect()}
    for r in sketches.approx_vocabulary_size(spark, root).collect():
        assert abs(r.approx_distinct - exact[r.language]) <= 0.05 * exact[r.language]
    freq = {(r.language, r.word): r.occurrences for r in profiles.word_frequencies(spark, root).collect()}
    totals = collections.Counter()
    for (lang, _), c in freq.items():
        totals[lang] += c
    got = {(r.language, r.word): r.est_count for r in sketches.approx_top_frequent_words(spark, root).collect()}
    for key, c in freq.items():
        if c >= 0.01 * totals[key[0]]:
            assert key in got
    for key, est in got.items():
        assert freq[key] >= 0.005 * totals[key[0]]
        assert abs(est - freq[key]) <= 0.001 * totals[key[0]]
    exact_j = {(r.language_a, r.language_b): r.jaccard for r in profiles.shared_vocabulary(spark, root).collect()}
    approx_j = {(r.language_a, r.language_b): r.approx_jaccard
                for r in sketches.approx_vocabulary_similarity(spark, root).collect()}
    for pair, j in exact_j.items():
        if j >= 0.1:
            assert pair in approx_j
    for pair, j in approx_j.items():
        assert abs(j - exact_j.get(pair, 0.0)) <= 0.05


def test_language_model_held_out(spark, data_dir):
    from pyspark.sql import functions as F

    lines = models.labelled_lines(spark, f"{data_dir}/sf0.01")
    # Hold out whole files, so no line of a test file is seen in training.
    split = F.abs(F.xxhash64("file_id")) % 5 == 0
    model, indexer, hasher = models.train(lines.where(~split))
    scored = models.predict(model, indexer, hasher, lines.where(split))
    scored = scored.where(F.col("label").isin(indexer.labels))
    acc = scored.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert acc > 0.8


def test_words_are_scored_as_the_learned_terms_are(spark):
    import numpy as np
    import pyarrow as pa
    from pyspark.ml.feature import HashingTF

    words = ["a", "ab", "abc", "straße", "слово", "漢字仮名", "\U00010400\U00010401x", "aaaaaaaaaaaaaaaaaaaa", "été"]
    rows = spark.createDataFrame([(w,) for w in words], "word string").coalesce(1).withColumn("terms", models.word_terms())
    vectors = HashingTF(inputCol="terms", outputCol="v", numFeatures=models.NUM_FEATURES).transform(rows).select("word", "v").collect()
    codes, begins = models.hashed_terms(pa.array(words))
    for word, found in zip(words, np.split(codes, begins[1:])):
        expected = next(r.v for r in vectors if r.word == word)
        assert dict(zip(*np.unique(found, return_counts=True))) == dict(zip(expected.indices, expected.values)), word


def test_misfiled_book_is_flagged(spark, tmp_path):
    # Invented sentences in two made-up word pools; one pool-B book sits in folder A.
    import random

    rnd = random.Random(7)
    pool_a = ["the", "and", "with", "house", "river", "stone", "morning", "window", "garden", "letter"]
    pool_b = ["und", "der", "mit", "haus", "fluss", "stein", "morgen", "fenster", "garten", "brief"]

    def book(pool):
        return [" ".join(rnd.choice(pool) for _ in range(12)) for _ in range(30)]

    files = {f"A/TXT/a{i}.txt": book(pool_a) for i in range(6)}
    files.update({f"B/TXT/b{i}.txt": book(pool_b) for i in range(6)})
    files["A/TXT/misfiled.txt"] = book(pool_b)
    ids = build(tmp_path, files)
    got = [(r.file_id, r.predicted) for r in models.misfiled_file_detection(spark, str(tmp_path)).collect()]
    assert got == [(ids["A/TXT/misfiled.txt"], "b")]
