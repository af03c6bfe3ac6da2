"""Spelling variants, texts with a moved middle and shards, against plain Python versions."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexirank.llm import fill_in_middle, sharding, spelling

SCHEMA = "doc_id long, text string, source string, shard string, n string, form string"


def test_words_keep_capitals_beyond_ascii(spark):
    rows = [("Éa BC×d9e",), ("Kelvin İx Ab",), (None,)]
    found = spark.createDataFrame(rows, "text string").select(spelling.text_words().alias("w")).collect()
    assert [r.w for r in found] == [["Éa", "bc×d", "e"], ["elvin", "x", "ab"], []]


def one_letter_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("words_per_index", [5, 100_000])
def test_spelling_variants(spark, words_per_index):
    rng = random.Random(5)
    made = {"".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(150)}
    occurrences = [w for w in made for _ in range(rng.choice([1, 5, 6, 30, 200]))] + ["a" * 300] * 5 + [None] * 9
    words = spark.createDataFrame([(w,) for w in occurrences], "word string")
    n = {w: k for w, k in Counter(occurrences).items() if w and k >= 5 and len(w) >= 6}
    expected, forms = {}, {}
    for w in n:
        near = sorted((-n[v], v) for v in n if one_letter_apart(v, w))
        form = near[0][1] if near and -near[0][0] >= 5 * n[w] else None
        forms[w] = form
        expected[w] = [form, n[w], len(near), n[form] if form else None]
    found = {r.word: r for r in spelling.spelling_variants(words, words_per_index=words_per_index).collect()}
    assert {w: [r.form, r.n, r.n_near, r.form_n] for w, r in found.items()} == expected
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w].root == root
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_fill_in_middle(spark):
    # Made-up texts: empty, missing, repeated, with the template's own marks, longer than many pieces.
    texts = ["", None, "a", "<S> stays", "x" * 1000 + "é\U0001F600" * 500, "twice", "twice", *(f"text {i}" * i for i in range(60))]
    rows = [(i if i != 6 else 5, t, None, "x", "y", "z") for i, t in enumerate(texts)] + [(None, "no id" * 9, None, None, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected, forms = [], Counter()
    for doc_id, text, *_ in rows:
        form, parts = fill_in_middle.layout(doc_id, text or "")
        output = "".join(mark + (text or "")[a:b] for mark, a, b in parts)
        if form != "plain":
            prefix, suffix, middle = (output.split(mark)[1].split("<")[0] for mark in ("<P>", "<S>", "<M>"))
            assert prefix + middle + suffix == text
        forms[form] += 1
        expected.append((doc_id, form, output, text or ""))
    assert forms["plain"] < 25 < forms["psm"] and forms["spm"]

    def key(row):
        return str(row)

    written = documents.sparkSession.createDataFrame(documents.rdd, SCHEMA)
    found = [tuple(r) for r in fill_in_middle.fill_in_middle(written).collect()]
    assert sorted(found, key=key) == sorted([x[:3] for x in expected], key=key)
    for unit in (7, fill_in_middle.UNIT):
        found = [(r.doc_id, r.form, r.n, r.output_sha256, r.restored_sha256) for r in fill_in_middle.summaries(written, unit=unit).collect()]
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        assert sorted(found, key=key) == sorted([(i, form, len(text), sha(output), sha(text)) for i, form, output, text in expected], key=key)
    assert fill_in_middle.summaries(documents.limit(0)).count() == 0


def test_shards_match_the_mixture(spark, tmp_path):
    # A third of the rows in one source, many sources of one row, and repeated rows.
    sources = ["hot"] * 1000 + ["b"] * 700 + [None] * 300 + [f"small{i}" for i in range(1000)]
    rows = [(i, f"text {i % 50}", s, "x", "y", "z") for i, s in enumerate(sources)] + [(7, None, "b", None, None, None)] * 3 + [(None, "", None, None, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    plan = sharding.shard_plan(sharding.measured(documents), 16, seed=3).collect()
    assert sorted(str(r.doc_id) for r in plan) == sorted(str(r[0]) for r in rows)
    sizes = Counter(r.shard for r in plan)
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in plan} == {(s, k) for s, n in sizes.items() for k in range(n)}
    for source, of in (("hot", lambda s: s == "hot"), ("b", lambda s: s == "b"), ("small", lambda s: (s or "").startswith("small"))):
        held = Counter(r.shard for r in plan if of(r.source))
        assert all(abs(held[s] - sum(held.values()) / 16) < (30 if source == "small" else 12) for s in range(16)), source
    again = sharding.shard_plan(sharding.measured(documents.repartition(5)), 16, seed=3).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, plan))
    written = sharding.write_shards(documents, 4, str(tmp_path / "shards"))
    assert set(written.columns) == set(documents.columns) | {"slot"}
    assert written.count() == len(rows) and written.where("shard = 2").agg(F.max("slot")).first()[0] in (750, 749, 751)
    assert sharding.shard_plan(sharding.measured(documents.limit(0)), 16).count() == 0
