"""The operators on small tables with odd rows, against plain Python versions."""

import glob
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lexirank.llm import (contamination, exact_dedup, licenses, mixing, personal_data, repeated_passages, similarity_join,
                          token_counts, toxicity)
from lexirank.llm.tables import saved
from lexirank.llm.wordstream import NOT_ALPHANUMERIC, word_blocks
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, score string, n_words string, kept string"
WHITE = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, empty and null ones."""
    rng = random.Random(3)
    words = [rng.choice("abcdefgh") * rng.randint(1, 3) + str(i) for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(12)]
    near = [" ".join("edit" if i == 40 else w for i, w in enumerate(base[0].split(" "))) for _ in range(2)]
    passage = " ".join(rng.choices(words, k=40))
    joined = [f"{a}\t{passage}\n{b}" for a, b in zip(base[1:4], base[4:7])]
    return dict(enumerate([*base, *near, *joined, base[2], base[2].upper(), passage + " " + passage, "", " \n", None, "one two", "ONE two"]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, "x", "y", "z") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(documents, texts, empty):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t or "", []).append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(documents, F.col("doc_id") > 9).collect()} == expected
    assert exact_dedup.exact_duplicates(empty, F.lit(True)).count() == 0


def test_filter_has_no_misses():
    import numpy as np

    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64)
    built = exact_dedup.build_filter(keys[:3000])
    assert exact_dedup.may_contain(built, keys[:3000]).all()
    assert exact_dedup.may_contain(built, keys[3000:]).mean() < 0.02


def test_similar_groups(documents, texts, empty):
    sets = {}
    for i, t in texts.items():
        w = re.findall(WHITE, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {tuple(r) for r in similarity_join.similar_groups(documents).collect()}
    assert found == {(i, len(sets[i]), group[i]) for i in sets}
    assert similarity_join.similar_groups(empty).count() == 0


def test_codes_that_occur_once_have_no_level(spark):
    import numpy as np

    from lexirank.llm.code_counts import count_levels
    from lexirank.llm.wordstream import mix

    once, twice, often = np.split(mix(np.arange(1, 60_001, dtype=np.uint64)), [59_000, 59_900])
    rows = spark.createDataFrame([("a",), ("b",)], "text string").coalesce(1)
    codes = {"a": np.concatenate([once, twice, often, often]), "b": np.concatenate([twice, *[often] * 6])}
    levels = count_levels(rows, lambda batch: np.concatenate([codes[t] for t in batch.column("text").to_pylist()]), 1_000_000, (8, 6))
    # The smallest bitmaps have 256 and 64 bits; they grow with the number of codes.
    assert (levels.of(once) > 0).mean() < 0.02 and (levels.of(twice) > 0).all() and (levels.of(often) == 2).all()


def test_repeated_passages(documents, texts, empty):
    split = {i: re.findall(WHITE, t or "") for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + 35]) for w in split.values() for k in range(len(w) - 34))
    expected = set()
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(35)}
        expected.add((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    written = saved(documents, "documents")
    for hashes_per_part in (50, 4_000_000):
        found = repeated_passages.remove_repeated_passages(written, hashes_per_part=hashes_per_part)
        assert set(found.columns) == set(documents.columns) | {"n_removed"}
        assert {(r.doc_id, r.n_words, r.n_removed, r.kept) for r in found.collect()} == expected
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_passages_in_many_blocks_and_long_texts(spark):
    # Made-up texts over several blocks: one passage in every fiftieth, one text with a passage at both ends.
    passage = " ".join(f"w{i}" for i in range(35))
    texts = [f"own{i} " * 20 + (passage if i % 50 == 0 else "") for i in range(600)]
    texts.append(" ".join([passage, *(f"x{i}" for i in range(200_000)), passage]))
    written = saved(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2), "documents")
    found = {r.doc_id: (r.n_words, r.n_removed) for r in repeated_passages.remove_repeated_passages(written).collect()}
    assert found == {600: (200_070, 70)} | {i: (55, 35) if i % 50 == 0 else (20, 0) for i in range(600)}


def test_contamination(spark, documents, texts, empty):
    items = spark.createDataFrame([(1, " ".join(texts[3].split(" ")[5:25])), (2, "one two"), (3, None), (None, "two")], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.mark_contamination(documents, items).collect()}
    assert (found[3].n_hit, found[3].items, found[3].contaminated) == (20, ["1"], True)
    assert found[23].items == found[24].items == ["2"]
    assert not found[5].contaminated and found[20].n_words == 0
    in_passes = contamination.mark_contamination(documents, items, items_per_pass=1)
    assert {r.doc_id: (r.n_hit, r.items) for r in in_passes.collect()} == {i: (r.n_hit, r.items) for i, r in found.items()}
    assert contamination.mark_contamination(empty, items).count() == 0


def test_source_targets(spark, documents):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()}
    # "a" stops at 20; the other 295 words are shared 1 to 2.
    assert found == {"a": 20, "b": pytest.approx(295 / 3), None: pytest.approx(590 / 3)}
    own = mixing.document_sizes(documents)
    mixed = mixing.with_copies(own, mixing.mixing_plan(own))
    assert mixed.count() == documents.count() and mixed.agg(F.max("copies")).first()[0] <= 2


def test_token_counts_equal_the_library(spark, documents, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = spark.createDataFrame([(100, "  a▁ ▁▁b <s>\x00\U0001F600\n梦"), (101, "e" * 3000)], "doc_id long, text string")
    for row in token_counts.count_tokens(documents.select("doc_id", "text").union(odd), path).collect():
        assert row.n_tokens == len(library.encode(row.text or "")), row.doc_id


def test_licenses(spark):
    rows = [(1, "Text.\nReleased under the MIT License.\nAll rights reserved."), (2, None), (3, "Licensed under my own terms."),
            (4, "(c) 2020. All rights reserved."), (5, "// SPDX-License-Identifier: MIT\nint main() {}"), (6, "/* SPDX-License-Identifier: GPL-2.0-only */")]
    found = {r.doc_id: (r.licenses, r.license_sentences) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (["MIT"], ["mit", "all-rights"]), 2: ([], []), 3: ([], ["unknown"]), 4: (["All rights reserved"], ["all-rights"]),
                     5: (["MIT"], ["mit"]), 6: (["GPL-2.0"], ["gpl-2"])}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
GNU = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAMES = """3. Neither the name of Example Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
CC0 = """To the extent possible under law, the author has waived all copyright
and related or neighboring rights to this work.
"""


def test_full_license_texts(spark):
    texts = {"MIT": MIT, "GPL-3.0-or-later": GNU.format("", 3), "GPL-2.0-or-later": GNU.format("", 2), "LGPL-2.1-or-later": GNU.format("Lesser ", 2.1),
             "AGPL-3.0-or-later": GNU.format("Affero ", 3), "BSD-2-Clause": BSD, "BSD-3-Clause": BSD + NAMES, "Apache-2.0": APACHE,
             "MPL-2.0": MPL, "ISC": ISC, "CC0-1.0": CC0}
    texts = {name: f"Copyright (c) 2020, Example Inc.\nAll rights reserved.\n\n{text}" if "BSD" in name else text for name, text in texts.items()}
    rows = [(name, form) for name, text in texts.items() for form in (text, re.sub(r"\s*\n[# ]*", " ", text), text.replace("\n", "\r\n"))]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "name string, text string")).collect()
    assert [(r.name, r.licenses) for r in found] == [(name, [name]) for name, _ in rows]
    assert not any("unknown" in r.license_sentences for r in found)


def test_personal_data(spark):
    # Made-up addresses and numbers.
    rows = [(1, "\U0001F600 a@b.c_d@e.f 1.2.3.256 1.2.3.4"), (2, None), (3, "4111 1111 1111 1111, +1 (234) 555-7890"), (4, "4111 1111 1111 1112")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in found} == {
        1: [("email", 2, 7), ("email", 7, 13), ("ip", 24, 31)], 2: [], 3: [("card", 0, 19), ("phone", 21, 38)], 4: []}


def test_personal_data_proposals(spark):
    # Made-up numbers and keys.
    values = {"plain_phone": "212-555-0123", "identity": "123-45-6789", "iban": "DE89 3704 0044 0532 0130 00", "key": "sk_test-4f9a8b7c6d5e",
              "secret": "a1B2" * 20}
    text = spark.createDataFrame([(f"Here: {v}, and more.",) for v in values.values()], "text string")
    found = text.select(*(personal_data.find(F.col("text"), personal_data.PROPOSED[k], personal_data._LIKELY[k])["value"].alias(k) for k in values))
    assert [r[k] for k, r in zip(values, found.collect())] == [[v] for v in values.values()]


def test_every_kind_can_be_accepted(spark):
    # Made-up numbers and keys, once where their places give them away and once among other things.
    values = {"secret": ("token = ", "0f" * 20), "local_phone": ("call ", "(212) 555-0123"), "key": ("api_key: ", "ab_cd12-4f9a8b7c6d5e"), "plain_phone": ("phone: ", "212-555-0123"),
              "identity": ("ssn ", "123-45-6789"), "iban": ("IBAN ", "DE89 3704 0044 0532 0130 00")}
    rows = [(k, f"Here: {before}{value}.") for k, (before, value) in values.items()] + [(f"not {k}", f"Here is part {value}.") for k, (_, value) in values.items()]
    rows.append(("word", "token = Donaudampfschifffahrtsgesellschaft"))
    found = {r.doc_id: {s.kind: s.end - s.start for s in r.added} for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    for kind, (_, value) in values.items():
        assert found[kind].get(kind) == len(value), kind
        assert not found[f"not {kind}"], kind
    assert not found["word"]


def test_texts_with_very_many_matches(spark):
    # Made-up addresses.
    text = spark.createDataFrame([(" ".join(f"10.0.{i // 250}.{i % 250}" for i in range(20_000)),)], "text string")
    spans = text.select(personal_data.find(F.col("text"), personal_data.BASE["ip"], personal_data._LIKELY["ip"]).alias("s")).first().s
    assert len(spans) == 20_000 and (spans[-1].value, spans[-1].start) == ("10.0.79.249", len(text.first().text) - 11)


def test_no_span_is_accepted_below_the_wanted_precision(spark):
    # Made-up values of one form, half of them good, so that nothing tells them apart.
    spans = spark.createDataFrame([(f"{i:06d}", "id ", i % 2 == 0) for i in range(400)], "value string, before string, good boolean")
    assert personal_data.train_judge(spans)[1] > 1


def test_the_judge_learns_from_every_span(spark):
    # Made-up values: 30,000 good ones, and 30,000 of the same form after other words.
    spans = spark.range(60_000).selectExpr("sha1(string(id)) AS value", "if(id % 2 = 0, 'token = ', 'commit ') AS before", "id % 2 = 0 AS good")
    before = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/lexirank/personal_data_*/*"))
    assert personal_data.train_judge(spans)[1] <= 1
    (rows,) = set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/lexirank/personal_data_*/*")) - before
    assert spark.read.parquet(rows).agg(F.sum("spans")).first()[0] == 60_000


def test_toxicity_without_labels(spark, documents):
    model = toxicity.train_toxicity(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(documents, model).agg(F.max("score")).first()[0] < 0.01


def test_toxicity_on_held_out_rows(spark, data_dir):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = toxicity.score_toxicity(documents, toxicity.train_toxicity(documents, labels.where(~held_out)))
    rows = scored.join(labels, "doc_id").where(held_out).collect()
    assert sum((r.score >= 0.7) == (r.toxic == 1) for r in rows) / len(rows) > 0.9


def test_toxic_words_with_equal_counts_all_vote(spark):
    # Made-up texts: each of two words stands in three toxic documents, spread over partitions.
    words = ["zork", "blimp"] * 3 + ["calm"] * 30
    rows = [(i, f"{w} weather number{i}", int(w != "calm")) for i, w in enumerate(words)]
    documents = spark.createDataFrame(rows, "row long, text string, toxic int")
    counted = toxicity.term_counts(documents.repartition(6, "row")).where("n[0] = 3 AND n[3] = 0")
    assert counted.select("documents").distinct().count() == 2
    documents = documents.withColumnRenamed("row", "doc_id")
    model = toxicity.train_toxicity(documents, documents.select("doc_id", "toxic"))
    new = spark.createDataFrame([("a zork",), ("a blimp",), ("a calm",)], "text string")
    zork, blimp, calm = (r.score for r in toxicity.score_toxicity(new, model).collect())
    assert zork == pytest.approx(blimp) and zork > 2 * calm


def test_every_toxic_word_votes_however_many_there_are(spark):
    # Made-up texts: 300 words that stand in ten toxic documents each, and in no clean one.
    words = ["zq" + "".join("abcdefghij"[int(c)] for c in f"{i:03}")[::-1] for i in range(300)]
    rng = random.Random(5)
    spread = [w for _ in range(10) for w in rng.sample(words, len(words))]
    rows = [(i, f"a {' '.join(spread[4 * i:4 * i + 4])} day number {i % 3}", 1) for i in range(750)]
    rows += [(1000 + i, f"a calm day number {i % 3}", 0) for i in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(documents, documents.select("doc_id", "toxic"))
    texts = [f"a {' '.join(words[i:i + 4])} evening" for i in range(0, 300, 4)]
    new = spark.createDataFrame([(t,) for t in [*texts, "a quiet evening"]], "text string")
    scores = {r.text: r.score for r in toxicity.score_toxicity(new, model).collect()}
    assert scores.pop("a quiet evening") < 0.5 < min(scores.values())


def test_vote_sums_equal_the_weights_of_the_votes():
    words = next(word_blocks(pa.array(["b a a c", "", None, "a a a a b b", "d"]), NOT_ALPHANUMERIC, True))[2]
    terms = np.sort(np.concatenate([codes for _, codes in toxicity._terms(words)]))
    terms = np.unique(terms)[:3]
    weights = np.random.default_rng(1).normal(size=3 * len(terms) + 5)
    model = toxicity.ToxicityModel(terms, weights, 0.0)
    assert np.allclose(toxicity.vote_sums(words, model), toxicity.votes(words, terms) @ weights)
