"""Stages of the pipeline on rows with repeated and missing ids."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_duplicates_are_dropped_by_row(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    rows = [(5, a), (5, b), (7, a), (7, a), (None, a), (None, "c"), (None, "c"), (8, a + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn(corpus_pipeline.ROW, F.monotonically_increasing_id())
    exact = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in exact.collect()) == [(0, "c"), (5, b), (7, a), (8, a + " more")]
    near = corpus_pipeline.drop_near_duplicates(spark, exact, "")
    assert near.columns == ["doc_id", "text"]
    assert sorted((r.doc_id or 0, r.text) for r in near.collect()) == [(0, "c"), (5, b), (7, a)]


def test_other_columns_survive(spark, tmp_path):
    # Made-up documents whose further columns are named like what the stages add.
    extra = ["items", "score", "target", "of", "copy", "size", "n_words"]
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(i, f"{text} {i} {chr(97 + i) * 3}" * (i + 1), f"s{i % 2}", *(f"{c}{i}" for c in extra)) for i in range(12)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *(f"`{c}` string" for c in extra)]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("b1", "nothing of the kind")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "mix_copy"]
    rows = found.collect()
    assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in extra)
