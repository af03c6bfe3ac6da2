"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from lexirank.plans import compare
from lexirank.plans.catalog import JOBS, REFERENCE_SQL

FAST = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", FAST)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference(spark, data_dir, scale, name):
    root = os.path.join(data_dir, scale)
    problem = compare.diff(JOBS[name](spark, root), root, REFERENCE_SQL[name])
    assert problem is None, problem


HEADLINE = ["ranked_longest_words", "documents_longest_words", "requested_longest_words",
            "sequential_longest_words", "corpus_snapshot_merge", "word_frequencies", "file_statistics"]


@pytest.mark.parametrize("name", HEADLINE)
def test_matches_reference_sf001(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.01")
    problem = compare.diff(JOBS[name](spark, root), root, REFERENCE_SQL[name])
    assert problem is None, problem


def test_documents_flagship_rows(spark, data_dir):
    rows = JOBS["documents_longest_words"](spark, os.path.join(data_dir, "sf0.001")).orderBy("rank").collect()
    assert [(r.rank, r.language, r.word, r.length) for r in rows] == [
        (1, "fr", "eneauqueeuxairéelleou", 21), (2, "es", "ciónciónosdoasciónja", 20),
        (3, "de", "chungerchachheitie", 18), (4, "en", "arciónciónosarmici", 18)]
