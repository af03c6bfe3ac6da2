"""Typing errors, collocations, keywords and version changes, on small corpora written by the test."""

import datetime as dt
import math
import random

import pytest

from lexirank.plans import history
from tests.conftest import write_table
from tests.corpus_builder import T0, build


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_version_changes(spark, tmp_path):
    build(tmp_path, {"en/TXT/other.txt": ["x"]})
    versions = {1: ["a", "a", "b", None], 2: ["b", "a", "c", None, None], 3: [], 4: ["c"]}
    write_table(tmp_path, "text_files", [dict(file_id=i, rel_path="en/TXT/a.txt", file_name="a.txt", modified_at=T0 + dt.timedelta(days=i)) for i in versions] * 2)
    write_table(tmp_path, "text_lines", [dict(file_id=i, line_no=n, text=t) for i, texts in versions.items() for n, t in enumerate(texts)] * 2)
    out = str(tmp_path / "changes")
    found = sorted((r.file_id, r.previous_file_id, r.added, r.removed, r.kept) for r in history.file_version_changes(spark, str(tmp_path), out).collect())
    assert found == [(2, 1, 2, 1, 3), (3, 2, 0, 5, 0), (4, 3, 1, 0, 0)]
    written = {(r.text, r.added, r.removed) for r in spark.read.parquet(out).where("file_id = 2").collect()}
    assert written == {("a", 0, 1), ("c", 1, 0), (None, 1, 0)}
