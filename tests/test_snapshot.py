"""Current-files snapshot: versions, deletions, upsert on rerun; line validation."""

import datetime as dt
import os

from lexirank.plans import corpus, history
from tests.conftest import write_table
from tests.corpus_builder import T0, build

FILES = {"en/TXT/a.txt": ["one"], "en/TXT/b.txt": ["two"], "en/top.txt": ["three"], "x.txt": ["root"]}


def snapshot_rows(df):
    return sorted((r.rel_path, r.file_id, r.language, r.n_lines) for r in df.collect())


def bucket_files(table):
    out = {}
    for d in sorted(os.listdir(table)):
        if d.startswith("bucket="):
            out[d] = sorted(v for v in os.listdir(os.path.join(table, d)) if v.startswith("version="))
    return out


def test_snapshot_upsert(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    ids = build(data, FILES)
    table = str(tmp_path / "current")
    first = snapshot_rows(corpus.corpus_snapshot_merge(spark, str(data), table))
    assert first == sorted([("en/TXT/a.txt", ids["en/TXT/a.txt"], "en", 1), ("en/TXT/b.txt", ids["en/TXT/b.txt"], "en", 1),
                            ("en/top.txt", ids["en/top.txt"], "en", 1), ("x.txt", ids["x.txt"], None, 1)])
    before = bucket_files(table)
    # A new version of a.txt and a deletion of b.txt arrive.
    later = T0 + dt.timedelta(days=40)
    rows = [dict(file_id=900, folder_id=None, rel_path="en/TXT/a.txt", file_name="a.txt", size_bytes=3, modified_at=later)]
    listing = spark.read.parquet(str(data / "text_files.parquet")).collect()
    write_table(data, "text_files", [r.asDict() for r in listing] + rows)
    lines = [r.asDict() for r in spark.read.parquet(str(data / "text_lines.parquet")).collect()]
    write_table(data, "text_lines", lines + [dict(file_id=900, line_no=1, text="uno"), dict(file_id=900, line_no=2, text="dos")])
    events = [r.asDict() for r in spark.read.parquet(str(data / "file_events.parquet")).collect()]
    write_table(data, "file_events", events + [dict(event_id=9, file_id=ids["en/TXT/b.txt"], rel_path="en/TXT/b.txt",
                                                    action="deleted", event_time=later, received_at=later)])
    second = snapshot_rows(corpus.corpus_snapshot_merge(spark, str(data), table))
    assert second == sorted([("en/TXT/a.txt", 900, "en", 2), ("en/top.txt", ids["en/top.txt"], "en", 1),
                             ("x.txt", ids["x.txt"], None, 1)])
    fresh = snapshot_rows(corpus.corpus_snapshot_merge(spark, str(data), str(tmp_path / "fresh")))
    assert fresh == second
    after = bucket_files(table)
    changed = {b for b in after if after[b] != before.get(b)}
    assert 1 <= len(changed) <= 2, (before, after)
    # Nothing was removed: every earlier version is still there.
    assert all(set(before[b]) <= set(after[b]) for b in before)


def test_ingest_validation(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    ids = build(data, {"en/TXT/a.txt": ["ok", None], "en/TXT/B.TXT": ["upper"]},
                extra_lines=[dict(file_id=777, line_no=1, text="orphan line")])
    out = str(tmp_path / "out")
    got = sorted((r.file_id, r.line_no, r.reason, r.dup_count) for r in corpus.corpus_ingest_validation(spark, str(data), out).collect())
    assert got == sorted([(ids["en/TXT/a.txt"], 1, None, 2), (ids["en/TXT/a.txt"], 2, "undecodable", 1),
                          (ids["en/TXT/B.TXT"], 1, "outside_layout", 2), (777, 1, "orphan", 1)])
    assert spark.read.parquet(f"{out}/clean").count() == 1
    counts = {r.reason: r.n_rows for r in spark.read.parquet(f"{out}/counts").collect()}
    assert counts == {None: 1, "undecodable": 1, "outside_layout": 1, "orphan": 1}


def test_merge_with_all_paths_deleted(spark, tmp_path):
    late = T0 + dt.timedelta(days=9)
    gone = dict(event_id=1, file_id=100, rel_path="A/TXT/a.txt", action="deleted", event_time=late, received_at=late)
    build(tmp_path, {"A/TXT/a.txt": ["one"]}, events=[gone])
    assert corpus.corpus_snapshot_merge(spark, str(tmp_path)).collect() == []


def test_version_history_is_corrected_by_late_events(spark, tmp_path):
    def event(i, action, day):
        at = T0 + dt.timedelta(days=day)
        return dict(event_id=i, file_id=i, rel_path="en/TXT/a.txt", action=action, event_time=at, received_at=at)

    def spans():
        rows = history.file_version_history(spark, str(tmp_path), str(tmp_path / "out")).orderBy("event_id").collect()
        return [(r.event_id, r.version_no, r.valid_to and (r.valid_to.replace(tzinfo=dt.timezone.utc) - T0).days, r.ended_by) for r in rows]

    write_table(tmp_path, "file_events", [event(1, "created", 0), event(2, "modified", 10), event(2, "modified", 10)])
    assert spans() == [(1, 1, 10, "modified"), (2, 2, None, None)]
    write_table(tmp_path, "file_events", [event(1, "created", 0), event(2, "modified", 10), event(3, "modified", 5), event(4, "deleted", 12)])
    assert spans() == [(1, 1, 5, "modified"), (2, 3, 12, "deleted"), (3, 2, 10, "modified")]
    assert spans() == [(1, 1, 5, "modified"), (2, 3, 12, "deleted"), (3, 2, 10, "modified")]
