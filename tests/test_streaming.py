"""Streams and incremental jobs: restarts neither lose nor repeat input."""

import datetime as dt

from lexirank.plans import ranking
from lexirank.streaming import feed, lines
from tests.conftest import write_table
from tests.corpus_builder import T0, build

FILES = {
    "en/TXT/a.txt": ["alpha beta", "gamma"],
    "en/TXT/b.txt": ["delta epsilonic"],
    "de/TXT/c.txt": ["Haus Donaudampfschiff"],
    "de/TXT/_hidden.txt": ["Unsichtbarkeitsmerkmal"],
}


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_restart_adds_only_new_lines(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    ids = build(data, FILES)
    out = str(tmp_path / "out")
    first = rows(lines.streaming_longest_words(spark, str(data), out), "language", "word", "length")
    assert first == [("de", "Donaudampfschiff", 16), ("en", "epsilonic", 9)]
    write_table(data, "text_lines", [dict(file_id=ids["en/TXT/a.txt"], line_no=9, text="supercalifragilistic")],
                file_name="text_lines-2.parquet")
    again = rows(lines.streaming_longest_words(spark, str(data), out), "language", "word", "length")
    assert again == [("de", "Donaudampfschiff", 16), ("en", "supercalifragilistic", 20)]
    fresh = rows(lines.streaming_longest_words(spark, str(data), str(tmp_path / "fresh")), "language", "word", "length")
    assert fresh == again


def test_vocabulary_stream_counts_once(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    ids = build(data, FILES)
    out = str(tmp_path / "out")
    first = rows(lines.streaming_vocabulary_size(spark, str(data), out), "language", "n_distinct")
    assert first == [("de", 2), ("en", 5)]
    assert rows(lines.streaming_vocabulary_size(spark, str(data), out), "language", "n_distinct") == first
    write_table(data, "text_lines", [dict(file_id=ids["en/TXT/b.txt"], line_no=5, text="alpha omega")],
                file_name="text_lines-2.parquet")
    assert rows(lines.streaming_vocabulary_size(spark, str(data), out), "language", "n_distinct") == [("de", 2), ("en", 6)]


def test_record_alerts(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    build(data, FILES)
    out = str(tmp_path / "out")
    alerts = lines.streaming_record_alerts(spark, str(data), out)
    got = rows(alerts, "language", "word", "length", "previous_length")
    assert ("de", "Donaudampfschiff", 16, 0) in got
    final = {}
    for lang, word, length, _ in got:
        if length >= final.get(lang, ("", 0))[1]:
            final[lang] = (word, length)
    assert final == {"de": ("Donaudampfschiff", 16), "en": ("epsilonic", 9)}
    assert rows(lines.streaming_record_alerts(spark, str(data), out), "language", "word") == rows(alerts, "language", "word")
    write_table(data, "text_lines", [dict(file_id=101, line_no=9, text="no record"), dict(file_id=102, line_no=7, text="incomparable")],
                file_name="text_lines-2.parquet")
    later = rows(lines.streaming_record_alerts(spark, str(data), out), "language", "word", "previous_word", "previous_length")
    assert later == [("de", "Donaudampfschiff", None, 0), ("en", "alpha", None, 0), ("en", "epsilonic", "alpha", 5),
                     ("en", "incomparable", "epsilonic", 9)]


def test_every_record_of_a_batch_raises_an_alert(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_BLOCK", 2)
    data = tmp_path / "data"
    data.mkdir()
    ids = build(data, {"en/TXT/a.txt": ["aa", "b", "cccc", "ddd", "eeeee"], "en/TXT/b.txt": ["ffff", "ggggggg", "eeeeeee"]})
    alerts = lines.streaming_record_alerts(spark, str(data), str(tmp_path / "out"))
    a, b = ids["en/TXT/a.txt"], ids["en/TXT/b.txt"]
    assert rows(alerts, "file_id", "line_no", "word", "previous_word", "previous_length") == [
        (a, 1, "aa", None, 0), (a, 3, "cccc", "aa", 2), (a, 5, "eeeee", "cccc", 4),
        (b, 2, "ggggggg", "eeeee", 5), (b, 3, "eeeeeee", "ggggggg", 7)]


def test_incremental_refresh_resumes(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    ids = build(data, FILES)
    out = str(tmp_path / "out")
    first = rows(feed.incremental_longest_words_refresh(spark, str(data), out), "rank", "language", "word", "length")
    assert first == rows(ranking.ranked_winners(spark, str(data)), "rank", "language", "word", "length")
    later = T0 + dt.timedelta(days=30)
    write_table(data, "file_events", [
        dict(event_id=5000, file_id=ids["de/TXT/c.txt"], rel_path="de/TXT/c.txt", action="deleted",
             event_time=later, received_at=later),
        dict(event_id=1000, file_id=ids["de/TXT/c.txt"], rel_path="de/TXT/c.txt", action="created",
             event_time=T0, received_at=later),
    ], file_name="file_events-2.parquet")
    resumed = rows(feed.incremental_longest_words_refresh(spark, str(data), out), "rank", "language", "word", "length")
    assert resumed == [(1, "en", "epsilonic", 9)]
    fresh = rows(feed.incremental_longest_words_refresh(spark, str(data), str(tmp_path / "fresh")),
                 "rank", "language", "word", "length")
    assert fresh == resumed


def test_incremental_refresh_follows_growth_and_deletions(spark, tmp_path):
    data, out = tmp_path / "data", str(tmp_path / "out")
    data.mkdir()
    ids = build(data, FILES)

    def refreshed():
        return rows(feed.incremental_longest_words_refresh(spark, str(data), out), "rank", "language", "word", "length")

    assert refreshed() == [(1, "de", "Donaudampfschiff", 16), (2, "en", "epsilonic", 9)]
    write_table(data, "text_lines", [dict(file_id=ids["en/TXT/a.txt"], line_no=9, text="supercalifragilistic")],
                file_name="text_lines-2.parquet")
    assert refreshed() == [(1, "en", "supercalifragilistic", 20), (2, "de", "Donaudampfschiff", 16)]
    later = T0 + dt.timedelta(days=30)
    write_table(data, "file_events", [
        dict(event_id=9000 + i, file_id=f, rel_path=p, action="deleted", event_time=later, received_at=later)
        for i, (p, f) in enumerate(ids.items())
    ] + [dict(event_id=9100, file_id=987654, rel_path="en/TXT/a.txt", action="modified",
              event_time=later + dt.timedelta(days=1), received_at=later)], file_name="file_events-2.parquet")
    assert refreshed() == []
    last = spark.read.parquet(f"{out}/leaderboard").orderBy("batch_id").collect()[-1]
    assert (last.last_event.event_id, last.board) == (9100, [])


def test_merged_changes_give_the_same_leaderboard(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feed, "MERGE_EVERY", 2)
    data, out = tmp_path / "data", str(tmp_path / "out")
    data.mkdir()
    ids = build(data, FILES)
    for n in range(2, 6):
        board = feed.incremental_longest_words_refresh(spark, str(data), out)
        write_table(data, "text_lines", [dict(file_id=ids["en/TXT/a.txt"], line_no=n + 9, text="z" * 5 * n)],
                    file_name=f"text_lines-{n}.parquet")
    board = feed.incremental_longest_words_refresh(spark, str(data), out)
    assert rows(board, "language", "length") == [("de", 16), ("en", 25)]


def test_streams_join_long_listings_by_slices(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    build(data, FILES)
    spark.conf.set("lexirank.broadcastRowLimit", "0")
    try:
        got = rows(lines.streaming_longest_words(spark, str(data), str(tmp_path / "out")), "language", "word")
    finally:
        spark.conf.unset("lexirank.broadcastRowLimit")
    assert got == [("de", "Donaudampfschiff"), ("en", "epsilonic")]


def test_daily_counts_keep_late_events(spark, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    build(data, FILES)
    out = str(tmp_path / "out")
    first = rows(feed.daily_change_counts_stream(spark, str(data), out), "day", "action", "n_events")
    assert sum(n for *_, n in first) == 4
    late = T0 + dt.timedelta(days=2)
    write_table(data, "file_events", [
        dict(event_id=7000, file_id=100, rel_path="de/TXT/c.txt", action="modified",
             event_time=late, received_at=late + dt.timedelta(days=20)),
        dict(event_id=1000, file_id=100, rel_path="de/TXT/_hidden.txt", action="created",
             event_time=T0, received_at=late),
    ], file_name="file_events-2.parquet")
    got = dict(((d, a), n) for d, a, n in rows(feed.daily_change_counts_stream(spark, str(data), out), "day", "action", "n_events"))
    assert got[(late.date(), "modified")] == 1
    assert sum(got.values()) == 5
