"""Editing sessions and unscanned files, over several batches, with late and repeated events."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from lexirank.streaming import windows
from tests.conftest import ARROW, write_table
from tests.corpus_builder import T0


def day(n):
    return T0 + dt.timedelta(days=n)


def event(event_id, n, path="en/TXT/a.txt", action="modified"):
    return dict(event_id=event_id, file_id=event_id, rel_path=path, action=action, event_time=day(n), received_at=day(n))


def test_sessions(spark, tmp_path):
    data, out = tmp_path / "data", str(tmp_path / "out")
    data.mkdir()
    first = [event(1, 0), event(1, 0), event(2, 90), event(3, 181), event(4, 5, "b"), event(5, 185, "b", "deleted")]
    write_table(data, "file_events", first)

    def found():
        return sorted(((r.rel_path[-5:], (r.first_event - T0.replace(tzinfo=None)).days, (r.last_event - T0.replace(tzinfo=None)).days, r.n_events)
                       for r in windows.edit_sessions_stream(spark, str(data), out).collect()))

    assert found() == [("a.txt", 0, 90, 2), ("a.txt", 181, 181, 1), ("b", 5, 5, 1), ("b", 185, 185, 1)]
    # A late event joins two sessions, a repeated one changes nothing, and a much later one settles the rest.
    write_table(data, "file_events", [event(6, 160), event(3, 181)], file_name="file_events-2.parquet")
    assert found() == [("a.txt", 0, 181, 4), ("b", 5, 5, 1), ("b", 185, 185, 1)]
    write_table(data, "file_events", [event(7, 900, "b")], file_name="file_events-3.parquet")
    assert found() == [("a.txt", 0, 181, 4), ("b", 5, 5, 1), ("b", 185, 185, 1), ("b", 900, 900, 1)]
    write_table(data, "file_events", [event(8, 901, "b")], file_name="file_events-4.parquet")
    assert found() == [("a.txt", 0, 181, 4), ("b", 5, 5, 1), ("b", 185, 185, 1), ("b", 900, 901, 2)]
    last = max(spark.read.parquet(f"{out}/open").select("batch_id").distinct().collect())[0]
    assert spark.read.parquet(f"{out}/open/batch_id={last}").count() == 1


def test_unscanned_files(spark, tmp_path):
    data, out = tmp_path / "data", str(tmp_path / "out")
    data.mkdir()
    schema = pa.schema([("scan_id", pa.int64()), ("file_id", pa.int64()), ("size_bytes", pa.int64()), ("scanned_at", ARROW["file_events"].field("event_time").type)])

    def scans(name, rows):
        columns = zip(*rows)
        pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema), str(data / name))

    def found():
        return sorted(r.event_id for r in windows.unscanned_files_stream(spark, str(data), out).collect())

    write_table(data, "file_events", [event(1, 0), event(2, 0), event(3, 0), event(4, 0, action="deleted"), event(5, 10), event(5, 10), event(6, 35)])
    # File 1 is measured on the last day, 2 a day later, 3 not at all; 5 and 6 still have time.
    scans("size_scans.parquet", [(1, 1, 10, day(30)), (1, 1, 10, day(30)), (2, 2, 10, day(31)), (3, 3, None, day(5))])
    assert found() == [2, 3]
    scans("size_scans-2.parquet", [(4, 5, 10, day(38)), (5, 3, 10, day(39))])
    write_table(data, "file_events", [event(7, 20), event(3, 0)], file_name="file_events-2.parquet")
    assert found() == [2, 3]
    write_table(data, "file_events", [event(8, 80)], file_name="file_events-3.parquet")
    assert found() == [2, 3, 6, 7]
    assert found() == [2, 3, 6, 7]
