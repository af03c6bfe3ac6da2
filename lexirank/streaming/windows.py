"""Streams that wait: editing sessions that pause, and new files that no size scan covers.

Both keep what may still change as a small table, written anew by every micro-batch, and
append what is settled.  A batch that runs again after a stop writes equal rows, which
readers drop, so nothing is lost, repeated or overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir
from .feed import LATENESS
from .lines import _run
from .sources import stream_table

PAUSE = "90 days"
SCANNED_WITHIN = "30 days"

SESSIONS = T.StructType([T.StructField("rel_path", T.StringType()), T.StructField("first_event", T.TimestampType()),
                         T.StructField("last_event", T.TimestampType()), T.StructField("n_events", T.LongType())])


def _ago(moment: F.Column, *spans: str) -> F.Column:
    for span in spans:
        moment = moment - F.expr(f"INTERVAL {span}")
    return moment


def _saved(spark: SparkSession, folder: str, schema: T.StructType, batch_id: int | None = None) -> DataFrame:
    """Rows saved by one batch, or by all."""
    if batch_id is not None and batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder if batch_id is None else f"{folder}/batch_id={batch_id}").select(*schema.names).distinct()


def _last_batch(spark: SparkSession, folder: str) -> int:
    return spark.read.parquet(folder).agg(F.max("batch_id")).first()[0]


def merge_sessions(pieces: DataFrame, pause: str = PAUSE) -> DataFrame:
    """Join sessions of one path that are no further apart than ``pause``."""
    order = Window.partitionBy("rel_path").orderBy("first_event", "last_event")
    before = F.max("last_event").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (_ago(F.col("first_event"), pause) > before)
    numbered = pieces.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("rel_path", "number").agg(
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"), F.sum("n_events").alias("n_events")).drop("number")


def edit_sessions_stream(spark: SparkSession, root: str, output: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Sessions in which each path was changed, parted by pauses of more than ``PAUSE``.

    The feed is streamed.  Events count up to ``LATENESS`` after newer ones, and may then
    lengthen a session or join two.  Sessions that no such event can reach any more are
    settled and leave the state.  Returns the settled and the open ones:
    ``rel_path, first_event, last_event, n_events``.
    """
    out = output or work_dir(spark, "edit_sessions_stream")
    events = stream_table(spark, root, "file_events", files_per_batch).withWatermark("event_time", LATENESS)

    def save(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("rel_path", F.session_window("event_time", PAUSE)).agg(
            F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"), F.count(F.lit(1)).alias("n_events")).drop("session_window")
        sessions = merge_sessions(_saved(spark, f"{out}/open", SESSIONS, batch_id - 1).unionByName(new)).persist()
        newest = sessions.agg(F.max("last_event")).first()[0]
        settled = F.coalesce(F.col("last_event") < _ago(F.lit(newest).cast("timestamp"), LATENESS, PAUSE), F.lit(False))
        sessions.where(settled).write.mode("append").parquet(f"{out}/settled/batch_id={batch_id}")
        sessions.where(~settled).write.mode("append").parquet(f"{out}/open/batch_id={batch_id}")
        sessions.unpersist()

    _run(events.dropDuplicatesWithinWatermark(["event_id"]).select("rel_path", "event_time").writeStream.foreachBatch(save), f"{out}/checkpoint")
    return _saved(spark, f"{out}/settled", SESSIONS).unionByName(_saved(spark, f"{out}/open", SESSIONS, _last_batch(spark, f"{out}/open")))


EVENTS = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("file_id", T.LongType()),
                       T.StructField("rel_path", T.StringType()), T.StructField("event_time", T.TimestampType())])
#: What batches hand on: undecided events, scans that later events may need, and the newest times seen.
WAITING = T.StructType([*EVENTS.fields, T.StructField("scanned_at", T.TimestampType()),
                        T.StructField("newest_event", T.TimestampType()), T.StructField("newest_scan", T.TimestampType())])


def unscanned_files_stream(spark: SparkSession, root: str, output: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """New file versions that no scan measured within ``SCANNED_WITHIN`` after their event.

    The change feed and the size scans are read as one stream.  Scans come in order of
    time, so an event is reported as soon as a later scan shows that its time is over.
    When both are drained, events whose time the feed shows to be over are reported too.
    Events count up to ``LATENESS`` after newer ones; scans older than that leave the state.
    Reports are appended and never taken back: ``event_id, file_id, rel_path, event_time``.
    """
    out = output or work_dir(spark, "unscanned_files_stream")
    events = stream_table(spark, root, "file_events", files_per_batch).withWatermark("event_time", LATENESS).dropDuplicatesWithinWatermark(["event_id"])
    scans = stream_table(spark, root, "size_scans", files_per_batch).select(
        "file_id", "scanned_at", F.col("size_bytes").isNotNull().alias("measured"))
    rows = events.select("event_id", "file_id", "rel_path", "event_time", (F.col("action") != "deleted").alias("measured")).unionByName(scans, allowMissingColumns=True)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        before = _saved(spark, f"{out}/waiting", WAITING, batch_id - 1)
        newest = batch.select(F.col("event_time").alias("newest_event"), F.col("scanned_at").alias("newest_scan")).unionByName(
            before.select("newest_event", "newest_scan")).agg(F.max("newest_event").alias("newest_event"), F.max("newest_scan").alias("newest_scan"))
        last = newest.first()
        new = batch.where("measured").select(*EVENTS.names, "scanned_at").unionByName(before.select(*EVENTS.names, "scanned_at"))
        measured = new.where("scanned_at IS NOT NULL").select("file_id", "scanned_at").distinct()
        open_ = uncovered(new.where("event_id IS NOT NULL").select(*EVENTS.names), measured).persist()
        over = F.coalesce(F.col("event_time") < _ago(F.lit(last.newest_scan).cast("timestamp"), SCANNED_WITHIN), F.lit(False))
        open_.where(over).write.mode("append").parquet(f"{out}/reports/batch_id={batch_id}")
        useful = F.coalesce(F.col("scanned_at") >= _ago(F.lit(last.newest_event).cast("timestamp"), LATENESS), F.lit(True))
        open_.where(~over).unionByName(measured.where(useful), allowMissingColumns=True).unionByName(
            newest, allowMissingColumns=True).select(*WAITING.names).write.mode("append").parquet(f"{out}/waiting/batch_id={batch_id}")
        open_.unpersist()
        batch.unpersist()

    _run(rows.writeStream.foreachBatch(save), f"{out}/checkpoint")
    number = _last_batch(spark, f"{out}/waiting")
    waiting = _saved(spark, f"{out}/waiting", WAITING, number)
    newest_event = waiting.agg(F.max("newest_event")).first()[0]
    over = waiting.where("event_id IS NOT NULL").where(F.col("event_time") < _ago(F.lit(newest_event).cast("timestamp"), SCANNED_WITHIN))
    over.select(*EVENTS.names).write.mode("append").parquet(f"{out}/reports/batch_id={number}")
    return _saved(spark, f"{out}/reports", EVENTS)


def uncovered(events: DataFrame, scans: DataFrame, within: str = SCANNED_WITHIN) -> DataFrame:
    """Events whose file no scan (``file_id, scanned_at``) measured from their time until ``within`` later."""
    e, s = events.alias("e"), scans.alias("s")
    in_time = (F.col("s.scanned_at") >= F.col("e.event_time")) & (_ago(F.col("s.scanned_at"), within) <= F.col("e.event_time"))
    return e.join(s, (F.col("e.file_id") == F.col("s.file_id")) & in_time, "left_anti")
