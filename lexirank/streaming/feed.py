"""Streams of the change feed: daily change counts and the incremental leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import paths
from ..functions import text as tx
from ..operators import longest, scans
from ..session import work_dir
from ..sources import tables
from .lines import _run
from .sources import stream_table

# Events up to this much older than the newest event time seen are still counted.
LATENESS = "31 days"


def daily_change_counts_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Distinct events per UTC day of ``event_time`` and action, from the streamed feed.

    A watermark of ``LATENESS`` bounds the de-duplication and aggregation state;
    updated counts are appended per micro-batch (a replayed batch appends the same
    rows) and the newest value of each ``(day, action)`` is the result.
    """
    out = output or work_dir(spark, "daily_change_counts_stream")
    events = stream_table(spark, root, "file_events").withWatermark("event_time", LATENESS)
    counts = (
        events.dropDuplicatesWithinWatermark(["event_id"])
        .groupBy(F.window("event_time", "1 day").alias("w"), "action")
        .agg(F.count(F.lit(1)).alias("n_events"))
        .select(F.col("w.start").alias("start"), "action", "n_events")
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("day", scans.utc_day("start")).drop("start").write.mode("append").parquet(
            f"{out}/updates/batch_id={batch_id}"
        )

    _run(counts.writeStream.outputMode("update").foreachBatch(save), f"{out}/checkpoint")
    updates = spark.read.parquet(f"{out}/updates").distinct()
    newest = updates.groupBy("day", "action").agg(F.max(F.struct("batch_id", "n_events")).alias("v"))
    return newest.select("day", "action", F.col("v.n_events").alias("n_events"))


#: Saved changes are merged into one table after so many micro-batches.
MERGE_EVERY = 16


def _merged(changes: DataFrame) -> DataFrame:
    """One row per path and version, and one per file for its lines.

    Merging the same rows twice changes nothing, so a replayed batch does no harm.
    """
    return changes.groupBy("rel_path", "file_id", "is_delete").agg(
        F.max("event_time").alias("event_time"), F.max("received").alias("received"), F.min("best").alias("best")
    )


def _leaderboard(state: DataFrame, listed: DataFrame) -> DataFrame:
    """Rank the longest words of the files that the events so far leave in place."""
    events = state.where("rel_path IS NOT NULL").join(listed.withColumn("listed", F.lit(True)), "file_id", "left")
    newest = events.where(F.col("is_delete") | F.col("listed")).groupBy("rel_path").agg(
        F.max(F.struct("event_time", "is_delete", "file_id")).alias("e")
    )
    current = newest.where(~F.col("e.is_delete") & paths.is_line_reader_path("rel_path")).select(
        F.col("e.file_id").alias("file_id"), paths.first_segment("rel_path").alias("language")
    )
    winners = state.where("rel_path IS NULL AND best IS NOT NULL").select("file_id", "best.word")
    return longest.rank_languages(longest.longest_of_words(current.join(winners, "file_id")))


def incremental_longest_words_refresh(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Keep a saved leaderboard of longest words current as events and lines arrive.

    One stream reads the change feed and the lines, each row once.  A micro-batch
    saves only what it brings: per path and version the newest event, per file the
    longest word of its new lines.  The leaderboard is then ranked from these saved
    rows, so a file that grows, a late event and a deleted path all take effect
    without reading old lines again.  Versions that the listing doesn't have are
    ignored, except in deletions.

    Leaderboard and last processed event are saved together as one row.  After a stop
    the stream goes on behind the last finished batch; a batch that runs again appends
    rows that change nothing.  Nothing is overwritten.
    """
    out = output or work_dir(spark, "incremental_longest_words_refresh")
    events = stream_table(spark, root, "file_events").select(
        "rel_path", "file_id", (F.col("action") == "deleted").alias("is_delete"), "event_time",
        F.struct("received_at", "event_id").alias("received"),
    )
    lines = stream_table(spark, root, "text_lines").select("file_id", tx.longest_in_array(tx.words("text")).alias("best"))

    def step(batch: DataFrame, batch_id: int) -> None:
        changes = _merged(batch)
        changes.write.mode("append").parquet(f"{out}/changes/batch_id={batch_id}")
        begin = batch_id // MERGE_EVERY * MERGE_EVERY
        folders = [f"{out}/changes/batch_id={k}" for k in range(begin, batch_id + 1)]
        if begin:
            folders.append(f"{out}/merged/batch_id={begin - 1}")
        state = _merged(spark.read.schema(changes.schema).parquet(*folders))
        if (batch_id + 1) % MERGE_EVERY == 0:
            state.write.mode("append").parquet(f"{out}/merged/batch_id={batch_id}")
        board = _leaderboard(state, tables.listing(spark, root).select("file_id").distinct())
        last = state.agg(F.max("received").alias("last_event"))
        saved = board.select(F.struct("rank", "language", "word", "length").alias("row")).unionByName(
            last, allowMissingColumns=True
        )
        saved.agg(
            F.current_timestamp().alias("saved_at"), F.max("last_event").alias("last_event"), F.collect_list("row").alias("board")
        ).write.mode("append").parquet(f"{out}/leaderboard/batch_id={batch_id}")

    _run(events.unionByName(lines, allowMissingColumns=True).writeStream.foreachBatch(step), f"{out}/checkpoint")
    boards = spark.read.parquet(f"{out}/leaderboard")
    newest = boards.agg(F.max(F.struct("batch_id", "saved_at", "board")).alias("b"))
    return newest.select(F.inline("b.board"))
