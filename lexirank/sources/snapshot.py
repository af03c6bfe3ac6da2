"""Current files: merge the listing and the change feed.

Each path's current version is its listed row with the greatest ``modified_at``
(ties to the greatest ``file_id``); the path is gone if the feed holds a
``deleted`` event for it at or after that time.  Late-received events apply by
``event_time``.  Both steps are grouped aggregates on ``rel_path`` with map-side
combining; the listing is much smaller than the lines, so these plans are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import paths
from ..session import fits_broadcast
from . import tables


def current_versions(files: DataFrame, events: DataFrame) -> DataFrame:
    """One row per live path: its current version's listing columns plus ``language``."""
    latest = files.groupBy("rel_path").agg(
        F.max(F.struct("modified_at", "file_id", "file_name", "size_bytes", "folder_id")).alias("v")
    )
    deletions = (
        events.where(F.col("action") == "deleted")
        .groupBy("rel_path")
        .agg(F.max("event_time").alias("deleted_at"))
    )
    return (
        latest.join(deletions, "rel_path", "left")
        .where(F.col("deleted_at").isNull() | (F.col("deleted_at") < F.col("v.modified_at")))
        .select(
            "rel_path",
            F.col("v.file_id").alias("file_id"),
            paths.language_of("rel_path").alias("language"),
            F.col("v.file_name").alias("file_name"),
            F.col("v.modified_at").alias("modified_at"),
            F.col("v.size_bytes").alias("size_bytes"),
            F.col("v.folder_id").alias("folder_id"),
        )
    )


def current_files(spark: SparkSession, root: str) -> DataFrame:
    return current_versions(tables.listing(spark, root), tables.feed(spark, root))


def line_reader_files(spark: SparkSession, root: str) -> DataFrame:
    """Current files the line reader reads: ``<language>/<subfolder>/<name>.txt``."""
    return current_files(spark, root).where(paths.is_line_reader_path("rel_path"))


def versions_as_of(events: DataFrame, files: DataFrame, moment) -> DataFrame:
    """Live paths and their versions at ``moment``, replaying the change feed.

    For each path the latest event at or before ``moment`` (ties to the greatest
    ``event_id``) decides: ``deleted`` removes the path, otherwise its ``file_id``
    is the version.  Only versions present in the listing are kept.
    """
    last = (
        events.where(F.col("event_time") <= F.lit(moment).cast("timestamp"))
        .groupBy("rel_path")
        .agg(F.max(F.struct("event_time", "event_id", "action", "file_id")).alias("e"))
        .where(F.col("e.action") != "deleted")
        .select("rel_path", F.col("e.file_id").alias("file_id"),
                paths.language_of("rel_path").alias("language"))
    )
    return last.join(files.select("file_id").distinct(), "file_id", "left_semi")


def attach(lines: DataFrame, files: DataFrame, spark: SparkSession, how: str = "inner") -> DataFrame:
    """Join line rows to per-file rows on ``file_id``.

    The file side is one row per file version, far smaller than the lines, but it
    grows with the corpus.  Its rows and bytes are checked first: under the limits it is
    broadcast and the lines are not shuffled at all; above it the join is a shuffle
    join, where adaptive execution splits the partition of a file that holds a
    large share of all lines.
    """
    if fits_broadcast(files):
        files = F.broadcast(files)
    return lines.join(files, "file_id", how)
