"""Jobs over the corpus's history: the change feed, records and vocabulary growth."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import longest, scans, words
from ..session import saved, work_dir
from ..sources import corpus, snapshot, tables

LATE_AFTER_HOURS = 24


def clean_feed(events: DataFrame) -> DataFrame:
    """De-duplicated events flagged ``is_late`` and ``out_of_order``."""
    ev = events.select("event_id", "file_id", "rel_path", "action", "event_time", "received_at")
    flagged = scans.prior_max(
        ev, "rel_path", ["received_at", "event_id"], "event_time",
        block=scans.utc_day("received_at"), out="latest_earlier_event_time",
    )
    return flagged.select(
        "event_id", "file_id", "rel_path", "action", "event_time", "received_at",
        (F.col("received_at") > F.col("event_time") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")).alias("is_late"),
        F.coalesce(F.col("latest_earlier_event_time") > F.col("event_time"), F.lit(False)).alias("out_of_order"),
    )


def event_feed_clean(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """De-duplicate the change feed and flag late and out-of-order events.

    The clean feed is written (to ``output`` or a fresh folder) for the incremental
    jobs to consume, and returned as written.
    """
    out = output or work_dir(spark, "event_feed_clean")
    clean_feed(tables.feed(spark, root)).write.parquet(out)
    return spark.read.parquet(out).select(
        "event_id", "rel_path", "action", "event_time", "received_at", "is_late", "out_of_order"
    )


def file_winners(spark: SparkSession, root: str) -> DataFrame:
    """Longest word of each current line-reader file with its ``modified_at``."""
    lines = corpus.corpus_lines(spark, root, dedupe=False)
    best = longest.longest_word(lines, by=("file_id", "language"))
    files = snapshot.line_reader_files(spark, root).select("file_id", "modified_at")
    return best.join(files, "file_id")


def record_progression(spark: SparkSession, root: str) -> DataFrame:
    """Files that raised their language's longest-word record, in arrival order."""
    best = file_winners(spark, root)
    scanned = scans.prior_max(
        best, "language", ["modified_at", "file_id"], "length",
        block=scans.utc_month("modified_at"), out="previous_length",
    )
    prev = F.coalesce("previous_length", F.lit(0)).cast("int")
    return scanned.where(F.col("length") > prev).select(
        "language", "file_id", "modified_at", "word", "length", prev.alias("previous_length")
    )


def vocabulary_growth_by_month(spark: SparkSession, root: str) -> DataFrame:
    """New distinct words per language and month of file modification, and the running total."""
    files = snapshot.line_reader_files(spark, root).select(
        "file_id", "language", scans.utc_month("modified_at").alias("month")
    )
    lines = snapshot.attach(tables.raw_lines(spark, root), files, spark)
    first_seen = (
        words.tokenize(lines, keep=("language", "month"), with_position=False)
        .groupBy("language", "word")
        .agg(F.min("month").alias("month"))
    )
    new = first_seen.groupBy("language", "month").agg(F.count(F.lit(1)).alias("new_words"))
    # Months whose files are all empty count too.
    months = files.select("language", "month").distinct()
    grown = months.join(new, ["language", "month"], "left").withColumn(
        "new_words", F.coalesce("new_words", F.lit(0)).cast("long")
    )
    w = Window.partitionBy("language").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return grown.select("language", "month", "new_words", F.sum("new_words").over(w).cast("long").alias("total_words"))


def version_spans(events: DataFrame) -> DataFrame:
    """Each version of each path with the time from its event to the path's next one."""
    order = Window.partitionBy("rel_path").orderBy("event_time", "event_id")
    starts = F.when(F.col("action") != "deleted", 1).otherwise(0)
    return events.select(
        "event_id", "rel_path", "file_id", F.sum(starts).over(order).cast("int").alias("version_no"),
        F.col("event_time").alias("valid_from"), F.lead("event_time").over(order).alias("valid_to"),
        F.lead("action").over(order).alias("ended_by"), "action",
    ).where("action != 'deleted'").drop("action")


def file_version_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Keep a table of every version of every path with the span in which it was valid.

    A run over a table that exists appends new spans and those that later or late events
    have changed, under a new revision number.  The newest revision of a span counts, so
    nothing is overwritten.
    """
    out = output or work_dir(spark, "file_version_history")
    spans = version_spans(tables.feed(spark, root))
    columns = spans.columns

    def newest(saved: DataFrame) -> DataFrame:
        last = saved.groupBy("event_id").agg(F.max(F.struct("revision", *columns)).alias("s"))
        return last.select(*(F.col(f"s.{c}").alias(c) for c in columns))

    schema = T.StructType([*spans.schema.fields, T.StructField("revision", T.IntegerType())])
    try:
        saved = spark.read.schema(schema).parquet(out)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        revision, changed = 0, spans
    else:
        revision = (saved.agg(F.max("revision")).first()[0] or 0) + 1
        changed = spans.exceptAll(newest(saved))
    changed.write.mode("append").parquet(f"{out}/revision={revision}")
    return newest(spark.read.schema(schema).parquet(out))


def file_version_changes(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Lines that each version of a file added, removed and kept against the version before.

    Lines are compared as texts, whatever their positions: a text counts as often as it
    occurs.  The added and removed texts are written to ``output`` with their numbers
    (``file_id, text, added, removed``).  Unchanged texts are only counted.
    """
    out = output or work_dir(spark, "file_version_changes")
    order = Window.partitionBy("rel_path").orderBy("modified_at", "file_id")
    versions = saved(tables.listing(spark, root).select("file_id", "rel_path", F.lag("file_id").over(order).alias("previous_file_id"),
                                                        F.lead("file_id").over(order).alias("next_file_id")), "file_versions")
    # A version's lines count as new in its own comparison and as old in that of the next one.
    roles = F.array(F.struct(F.when(F.col("previous_file_id").isNotNull(), F.col("file_id")).alias("file_id"), F.lit(1).alias("change")),
                    F.struct(F.col("next_file_id").alias("file_id"), F.lit(-1).alias("change")))
    compared = versions.select("file_id", F.explode(roles).alias("role")).where("role.file_id IS NOT NULL")
    lines = snapshot.attach(tables.distinct_lines(spark, root), compared, spark)
    surplus = lines.groupBy("role.file_id", "text").agg(F.sum("role.change").alias("surplus")).where("surplus != 0")
    surplus.select("file_id", "text", F.greatest("surplus", F.lit(0)).alias("added"), F.greatest(-F.col("surplus"), F.lit(0)).alias("removed")).write.parquet(out)
    changes = spark.read.parquet(out).groupBy("file_id").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    counts = tables.raw_lines(spark, root).select("file_id", "line_no").distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))

    def number(column: str) -> F.Column:
        return F.coalesce(column, F.lit(0)).cast("long")

    return (
        versions.where("previous_file_id IS NOT NULL").join(changes, "file_id", "left").join(counts, "file_id", "left")
        .select("file_id", "previous_file_id", "rel_path", number("added").alias("added"), number("removed").alias("removed"),
                (number("n") - number("added")).alias("kept"))
    )
