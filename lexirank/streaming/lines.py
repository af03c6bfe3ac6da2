"""Streams of corpus lines: running winners, vocabulary sizes and record alerts.

Lines stream in and are joined to the file listing as a static table; only
lines of listed versions in the line-reader layout count.  Unlike the batch jobs
every listed version counts, because a stream only adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import paths
from ..functions import text as tx
from ..operators.scans import new_minima
from ..session import fits_broadcast, work_dir
from ..sources import tables
from .sources import stream_table


#: Lines of a file are dealt to so many tasks when the listing is too long to broadcast.
FILE_SLICES = 64
#: So many lines of a file are searched for records by one task at a time.
LINES_PER_BLOCK = 4096


def listed_layout_files(spark: SparkSession, root: str) -> DataFrame:
    return (
        tables.listing(spark, root)
        .where(paths.is_line_reader_path("rel_path"))
        .select("file_id", paths.first_segment("rel_path").alias("language"))
    )


def streamed_lines(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of ``text_lines`` joined to the static listing: ``language, file_id, line_no, text``.

    A listing of up to ``lexirank.broadcastRowLimit`` rows is broadcast.  A longer one is
    shuffled with the lines; one file may hold a large share of them, so each file's lines
    are dealt to ``FILE_SLICES`` tasks.
    """
    lines, keys = stream_table(spark, root, "text_lines", files_per_batch), ["file_id"]
    files = listed_layout_files(spark, root)
    if fits_broadcast(files):
        files = F.broadcast(files)
    else:
        keys.append("slice")
        lines = lines.withColumn("slice", F.pmod("line_no", F.lit(FILE_SLICES)))
        files = files.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(FILE_SLICES - 1))))
    return lines.join(files, keys).select("language", "file_id", "line_no", "text")


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the newest batch folder.  A batch replayed after a failure appends
    the same rows again, so they are de-duplicated here."""
    df = spark.read.parquet(folder)
    last = df.agg(F.max("batch_id").alias("batch_id"))
    return df.join(last, "batch_id").drop("batch_id").distinct()


def streaming_longest_words(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each language's longest word over all streamed lines (ties to the smallest word).

    The stream keeps one ``struct(-length, word)`` per language in its state and
    appends the whole (per-language) table after every micro-batch to a folder
    named by the batch id; a replayed batch appends identical rows, which the
    reader de-duplicates, so nothing is ever overwritten.
    """
    out = output or work_dir(spark, "streaming_longest_words")
    best = (
        streamed_lines(spark, root)
        .select("language", tx.longest_in_array(tx.words("text")).alias("b"))
        .groupBy("language")
        .agg(F.min("b").alias("b"))
        .where(F.col("b").isNotNull())
        .select("language", F.col("b.word").alias("word"), (-F.col("b.neg_length")).cast("int").alias("length"))
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out}/results/batch_id={batch_id}")

    _run(best.writeStream.outputMode("complete").foreachBatch(save), f"{out}/checkpoint")
    return _latest_batch(spark, f"{out}/results").select("language", "word", "length")


def streaming_vocabulary_size(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Distinct words per language over all streamed lines.

    New ``(language, word)`` pairs pass a streaming de-duplication and are appended
    through Spark's exactly-once file sink; the count per language is read from it.
    """
    out = output or work_dir(spark, "streaming_vocabulary_size")
    new_words = (
        streamed_lines(spark, root)
        .select("language", F.explode(F.array_distinct(tx.words("text"))).alias("word"))
        .dropDuplicates(["language", "word"])
    )
    _run(new_words.writeStream.outputMode("append").format("parquet").option("path", f"{out}/vocabulary"),
         f"{out}/checkpoint")
    return (
        spark.read.parquet(f"{out}/vocabulary")
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )


ALERT_SCHEMA = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("previous_word", T.StringType()),
    T.StructField("previous_length", T.IntegerType()),
])


def streaming_record_alerts(spark: SparkSession, root: str, output: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """An alert for every streamed line that gives its language a new longest word.

    Lines of one micro-batch count in order of ``file_id`` and ``line_no``, after those of
    earlier batches.  Of words of one length the smallest is the longest word, so a smaller
    one raises an alert too.  The saved alerts are the only state.  A batch that runs
    again appends equal rows, which readers drop.  Returns all alerts so far:
    ``language, file_id, line_no, word, length, previous_word, previous_length``.
    """
    out = output or work_dir(spark, "streaming_record_alerts")
    saved = T.StructType([*ALERT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    per_line = streamed_lines(spark, root, files_per_batch).select(
        "language", "file_id", "line_no", tx.longest_in_array(tx.words("text")).alias("b")
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("language", "file_id", "line_no", F.when(
            F.col("b").isNotNull(), F.struct("b.neg_length", "b.word")).alias("new"))
        block = F.struct("file_id", F.floor(F.col("line_no") / LINES_PER_BLOCK).alias("block"))
        new = new_minima(lines, "language", ["file_id", "line_no"], "new", block)
        before = spark.createDataFrame([], saved) if batch_id == 0 else spark.read.schema(saved).parquet(f"{out}/alerts")
        old = before.where(F.col("batch_id") < batch_id).groupBy("language").agg(
            F.min(F.struct((-F.col("length")).alias("neg_length"), "word")).alias("old")
        )
        new.join(old, "language", "left").where(
            F.col("old").isNull() | (F.col("new") < F.col("old"))
        ).withColumn("old", F.least("old", "previous")).select(
            "language", "file_id", "line_no", "new.word", (-F.col("new.neg_length")).alias("length"),
            F.col("old.word").alias("previous_word"), F.coalesce(-F.col("old.neg_length"), F.lit(0)).alias("previous_length"),
        ).write.mode("append").parquet(f"{out}/alerts/batch_id={batch_id}")

    _run(per_line.writeStream.foreachBatch(save), f"{out}/checkpoint")
    return spark.read.schema(saved).parquet(f"{out}/alerts").distinct().drop("batch_id")
