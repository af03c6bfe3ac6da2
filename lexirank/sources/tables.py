"""Typed readers for the tables a folder scan of the corpus produces.

* ``lang_folders``    -- first-level folders; each folder name is a language.
* ``text_files``      -- every version of every file the scan listed.
* ``text_lines``      -- the lines of each file version, as a line reader returns them.
* ``size_scans``      -- later sizes of the listed file versions.
* ``file_events``     -- the change feed of the folder tree.
* ``analysis_runs``   -- requested analyses with their parameters.
* ``junk_substrings`` -- a shared blocklist of substrings.
* ``documents``       -- any table of documents with a language column.

Each reader declares its schema, so a scan never infers types and only the
columns a plan uses are read (Parquet column pruning).  The ``distinct_*``
readers remove repeated deliveries; their rows are exact copies, so a plain
``distinct`` (a hash aggregate with map-side combining) is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANG_FOLDERS = T.StructType([
    T.StructField("folder_id", T.LongType()),
    T.StructField("folder_name", T.StringType()),
    T.StructField("subfolders", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampType()),
])

TEXT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("folder_id", T.LongType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

SIZE_SCANS = T.StructType([
    T.StructField("scan_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("scanned_at", T.TimestampType()),
])

FILE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

ANALYSIS_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("languages", T.ArrayType(T.StringType())),
    T.StructField("exclude_substrings", T.ArrayType(T.StringType())),
    T.StructField("length_unit", T.StringType()),
])

JUNK_SUBSTRINGS = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SCHEMAS = {
    "lang_folders": LANG_FOLDERS,
    "text_files": TEXT_FILES,
    "text_lines": TEXT_LINES,
    "size_scans": SIZE_SCANS,
    "file_events": FILE_EVENTS,
    "analysis_runs": ANALYSIS_RUNS,
    "junk_substrings": JUNK_SUBSTRINGS,
    "documents": DOCUMENTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Deal the rows of a text scan to all cores if ``lexirank.spreadScans`` is ``true``.

    Tokenising is CPU-bound and runs where the rows are read.  A file that is one
    Parquet row group is read by one task, so dealing its rows out first pays on a
    single machine.  It shuffles all text and is off by default.
    """
    if spark.conf.get("lexirank.spreadScans", "false") == "true":
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def lang_folders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lang_folders")


def listing(spark: SparkSession, root: str) -> DataFrame:
    """``text_files`` with each file version once (repeated rows are exact copies)."""
    return read_table(spark, root, "text_files").distinct()


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """``text_lines`` as delivered, repeated rows included.

    Use it for aggregates that repeated rows cannot change (maxima, minima,
    distinct sets); it saves the shuffle that de-duplication costs.
    """
    return spread(read_table(spark, root, "text_lines"), spark)


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """``text_lines`` with each ``(file_id, line_no)`` once."""
    return raw_lines(spark, root).distinct()


def feed(spark: SparkSession, root: str) -> DataFrame:
    """``file_events`` with each event once (repeated rows are exact copies)."""
    return read_table(spark, root, "file_events").distinct()


def analysis_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "analysis_runs")


def junk_substrings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "junk_substrings")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "documents"), spark)
