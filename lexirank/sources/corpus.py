"""The line-reader corpus and the whole-file corpus, built from the tables.

``corpus_lines`` is what a line reader sees when it reads every current ``.txt``
file one level below each language folder: one row per line, tagged with its
language (the first path segment, exact) and path.  ``txt_folder_lines`` covers
every current file directly in ``<language>/TXT`` whatever its name, which is what
the whole-file reader reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import paths
from . import snapshot, tables

CORPUS_COLUMNS = ["language", "path", "file_id", "line_no", "text"]


def _lines_of(spark: SparkSession, root: str, files: DataFrame, dedupe: bool) -> DataFrame:
    lines = tables.distinct_lines(spark, root) if dedupe else tables.raw_lines(spark, root)
    files = files.select("file_id", "language", F.col("rel_path").alias("path"))
    return snapshot.attach(lines, files, spark).select(*CORPUS_COLUMNS)


def corpus_lines(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    """Lines of the current line-reader files: ``language, path, file_id, line_no, text``.

    With ``dedupe=False`` repeated deliveries are kept, which is exact and cheaper
    for consumers whose result repeated rows cannot change (maxima, distinct sets).
    Lines of file ids that the listing never had are dropped by the join.
    """
    return _lines_of(spark, root, snapshot.line_reader_files(spark, root), dedupe)


def txt_folder_lines(spark: SparkSession, root: str, dedupe: bool = True) -> DataFrame:
    """Lines of every current file directly in ``<language>/TXT``, any name."""
    files = snapshot.current_files(spark, root).where(paths.is_txt_folder_path("rel_path"))
    return _lines_of(spark, root, files, dedupe)


def whole_documents(lines: DataFrame) -> DataFrame:
    """Join each file's lines, in ``line_no`` order, into one document.

    A null line becomes an empty line; there is no trailing line feed.  A file is
    one row, so one very large file is assembled in one task: use the per-line
    frames for word statistics, which give the same words because no word spans a
    line break.
    """
    return (
        lines.groupBy("language", "path", "file_id")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", F.coalesce("text", F.lit("")).alias("t")))).alias("ls"))
        .select("language", "path", "file_id", F.concat_ws("\n", F.col("ls.t")).alias("text"))
    )


def corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """Each current file of ``<language>/TXT`` with at least one line, as one document."""
    return whole_documents(txt_folder_lines(spark, root))


def documents_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The shared documents table as a corpus: ``language`` is its ``lang`` column."""
    return tables.documents(spark, root).select(F.col("lang").alias("language"), "doc_id", "text")
