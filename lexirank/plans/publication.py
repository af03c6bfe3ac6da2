"""Publish the corpus as folders of plain text files, and rank words from such folders alone."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as tx
from ..operators import longest, reports
from ..session import work_dir
from ..sources import corpus, files


def folder_spelling(language: str) -> str:
    """A folder name in ASCII that ``files.read_line_files`` lists and URL decoding turns back."""
    name = quote(language, safe="")
    return f"%{ord(name[0]):02X}{name[1:]}" if name[0] in "_." else name


def write_language_folders(lines: DataFrame, folder: str) -> None:
    """Write lines (``language, path, line_no, text``) as text files ``<folder>/<language>/TXT/<name>.txt``.

    Lines are sorted by language, path and number over all tasks, so a large language
    makes many files and a small one few.  Null texts become empty lines.  Spark names the
    folders of a partitioned table itself; they get their final names afterwards.
    """
    spark = lines.sparkSession
    code = F.hex(F.encode("language", "UTF-8")).alias("code")
    ordered = lines.repartitionByRange("language", "path", "line_no").sortWithinPartitions("language", "path", "line_no")
    ordered.select(code, F.coalesce("text", F.lit("")).alias("value")).write.partitionBy("code").text(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for entry in store.listStatus(path(folder)):
        name = entry.getPath().getName()
        if name.startswith("code="):
            language = path(folder, folder_spelling(bytes.fromhex(name.removeprefix("code=")).decode()))
            store.mkdirs(language)
            if not store.rename(entry.getPath(), path(language, "TXT")):
                raise OSError(f"could not name {language}")


def current_edition(spark: SparkSession, output: str) -> str | None:
    """The folder of the latest complete publication under ``output``."""
    try:
        editions = spark.read.schema("number int").json(f"{output}/editions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = editions.agg(F.max("number")).first()[0]
    return None if last is None else f"{output}/edition-{last}"


def publish(lines: DataFrame, output: str) -> str:
    """Write ``lines`` as a new edition under ``output``; it replaces the earlier one as a whole.

    An edition counts once its number is saved, after all its files, so readers see the old
    one or the new one and never a mixture.  Earlier editions stay until someone removes them.
    """
    spark = lines.sparkSession
    last = current_edition(spark, output)
    number = 1 if last is None else int(last.rsplit("-", 1)[1]) + 1
    write_language_folders(lines, f"{output}/edition-{number}")
    spark.createDataFrame([(number,)], "number int").coalesce(1).write.mode("append").json(f"{output}/editions")
    return f"{output}/edition-{number}"


def text_folder_publication(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publish the corpus as language folders of text files and rank the longest words of these files.

    Languages, words and numbers come from the published folders alone.  Lengths are in
    UTF-16 code units.  The report lines are written in rank order.
    """
    out = output or work_dir(spark, "text_folder_publication")
    edition = publish(corpus.corpus_lines(spark, root), out)
    published = files.read_line_files(spark, edition).select(F.url_decode("language").alias("language"), tx.words("text").alias("words"))
    found = published.groupBy("language").agg(
        F.sum(F.size("words")).alias("n_words"), F.min(tx.longest_in_array(F.col("words"), "utf16")).alias("b")).where("b IS NOT NULL")
    winners = found.select("language", "n_words", "b.word", (-F.col("b.neg_length")).cast("int").alias("length"))
    ranked = reports.report_ranked(longest.rank_languages(winners)).select("rank", "language", "n_words", "word", "length", "line")
    number = edition.rsplit("-", 1)[1]
    ranked.write.parquet(f"{out}/table-{number}")
    table = spark.read.parquet(f"{out}/table-{number}")
    reports.write_lines(table, f"{out}/report-{number}", order=["rank"])
    return table
