"""Jobs over the corpus tables themselves: snapshot, validation, readers, words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import paths
from ..functions import text as tx
from ..operators import words
from ..session import work_dir
from ..sources import corpus, snapshot, tables

SNAPSHOT_COLUMNS = ["rel_path", "file_id", "language", "file_name", "modified_at", "size_bytes", "n_lines"]

# Current-files tables are partitioned by a hash bucket of the path, so a rerun
# writes new versions of only the buckets whose paths changed.
SNAPSHOT_BUCKETS = 64


def current_files_table(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each path with its line count (``n_lines``)."""
    cur = snapshot.current_files(spark, root)
    counts = (
        tables.raw_lines(spark, root)
        .select("file_id", "line_no")
        .distinct()
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return (
        cur.join(counts, "file_id", "left")
        .withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("long"))
        .select(*SNAPSHOT_COLUMNS)
    )


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("rel_path"), F.lit(SNAPSHOT_BUCKETS)).cast("int")


def _latest_versions(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the newest version of every bucket of a current-files table."""
    df = spark.read.parquet(table)
    newest = df.groupBy("bucket").agg(F.max("version").alias("version"))
    return df.join(newest, ["bucket", "version"], "left_semi")


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """Read a current-files table written by :func:`corpus_snapshot_merge`."""
    return _latest_versions(spark, table).where(F.col("rel_path").isNotNull()).select(*SNAPSHOT_COLUMNS)


def corpus_snapshot_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge listing and change feed into the current-files table at ``table``.

    The table is partitioned by a hash bucket of the path and by a version
    number.  A rerun over an existing table writes a new version of only the
    buckets whose rows changed (a path with a new version, a new path or a
    deleted path) and leaves every other bucket untouched; readers take each
    bucket's newest version.  Nothing is deleted or overwritten, so earlier
    versions stay readable.  A bucket left without paths gets a new version
    holding a single null marker row, which readers skip.
    """
    table = table or work_dir(spark, "corpus_snapshot")
    new = current_files_table(spark, root).withColumn("bucket", _bucket())
    try:
        old = _latest_versions(spark, table)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        old = None
    if old is None:
        first = new.withColumn("version", F.lit(1))
        first.write.partitionBy("bucket", "version").parquet(table)
        # Without any path there is no file to take the columns from.
        return spark.read.schema(first.schema).parquet(table).select(*SNAPSHOT_COLUMNS)
    key = SNAPSHOT_COLUMNS + ["bucket"]
    old_rows = old.where(F.col("rel_path").isNotNull()).select(*key)

    def missing_from(left: DataFrame, right: DataFrame) -> DataFrame:
        # Null-safe on every column: a root-level file has a null language.
        l, r = left.alias("l"), right.alias("r")
        cond = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in key]
        return l.join(r, cond, "left_anti").select(F.col("l.bucket").alias("bucket"))

    touched = missing_from(new.select(*key), old_rows).union(missing_from(old_rows, new.select(*key))).distinct()
    version = spark.read.parquet(table).agg(F.max("version")).first()[0] + 1
    rows = new.join(touched, "bucket", "left_semi").select(*key)
    markers = touched.join(new.select("bucket").distinct(), "bucket", "left_anti").select(
        *[F.lit(None).cast(new.schema[c].dataType).alias(c) for c in SNAPSHOT_COLUMNS], "bucket"
    )
    staged = rows.unionByName(markers).withColumn("version", F.lit(version))
    staged.write.mode("append").partitionBy("bucket", "version").parquet(table)
    return read_snapshot(spark, table)


def file_status(spark: SparkSession, root: str) -> DataFrame:
    """Per listed file version: why its lines would be quarantined, or null."""
    cur = snapshot.current_files(spark, root).select("file_id", "rel_path")
    return tables.listing(spark, root).select("file_id").join(cur, "file_id", "left").select(
        "file_id",
        F.when(F.col("rel_path").isNull(), "not_current")
        .when(~paths.is_line_reader_path("rel_path"), "outside_layout")
        .alias("file_reason"),
    )


def corpus_ingest_validation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Check raw lines against the listing and layout.

    One row per distinct ``(file_id, line_no)`` with how often it was delivered and
    the first reason that applies: ``orphan``, ``not_current``, ``outside_layout``,
    ``undecodable``, or null for a valid line.  Writes the clean lines (each once),
    the quarantined lines with their reason and the row count per reason.
    """
    out = output or work_dir(spark, "corpus_ingest_validation")
    # Repeated deliveries are exact copies, so one grouping both counts and removes them.
    per_line = tables.raw_lines(spark, root).groupBy("file_id", "line_no", "text").agg(F.count(F.lit(1)).alias("dup_count"))
    status = file_status(spark, root).withColumn("listed", F.lit(True))
    snapshot.attach(per_line, status, spark, how="left").select(
        "file_id", "line_no", "text", "dup_count",
        F.when(F.col("listed").isNull(), "orphan")
        .when(F.col("file_reason").isNotNull(), F.col("file_reason"))
        .when(F.col("text").isNull(), "undecodable")
        .alias("reason"),
    ).write.parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.where("reason IS NULL").select("file_id", "line_no", "text").write.parquet(f"{out}/clean")
    checked.where("reason IS NOT NULL").select("file_id", "line_no", "text", "dup_count", "reason").write.parquet(f"{out}/quarantine")
    checked.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")).write.parquet(f"{out}/counts")
    return checked.select("file_id", "line_no", "reason", "dup_count")


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages with at least one current line-reader file that has a line."""
    with_lines = tables.raw_lines(spark, root).select("file_id").distinct()
    files = snapshot.line_reader_files(spark, root).select("file_id", "language")
    return (
        files.join(with_lines, "file_id", "left_semi")
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("n_files"))
    )


def corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the current line-reader files, each once, with language and path."""
    return corpus.corpus_lines(spark, root)


def corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """Each current file directly in a language's ``TXT`` folder as one document."""
    return corpus.corpus_files(spark, root)


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per word occurrence of the line-reader corpus."""
    tokens = words.tokenize(corpus.corpus_lines(spark, root), keep=("file_id", "line_no", "language"))
    return tokens.select("file_id", "line_no", "pos", "language", "word")


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The distinct words of each language, case-sensitive."""
    return words.vocabulary(corpus.corpus_lines(spark, root, dedupe=False))


def word_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct word of each language with its code-point and UTF-16 lengths."""
    return words.word_lengths(vocabulary(spark, root))


def misplaced_files(spark: SparkSession, root: str) -> DataFrame:
    """Current files the line reader skips, with the reason."""
    cur = snapshot.current_files(spark, root)
    return cur.select(
        "file_id", "rel_path", paths.misplacement_reason("rel_path", "file_name").alias("reason")
    ).where(F.col("reason").isNotNull())


def run_language_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Check each run's requested language names against the folders.

    status is ``null`` for a null name, ``ok`` for a folder whose corpus has words,
    ``empty`` for a folder without words, ``near`` when the name matches a folder
    only after trimming, lower-casing and NFC (``suggestion`` names the smallest
    such folder) and ``unknown`` otherwise.
    """
    runs = tables.analysis_runs(spark, root).where(F.size("languages") > 0)
    requested = runs.select("run_id", F.explode(F.array_distinct("languages")).alias("requested"))
    folders = tables.lang_folders(spark, root)
    exact = folders.groupBy(F.col("folder_name").alias("requested")).agg(F.min("folder_id").alias("folder_id"))
    with_words = corpus.corpus_lines(spark, root, dedupe=False).where(F.size(tx.words("text")) > 0)
    has_words = with_words.select(F.col("language").alias("requested")).distinct().withColumn("has_words", F.lit(True))
    near = folders.groupBy(tx.fold_name("folder_name").alias("key")).agg(F.min("folder_name").alias("suggestion"))
    res = (
        requested.join(exact, "requested", "left")
        .join(has_words, "requested", "left")
        .withColumn("key", tx.fold_name("requested"))
        .join(near, "key", "left")
    )
    status = (
        F.when(F.col("requested").isNull(), "null")
        .when(F.col("folder_id").isNotNull() & F.col("has_words").isNotNull(), "ok")
        .when(F.col("folder_id").isNotNull(), "empty")
        .when(F.col("suggestion").isNotNull(), "near")
        .otherwise("unknown")
    )
    return res.select(
        "run_id", "requested", "folder_id", status.alias("status"),
        F.when(status == "near", F.col("suggestion")).alias("suggestion"),
    )


def stale_listing_report(spark: SparkSession, root: str) -> DataFrame:
    """Listed file versions whose listed size differs from the length of their lines.

    The newest scan of a version gives its listed size; a version that was never scanned
    keeps the size of the listing.  Versions of unknown size are left out.  A line counts its
    UTF-8 bytes and one for the line break.
    """
    scans = tables.read_table(spark, root, "size_scans").groupBy("file_id").agg(
        F.max(F.struct("scanned_at", "scan_id", "size_bytes")).alias("scan"))
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("bytes")
    # Only numbers are shuffled to drop repeated deliveries.
    lengths = tables.raw_lines(spark, root).select("file_id", "line_no", size).distinct().groupBy("file_id").agg(
        F.sum("bytes").alias("actual"))
    listed = F.when(F.col("scan").isNull(), F.col("size_bytes")).otherwise(F.col("scan.size_bytes"))
    return (
        tables.listing(spark, root).join(scans, "file_id", "left").join(lengths, "file_id", "left")
        .select("file_id", "rel_path", listed.alias("listed_bytes"), F.coalesce("actual", F.lit(0)).cast("long").alias("actual_bytes"),
                F.col("scan.scanned_at").alias("scanned_at"))
        .where("listed_bytes != actual_bytes")
    )
