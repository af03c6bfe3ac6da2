"""Profiles of the corpus: frequencies, histograms, per-file statistics, overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import paths
from ..functions import text as tx
from ..operators import blocklist, longest, words
from ..sources import corpus, snapshot, tables


def _tokens(spark: SparkSession, root: str, keep=("language",)) -> DataFrame:
    """Word occurrences of the line-reader corpus, each delivered line once."""
    return words.tokenize(corpus.corpus_lines(spark, root), keep=keep, with_position=False)


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word per language and the number of files holding it."""
    return words.word_frequencies(_tokens(spark, root, keep=("language", "file_id"))).select(
        "language", "word", "occurrences", "n_files"
    )


def top_frequent_words(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words of each language (ties by word)."""
    counts = _tokens(spark, root).groupBy("language", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    top = longest.top_k_per_group(counts, k, ["language"], [F.desc("occurrences"), F.asc("word")])
    return top.select("language", "rank", "word", "occurrences")


def word_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distinct words and occurrences per language and word length."""
    counts = _tokens(spark, root).groupBy("language", "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("language", tx.word_length("word").alias("length")).agg(
        F.count(F.lit(1)).alias("distinct_words"), F.sum("n").alias("occurrences")
    )


def language_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per language: files, lines, words, vocabulary, word lengths."""
    lines = corpus.corpus_lines(spark, root)
    per_line = lines.select(
        "language", "file_id",
        F.coalesce(F.size(tx.words("text")), F.lit(0)).alias("n_words"),
        F.aggregate(F.transform(F.coalesce(tx.words("text"), F.array().cast("array<string>")),
                                lambda w: F.length(w).cast("long")), F.lit(0).cast("long"), lambda a, b: a + b).alias("chars"),
        F.array_max(F.transform(tx.words("text"), lambda w: F.length(w).cast("int"))).alias("max_len"),
    )
    per_file = per_line.groupBy("language", "file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("n_words").alias("n_words"),
        F.sum("chars").alias("chars"), F.max("max_len").alias("max_len"),
    )
    stats = per_file.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_lines").alias("n_lines"),
        F.sum("n_words").alias("n_words"), F.sum("chars").alias("chars"), F.max("max_len").alias("max_length"),
    )
    # Built from the same de-duplicated lines, so the line scan and shuffle are shared.
    distinct = words.vocabulary(lines).groupBy("language").agg(
        F.count(F.lit(1)).alias("n_distinct")
    )
    return stats.join(distinct, "language", "left").select(
        "language", "n_files", "n_lines", "n_words",
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        F.when(F.col("n_words") > 0, F.col("chars") / F.col("n_words")).cast("double").alias("mean_length"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def shared_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Common distinct words and Jaccard similarity of every pair of languages."""
    vocab = words.vocabulary(corpus.corpus_lines(spark, root, dedupe=False))
    pairs = words.pair_overlaps(vocab)
    return pairs.select(
        "language_a", "language_b", "shared",
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).cast("double").alias("jaccard"),
    )


def words_unique_to_language(spark: SparkSession, root: str) -> DataFrame:
    """Words that belong to exactly one language's vocabulary."""
    vocab = words.vocabulary(corpus.corpus_lines(spark, root, dedupe=False))
    return (
        vocab.groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), F.min("language").alias("language"))
        .where(F.col("n") == 1)
        .select("word", "language", tx.word_length("word").alias("length"))
    )


def file_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per current file (any layout): lines, blank lines, words, longest line and word."""
    files = snapshot.current_files(spark, root).select("file_id", F.col("rel_path").alias("path"))
    lines = snapshot.attach(tables.distinct_lines(spark, root), files.select("file_id"), spark, how="left_semi")
    per_line = lines.select(
        "file_id",
        tx.is_blank("text").cast("long").alias("blank"),
        F.coalesce(F.size(tx.words("text")), F.lit(0)).alias("n_words"),
        F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
        tx.longest_in_array(tx.words("text")).alias("best"),
    )
    stats = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("blank").alias("n_blank"), F.sum("n_words").alias("n_words"),
        F.max("chars").alias("max_line_chars"), F.min("best").alias("best"),
    )
    distinct = (
        words.tokenize(lines, keep=("file_id",), with_position=False)
        .distinct()
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return (
        files.join(stats, "file_id", "left")
        .join(distinct, "file_id", "left")
        .select(
            "file_id", "path",
            F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce("n_blank", F.lit(0)).cast("long").alias("n_blank"),
            F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
            F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
            F.coalesce("max_line_chars", F.lit(0)).cast("int").alias("max_line_chars"),
            F.col("best.word").alias("longest_word"),
        )
    )


def blocklist_hits(spark: SparkSession, root: str) -> DataFrame:
    """For each blocklist term: distinct words and languages it removes."""
    terms = tables.junk_substrings(spark, root)
    vocab = words.vocabulary(corpus.corpus_lines(spark, root, dedupe=False))
    hits = blocklist.term_matches(vocab, terms, spark)
    per_term = hits.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_words"), F.count_distinct("language").alias("n_languages")
    )
    return terms.join(per_term, "term", "left").select(
        "term_id", "term",
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("n_languages", F.lit(0)).cast("long").alias("n_languages"),
    )


def junk_run_words(spark: SparkSession, root: str, min_run: int = 10) -> DataFrame:
    """Words holding a run of at least ``min_run`` copies of one code point."""
    run_re = rf"(.)\1{{{min_run - 1},}}"
    # Only lines that contain such a run are tokenised and counted; the filter
    # is pushed below the de-duplication of the lines.
    lines = corpus.corpus_lines(spark, root).where(F.col("text").rlike(run_re))
    counts = (
        words.tokenize(lines, with_position=False)
        .where(F.col("word").rlike(run_re))
        .groupBy("language", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    runs = F.regexp_extract_all("word", F.lit(tx.SAME_CHAR_RUN_PATTERN), 1)
    best = F.array_min(F.transform(runs, lambda r, i: F.struct((-F.length(r)).alias("neg"), i.alias("i"), r.alias("r"))))
    return counts.select(
        "language", "word",
        F.substring(best["r"], 1, 1).alias("run_char"),
        (-best["neg"]).cast("int").alias("run_length"),
        "occurrences",
    )


def encoding_damage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per current file: lines that are null, hold U+FFFD, a byte-order mark or mojibake."""
    files = snapshot.current_files(spark, root).select("file_id", F.col("rel_path").alias("path"))
    lines = snapshot.attach(tables.distinct_lines(spark, root), files, spark)
    t = F.col("text")
    counts = lines.groupBy("file_id", "path").agg(
        F.sum(t.isNull().cast("long")).alias("n_null"),
        F.sum(F.coalesce(t.contains(tx.REPLACEMENT_CHAR), F.lit(False)).cast("long")).alias("n_replacement"),
        F.sum(F.coalesce(t.contains(tx.BYTE_ORDER_MARK), F.lit(False)).cast("long")).alias("n_bom"),
        F.sum(F.coalesce(t.rlike(tx.MOJIBAKE_PATTERN), F.lit(False)).cast("long")).alias("n_mojibake"),
    )
    return counts.where(
        (F.col("n_null") + F.col("n_replacement") + F.col("n_bom") + F.col("n_mojibake")) > 0
    )


def boilerplate_lines(spark: SparkSession, root: str, min_files: int = 5) -> DataFrame:
    """Non-blank line texts that occur in at least ``min_files`` current files."""
    lines = corpus.corpus_lines(spark, root).where(~tx.is_blank("text"))
    per_file = lines.groupBy("text", "language", "file_id").agg(F.count(F.lit(1)).alias("n"))
    per_lang = per_file.groupBy("text", "language").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_lines")
    )
    return (
        per_lang.groupBy("text")
        .agg(F.sum("n_files").alias("n_files"), F.count(F.lit(1)).alias("n_languages"), F.sum("n_lines").alias("n_lines"))
        .where(F.col("n_files") >= min_files)
    )


def folder_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Language folders whose names differ only by case, white space or Unicode form."""
    folders = tables.lang_folders(spark, root).select("folder_id", "folder_name", tx.fold_name("folder_name").alias("norm_name"))
    sizes = folders.groupBy("norm_name").agg(F.count(F.lit(1)).alias("group_size"))
    return folders.join(sizes.where(F.col("group_size") >= 2), "norm_name").select(
        "folder_id", "folder_name", "norm_name", "group_size"
    )


# A manifest entry: ``<file name>=@<display name>,<icon index>``.
MANIFEST_ENTRY = r"(?s)^(.*?)=@(.*),([0-9]+)\z"


def manifest_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the folder manifests (``desktop.ini``) at any depth."""
    manifests = snapshot.current_files(spark, root).where(F.col("file_name") == "desktop.ini").select(
        "file_id", F.col("rel_path").alias("manifest_path"), "language"
    )
    lines = snapshot.attach(tables.distinct_lines(spark, root), manifests, spark)
    text = F.regexp_replace("text", "^" + tx.BYTE_ORDER_MARK, "")
    entries = lines.select("manifest_path", "line_no", "language", text.alias("t")).where(F.col("t").rlike(MANIFEST_ENTRY))
    return entries.select(
        "manifest_path", "line_no",
        paths.first_segment("manifest_path").alias("language"),
        F.regexp_extract("t", MANIFEST_ENTRY, 1).alias("file_name"),
        F.regexp_extract("t", MANIFEST_ENTRY, 2).alias("display_name"),
        F.regexp_extract("t", MANIFEST_ENTRY, 3).try_cast("int").alias("icon_index"),
    )


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Compare each ``TXT`` manifest with the files present beside it."""
    cur = snapshot.current_files(spark, root).where(paths.is_txt_folder_path("rel_path"))
    has_manifest = cur.where(F.col("file_name") == "desktop.ini").select("language").distinct()
    listed = (
        manifest_entries(spark, root)
        .where(paths.is_txt_folder_path("manifest_path") & (paths.last_segment("manifest_path") == "desktop.ini"))
        .select("language", "file_name")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    present = (
        cur.where(F.col("file_name") != "desktop.ini")
        .join(has_manifest, "language", "left_semi")
        .select("language", paths.last_segment("rel_path").alias("file_name"))
        .distinct()
        .withColumn("present", F.lit(True))
    )
    both = listed.join(present, ["language", "file_name"], "full")
    return both.where(F.col("listed").isNull() | F.col("present").isNull()).select(
        "language", "file_name", F.when(F.col("present").isNull(), "missing").otherwise("unlisted").alias("status")
    )
