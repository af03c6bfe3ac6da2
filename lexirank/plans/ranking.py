"""Longest-word jobs: the ranking, its report forms and its variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import paths
from ..functions import text as tx
from ..operators import longest, reports, words
from ..session import ensure_rdd_checkpoint_dir, work_dir
from ..sources import corpus, files, snapshot, tables

RESULT_COLUMNS = ["rank", "language", "word", "length"]

# Substrings the whole-file job ignores: the manifest's section header and the
# ellipsis pair.  No word can contain them, as words are runs of letters.
WHOLE_FILE_EXCLUSIONS = ("……", "[LocalizedFileNames]")


def language_winners(spark: SparkSession, root: str) -> DataFrame:
    """Longest word per language of the line-reader corpus (unordered)."""
    return longest.longest_word(corpus.corpus_lines(spark, root, dedupe=False))


def ranked_winners(spark: SparkSession, root: str) -> DataFrame:
    return longest.rank_languages(language_winners(spark, root)).select(*RESULT_COLUMNS)


def ranked_longest_words(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each language's longest word, ranked longest first, with its report line.

    The report lines are written in rank order as text to ``output`` (a fresh
    folder under the checkpoint folder by default); the returned frame is the
    ranked table written beside them.
    """
    out = output or work_dir(spark, "ranked_longest_words")
    ranked = reports.report_ranked(ranked_winners(spark, root)).select(*RESULT_COLUMNS, "line")
    ranked.write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    reports.write_lines(table, f"{out}/report", order=["rank"])
    return table


def labelled_longest_words(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The default job: every language's longest word as German-labelled lines."""
    out = output or work_dir(spark, "labelled_longest_words")
    result = reports.report_labelled(language_winners(spark, root))
    result.write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    reports.write_lines(table, f"{out}/report")
    return table


def text_folder_longest_words(spark: SparkSession, folder: str, languages=None, exclude=(), unit: str = "codepoint", labelled: bool = False) -> DataFrame:
    """Longest words with report lines, read from text files ``<folder>/<language>/<subfolder>/<name>.txt``.

    ``languages`` names the language folders to read (``None``: all, an empty list: none);
    words with any of the substrings ``exclude`` are ignored; lengths are in code points or,
    for ``"utf16"``, in UTF-16 code units.  Languages are ranked, or with ``labelled``
    unordered and without ``rank``, with German labels in their lines.
    """
    winners = longest.longest_word(files.read_line_files(spark, folder, languages), unit=unit, exclude=exclude)
    if labelled:
        return reports.report_labelled(winners)
    return reports.report_ranked(longest.rank_languages(winners)).select(*RESULT_COLUMNS, "line")


def documents_longest_words(spark: SparkSession, root: str) -> DataFrame:
    """The ranking over the shared documents table, ``lang`` being the language."""
    winners = longest.longest_word(corpus.documents_corpus(spark, root))
    return longest.rank_languages(winners).select(*RESULT_COLUMNS)


def overall_longest_word(spark: SparkSession, root: str) -> DataFrame:
    return longest.overall_longest_word(language_winners(spark, root)).select("language", "word", "length")


def keep_empty_languages(spark: SparkSession, root: str) -> DataFrame:
    """Longest word for every language folder; folders without words get ``""`` and 0."""
    folders = tables.lang_folders(spark, root).select(F.col("folder_name").alias("language"))
    return longest.keep_empty_languages(language_winners(spark, root), folders)


def first_longest_word(spark: SparkSession, root: str) -> DataFrame:
    """Longest word per language where a tie goes to the first occurrence in
    reading order (path, line number, position)."""
    return longest.first_longest_word(corpus.corpus_lines(spark, root, dedupe=False), order_by=("path", "line_no"))


def sequential_longest_words(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The whole-file variant over every file directly in ``<language>/TXT``.

    Languages are the folders that have a ``TXT`` subfolder; the winner is the first
    longest word in path, line and position order; a language without words reports
    ``""`` and 0; then only the greatest language name is kept for each length.
    Words are taken line by line, which equals tokenising each whole file because
    a line feed always separates words; this keeps a very large file spread over
    many tasks.
    """
    out = output or work_dir(spark, "sequential_longest_words")
    lines = corpus.txt_folder_lines(spark, root, dedupe=False)
    winners = longest.first_longest_word(lines, order_by=("path", "line_no"), exclude=WHOLE_FILE_EXCLUSIONS)
    winners = winners.select("language", "word", "length")
    folders = (
        tables.lang_folders(spark, root)
        .where(F.array_contains("subfolders", "TXT"))
        .select(F.col("folder_name").alias("language"))
        .distinct()
    )
    kept = longest.one_language_per_length(longest.keep_empty_languages(winners, folders))
    result = reports.report_ranked(kept).select("language", "word", "length", "line")
    result.write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    reports.write_lines(table, f"{out}/report", order=[F.desc("length")])
    return table


def longest_words_as_of(spark: SparkSession, root: str, moment: str = "2022-01-01 00:00:00+00:00") -> DataFrame:
    """The ranking as the corpus stood at ``moment``, replaying the change feed."""
    versions = snapshot.versions_as_of(tables.feed(spark, root), tables.listing(spark, root), moment)
    versions = versions.where(paths.is_line_reader_path("rel_path"))
    lines = snapshot.attach(tables.raw_lines(spark, root), versions.select("file_id", "language"), spark)
    return longest.rank_languages(longest.longest_word(lines)).select(*RESULT_COLUMNS)


def longest_word_per_file(spark: SparkSession, root: str) -> DataFrame:
    """The longest word of each current line-reader file."""
    lines = corpus.corpus_lines(spark, root, dedupe=False)
    return longest.longest_word(lines, by=("file_id", "path", "language")).select(
        "file_id", "path", "language", "word", "length"
    )


def author_longest_words(spark: SparkSession, root: str) -> DataFrame:
    """Rank authors by the longest word in their books, over all languages.

    Both are named in the files' names.
    """
    title, author = paths.title_and_author("path")
    books = longest_word_per_file(spark, root).select(
        author.alias("author"), F.struct("language", title.alias("title")).alias("work"), "language", "word", "length",
    ).where("author != ''")
    authors = books.groupBy("author").agg(
        F.count_distinct("work").alias("n_works"), F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("language").alias("n_languages"), F.min(F.struct((-F.col("length")).alias("neg_length"), "word")).alias("b"),
    ).select("author", "n_works", "n_files", "n_languages", "b.word", (-F.col("b.neg_length")).alias("length"))
    # Authors grow with the corpus: they are numbered within each length, behind all longer ones.
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    before = authors.groupBy("length").count().select("length", F.coalesce(F.sum("count").over(longer), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length").orderBy("author"))
    return authors.join(before, "length").select(
        (F.col("before") + within).cast("int").alias("rank"), "author", "n_works", "n_files", "n_languages", "word", "length")


def top_k_longest_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` longest distinct words of each language, ranked."""
    vocab = words.vocabulary(corpus.corpus_lines(spark, root, dedupe=False))
    vocab = vocab.withColumn("length", tx.word_length("word"))
    top = longest.top_k_per_group(vocab, k, ["language"], [F.desc("length"), F.asc("word")])
    return top.select("language", "rank", "word", "length")


def all_tied_longest_words(spark: SparkSession, root: str) -> DataFrame:
    """Every word reaching its language's maximum length, with its occurrences."""
    # One row per language, so the lines stay where they are.
    maxima = F.broadcast(language_winners(spark, root).select("language", F.col("length").alias("max_length")))
    longest_words = F.filter(tx.words("text"), lambda w: F.length(w) == F.col("max_length"))
    # Repeated deliveries are removed on the few words found.
    tokens = corpus.corpus_lines(spark, root, dedupe=False).join(maxima, "language").select(
        "language", "max_length", "file_id", "line_no", F.posexplode(longest_words).alias("nth", "word")
    ).distinct()
    tied = (
        tokens.groupBy("language", "word")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.first("max_length").alias("length"))
    )
    n_tied = tied.groupBy("language").agg(F.count(F.lit(1)).alias("n_tied"))
    return tied.join(n_tied, "language").select("language", "word", F.col("length").cast("int"), "n_tied", "occurrences")


def casefolded_longest_words(spark: SparkSession, root: str) -> DataFrame:
    """Ranking over lower-cased words (Unicode default full mapping)."""
    lines = corpus.corpus_lines(spark, root, dedupe=False)
    folded = F.transform(tx.words("text"), lambda w: F.lower(w))
    return longest.rank_languages(longest.longest_word(lines, word_array=folded)).select(*RESULT_COLUMNS)


def normalized_longest_words(spark: SparkSession, root: str) -> DataFrame:
    """Ranking after NFC normalisation of the text and of the language names."""
    lines = corpus.corpus_lines(spark, root, dedupe=False)
    lines = lines.select(tx.nfc("language").alias("language"), tx.nfc("text").alias("text"))
    return longest.rank_languages(longest.longest_word(lines)).select(*RESULT_COLUMNS)


def winner_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence of each language's winning word: file, line and position."""
    # One row per language, so the lines stay where they are; only lines with the word are split.
    winners = F.broadcast(language_winners(spark, root).select("language", F.col("word").alias("winner")))
    lines = corpus.corpus_lines(spark, root, dedupe=False).join(winners, "language").where(F.col("text").contains(F.col("winner")))
    tokens = words.tokenize(lines, keep=("language", "winner", "file_id", "path", "line_no"))
    # Repeated deliveries are removed last, on the few matching rows.
    return tokens.where("word = winner").select("language", "word", "file_id", "path", "line_no", "pos").distinct()


def variant_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Do the line reader and the whole-file reader find the same winning length?"""
    line_len = language_winners(spark, root).select("language", F.col("length").alias("line_length"))
    file_len = longest.longest_word(corpus.txt_folder_lines(spark, root, dedupe=False)).select(
        "language", F.col("length").alias("file_length")
    )
    both = line_len.join(file_len, "language", "full")
    return both.select(
        "language", "line_length", "file_length",
        F.coalesce(F.col("line_length") == F.col("file_length"), F.lit(False)).alias("agree"),
    )


# Longest distinct words kept per language and length unit as candidates for runs.
RUN_CANDIDATES = 64


def requested_longest_words(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """For each submitted analysis run, the ranked longest words it asked for.

    A run names its languages (null: all; empty: none), substrings whose words are
    ignored and a length unit (null: code points).  Runs with an unknown unit are
    rejected before the corpus is read and written to ``rejected``; results are
    written partitioned by ``run_id``, one result set per run.

    Runs are matched against each language's ``RUN_CANDIDATES`` longest words per
    unit (taken with a group limit before the shuffle); a run's winner is its
    first candidate that no exclusion hits.  Only the (run, language) pairs whose
    candidates are all excluded go back to the full vocabulary (skipped when there
    are none), so the work grows with the runs times the candidates, not with the
    runs times the vocabulary.
    """
    out = output or work_dir(spark, "requested_longest_words")
    runs = tables.analysis_runs(spark, root)
    unit_ok = F.col("length_unit").isNull() | F.col("length_unit").isin(*tx.LENGTH_UNITS)
    runs.where(~unit_ok).withColumn("reason", F.lit("unknown length_unit")).write.parquet(
        f"{out}/rejected"
    )
    params = runs.where(unit_ok).select(
        "run_id",
        F.array_distinct(F.filter("languages", lambda x: x.isNotNull())).alias("langs"),
        F.col("languages").isNull().alias("all_languages"),
        F.coalesce(F.array_distinct(F.filter("exclude_substrings", lambda x: x.isNotNull())),
                   F.array().cast("array<string>")).alias("excl"),
        F.coalesce("length_unit", F.lit("codepoint")).alias("unit"),
    )
    vocab = words.vocabulary(corpus.corpus_lines(spark, root, dedupe=False))
    # Both length units from one vocabulary pass.
    units = F.array(*[F.struct(F.lit(u).alias("unit"), tx.word_length("word", u).alias("length")) for u in tx.LENGTH_UNITS])
    sized = vocab.select("language", "word", F.explode(units).alias("u")).select("language", "word", "u.unit", "u.length")
    cands = longest.top_k_per_group(sized, RUN_CANDIDATES, ["language", "unit"], [F.desc("length"), F.asc("word")])
    # The candidate table is small (languages x units x candidates) and feeds
    # several branches; checkpointing it computes the vocabulary pass once.
    ensure_rdd_checkpoint_dir(spark)
    cands = cands.checkpoint()
    named = params.where(~F.col("all_languages")).select(
        "run_id", F.explode("langs").alias("language"), "excl", "unit"
    )
    every = params.where(F.col("all_languages")).select("run_id", "excl", "unit")
    n_cands = cands.groupBy("language", "unit").agg(F.count(F.lit(1)).alias("n_cands"))

    def excluded(word: F.Column) -> F.Column:
        return F.exists("excl", lambda s: word.contains(s))

    # A run naming languages meets their candidate lists by (language, unit); a
    # run over all languages meets every list of its unit.
    hits = cands.join(named, ["language", "unit"]).unionByName(cands.join(every, "unit")).where(
        ~excluded(F.col("word"))
    )
    from_cands = hits.groupBy("run_id", "language").agg(F.min(F.struct("rank", "word", "length")).alias("b")).select(
        "run_id", "language", F.col("b.word").alias("word"), F.col("b.length").alias("length")
    )
    # Pairs whose language has more words than candidates and all candidates excluded.
    full_lists = n_cands.where(F.col("n_cands") >= RUN_CANDIDATES)
    pairs = full_lists.join(named, ["language", "unit"]).unionByName(full_lists.join(every, "unit"))
    unresolved = pairs.join(from_cands.select("run_id", "language"), ["run_id", "language"], "left_anti")
    unresolved = unresolved.select("run_id", "language", "excl", "unit").checkpoint()
    winners = from_cands
    if not unresolved.isEmpty():
        rest = vocab.join(unresolved, "language").where(~excluded(F.col("word")))
        rest = longest.longest_of_words(rest, by=("run_id", "language"), length=tx.word_length("word", F.col("unit")))
        winners = winners.unionByName(rest)
    ranked = longest.rank_languages(winners, partition=["run_id"]).select("run_id", "rank", "language", "word", "length")
    ranked.write.partitionBy("run_id").parquet(f"{out}/results")
    # With its schema, so that runs without any result read back as no rows.
    return spark.read.schema(ranked.schema).parquet(f"{out}/results").select(
        F.col("run_id").cast("long").alias("run_id"), "rank", "language", "word", "length"
    )


def blocklisted_longest_words(spark: SparkSession, root: str) -> DataFrame:
    """The ranking after dropping words that contain any blocklist term.

    The blocklist is tested against each language's ``RUN_CANDIDATES`` longest
    words first; only languages whose candidates are all blocked go back to their
    whole vocabulary.
    """
    from ..operators import blocklist

    terms = tables.junk_substrings(spark, root)
    vocab = words.vocabulary(corpus.corpus_lines(spark, root, dedupe=False))
    sized = vocab.withColumn("length", tx.word_length("word"))
    cands = longest.top_k_per_group(sized, RUN_CANDIDATES, ["language"], [F.desc("length"), F.asc("word")])
    ensure_rdd_checkpoint_dir(spark)
    cands = cands.checkpoint()
    blocked = blocklist.term_matches(cands.select("language", "word"), terms, spark).select("language", "word")
    kept = cands.join(blocked, ["language", "word"], "left_anti")
    from_cands = longest.longest_of_words(kept)
    full = cands.groupBy("language").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= RUN_CANDIDATES)
    unresolved = full.select("language").join(from_cands.select("language"), "language", "left_anti").checkpoint()
    winners = from_cands
    if not unresolved.isEmpty():
        rest_vocab = vocab.join(unresolved, "language", "left_semi")
        rest_blocked = blocklist.term_matches(rest_vocab, terms, spark).select("language", "word")
        winners = winners.unionByName(
            longest.longest_of_words(rest_vocab.join(rest_blocked, ["language", "word"], "left_anti")))
    return longest.rank_languages(winners).select(*RESULT_COLUMNS)
