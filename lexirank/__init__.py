"""lexirank: word-level analysis of multilingual text corpora on Apache Spark.

The library reads a corpus of text files filed by language (as a folder tree or as
the listing, line and change-feed tables a folder scan produces), splits the text
into Unicode words and answers questions about each language's vocabulary: its
longest word, how the languages rank by it, word frequencies, overlaps, duplicates,
data-quality problems and approximate sketches. Every job is a lazy DataFrame plan
over built-in Spark SQL expressions, so all languages are processed together and
the work is partitioned and shuffled by Spark.

Subpackages:

* ``sources``   -- typed readers for the corpus tables and folder trees, file
  snapshots (current versions, as-of replay) and the line-reader corpus.
* ``functions`` -- column expressions: tokenising, lengths, path layout, Unicode.
* ``operators`` -- DataFrame -> DataFrame building blocks (longest word, ranking,
  vocabulary, statistics, similarity, duplicates, quality checks, sketches).
* ``plans``     -- the named end-to-end jobs, each ``(spark, root) -> DataFrame``.
* ``streaming`` -- Structured Streaming and incremental jobs.
"""

__version__ = "0.1.0"
