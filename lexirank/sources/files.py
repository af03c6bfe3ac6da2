"""Readers for a corpus kept as files: ``<root>/<language>/<subfolder>/<name>``.

These read real folder trees with Spark's text source, deriving the language from
each file's path (``_metadata.file_path``, which is percent-encoded, so it is
decoded with ``+`` protected first).  Unmatched patterns are handled: a language
with no readable file simply has no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_CORPUS = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
])


def _decoded_path() -> F.Column:
    raw = F.col("_metadata.file_path")
    return F.url_decode(F.regexp_replace(raw, r"\+", "%2B"))


def _language_from(path: F.Column, depth_from_end: int) -> F.Column:
    parts = F.split(path, "/", -1)
    return F.element_at(parts, F.size(parts) - F.lit(depth_from_end - 1))


def _glob_escape(name: str) -> str:
    out = []
    for ch in name:
        out.append("\\" + ch if ch in "[]{}*?\\" else ch)
    return "".join(out)


def read_line_files(spark: SparkSession, root: str, languages=None) -> DataFrame:
    """Every line of ``<root>/<language>/<any subfolder>/<name>.txt``.

    Returns ``language, path, text``.  ``languages`` narrows the folders that are
    listed; ``None`` reads all of them.
    """
    root = root.rstrip("/")
    if languages is None:
        patterns = [f"{root}/*/*/*.txt"]
    else:
        patterns = [f"{root}/{_glob_escape(lang)}/*/*.txt" for lang in dict.fromkeys(languages)]
    frames = []
    for p in patterns:
        try:
            frames.append(spark.read.text(p))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    if not frames:
        return spark.createDataFrame([], FILE_CORPUS)
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    path = _decoded_path()
    return df.select(_language_from(path, 3).alias("language"), path.alias("path"), F.col("value").alias("text"))


def read_whole_files(spark: SparkSession, root: str, languages=None, skip_unreadable: bool = False) -> DataFrame:
    """Each file directly in ``<root>/<language>/TXT``, any extension, as one document.

    Returns ``language, path, text``.  With ``skip_unreadable`` corrupt or vanished
    files are skipped instead of failing the job.
    """
    root = root.rstrip("/")
    langs = ["*"] if languages is None else [_glob_escape(x) for x in dict.fromkeys(languages)]
    reader = spark.read
    if skip_unreadable:
        reader = reader.option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    frames = []
    for lang in langs:
        try:
            frames.append(reader.text(f"{root}/{lang}/TXT", wholetext=True))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    if not frames:
        return spark.createDataFrame([], FILE_CORPUS)
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    path = _decoded_path()
    return df.select(_language_from(path, 3).alias("language"), path.alias("path"), F.col("value").alias("text"))


def folder_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages with at least one non-empty ``.txt`` file in the line-reader layout.

    Files are listed with the ``binaryFile`` source without selecting their
    content, so nothing but the listing and the file lengths is read.
    """
    root = root.rstrip("/")
    try:
        listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(f"{root}/*/*")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], "language string")
    # binaryFile paths are plain (not percent-encoded) URIs; cut everything up to the root.
    rel = F.regexp_replace(F.col("path"), r"^.*?\Q" + root + r"\E/", "")
    parts = F.split(rel, "/", -1)
    name = F.element_at(parts, -1)
    in_layout = (F.size(parts) == 3) & name.endswith(".txt") & ~(name.startswith("_") | name.startswith("."))
    return (
        listed.where((F.col("length") > 0) & in_layout)
        .select(F.element_at(parts, 1).alias("language"))
        .distinct()
    )
