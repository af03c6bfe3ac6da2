"""Report lines and text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Stands for a language without a name.
UNNAMED = "?"


def _language() -> F.Column:
    return F.coalesce("language", F.lit(UNNAMED))


def ranked_line() -> F.Column:
    """``<language> - <word> - <length>``."""
    return F.concat_ws(" - ", _language(), F.col("word"), F.col("length").cast("string"))


def labelled_line() -> F.Column:
    """The German-labelled report line; only the last colon is followed by a space."""
    return F.concat(
        F.lit("Sprache:"), _language(), F.lit(" Längstes Wort:"), F.col("word"),
        F.lit(" Länge: "), F.col("length").cast("string"),
    )


def report_ranked(result: DataFrame) -> DataFrame:
    return result.withColumn("line", ranked_line())


def report_labelled(result: DataFrame) -> DataFrame:
    return result.withColumn("line", labelled_line())


def write_lines(report: DataFrame, path: str, order=None) -> None:
    """Write the ``line`` column as a text output, in ``order`` when given.

    Report frames hold one row per language, so they are written as one file.
    """
    df = report.orderBy(*order) if order else report
    df.select("line").coalesce(1).write.text(path)
