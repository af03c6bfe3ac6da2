"""Steps that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import broadcast_row_limit, saved
from ..sources.tables import table_path

#: Runs of characters that are no white space: the words of a text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def whole_text(text: str = "text") -> Column:
    """The text, or an empty one where it is null."""
    return F.coalesce(F.col(text), F.lit(""))


def without(df: DataFrame, names) -> DataFrame:
    """Drop columns whose names, in any case, equal those of results that are to come."""
    taken = {n.lower() for n in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def without_rows(documents: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """Rows of ``documents`` whose ``key``, which tells rows apart, isn't among ``dropped``.

    A list of keys that is short enough is broadcast, so that texts stay where they are.
    A longer one is joined by shuffling both.
    """
    keys = saved(dropped.select(key), "dropped_rows")
    if keys.count() <= broadcast_row_limit(documents.sparkSession):
        keys = F.broadcast(keys)
    return documents.join(keys, key, "left_anti").select(documents.columns)
