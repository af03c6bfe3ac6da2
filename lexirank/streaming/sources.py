"""Streaming readers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import tables


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they appear in ``folder``.

    The table may be one file ``<name>.parquet``, a folder of part files with that
    name, or several of either named ``<name>-<anything>.parquet``.  Files that are
    added later are picked up in arrival order.
    """
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")
