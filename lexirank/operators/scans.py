"""Ordered scans that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def utc_day(ts: str | Column) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the calendar month (UTC) of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def prior_max(df: DataFrame, key: str, order: list, value: str, block: Column, out: str = "prior_max") -> DataFrame:
    """Add ``out``: the maximum of ``value`` over earlier rows of the same ``key``.

    Rows are ordered by ``order``; ``block`` must not decrease along that order
    (for example the day of the leading timestamp).  The scan runs in two levels,
    within each ``(key, block)`` and then over the per-block maxima of a key, so a
    key with a huge number of rows is spread over many tasks instead of one.
    """
    d = df.withColumn("_block", block)
    within = Window.partitionBy(key, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(value).over(within))
    blocks = d.groupBy(key, "_block").agg(F.max(value).alias("_bmax"))
    across = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(key, "_block", F.max("_bmax").over(across).alias("_before"))
    return (
        d.join(blocks, [key, "_block"])
        .withColumn(out, F.greatest("_local", "_before"))
        .drop("_block", "_local", "_before")
    )


def new_minima(df: DataFrame, key: str, order: list, value: str, block: Column, out: str = "previous") -> DataFrame:
    """Rows whose ``value`` is less than in all earlier rows of the same ``key``.

    ``out`` has the least earlier value, null for a key's first.  Rows with a null value
    don't count.  As in ``prior_max``, ``block`` must not decrease along ``order``: only
    rows that are new minima of their ``(key, block)`` are compared over a whole key.
    """
    d = df.withColumn("_block", block)
    for keys in ([key, "_block"], [key]):
        before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        d = d.withColumn(out, F.min(value).over(before))
        d = d.where(F.col(value).isNotNull() & (F.col(out).isNull() | (F.col(value) < F.col(out))))
    return d.drop("_block")


def dense_positions(df: DataFrame, key: str, order: str, block_size: int = 4096, out: str = "position") -> DataFrame:
    """Add ``out``: the 1-based position of each row within its ``key`` by ``order``.

    ``order`` is an integer column whose values are distinct within a key (gaps
    allowed).  Positions are built from counts per block of ``order`` values and a
    running sum over blocks, so no task has to sort all rows of a large key.
    """
    d = df.withColumn("_blk", F.floor(F.col(order) / block_size))
    within = Window.partitionBy(key, "_blk").orderBy(order)
    d = d.withColumn("_in", F.row_number().over(within))
    counts = d.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(key, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return d.join(counts, [key, "_blk"]).withColumn(out, (F.col("_off") + F.col("_in")).cast("long")).drop(
        "_blk", "_in", "_off"
    )
