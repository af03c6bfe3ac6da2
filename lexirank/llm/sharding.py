"""Deal documents to shards that all hold the same mixture of sources.

Rows of each source are shuffled by a seeded hash and ranked.  A row's rank as a
fraction of its source's size says where in the whole it belongs: sorting by it
interleaves the sources in proportion, and any stretch of that order holds each source
about as often as the whole does.  Shards are equal stretches.

No task ranks a whole source: ranks are counted within blocks of hashes, then over the
blocks.  Blocks and their number both grow with the square root of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved, whole_text, without

_LEAST_BLOCK = 1000


def measured(documents: DataFrame) -> DataFrame:
    """Each row's id and source, its size (UTF-8 bytes and one more) and a checksum of its text (null: empty)."""
    text = whole_text()
    return documents.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))


def _hash_share(*columns: Column) -> Column:
    """A number from 0 to below 1, even over different values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 12) / F.lit(float(1 << 52))


def _positions(rows: DataFrame, groups: list[str], share: str, more: list[str], blocks: int, out: str) -> DataFrame:
    """Number the rows of each group from 0 by ``share`` (0 to below 1, even), then ``more``; ``rows`` must be saved."""
    dealt = rows.withColumn("block", F.floor(F.col(share) * blocks))
    keys = [*groups, "block"]
    earlier = Window.partitionBy(*groups).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).select(*keys, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(share, *more)) - 1
    return dealt.withColumn("within", within).join(before, keys).withColumn(out, F.col("before") + F.col("within")).drop("block", "within", "before")


def shard_plan(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 within the shard) to the result of ``measured``.

    Numbers of rows differ by at most one between shards.  Null is a source like any
    other.  Rows with equal ids are told apart by their texts; fully repeated rows are
    separate rows in neighbouring places.  The same rows and seed give the same shards.
    """
    keys = [F.lit(seed), F.col("doc_id"), F.col("text_crc32")]
    order = ["doc_id", "text_crc32", "size"]
    rows = saved(rows.withColumn("stratum", F.xxhash64("source")).withColumn("drawn", _hash_share(*keys)), "shard_rows")
    total = rows.count()
    blocks = max(1, total // max(_LEAST_BLOCK, math.isqrt(total)))
    sizes = rows.groupBy("stratum").agg(F.count(F.lit(1)).alias("stratum_rows"))
    ranked = _positions(rows, ["stratum"], "drawn", order, blocks, "rank").join(sizes, "stratum")
    # Sources begin at different phases, so that the only rows of small ones don't all meet in the middle.
    place = (F.col("rank") + _hash_share(F.lit(seed), F.col("stratum"))) / F.col("stratum_rows")
    placed = saved(ranked.withColumn("place", place).drop("rank", "stratum_rows", "drawn"), "shard_places")
    numbered = _positions(placed, [], "place", ["stratum", *order], blocks, "position")
    shard = F.expr(f"position * {shards} div {total or 1}")
    begin = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return numbered.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("position") - begin).drop("stratum", "place", "position")


def write_shards(documents: DataFrame, shards: int, path: str, seed: int = 0, rows_per_file: int = 100_000) -> DataFrame:
    """Write ``documents`` with all their columns to folders ``shard=<n>`` under ``path``, each in order of ``slot``.

    Only ids and measures are ranked; texts move once to meet their places and once to
    be written in order.  Columns named ``shard`` or ``slot`` are replaced.
    """
    keys = ["doc_id", "size", "text_crc32", "repeat"]
    repeat = F.row_number().over(Window.partitionBy(*keys[:-1]).orderBy(F.lit(0)))
    plan = saved(shard_plan(measured(documents), shards, seed).withColumn("repeat", repeat), "shard_plan")
    text = whole_text()
    names = without(documents, ["shard", "slot"]).columns
    rows = documents.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("row"), "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text).alias("text_crc32")).withColumn("repeat", repeat)
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys]
    found = rows.alias("r").join(plan.alias("p"), same).select("r.row.*", "p.shard", "p.slot")
    files = max(shards, plan.count() // rows_per_file)
    ordered = found.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(found.schema).parquet(path)
