"""Session helpers: where jobs keep durable state, and recommended settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Side tables with more text than this are not broadcast, however few rows they have.
BROADCAST_TEXT_BYTES = 256 << 20

# Settings the jobs are designed for.  AQE coalesces the many small shuffle
# partitions of per-language results and splits skewed join partitions (one file
# of the corpus can hold a tenth of all lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    on a cluster it must name storage that every executor can reach.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to storage reachable by all executors."
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lexirank/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    It cuts the lineage: later steps, and tasks that run again after an executor
    was lost, read the files instead of computing the rows anew.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_row_limit(spark: SparkSession) -> int:
    """Row count up to which a side table is broadcast after its size is checked."""
    return int(spark.conf.get("lexirank.broadcastRowLimit", "2000000"))


def fits_broadcast(df: DataFrame) -> bool:
    """Is a side table small enough to broadcast, by its rows and by the bytes of its texts?"""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if f.dataType.simpleString() == "string"]
    n, size = df.agg(F.count(F.lit(1)), F.sum(sum(texts, F.lit(0)))).first()
    return n <= broadcast_row_limit(df.sparkSession) and (size or 0) <= BROADCAST_TEXT_BYTES


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint folder if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")
