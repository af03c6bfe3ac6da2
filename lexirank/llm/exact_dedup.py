"""Exact duplicates, with a static filter over what an earlier snapshot holds.

A snapshot of documents never changes, so its text digests fit a binary fuse
filter: about nine bits a digest, built once, no misses, one false alarm in 256.
Digests of a new batch are screened by it.  Only those that it reports, and those
that occur more than once within one batch, have their texts compared byte by byte.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import saved, whole_text
from .wordstream import mix


def _places(keys: np.ndarray, seed: int, segments: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The three places of each key, in consecutive segments, and its fingerprint."""
    h = mix(keys + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    first = ((h >> np.uint64(32)) * np.uint64(segments * length)) >> np.uint64(32)
    low = np.uint64(length - 1)
    second = (first + np.uint64(length)) ^ ((h >> np.uint64(18)) & low)
    third = (first + np.uint64(2 * length)) ^ (h & low)
    return np.stack([first, second, third], 1).astype(np.int64), (h ^ (h >> np.uint64(32))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> dict:
    """A binary fuse filter over distinct 64-bit ``keys``."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(2, len(keys))
    length = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)) + 8
    segments = max(1, math.ceil(room / length) - 2)
    size = (segments + 2) * length
    ids = np.arange(len(keys))
    for seed in range(1, 1000):
        places, prints = _places(keys, seed, segments, length)
        # Take away, again and again, keys that are alone in one of their places.
        degree = np.bincount(places.ravel(), minlength=size)
        who = np.bincount(places.ravel(), np.repeat(ids, 3), size).astype(np.int64)
        taken, left = [], len(keys)
        while left:
            alone = np.flatnonzero(degree == 1)
            if not len(alone):
                break
            key, at = np.unique(who[alone], return_index=True)
            taken.append((key, alone[at]))
            gone = places[key].ravel()
            degree -= np.bincount(gone, minlength=size)
            who -= np.bincount(gone, np.repeat(key, 3), size).astype(np.int64)
            left -= len(key)
        if not left:
            break
    else:
        raise RuntimeError("no seed gives a filter for these keys")
    table = np.zeros(size, np.uint8)
    for key, place in reversed(taken):
        table[place] = prints[key] ^ np.bitwise_xor.reduce(table[places[key]], 1)
    return {"seed": seed, "segments": segments, "length": length, "prints": table.tobytes()}


def may_contain(built: dict, keys: np.ndarray) -> np.ndarray:
    """True for every key the filter was built from, and for about 1 in 256 others."""
    places, prints = _places(keys.astype(np.uint64), built["seed"], built["segments"], built["length"])
    return np.bitwise_xor.reduce(np.frombuffer(built["prints"], np.uint8)[places], 1) == prints


def snapshot_filters(digests: DataFrame, shards: int) -> DataFrame:
    """Filters over ``digests(key)``, one for each of ``shards`` ranges of hashes."""
    schema = "shard long, seed int, segments int, length int, prints binary"
    return digests.select("key", F.pmod("key", F.lit(shards)).alias("shard")).groupBy("shard").applyInPandas(
        lambda of, rows: pd.DataFrame([{"shard": of[0], **build_filter(rows["key"].to_numpy())}]), schema)


def screen(digests: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Rows of ``digests(key, digest)`` whose key the snapshot may hold."""

    def reported(rows: pd.DataFrame, built: pd.DataFrame) -> pd.DataFrame:
        if not len(built) or not len(rows):
            return rows[["key", "digest"]][:0]
        return rows.loc[may_contain(built.iloc[0], rows["key"].to_numpy()), ["key", "digest"]]

    sharded = digests.select("key", "digest", F.pmod("key", F.lit(shards)).alias("shard"))
    return sharded.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(reported, "key long, digest string")


def exact_duplicates(documents: DataFrame, incoming: Column, keys_per_filter: int = 1 << 15) -> DataFrame:
    """For every row of ``documents(doc_id, text)``: which document with this text stays.

    ``incoming`` is true for rows of the new batch and false for those of the snapshot.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Of equal texts the
    largest doc_id stays.  A null text equals the empty one.  A null doc_id gives way
    to any other; rows that repeat a doc_id with its text stay or go together.

    Groups are counted before they are shuffled, so a text that a third of all rows
    share costs each task one row.  Should two texts ever have one SHA-256 digest,
    the job ends with an error rather than call them equal.
    """
    digest = F.sha2(whole_text(), 256)
    rows = saved(documents.select("doc_id", digest.alias("digest"), F.coalesce(incoming, F.lit(True)).alias("incoming")),
                 "exact_dedup_digests")
    groups = saved(rows.groupBy("incoming", "digest").agg(F.count("*").alias("n"))
                   .withColumn("key", F.xxhash64("digest")), "exact_dedup_groups")
    shards = groups.count() // keys_per_filter + 1
    known = screen(groups.where("incoming"), snapshot_filters(groups.where("NOT incoming"), shards), shards)
    suspects = known.select("digest").union(groups.where("n > 1").select("digest")).distinct()
    texts = documents.select("doc_id", whole_text().alias("text"), digest.alias("digest")).join(suspects, "digest", "left_semi")
    equal = (
        # Grouping by another form of the digest lets each task count its rows first.
        texts.groupBy(F.unhex("digest").alias("bytes"), "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
        .groupBy("bytes").agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("size"), F.count("*").alias("texts"))
        .select(F.lower(F.hex("bytes")).alias("digest"), "keep_id",
                F.when(F.col("texts") == 1, F.col("size"))
                .otherwise(F.raise_error(F.lit("two texts have the same SHA-256 digest"))).alias("size"))
        .where("size > 1")
    )
    grouped = F.col("size").isNotNull()
    keep_id = F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id"))
    return rows.join(equal, "digest", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256"))
