"""The package's operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    contamination, exact_dedup, fill_in_middle, licenses, mixing, personal_data, repeated_passages, sharding, similarity_join, token_counts,
    toxicity,
)
from .tables import read


def later_half(documents: DataFrame) -> Column:
    """Rows in the upper half of the range of ids: the newest batch, where ids follow arrival."""
    ends = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    return F.col("doc_id") > sum(x or 0 for x in ends) // 2


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text, with the later half as the new batch."""
    documents = read(spark, root, "documents")
    return exact_dedup.exact_duplicates(documents, later_half(documents))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return similarity_join.similar_groups(read(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that stand elsewhere too."""
    left = repeated_passages.remove_repeated_passages(read(spark, root, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and which."""
    found = contamination.mark_contamination(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of each document."""
    sizes = mixing.document_sizes(read(spark, root, "documents"))
    return mixing.with_copies(sizes, mixing.mixing_plan(sizes)).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states, with the sentences that show them."""
    return licenses.scan_licenses(read(spark, root, "documents")).select("doc_id", "licenses", "license_sentences")


def token_counts_by_document(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens of a 32,000-piece vocabulary each document has.

    ``tokenizers`` is the folder with the vocabulary; by default that of TOKENIZER_DIR.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read(spark, root, "documents"), model).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def held_out() -> Column:
    """Rows of ``doc_id`` kept for testing a model: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, by a model trained on labelled rows that aren't held out."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(documents, read(spark, root, "labels").where(~held_out()))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts of the fixed kinds, and all spans."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = personal_data.find_personal_data(read(spark, root, "documents"))
    return found.select("doc_id", *map(count, personal_data.BASE), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("base", "added"))).alias("spans"))


def fill_in_middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """Form, lengths and digests of each document rearranged for filling in a middle, and of the text read back."""
    return fill_in_middle.summaries(read(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")


def sharded_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """The shard and place of each document, with equal numbers of rows and the same mixture of sources in all shards."""
    plan = sharding.shard_plan(sharding.measured(read(spark, root, "documents")), shards)
    return plan.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
