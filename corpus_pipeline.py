"""Clean a table of documents and mix its sources, in stages.

Each stage takes what the one before kept, as written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexirank.llm import contamination, exact_dedup, mixing, similarity_join, toxicity
from lexirank.llm.queries import held_out, later_half
from lexirank.llm.tables import read, saved, without, without_rows

#: Numbers the rows from the first stage until duplicates are gone; ids may be null or repeated.
ROW = "pipeline_row"
#: Holds all columns of a document while an operator works on it, so that its results can't replace any.
WHOLE = "pipeline_document"


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias(WHOLE), *needed)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.7 or more for toxicity, and number the rows that stay."""
    model = toxicity.train_toxicity(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(packed(docs, "text"), model)
    return scored.where("score < 0.7").select(f"{WHOLE}.*", F.monotonically_increasing_id().alias(ROW))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of rows with the same text keep one with the largest id."""
    keyed = docs.select(F.struct("doc_id", ROW).alias("doc_id"), "text", later_half(docs).alias("incoming"))
    found = exact_dedup.exact_duplicates(keyed, F.col("incoming"))
    return without_rows(docs, found.where("NOT kept").select(f"doc_id.{ROW}"), ROW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar rows keep one with the smallest id, if any has an id."""
    keyed = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW).alias("doc_id"), "text")
    found = similarity_join.similar_groups(keyed)
    return without(without_rows(docs, found.where("doc_id != component_id").select(f"doc_id.{ROW}"), ROW), [ROW])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    marked = contamination.mark_contamination(packed(docs, "doc_id", "text"), read(spark, sf_dir, "benchmark"))
    return marked.where("NOT contaminated").select(f"{WHOLE}.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document that is taken twice has two rows, told apart by ``mix_copy``.
    """
    mixed = mixing.with_copies(packed(docs, "doc_id", "source"), mixing.mixing_plan(mixing.document_sizes(docs)))
    return mixed.where("copies > 0").select(f"{WHOLE}.*", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("mix_copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
