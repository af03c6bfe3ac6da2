"""Mix sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import WORD_PATTERN, saved, whole_text, without

#: So many draws are compared, and each source takes the one nearest its target.
DRAWS = 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """How many words the mix takes of each source of ``sizes(source, size)``.

    Sources in order of their names, null last, get ``weights`` in turn, beginning
    again after the last.  They share ``share`` times all words by weight, but none
    gives over ``most`` times its own; others take what is left, by weight.

    With level L each source gives min(most * size, L * weight).  The sum of these is
    at most the caps of any set of sources plus L times the others' weight.  So L is the
    largest of the levels that follow when the first k sources, ordered by cap for
    weight, give their caps.  This works on one row for each source.
    """
    named = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.array(*map(F.lit, weights))[(F.row_number().over(named) - 1) % len(weights)]
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", turn.cast("double")).withColumn("cap", F.col("source_size") * float(most))
        .withColumn("level", level).withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def _copies(draw: Column) -> Column:
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.pmod(F.xxhash64("doc_id", draw), F.lit(1 << 53)) / float(1 << 53)
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")


def _by_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return rows.join(plan.withColumnRenamed("source", "of"), F.col("of").eqNullSafe(F.col("source"))).drop("of")


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the words of each text; null and empty texts have none."""
    size = F.regexp_count(whole_text(), F.lit(WORD_PATTERN)).cast("long")
    return saved(documents.select("doc_id", "source", size.alias("size")), "mixing_sizes")


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """One row for each source: ``source, source_size, target, draw``.

    ``draw`` seeds the chances by which its documents are taken once more.  Of several
    draws, each source has the one whose sum comes nearest its target.
    """
    targets = saved(source_targets(sizes, weights, share, most), "mixing_targets")
    errors = _by_source(sizes, targets).groupBy("source", "source_size", "target").agg(*(
        F.abs(F.sum(_copies(F.lit(seed + i)) * F.col("size")) - F.col("target")).alias(f"e{i}") for i in range(DRAWS)))
    nearest = F.array_min(F.array(*(F.struct(F.col(f"e{i}").alias("error"), F.lit(seed + i).alias("draw")) for i in range(DRAWS))))
    return saved(errors.select("source", "source_size", "target", nearest["draw"].alias("draw")), "mixing_plan")


def with_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to rows with ``doc_id, source`` how often the mix takes them, as ``copies``.

    A source whose target is r times its size takes each document floor(r) times, and
    once more with probability r - floor(r).  A hash of the doc_id decides, so runs
    agree.  Sources without words have target 0 and no copies.  The columns of ``plan``
    are added too; input columns with their names are replaced.
    """
    rows = without(documents, ["source_size", "target", "draw", "copies", "of"])
    return _by_source(rows, plan).withColumn("copies", _copies(F.col("draw")))
