"""Mixing sources to target weights.

Every source gets a share of the mix by its weight, but no more than a set number of times its
own size; what a full source cannot take is shared again among the others.  A source's rate is
its target over its size, and each of its documents is taken floor(rate) times, plus once more
with the probability of the fraction, decided by a hash of the document.  Reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.llm.columns import unused

WORD = r"[^\x20\x09-\x0D]+"
# A table of source targets up to this many rows is broadcast; a larger one is joined by shuffle.
MAX_BROADCAST_SOURCES = 100_000
UNIT = 1 << 53  # steps of the uniform number drawn for a document


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_repeats: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows (source, size).

    ``weights`` repeat over the sources in code point order, null last.  The targets add up to
    ``share`` times all sizes.  Each is its weight times one common level or, if that is less,
    ``max_repeats`` times its source's size.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = per_source.select(
        "source", "source_size", (F.col("source_size") * max_repeats).alias("most"),
        F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(place, F.lit(len(weights)))).alias("weight"))
    # Sources fill up in the order of most / weight.  With those before a source full, the others
    # share what is left; the first source that this level does not fill has the final level.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * share
    levels = weighted.withColumn("level", (total - before) / waiting)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    final = levels.withColumn("level", F.max(fits).over(everything))
    return final.select("source", "source_size", F.coalesce(
        F.least("most", F.col("level") * F.col("weight")), "most").alias("target"))


def mixture(docs: DataFrame, weights: list[float], share: float, max_repeats: float) -> tuple[DataFrame, Column]:
    """``docs`` with one more column, and that column: struct (size, source_size, target, copies).

    Sizes count words; a null text has none.  A document without words, or of a source without
    any, is not taken.  Rows that repeat a document are decided alike.  One source may hold any
    share of the rows: sizes are added up before the shuffle, and the join moves no document.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    targets = source_targets(docs.select("source", size.alias("size")), weights, share, max_repeats).checkpoint()
    if targets.count() <= MAX_BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    goal = targets.select(F.col("source").alias(unused(docs, "goal_source")),
                          F.struct("source_size", "target").alias(unused(docs, "goal")))
    goal_source, goal_column = goal.columns
    rate = F.when(F.col(goal_column)["source_size"] > 0,
                  F.col(goal_column)["target"] / F.col(goal_column)["source_size"]).otherwise(0.0)
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(UNIT)) / UNIT
    copies = F.when(size > 0, F.floor(rate) + (drawn < rate - F.floor(rate)).cast("long")).otherwise(0)
    name = unused(docs, "mix")
    mixed = docs.join(goal, docs["source"].eqNullSafe(F.col(goal_source))).select(
        *docs.columns, F.struct(size.alias("size"), F.col(goal_column)["source_size"].alias("source_size"),
                                F.col(goal_column)["target"].alias("target"), copies.alias("copies")).alias(name))
    return mixed, mixed[name]


def mix_sources(docs: DataFrame, weights: list[float], share: float, max_repeats: float) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with the columns of ``docs``."""
    mixed, plan = mixture(docs, weights, share, max_repeats)
    return mixed.withColumn(unused(mixed, "copy"), F.explode(F.array_repeat(F.lit(1), plan["copies"].cast("int")))) \
        .select(docs.columns)
