"""Mixing of sources to target weights, by words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.running_sums import random_key, with_sum_before

WORD = r"[^\x20\x09-\x0D]+"
MIX_COLUMNS = ["size", "source_size", "target", "taken"]


def word_count(text: str) -> Column:
    """Words of a text: runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, share: float, max_epochs: float) -> DataFrame:
    """Give each source its part of ``share`` times the words of all sources.

    ``sizes`` has one row per source: ``source``, ``source_size``. Parts follow
    ``weight``, and none passes ``max_epochs`` times its source's size: what a
    source can't take goes to the others by weight. With sources in the order
    of limit to weight, those that reach their limit come first, so running
    sums over this one-row-per-source table find the common level of the rest.
    """
    limited = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
    limited = limited.withColumn("ratio", F.col("most") / F.col("weight"))
    everything = Window.partitionBy()
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - (F.sum("most").over(order) - F.col("most"))
    weights = F.sum("weight").over(everything) - (F.sum("weight").over(order) - F.col("weight"))
    levelled = limited.withColumn("level", left / weights).withColumn("full", F.col("level") >= F.col("ratio"))
    # Past the first source that isn't full, the running level only falls.
    level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least(level * F.col("weight"), F.col("most")))
    return levelled.select("source", "source_size", target.alias("target"))


def repeating_weights(sizes: DataFrame, weights: Sequence[int], share: float, max_epochs: float) -> DataFrame:
    """Targets by a repeating list of weights over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("listed", weight)
    return source_targets(ranked, F.col("listed"), share, max_epochs)


def tempered_targets(sizes: DataFrame, power: float, max_epochs: float) -> DataFrame:
    """Targets in proportion to size to the ``power``; the largest source is taken once, smaller ones more often."""
    largest = F.max("source_size").over(Window.partitionBy())
    times = F.least(F.lit(float(max_epochs)), F.pow(largest / F.col("source_size"), F.lit(1 - power)))
    target = F.when(F.col("source_size") > 0, F.col("source_size") * times).otherwise(F.lit(0.0))
    return sizes.select("source", "source_size", target.alias("target"))


def mix_sources(df: DataFrame, targets_of, seed: int = 17) -> DataFrame:
    """Decide how many words of each document a mix takes.

    ``df`` has ``doc_id``, ``source`` and ``size`` (words). ``targets_of`` maps
    the table of source sizes to targets. Each document gets a hash-random key;
    in key order, a source is taken whole as often as its target allows, then
    up to the exact rest, so that one document per source may be taken in part.

    Adds ``source_size``, ``target`` and ``taken``, replacing input columns of
    these names. A null source is a source of its own. Null sizes count as 0;
    documents of size 0 are never taken. Equal ids only share their key.
    """
    df = df.drop("source_size", "target", "taken").withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    targets = targets_of(df.groupBy("source").agg(F.sum("size").alias("source_size")))
    group = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("mix_group")
    rows = df.select("*", group, random_key(seed, "doc_id").alias("mix_key"))
    placed = with_sum_before(rows, "mix_group", "mix_key", "size", "mix_before", "doc_id", "size")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    rest = budget - epochs * F.col("source_size") - F.col("mix_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return (
        placed.join(targets.select(group, "source_size", "target"), "mix_group")
        .withColumn("taken", taken.cast("long"))
        .drop("mix_group", "mix_key", "mix_before")
    )


def take_mix(df: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of a mix: each document as often as it is taken, the last time only its first words."""
    size, taken = F.col("size"), F.col("taken")
    times = F.when(size > 0, F.ceil(taken / size)).otherwise(F.lit(0)).cast("int")
    copies = df.withColumn("mix_copy", F.explode(F.when(times > 0, F.sequence(F.lit(1), times))))
    left = taken - (F.col("mix_copy") - 1) * size
    words = F.filter(F.split(text_col, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    part = F.array_join(F.slice(words, 1, F.greatest(left, F.lit(0)).cast("int")), " ")
    return copies.withColumn(text_col, F.when(left >= size, F.col(text_col)).otherwise(part)).drop("mix_copy")
