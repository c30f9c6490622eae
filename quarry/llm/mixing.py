"""Mixing sources by temperature.

Each source's share of tokens is raised to an exponent between 0 and 1, which favours small
sources. The exponent is found by bisection: as low as a limit on repetition allows, or
where the mixture reaches a given entropy. A source is then read in passes, each a new
permutation of its blocks of documents, up to its part of the budget.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import documents, stored, with_group_columns

#: Blocks into which the documents of a source are dealt.
BLOCKS = 1024
#: How often the smallest source may be repeated for each pass over the largest.
REPETITION = 2.0
#: Steps of the bisection; sizes are told apart at this many levels for each factor of two.
STEPS, LEVELS = 60, 256


def exponent(sizes: np.ndarray, sources: np.ndarray, repetition: float | None = REPETITION,
             entropy: float | None = None) -> float:
    """The exponent for sources of these sizes, of which there are ``sources`` each.

    With ``entropy`` (in nats), the largest exponent whose mixture has at least that much, or
    0 if none has. Otherwise the smallest at which the most repeated source is read at most
    ``repetition`` times as often as the least repeated one.
    """
    shares = np.log(sizes) - np.log((sizes * sources).sum())

    def spread_enough(x: float) -> bool:
        if entropy is None:
            return (1 - x) * (shares.max() - shares.min()) > math.log(repetition)
        weights = sources * np.exp(x * shares)
        return -(weights * x * shares).sum() / weights.sum() + math.log(weights.sum()) >= entropy

    low, high = 0.0, 1.0
    if spread_enough(high):
        return high
    if not spread_enough(low):
        return low
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if spread_enough(middle) else (low, middle)
    return high if entropy is None else low


def _position(*values: Column) -> Column:
    """An even random number from 0 to 1 that depends on the values alone."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 40)) / float(1 << 40)


def pass_places(row_id: Column, reads: Column, seed: int = 0) -> Column:
    """Where a row stands, from 0 to 1, in each of the passes that read it.

    In each pass the blocks stand in another order, and so do the documents of a block.
    """
    block = F.pmod(F.xxhash64(row_id, F.lit(seed)), F.lit(BLOCKS))
    places = F.transform(F.sequence(F.lit(1), reads.cast("int")), lambda k: (
        F.pmod(F.xxhash64(block, k, F.lit(seed)), F.lit(1 << 20)) + _position(row_id, k)) / float(1 << 20))
    return F.when(reads > 0, places).otherwise(F.array().cast("array<double>"))


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            budget: int | None = None, repetition: float | None = REPETITION, entropy: float | None = None,
            seed: int = 0) -> DataFrame:
    """How often and where each document of ``docs`` stands in the mixture.

    Returns ``id_col``, source, n_words, weight (the source's share of the mixture) and
    places, an array with one random position (0 to 1) within the source for each pass in
    which the document is read. Sizes count words, one for a text without any. ``budget`` is
    the size of the mixture; without it, every source is read at least once in full. The
    last pass ends at the source's part of the budget, within a block at a random position,
    so a source misses its part by less than a block. Null sources form one source, named
    null in the result. Rows that share an id are read alike.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.greatest(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)).cast("long").alias("n_words"))
        .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("block", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(BLOCKS))), "mixture")
    blocks = stored(rows.groupBy("key", "block").agg(F.sum("n_words").alias("size")), "mixture")
    sources = blocks.groupBy("key").agg(F.sum("size").alias("source_size"))
    levels = sources.groupBy(F.floor(F.log2("source_size") * LEVELS)).agg(
        F.avg("source_size"), F.count("*"), F.max("source_size")).collect()
    if not levels:
        return rows.select(F.col("id").alias(id_col), "source", "n_words", F.lit(0.0).alias("weight"),
                           F.array().cast("array<double>").alias("places"))
    sizes, n = np.array([r[1] for r in levels], float), np.array([r[2] for r in levels], float)
    power = exponent(sizes, n, repetition, entropy)
    total = float((sizes * n).sum())
    norm = float(((sizes / total) ** power * n).sum())
    # The largest source is read least; its own size counts, not the average of its level.
    largest = float(max(r[3] for r in levels))
    tokens = largest * norm / (largest / total) ** power if budget is None else budget

    weight = F.pow(F.col("source_size") / total, F.lit(power)) / norm
    reads = F.round(weight * tokens / F.col("source_size"), 9)
    sources = sources.withColumn("weight", weight).withColumn("passes", F.floor(reads))
    # The last pass reads its blocks in a random order, up to what the full passes leave.
    left = F.greatest((reads - F.floor(reads)) * F.col("source_size"), F.lit(0.0))
    order = Window.partitionBy("key").orderBy(F.xxhash64("block", "passes", F.lit(seed)), "block")
    plan = (blocks.join(sources.withColumn("left", left), "key")
            .withColumn("before", F.sum("size").over(order) - F.col("size"))
            .withColumn("part", F.least(F.greatest((F.col("left") - F.col("before")) / F.col("size"), F.lit(0.0)),
                                        F.lit(1.0)))
            .select("key", "block", "weight", "passes", "part"))
    read = F.col("passes") + (_position(F.col("id"), F.lit(seed + 1)) < F.col("part")).cast("long")
    chosen = with_group_columns(rows, ["key", "block"], "id", plan).withColumn("read", read.cast("int"))
    return chosen.select(F.col("id").alias(id_col), "source", "n_words", "weight",
                         pass_places(F.col("id"), F.col("read"), seed).alias("places"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """The rows of ``docs`` as often as the mixture reads them, sorted by pass and place."""
    placed = mixture(docs, id_col, **how).select(F.col(id_col).alias("id"), "places").dropDuplicates(["id"])
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"))
    return (rows.join(placed.hint("shuffle_hash"), F.col("row_id").eqNullSafe(F.col("id")))
            .select("row", F.posexplode("places").alias("pass", "place"))
            .repartitionByRange("pass", "place").sortWithinPartitions("pass", "place").select("row.*"))


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixture of all documents by source, in which no document is missing."""
    return mixture(documents(spark, sf_dir))
