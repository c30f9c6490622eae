"""Connected components of a large undirected graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import discard, stored


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns a and b), the smallest node of its component.

    Every round points each node at its smallest neighbour and at that one's own, then
    replaces the ends of all links by the nodes they point at. Links within one component
    shrink to nothing, a star in one round and a long chain in a number of rounds that
    grows with the logarithm of its length. Tables of finished rounds are deleted. Returns node and component.
    """
    links = stored(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    labels = None
    while not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        near = ends.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("to"))
        near = stored(near, "links")
        further = near.select(F.col("node").alias("to"), F.col("to").alias("further"))
        step = stored(near.join(further, "to").select("node", F.col("further").alias("to")), "links")
        finished = [links, near, step]
        if labels is None:
            labels = step.withColumnRenamed("to", "component")
        else:
            finished.append(labels)
            moved = step.withColumnRenamed("node", "component")
            labels = labels.join(moved, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component"))
        labels = stored(labels, "links")
        first = step.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        second = step.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        links = stored(links.join(first, "a").join(second, "b").filter("to_a != to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
        discard(*finished)
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
