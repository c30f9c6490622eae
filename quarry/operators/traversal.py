"""Graph computations that work in rounds: fewest edges from a vertex, and PageRank.

Parallel edges are merged before the first round, so a round's work follows the number of
connected pairs. The state of each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import Graph
from quarry.session import run_dir, stored

#: Steps along the edges in each round of PageRank.
STEPS = 3


def fewest_edges(edges: DataFrame, start: int, name: str = "edges") -> DataFrame:
    """``(id, <name>)``: the fewest edges on any way from ``start`` to each vertex it leads to.

    Each round follows the edges that leave the vertices found in the round before, and
    keeps the ends not reached yet, in a folder of their own. It ends when there are none.
    ``start`` itself has 0, also if it has no edge.
    """
    spark = edges.sparkSession
    links = stored(edges.select("src", "dst").filter("src != dst").distinct(), "links")
    path = run_dir(spark, "reached")
    reached_schema = f"id long, {name} int"

    def reached(rounds: int) -> DataFrame:
        return spark.read.schema("id long").parquet(f"{path}/{name}={rounds}")

    spark.range(start, start + 1).write.parquet(f"{path}/{name}=0")
    rounds = 0
    while not reached(rounds).isEmpty():
        ends = reached(rounds).join(links, F.col("id") == F.col("src")).select(F.col("dst").alias("id")).distinct()
        known = spark.read.schema(reached_schema).parquet(path)
        rounds += 1
        ends.join(known.select("id"), "id", "left_anti").write.parquet(f"{path}/{name}={rounds}")
    return spark.read.schema(reached_schema).parquet(path)


def pagerank(graph: Graph, damping: float = 0.85, tolerance: float = 1e-5, most_steps: int = 400) -> DataFrame:
    """``(id, rank)`` for every vertex; ranks sum to 1.

    A vertex passes its rank on in equal parts over its leaving edges, and one without such
    edges passes it to all vertices. A round takes a few steps of ranks along the edges, and
    the last is the one in which no rank changes by more than ``tolerance`` of itself. Only
    the rank held by vertices without leaving edges and the largest change come to the driver.
    """
    out = graph.edges.groupBy("src").agg(F.count("*").alias("leaving"))
    links = stored(graph.edges.groupBy("src", "dst").agg(F.count("*").alias("n")).join(out, "src")
                   .select(F.col("src").alias("id"), "dst", (F.col("n") / F.col("leaving")).alias("share")), "links")
    vertices = graph.vertices.select("id").join(out.select(F.col("src").alias("id"), F.lit(False).alias("last")), "id", "left")
    vertices = stored(vertices.select("id", F.coalesce("last", F.lit(True)).alias("last")), "vertices")
    n, n_last = vertices.agg(F.count("*"), F.count_if("last")).first()
    if not n:
        return vertices.select("id", F.lit(0.0).alias("rank"))
    ranks, held = vertices.withColumn("rank", F.lit(1.0 / n)), n_last / n
    for _ in range(0, most_steps, STEPS):
        moved = ranks.select("id", "rank")
        for _ in range(STEPS):
            entering = moved.join(links, "id").groupBy(F.col("dst").alias("id")).agg(
                F.sum(F.col("rank") * F.col("share")).alias("entering"))
            moved = vertices.join(entering, "id", "left").select(
                "id", "last", (F.lit((1 - damping + damping * held) / n) + damping * F.coalesce("entering", F.lit(0.0))).alias("rank"))
        ranks = stored(moved.join(ranks.select("id", F.col("rank").alias("before")), "id"), "ranks")
        total, held, change = ranks.agg(
            F.sum("rank"), F.coalesce(F.sum(F.when(F.col("last"), F.col("rank"))), F.lit(0.0)),
            F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()
        # ``held`` was that of the round before, so the ranks only nearly sum to 1.
        ranks, held = ranks.select("id", "last", (F.col("rank") / total).alias("rank")), held / total
        if change <= tolerance:
            break
    return ranks.select("id", "rank")
