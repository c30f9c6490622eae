"""k-means segmentation with MLlib: fits with numbered centres, assignment and costs.

MLlib numbers centres arbitrarily; here clusters are numbered by sorting the centres
lexicographically, so reports are stable across runs that find the same centres.
Distances to a small set of centres are computed in the JVM with array functions, one
pass over the rows, with the centres as literals.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most centres a job may inline into an expression.
MAX_CENTRES = 10_000
# Rows per partition of cached fitting input: each k-means iteration is one job with a
# task per partition, so small inputs use few tasks and large ones keep their parallelism.
ROWS_PER_PARTITION = 250_000
# Inputs with more rows than this share one cached copy of their assembled vectors across
# concurrent fits; below it each fit lets MLlib cache its own (faster per iteration, and
# the copies are small).
SHARED_VECTOR_ROWS = 1_000_000
# Seeded starts per fit. One k-means|| start can settle in a local optimum well above
# the best attainable cost; the best of eight stays within a few percent of it.
DEFAULT_STARTS = 8
# An elbow shows how costs fall with k, over many fits; each takes fewer starts.
ELBOW_STARTS = 4


@dataclass
class Fit:
    """Centres numbered 0..k-1 in lexicographic order, and the fit's cost."""
    centres: list[tuple[float, ...]]
    cost: float


def _vectors(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="_features").transform(df)


def fit_kmeans(df: DataFrame, features: list[str], k: int, seed: int = 1, max_iter: int = 50,
               starts: int = 1, init_steps: int = 2, vectors: DataFrame | None = None,
               exact_cost: bool = True) -> Fit:
    """Fit k-means on complete rows; with ``starts`` > 1 keep the best of several seeds.

    Starts run concurrently as separate Spark jobs and are compared by MLlib's training
    cost; the returned cost is recomputed exactly for the chosen centres, unless the caller does that. ``vectors``
    (from ``shared_vectors``) is a cached frame of the assembled input that all starts
    read, instead of each fit caching its own copy.
    """
    vec = vectors if vectors is not None else _vectors(df.select(*features), features)

    def one(i: int):
        return KMeans(k=k, seed=seed + i, maxIter=max_iter, initSteps=init_steps,
                      featuresCol="_features").fit(vec)

    with ThreadPoolExecutor(max_workers=max(1, starts)) as pool:
        models = list(pool.map(one, range(starts)))
    best = min(models, key=lambda m: m.summary.trainingCost)
    centres = sorted(tuple(float(x) for x in c) for c in best.clusterCenters())
    return Fit(centres, total_costs(df, features, [centres])[0] if exact_cost else best.summary.trainingCost)


def cache_compact(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> tuple[DataFrame, DataFrame, int]:
    """Persist ``df`` for repeated passes and give a view with partitions sized to its rows.

    Returns ``(cached, view, rows)``; unpersist ``cached`` when done. The view coalesces
    cached partitions without a shuffle.
    """
    cached = df.persist()
    n = cached.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    view = cached.coalesce(parts) if cached.rdd.getNumPartitions() > parts else cached
    return cached, view, n


def shared_vectors(df: DataFrame, features: list[str], rows: int) -> DataFrame | None:
    """A cached frame of assembled vectors for inputs above ``SHARED_VECTOR_ROWS`` rows,
    else None; unpersist it when the fits are done."""
    if rows <= SHARED_VECTOR_ROWS:
        return None
    vec = _vectors(df.select(*features), features).select("_features").persist()
    vec.count()
    return vec


def _centre_structs(centres: list[tuple[float, ...]]) -> Column:
    if len(centres) > MAX_CENTRES:
        raise ValueError(f"at most {MAX_CENTRES} centres can be inlined")
    return F.array(*[F.struct(F.lit(i).alias("id"), F.array(*[F.lit(float(x)) for x in c]).alias("c"))
                     for i, c in enumerate(centres)])


def nearest(features: list[str], centres: list[tuple[float, ...]]) -> Column:
    """Struct ``(d2, cluster)``: squared distance to, and number of, the nearest centre.

    Ties go to the smaller centre number.
    """
    x = F.array(*[F.col(f).cast("double") for f in features])

    def dist(c):
        diffs = F.zip_with(x, c["c"], lambda a, b: (a - b) * (a - b))
        return F.struct(F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v).alias("d2"),
                        c["id"].alias("cluster"))

    return F.array_min(F.transform(_centre_structs(centres), dist))


def assign(df: DataFrame, features: list[str], centres: list[tuple[float, ...]],
           keep: list[str] | None = None) -> DataFrame:
    """Each row with ``cluster`` (nearest centre) and ``distance`` (Euclidean)."""
    near = nearest(features, centres)
    return df.select(*[F.col(k) for k in (keep or [])], near["cluster"].cast("int").alias("cluster"),
                     F.sqrt(near["d2"]).alias("distance"))


def total_costs(df: DataFrame, features: list[str], centre_sets: list[list[tuple[float, ...]]]) -> list[float]:
    """For each set of centres, the sum over rows of the squared distance to the nearest one, in one pass."""
    return [cost or 0.0 for cost in df.agg(*[F.sum(nearest(features, centres)["d2"]) for centres in centre_sets]).first()]


def cluster_table(df: DataFrame, features: list[str], fit: Fit) -> DataFrame:
    """``(cluster, <features>..., size)``: numbered centres with the rows nearest to each."""
    spark = df.sparkSession
    sizes = assign(df, features, fit.centres).groupBy("cluster").agg(F.count("*").alias("size"))
    centres = spark.createDataFrame([(i, *c) for i, c in enumerate(fit.centres)],
                                    ["cluster", *features]).withColumn("cluster", F.col("cluster").cast("int"))
    return (centres.join(sizes, "cluster", "left")
            .select("cluster", *features, F.coalesce("size", F.lit(0)).cast("long").alias("size")))


def elbow(df: DataFrame, features: list[str], ks: list[int], seed: int = 1, parallel: int = 16,
          max_iter: int = 20, starts: int = ELBOW_STARTS, init_steps: int = 2) -> list[tuple[int, float]]:
    """``(k, wsse)`` for each k, the best of ``starts`` seeded fits.

    Fits run concurrently as separate Spark jobs on cached rows, so small fits that are
    dominated by job latency overlap instead of queueing. All exact costs take one more pass.
    """
    cached, rows, n = cache_compact(df.select(*features))
    vec = shared_vectors(rows, features, n)
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            fits = list(pool.map(
                lambda k: fit_kmeans(rows, features, k, seed, max_iter, starts, init_steps, vec, exact_cost=False), ks))
        costs = total_costs(rows, features, [fit.centres for fit in fits])
    finally:
        if vec is not None:
            vec.unpersist()
        cached.unpersist()
    return list(zip(ks, costs))
