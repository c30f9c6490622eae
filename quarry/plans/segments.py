"""Player segmentation: k-means over standardised per-user click and purchase totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cluster, features
from quarry.plans import clicklogs

SEED = 1


PLAYER_FEATURES = ["total_clicks", "total_hits", "total_spent"]


def _segment(rows: DataFrame, cols: list[str], k: int) -> tuple[list, dict, cluster.Fit, DataFrame]:
    """Standardise, fit and size the clusters; returns the cluster rows, the moments, the
    fit and the (uncached) standardised rows."""
    z, mom = features.standardize(rows, cols, keep=["user_id"])
    cached, view, n = cluster.cache_compact(z)
    vec = cluster.shared_vectors(view, cols, n)
    try:
        fit = cluster.fit_kmeans(view, cols, k, SEED, starts=cluster.DEFAULT_STARTS, vectors=vec)
        table = cluster.cluster_table(view, cols, fit).collect()
    finally:
        if vec is not None:
            vec.unpersist()
        cached.unpersist()
    return table, mom, fit, z


def _players(spark: SparkSession, folder: str) -> DataFrame:
    return clicklogs.user_click_features(spark, folder).filter(F.col("total_spent").isNotNull())


def user_segments(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three player segments by clicks, hits and spend, with centres in original units."""
    cols = PLAYER_FEATURES
    table, mom, _, _ = _segment(_players(spark, folder), cols, k)

    def unscale(row, c):
        m, s = mom[c]
        s = s if s else 0.0
        return float(row[c]) * s + m

    out = [(r["cluster"], unscale(r, cols[0]), unscale(r, cols[1]), unscale(r, cols[2]), r["size"]) for r in table]
    return spark.createDataFrame(out, "cluster int, clicks double, hits double, spent double, size bigint")


def ad_revenue_segments(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Two user groups by ad clicks and revenue, with standardised centres."""
    cols = ["total_ad_clicks", "revenue"]
    rows = clicklogs.user_ad_revenue(spark, folder)
    table, _, _, _ = _segment(rows, cols, k)
    out = [(r["cluster"], float(r[cols[0]]), float(r[cols[1]]), r["size"]) for r in table]
    return spark.createDataFrame(out, "cluster int, ad_clicks double, revenue double, size bigint")


def user_segment_members(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each player's segment (numbered as in ``user_segments``) and standardised distance
    to its centre; the assignment is one pass over the players with the centres inlined."""
    _, _, fit, z = _segment(_players(spark, folder), PLAYER_FEATURES, k)
    return cluster.assign(z, PLAYER_FEATURES, fit.centres, keep=["user_id"])
