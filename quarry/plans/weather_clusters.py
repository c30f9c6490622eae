"""Weather regimes: k-means over standardised minute weather.

The analysis keeps every tenth row id, drops the rain columns and the timestamp, removes
incomplete rows, standardises seven features and clusters them. Cluster numbers follow
the lexicographic order of the standardised centres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import cluster, features, missing
from quarry.plans.weather_profile import clustering_rows

FEATURES = ["air_pressure", "air_temp", "avg_wind_direction", "avg_wind_speed",
            "max_wind_direction", "max_wind_speed", "relative_humidity"]
SEED = 1


def standardized_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, dict]:
    """Complete clustering rows as ``(row_id, <seven standard scores>)`` and the moments."""
    rows = missing.drop_incomplete(clustering_rows(spark, folder))
    return features.standardize(rows, FEATURES, keep=["row_id"])


def standardize_weather_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standard scores of the seven clustering features for each kept row."""
    return standardized_rows(spark, folder)[0]


def weather_regime_clusters(spark: SparkSession, folder: str, k: int = 12,
                            starts: int = cluster.DEFAULT_STARTS) -> DataFrame:
    """Twelve weather regimes: numbered standardised centres and their sizes."""
    z, _ = standardized_rows(spark, folder)
    cached, rows, n = cluster.cache_compact(z)
    vec = cluster.shared_vectors(rows, FEATURES, n)
    try:
        fit = cluster.fit_kmeans(rows, FEATURES, k, SEED, starts=starts, vectors=vec)
        out = cluster.cluster_table(rows, FEATURES, fit)
        table = out.collect()
    finally:
        if vec is not None:
            vec.unpersist()
        cached.unpersist()
    return spark.createDataFrame(table, out.schema)


def weather_kmeans_elbow(spark: SparkSession, folder: str, ks: list[int] | None = None) -> DataFrame:
    """Within-cluster squared error for each k on the one-in-thirty subsample.

    The standardisation is fitted on the one-in-ten rows first, then the subsample is
    taken, as the analysis orders it.
    """
    ks = list(range(2, 31)) if ks is None else ks
    z, _ = standardized_rows(spark, folder)
    sub = missing.every_nth(z, "row_id", 3)
    curve = cluster.elbow(sub, FEATURES, ks, SEED)
    return spark.createDataFrame([(k, float(c)) for k, c in curve], "k int, wsse double")


def _flags(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        (F.col("relative_humidity") < -0.5).alias("dry"),
        (F.col("air_temp") > 0.5).alias("warm"),
        ((F.col("air_temp") < 0.5) & (F.col("relative_humidity") > 0.5)).alias("cool"),
        ((F.col("avg_wind_speed") > 0.5) & (F.col("relative_humidity") < -0.5)).alias("windy_dry"))


def weather_cluster_profiles(spark: SparkSession, folder: str, k: int = 12) -> DataFrame:
    """Each regime's centre and size with the dry, warm, cool and windy-dry flags."""
    return _flags(weather_regime_clusters(spark, folder, k))


def windy_dry_clusters_k20(spark: SparkSession, folder: str) -> DataFrame:
    """With twenty regimes, those of high wind speed and low humidity (fire weather)."""
    prof = weather_cluster_profiles(spark, folder, 20)
    return prof.filter("windy_dry").select("cluster", "avg_wind_speed", "relative_humidity", "size")


# DuckDB statement stating the standard scores over the raw table, for tests.
_KEPT = ["row_id", "station", *FEATURES, "min_wind_direction", "min_wind_speed"]
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" + ("" if c in ("row_id", "station") else f" AND NOT isnan({c})")
                         for c in _KEPT)
_MOMENTS = ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in FEATURES)
_SCORES = ", ".join(f"CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
                    for c in FEATURES)

STANDARDIZE_WEATHER_FEATURES_SQL = f"""
WITH r AS (SELECT * FROM minute_weather WHERE row_id % 10 = 0 AND {_COMPLETE}),
     m AS (SELECT {_MOMENTS} FROM r)
SELECT row_id, {_SCORES} FROM r, m"""
