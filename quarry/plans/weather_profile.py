"""Profiling and cleaning jobs over the daily and minute weather tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import missing, profile
from quarry.sources.tables import DAILY_MEASURES, read_table

# Minute-weather columns the clustering analysis does not use; they are dropped before
# incomplete rows are removed, so their gaps do not cost rows.
UNUSED_MINUTE_COLUMNS = ["rain_accumulation", "rain_duration", "reading_ts"]


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_weather")


def _minute(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "minute_weather")


def clustering_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The minute-weather sample of the clustering analysis, before dropping incomplete rows:
    every ``n``-th row id, without the unused columns."""
    return missing.every_nth(_minute(spark, folder), "row_id", n).drop(*UNUSED_MINUTE_COLUMNS)


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, stddev, min and max of every numeric daily-weather column."""
    return profile.describe(_daily(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per daily-weather column."""
    return profile.null_counts(_daily(spark, folder))


def global_aggregates(spark: SparkSession, folder: str, col: str = "avg_wind_speed_9am") -> DataFrame:
    """Mean, count, sum and maximum of one daily measurement."""
    return profile.global_aggregates(_daily(spark, folder), col)


def humidity_correlation(spark: SparkSession, folder: str, x: str = "relative_humidity_9am",
                         y: str = "relative_humidity_3pm") -> DataFrame:
    """Correlation of two daily columns over all rows, a null counting as 0.0."""
    return profile.pearson(_daily(spark, folder), x, y, nulls="zero")


def wind_speed_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of minimum and average wind speed over the complete clustering sample."""
    rows = missing.drop_incomplete(clustering_rows(spark, folder))
    return profile.pearson(rows, "min_wind_speed", "avg_wind_speed", nulls="pairwise")


def rain_zero_share(spark: SparkSession, folder: str, col: str = "rain_accumulation",
                    value: float = 0.0) -> DataFrame:
    """Minute rows whose column equals ``value``, all rows, and the share."""
    return profile.value_share(_minute(spark, folder), col, value)


def sample_every_nth(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Minute rows whose row id is a multiple of ``n``."""
    return missing.every_nth(_minute(spark, folder), "row_id", n)


def drop_incomplete_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the clustering sample before and after dropping incomplete ones."""
    return missing.dropped_report(clustering_rows(spark, folder))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows with no missing value."""
    return missing.drop_incomplete(_daily(spark, folder))


def drop_incomplete_subset(spark: SparkSession, folder: str,
                           cols: list[str] | None = None) -> DataFrame:
    """Daily rows with a value in each of ``cols``."""
    return missing.drop_incomplete(_daily(spark, folder), cols or ["air_pressure_9am"])


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rows with every missing measurement set to its mean over complete rows."""
    return missing.impute_mean(_daily(spark, folder), DAILY_MEASURES)


def cleaning_impact(spark: SparkSession, folder: str, col: str = "air_temp_9am") -> DataFrame:
    """Statistics of one daily column as read, after dropping and after imputing."""
    return missing.cleaning_impact(_daily(spark, folder), col, DAILY_MEASURES)


# DuckDB statements stating the same results over the raw tables, for tests.
_DAILY_NUMERIC = ["number", *DAILY_MEASURES]
_DAILY_ALL = ["number", "station", *DAILY_MEASURES]


def _v(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c != "number" else f"{c}::DOUBLE"


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({_v(c)}) AS count, avg({_v(c)}) AS mean, "
    f"stddev_samp({_v(c)}) AS stddev, min({_v(c)})::DOUBLE AS min, max({_v(c)})::DOUBLE AS max "
    f"FROM daily_weather" for c in _DAILY_NUMERIC)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM daily_weather"
    for c in _DAILY_ALL)

GLOBAL_AGGREGATES_SQL = """
WITH v AS (SELECT CASE WHEN isnan(avg_wind_speed_9am) THEN NULL ELSE avg_wind_speed_9am END AS x
           FROM daily_weather)
SELECT avg(x) AS mean, count(x) AS n, sum(x) AS total, max(x) AS max FROM v"""

_CORR = """CASE WHEN regr_sxx(y, x) = 0 OR regr_syy(y, x) = 0 THEN NULL
            ELSE regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr"""

HUMIDITY_CORRELATION_SQL = f"""
WITH v AS (SELECT coalesce(relative_humidity_9am, 0.0) AS x, coalesce(relative_humidity_3pm, 0.0) AS y
           FROM daily_weather)
SELECT {_CORR} FROM v"""

_MINUTE_KEPT = ["row_id", "station", "air_pressure", "air_temp", "avg_wind_direction", "avg_wind_speed",
                "max_wind_direction", "max_wind_speed", "min_wind_direction", "min_wind_speed",
                "relative_humidity"]


def _complete(cols: list[str], text_cols: tuple[str, ...] = ("row_id", "station", "number")) -> str:
    return " AND ".join(f"{c} IS NOT NULL" + ("" if c in text_cols else f" AND NOT isnan({c})")
                        for c in cols)


WIND_SPEED_CORRELATION_SQL = f"""
WITH v AS (SELECT min_wind_speed AS x, avg_wind_speed AS y FROM minute_weather
           WHERE row_id % 10 = 0 AND {_complete(_MINUTE_KEPT)})
SELECT {_CORR} FROM v"""

RAIN_ZERO_SHARE_SQL = """
SELECT count(*) FILTER (WHERE rain_accumulation = 0.0 AND NOT isnan(rain_accumulation)) AS matching,
       count(*) AS total_rows,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE rain_accumulation = 0.0 AND NOT isnan(rain_accumulation)))::DOUBLE
                 / count(*) END AS share
FROM minute_weather"""

SAMPLE_EVERY_NTH_SQL = "SELECT * FROM minute_weather WHERE row_id % 10 = 0"

DROP_INCOMPLETE_REPORT_SQL = f"""
SELECT count(*) AS before, count(*) FILTER (WHERE {_complete(_MINUTE_KEPT)}) AS after,
       count(*) - count(*) FILTER (WHERE {_complete(_MINUTE_KEPT)}) AS dropped
FROM minute_weather WHERE row_id % 10 = 0"""

DROP_INCOMPLETE_ROWS_SQL = f"SELECT * FROM daily_weather WHERE {_complete(_DAILY_ALL)}"

DROP_INCOMPLETE_SUBSET_SQL = f"SELECT * FROM daily_weather WHERE {_complete(['air_pressure_9am'])}"

_MEANS = ", ".join(f"avg({c}) AS {c}" for c in DAILY_MEASURES)

IMPUTE_MEAN_SQL = f"""
WITH m AS (SELECT {_MEANS} FROM daily_weather WHERE {_complete(_DAILY_ALL)})
SELECT d.number, d.station, {", ".join(
    f"CASE WHEN d.{c} IS NULL OR isnan(d.{c}) THEN m.{c} ELSE d.{c} END AS {c}" for c in DAILY_MEASURES)}
FROM daily_weather d CROSS JOIN m"""

CLEANING_IMPACT_SQL = f"""
WITH m AS (SELECT {_MEANS} FROM daily_weather WHERE {_complete(_DAILY_ALL)}),
     v AS (
        SELECT 'raw' AS variant, CASE WHEN isnan(air_temp_9am) THEN NULL ELSE air_temp_9am END AS x
        FROM daily_weather
        UNION ALL
        SELECT 'dropped', air_temp_9am FROM daily_weather WHERE {_complete(_DAILY_ALL)}
        UNION ALL
        SELECT 'imputed', CASE WHEN d.air_temp_9am IS NULL OR isnan(d.air_temp_9am) THEN m.air_temp_9am
                               ELSE d.air_temp_9am END
        FROM daily_weather d CROSS JOIN m)
SELECT variant, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min, max(x) AS max
FROM v GROUP BY variant"""
