"""Daily tables and outage reports made from minute weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import weather
from quarry.session import run_dir, written
from quarry.sources.tables import DAILY_MEASURES, MINUTE_MEASURES, read_table


def daily_weather_from_minutes(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the daily morning and afternoon table made from minute weather and return it."""
    days = weather.daily_weather(read_table(spark, folder, "minute_weather"))
    return written(days, out_path or f"{run_dir(spark, 'daily_weather')}/table")


def station_outages(spark: SparkSession, folder: str, shortest: int = 10) -> DataFrame:
    """Periods of at least ``shortest`` minutes in which a station delivered no value of a measurement."""
    return weather.outages(read_table(spark, folder, "minute_weather"), shortest)


# DuckDB statements stating the same results over the raw tables, for tests.
_DAILY = ", ".join(
    f"{'sum' if c.startswith('rain') else 'avg'}({c[:-4]}) FILTER (WHERE hour = {9 if c.endswith('_9am') else 15} "
    f"AND NOT isnan({c[:-4]})) AS {c}" for c in DAILY_MEASURES)

DAILY_WEATHER_FROM_MINUTES_SQL = f"""
WITH h AS (SELECT *, hour(reading_ts) AS hour FROM minute_weather)
SELECT station, reading_ts::DATE AS day, {_DAILY} FROM h WHERE hour IN (9, 15) GROUP BY station, reading_ts::DATE"""

STATION_OUTAGES_SQL = f"""
WITH r AS (SELECT station, (epoch(reading_ts)::BIGINT) // 60 AS m, {', '.join(MINUTE_MEASURES)} FROM minute_weather),
    v AS (SELECT station, measurement, m FROM (UNPIVOT r ON {', '.join(MINUTE_MEASURES)} INTO NAME measurement VALUE v)
          WHERE NOT isnan(v)),
    e AS (SELECT station, min(m) - 1 AS lo, max(m) + 1 AS hi FROM r GROUP BY station),
    names AS (SELECT unnest({MINUTE_MEASURES}) AS measurement),
    a AS (SELECT station, measurement, m FROM v UNION SELECT station, measurement, lo FROM e, names
          UNION SELECT station, measurement, hi FROM e, names),
    g AS (SELECT *, lag(m) OVER (PARTITION BY station, measurement ORDER BY m) AS before FROM a)
SELECT station, measurement, to_timestamp((before + 1) * 60) AS outage_start, to_timestamp((m - 1) * 60) AS outage_end,
       m - before - 1 AS minutes
FROM g WHERE m - before - 1 >= 10"""
