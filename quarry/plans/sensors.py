"""Weather-station feed jobs: parsing, record decoding and sliding-window statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sensors
from quarry.session import run_dir, written
from quarry.sources.tables import read_table, table_path
from quarry.streaming import sensor_stream
from quarry.streaming.sensor_stream import FILES_PER_TRIGGER


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_feed")


def extract_wind_direction(spark: SparkSession, folder: str) -> DataFrame:
    """``(seq_no, station, event_ts, dir)`` for every feed row with an average wind direction."""
    return sensors.wind_direction_rows(_feed(spark, folder)).select("seq_no", "station", "event_ts", "dir")


def decode_sensor_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every decodable measurement of every feed line."""
    return sensors.decode_records(_feed(spark, folder))


def stream_wind_direction_windows(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Run the window statistics stream over the whole feed and return the final windows."""
    work_dir = work_dir or run_dir(spark, "wind_windows")
    q = sensor_stream.start_window_stats(spark, table_path(folder, "sensor_feed"), f"{work_dir}/out",
                                         f"{work_dir}/checkpoint", max_files_per_trigger=FILES_PER_TRIGGER)
    q.awaitTermination()
    return sensor_stream.window_stats_table(spark, f"{work_dir}/out")


def stream_window_values(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Run the window listing stream over the whole feed and return every window's readings."""
    work_dir = work_dir or run_dir(spark, "wind_values")
    q = sensor_stream.start_window_values(spark, table_path(folder, "sensor_feed"), f"{work_dir}/out",
                                          f"{work_dir}/checkpoint", max_files_per_trigger=FILES_PER_TRIGGER)
    q.awaitTermination()
    return sensor_stream.window_values_table(spark, f"{work_dir}/out")


def stream_sensor_records_to_table(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Decode the feed as a stream into a table and return the table."""
    work_dir = work_dir or run_dir(spark, "sensor_records")
    q = sensor_stream.start_record_ingest(spark, table_path(folder, "sensor_feed"), f"{work_dir}/table",
                                          f"{work_dir}/checkpoint", max_files_per_trigger=FILES_PER_TRIGGER)
    q.awaitTermination()
    return spark.read.parquet(f"{work_dir}/table")


def stream_window_stats_watermarked(spark: SparkSession, folder: str, bound: str = "1 minute",
                                    work_dir: str | None = None) -> DataFrame:
    """Window statistics of the readings that arrive within ``bound`` of their own time.

    Windows that the bound has closed leave the stream's state.
    """
    work_dir = work_dir or run_dir(spark, "timely_wind_windows")
    q = sensor_stream.start_window_stats(spark, table_path(folder, "sensor_feed"), f"{work_dir}/out",
                                         f"{work_dir}/checkpoint", bound=bound, max_files_per_trigger=FILES_PER_TRIGGER)
    q.awaitTermination()
    return sensor_stream.window_stats_table(spark, f"{work_dir}/out")


def minute_weather_from_feed(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the per-minute weather table made from the raw feed and return it."""
    return written(sensors.minute_weather(_feed(spark, folder)), out_path or f"{run_dir(spark, 'minute_weather')}/table")


def sensor_key_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, record type, key and unit: readings, minimum, maximum and mean value.

    A profile of every measurement the feed carries, over all decodable fields; one
    aggregation after the decode, combined inside each task before the shuffle.
    """
    rec = sensors.decode_records(_feed(spark, folder))
    return rec.groupBy("station", "record_type", "key", "unit").agg(
        F.count("*").alias("readings"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"))


# DuckDB statements stating the same results over the raw tables, for tests.
EXTRACT_WIND_DIRECTION_SQL = r"""
SELECT seq_no, station,
       CASE WHEN regexp_matches(line, '^\d+\t') THEN to_timestamp(regexp_extract(line, '^(\d+)\t', 1)::BIGINT) END
           AS event_ts,
       regexp_extract(line, 'Dm=(\d+)', 1)::INT AS dir
FROM sensor_feed WHERE regexp_matches(line, 'Dm=\d')"""

_READINGS = r"""
    r AS (SELECT DISTINCT station, line,
                 regexp_extract(line, '^(\d+)\t', 1)::BIGINT AS e,
                 regexp_extract(line, 'Dm=(\d+)', 1)::INT AS dir
          FROM sensor_feed WHERE regexp_matches(line, '^\d+\t') AND regexp_matches(line, 'Dm=\d')),
    w AS (SELECT station, e, dir, (e // 5) * 5 AS ws FROM r
          UNION ALL SELECT station, e, dir, (e // 5) * 5 - 5 FROM r)
"""

STREAM_WIND_DIRECTION_WINDOWS_SQL = f"""WITH {_READINGS}
SELECT station, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       count(*) AS readings, min(dir) AS min_dir, max(dir) AS max_dir
FROM w GROUP BY station, ws"""

STREAM_WINDOW_VALUES_SQL = f"""WITH {_READINGS}
SELECT station, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       list(struct_pack(event_ts := to_timestamp(e), dir := dir) ORDER BY e, dir) AS readings
FROM w GROUP BY station, ws"""

DECODE_SENSOR_RECORDS_SQL = r"""
WITH l AS (
    SELECT seq_no, station, line,
           regexp_extract(line, '^(\d+)\t', 1)::BIGINT AS e,
           regexp_extract(line, '^\d+\t([^,]+)', 1) AS record_type,
           CASE WHEN regexp_full_match(line, '(?s)\d+\t[^,]+,.*')
                THEN string_split(regexp_extract(line, '(?s)^\d+\t[^,]+,(.*)$', 1), ',') ELSE [] END AS fs
    FROM sensor_feed WHERE regexp_full_match(line, '(?s)\d+\t[^,]+(,.*)?')),
f AS (SELECT seq_no, station, e, record_type, unnest(fs) AS field, generate_subscripts(fs, 1) AS pos FROM l)
SELECT seq_no, station, to_timestamp(e) AS event_ts, record_type, pos::INT AS field_pos,
       regexp_extract(field, '^([A-Za-z][A-Za-z0-9])=', 1) AS key,
       regexp_extract(field, '=(-?\d+(\.\d+)?)', 1)::DOUBLE AS value,
       right(field, 1) AS unit
FROM f WHERE regexp_full_match(field, '(?s)[A-Za-z][A-Za-z0-9]=-?\d+(\.\d+)?[A-Za-z#]')"""

STREAM_SENSOR_RECORDS_TO_TABLE_SQL = DECODE_SENSOR_RECORDS_SQL

SENSOR_KEY_SUMMARY_SQL = f"""
WITH d AS ({DECODE_SENSOR_RECORDS_SQL})
SELECT station, record_type, key, unit, count(*) AS readings, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value
FROM d GROUP BY station, record_type, key, unit"""


STREAM_WINDOW_STATS_WATERMARKED_SQL = r"""
WITH r AS (SELECT DISTINCT station, line, regexp_extract(line, '^(\d+)\t', 1)::BIGINT AS e,
                  regexp_extract(line, 'Dm=(\d+)', 1)::INT AS dir
           FROM sensor_feed WHERE regexp_matches(line, '^\d+\t') AND regexp_matches(line, 'Dm=\d')
               AND received_at >= to_timestamp(regexp_extract(line, '^(\d+)\t', 1)::BIGINT)
               AND received_at <= to_timestamp(regexp_extract(line, '^(\d+)\t', 1)::BIGINT) + INTERVAL 1 MINUTE),
    w AS (SELECT station, dir, (e // 5) * 5 AS ws FROM r UNION ALL SELECT station, dir, (e // 5) * 5 - 5 FROM r)
SELECT station, to_timestamp(ws) AS window_start, to_timestamp(ws + 10) AS window_end,
       count(*) AS readings, min(dir) AS min_dir, max(dir) AS max_dir
FROM w GROUP BY station, ws"""

MINUTE_WEATHER_FROM_FEED_SQL = f"""
WITH d AS ({DECODE_SENSOR_RECORDS_SQL}),
    first AS (SELECT min(seq_no) AS seq_no FROM sensor_feed GROUP BY station, line),
    v AS (SELECT d.* FROM d JOIN first USING (seq_no) WHERE unit <> '#')
SELECT station, to_timestamp((epoch(event_ts)::BIGINT // 60) * 60) AS reading_ts,
       avg(value) FILTER (WHERE key = 'Pa') AS air_pressure, avg(value) FILTER (WHERE key = 'Ta') AS air_temp,
       avg(value) FILTER (WHERE key = 'Dm') AS avg_wind_direction, avg(value) FILTER (WHERE key = 'Sm') AS avg_wind_speed,
       max(value) FILTER (WHERE key = 'Dx') AS max_wind_direction, max(value) FILTER (WHERE key = 'Sx') AS max_wind_speed,
       min(value) FILTER (WHERE key = 'Dn') AS min_wind_direction, min(value) FILTER (WHERE key = 'Sn') AS min_wind_speed,
       sum(value) FILTER (WHERE key = 'Rc') AS rain_accumulation, sum(value) FILTER (WHERE key = 'Rd') AS rain_duration,
       avg(value) FILTER (WHERE key = 'Ua') AS relative_humidity
FROM v WHERE key IN ('Pa', 'Ta', 'Dm', 'Sm', 'Dx', 'Sx', 'Dn', 'Sn', 'Rc', 'Rd', 'Ua') GROUP BY ALL"""
