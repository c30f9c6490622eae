"""Declared schemas of the raw inputs and a reader for a folder of Parquet tables.

A table named ``t`` lives at ``<folder>/t.parquet`` (a file or a folder of part files).
Reading with the declared schema skips footer-based inference across many files and
fixes the types the jobs rely on; a column missing from a file reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()

GAMECLICKS = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("ts", _TS),
    T.StructField("received_at", _TS),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("team_id", T.IntegerType()),
    T.StructField("team_level", T.IntegerType()),
    T.StructField("is_hit", T.IntegerType()),
    T.StructField("platform", T.StringType()),
])

ADCLICKS = T.StructType([
    T.StructField("ad_click_id", T.LongType()),
    T.StructField("ts", _TS),
    T.StructField("received_at", _TS),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("team_id", T.IntegerType()),
    T.StructField("ad_id", T.IntegerType()),
    T.StructField("ad_category", T.StringType()),
])

BUYCLICKS = T.StructType([
    T.StructField("tx_id", T.LongType()),
    T.StructField("ts", _TS),
    T.StructField("received_at", _TS),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("team_id", T.IntegerType()),
    T.StructField("buy_id", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
])

ACCOUNT = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("followers_count", T.IntegerType()),
    T.StructField("friends_count", T.IntegerType()),
])

TWEETS = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("created_at", _TS),
    T.StructField("user_name", T.StringType()),
    T.StructField("tweet_text", T.StringType()),
    T.StructField("account", ACCOUNT),
])

SENSOR_FEED = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("received_at", _TS),
    T.StructField("station", T.StringType()),
    T.StructField("line", T.StringType()),
])

MINUTE_MEASURES = [
    "air_pressure", "air_temp", "avg_wind_direction", "avg_wind_speed",
    "max_wind_direction", "max_wind_speed", "min_wind_direction", "min_wind_speed",
    "rain_accumulation", "rain_duration", "relative_humidity",
]

MINUTE_WEATHER = T.StructType(
    [T.StructField("row_id", T.LongType()),
     T.StructField("station", T.StringType()),
     T.StructField("reading_ts", _TS)]
    + [T.StructField(c, T.DoubleType()) for c in MINUTE_MEASURES])

DAILY_MEASURES = [
    "air_pressure_9am", "air_temp_9am", "avg_wind_direction_9am", "avg_wind_speed_9am",
    "max_wind_direction_9am", "max_wind_speed_9am", "rain_accumulation_9am",
    "rain_duration_9am", "relative_humidity_9am", "relative_humidity_3pm",
]

DAILY_WEATHER = T.StructType(
    [T.StructField("number", T.LongType()),
     T.StructField("station", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in DAILY_MEASURES])

GEO_PLACES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("place_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("parent_id", T.IntegerType()),
])

AIRPORTS = T.StructType([
    T.StructField("airport_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

AIRPORT_INFO = T.StructType([
    T.StructField("airport_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("code", T.StringType()),
])

FLIGHTS = T.StructType([
    T.StructField("leg_id", T.LongType()),
    T.StructField("src", T.LongType()),
    T.StructField("dst", T.LongType()),
    T.StructField("flight", T.StringType()),
    T.StructField("dep_ts", _TS),
])

SCHEMAS: dict[str, T.StructType] = {
    "gameclicks": GAMECLICKS,
    "adclicks": ADCLICKS,
    "buyclicks": BUYCLICKS,
    "tweets": TWEETS,
    "sensor_feed": SENSOR_FEED,
    "minute_weather": MINUTE_WEATHER,
    "daily_weather": DAILY_WEATHER,
    "geo_places": GEO_PLACES,
    "airports": AIRPORTS,
    "airport_info": AIRPORT_INFO,
    "flights": FLIGHTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema when one exists."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
