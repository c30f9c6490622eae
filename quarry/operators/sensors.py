"""Sensor feed operators shared by batch and streaming jobs.

Every function here works on a static or a streaming DataFrame alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import sensor

WINDOW = "10 seconds"
SLIDE = "5 seconds"


def wind_direction_rows(feed: DataFrame, *extra: str) -> DataFrame:
    """``(seq_no, station, event_ts, dir)`` for every line holding ``Dm=`` and digits."""
    return (feed.select("seq_no", "station", sensor.epoch_time("line").alias("event_ts"),
                        sensor.wind_direction("line").alias("dir"), "line", *extra)
            .filter(F.col("dir").isNotNull()))


def readings(feed: DataFrame, *extra: str) -> DataFrame:
    """Timed wind-direction readings ``(station, line, event_ts, dir)`` with ``extra`` columns of the feed.

    A reading needs both the epoch prefix and a direction. Repeats of a line are not
    removed here; see ``distinct_readings``.
    """
    return (wind_direction_rows(feed, *extra).filter(F.col("event_ts").isNotNull())
            .select("station", "line", "event_ts", "dir", *extra))


def distinct_readings(rows: DataFrame, watermark: str | None = None) -> DataFrame:
    """Readings with repeats of the same line from the same station kept once.

    On a stream without ``watermark`` every line ever seen stays in the deduplication
    state, so a repeat is caught however late it comes; with a watermark the state is
    trimmed and lines later than the watermark are dropped.
    """
    if watermark:
        return rows.withWatermark("event_ts", watermark).dropDuplicates(["station", "line", "event_ts"])
    return rows.dropDuplicates(["station", "line"])


def timely(rows: DataFrame, bound: str, at: str = "event_ts") -> DataFrame:
    """Rows received at their own time (``at``) or up to ``bound`` (such as "1 minute") later.

    ``rows`` must still have received_at. Of a stream read in order of arrival, no row left
    here is older than the newest one before it by more than the bound, so a watermark of just
    over the bound drops none of them, however the stream is cut into batches.
    """
    latest = F.col(at) + F.expr(f"INTERVAL {bound}")
    return rows.filter(F.col("received_at").between(F.col(at), latest)).withWatermark(at, f"{bound} 1 second")


def sliding_windows(rows: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Group key of each reading's windows: ``(station, window)``, half-open, epoch aligned."""
    return rows.groupBy("station", F.window("event_ts", window, slide).alias("w"))


def window_stats(rows: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Readings, minimum and maximum direction per station and sliding window."""
    return sliding_windows(rows, window, slide).agg(
        F.count("*").alias("readings"), F.min("dir").alias("min_dir"), F.max("dir").alias("max_dir")
    ).select("station", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "readings", "min_dir", "max_dir")


def window_values(rows: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """All ``(event_ts, dir)`` readings per station and sliding window, in time order."""
    return sliding_windows(rows, window, slide).agg(
        F.collect_list(F.struct("event_ts", "dir")).alias("vals")
    ).select("station", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             F.array_sort("vals").alias("readings"))


def decode_records(feed: DataFrame) -> DataFrame:
    """One row per decodable field of each decodable line.

    Columns ``(seq_no, station, event_ts, record_type, field_pos, key, value, unit)``;
    ``field_pos`` counts all comma-separated fields after the record type from 1.
    """
    parts = feed.select("seq_no", "station", sensor.line_parts("line").alias("p")).filter("p.ok")
    fields = parts.select("seq_no", "station", sensor.epoch_timestamp(F.col("p.epoch")).alias("event_ts"),
                          F.col("p.record_type").alias("record_type"),
                          F.posexplode("p.fields").alias("pos", "field"))
    return fields.filter(F.col("event_ts").isNotNull() & sensor.field_ok(F.col("field"))).select(
        "seq_no", "station", "event_ts", "record_type", (F.col("pos") + 1).cast("int").alias("field_pos"),
        sensor.field_key(F.col("field")).alias("key"), sensor.field_value(F.col("field")).alias("value"),
        sensor.field_unit(F.col("field")).alias("unit"))


#: Columns of the minute table: how each is made from which measurement.
MINUTE_COLUMNS = {
    "air_pressure": (F.avg, "Pa"), "air_temp": (F.avg, "Ta"), "avg_wind_direction": (F.avg, "Dm"),
    "avg_wind_speed": (F.avg, "Sm"), "max_wind_direction": (F.max, "Dx"), "max_wind_speed": (F.max, "Sx"),
    "min_wind_direction": (F.min, "Dn"), "min_wind_speed": (F.min, "Sn"), "rain_accumulation": (F.sum, "Rc"),
    "rain_duration": (F.sum, "Rd"), "relative_humidity": (F.avg, "Ua"),
}


def minute_weather(feed: DataFrame) -> DataFrame:
    """One row per station and UTC minute, with a column for each measurement.

    Repeats of a line count once, invalid readings (unit ``#``) not at all. One aggregation
    turns the decoded records into columns.
    """
    lines = feed.select("station", "line").distinct().withColumn("seq_no", F.lit(None).cast("long"))
    keys = [key for _, key in MINUTE_COLUMNS.values()]
    records = decode_records(lines).filter(F.col("key").isin(keys) & (F.col("unit") != "#"))
    minute = F.timestamp_seconds(F.floor(F.unix_seconds("event_ts") / 60) * 60)
    return records.groupBy("station", minute.alias("reading_ts")).agg(
        *[total(F.when(F.col("key") == key, F.col("value"))).alias(name) for name, (total, key) in MINUTE_COLUMNS.items()])
