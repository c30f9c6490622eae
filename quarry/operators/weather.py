"""Minute weather rolled up to days, and the times at which its sensors were silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.missing import present
from quarry.sources.tables import DAILY_MEASURES, MINUTE_MEASURES

#: The hours of the day (UTC) that the endings of daily columns stand for.
HOURS = {"_9am": 9, "_3pm": 15}
#: Measurements that add up over an hour; of the others the mean is taken.
SUMMED = ("rain_accumulation", "rain_duration")


def daily_weather(minutes: DataFrame) -> DataFrame:
    """One row per station and UTC day with the means, or sums of rain, of its 9am and 3pm hours.

    Null and undefined values are left out. Hours are counted from midnight UTC in seconds, so
    the session's time zone has no part in them.
    """
    seconds = F.unix_seconds("reading_ts")
    hour = F.floor(F.pmod(seconds, F.lit(86400)) / 3600)
    rows = minutes.withColumn("_hour", hour).filter(F.col("_hour").isin(*HOURS.values()))
    totals = []
    for name in DAILY_MEASURES:
        measure, ending = name[:-4], name[-4:]
        value = F.when(F.col("_hour") == HOURS[ending], present(minutes, measure))
        totals.append((F.sum if measure in SUMMED else F.avg)(value).alias(name))
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return rows.groupBy("station", day.alias("day")).agg(*totals)


def outages(minutes: DataFrame, shortest: int = 10) -> DataFrame:
    """Runs of at least ``shortest`` minutes in which a station lacks a measurement.

    The minutes of a day that have a value meet in one row, at most 1,440 of them; the gaps
    between days follow from the first and last minute of each. The minutes just outside a
    station's first and last row stand in for values, so silence up to them counts.
    """
    minute = F.floor(F.unix_seconds("reading_ts") / 60)
    measures = F.array(*[F.when(present(minutes, c).isNotNull(), F.lit(c)) for c in MINUTE_MEASURES])
    heard = minutes.select("station", F.explode(F.array_compact(measures)).alias("measurement"), minute.alias("minute"))
    ends = minutes.groupBy("station").agg((F.min(minute) - 1).alias("first"), (F.max(minute) + 1).alias("last"))
    outside = ends.select("station", F.explode(F.array(*map(F.lit, MINUTE_MEASURES))).alias("measurement"), "first", "last")
    heard = heard.union(outside.select("station", "measurement", F.explode(F.array("first", "last"))))
    days = heard.groupBy("station", "measurement", F.floor(F.col("minute") / 1440).alias("day")).agg(
        F.sort_array(F.collect_set("minute")).alias("heard"))
    before = F.lag(F.element_at("heard", -1)).over(Window.partitionBy("station", "measurement").orderBy("day"))
    days = days.withColumn("heard", F.array_compact(F.concat(F.array(before), "heard")))
    gaps = days.select("station", "measurement", F.explode(F.transform("heard", lambda m, k: F.struct(
        (m + 1).alias("start"), F.get("heard", k + 1).alias("end")))).alias("gap"))
    return gaps.filter(F.col("gap.end") - F.col("gap.start") >= shortest).select(
        "station", "measurement", F.timestamp_seconds(F.col("gap.start") * 60).alias("outage_start"),
        F.timestamp_seconds((F.col("gap.end") - 1) * 60).alias("outage_end"),
        (F.col("gap.end") - F.col("gap.start")).alias("minutes"))
