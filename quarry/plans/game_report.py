"""A daily report of the game that is brought up to date as the click logs arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.clicklogs import EVENT_DATE, LOG_IDS
from quarry.session import run_dir
from quarry.sources.event_table import merge_events, read_event_table
from quarry.sources.tables import SCHEMAS, read_table
from quarry.streaming.sensor_stream import latest_versions, versioned_sink

REPORT = T.StructType([T.StructField("day", T.DateType())] + [
    T.StructField(name, T.LongType()) for name in ("players", "clicks", "hits", "ad_clicks", "purchases")]
    + [T.StructField("revenue", T.DoubleType())])


def _day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def report_days(logs: dict[str, DataFrame]) -> DataFrame:
    """The report over distinct events of the three logs, each with its event date."""
    game, ads, buys = (logs[name] for name in LOG_IDS)
    price = F.when(~F.isnan("price"), F.col("price"))
    events = game.select(F.col(EVENT_DATE).alias("day"), F.lit(0).alias("log"), "user_id", "is_hit").unionByName(
        ads.select(F.col(EVENT_DATE).alias("day"), F.lit(1).alias("log")), allowMissingColumns=True).unionByName(
        buys.select(F.col(EVENT_DATE).alias("day"), F.lit(2).alias("log"), price.alias("price")), allowMissingColumns=True)
    log = F.col("log")
    # Players are counted from one row for each player and day.
    players = events.groupBy("day", "user_id").agg(
        F.count_if(log == 0).alias("clicks"), F.count_if(F.col("is_hit") == 1).alias("hits"),
        F.count_if(log == 1).alias("ad_clicks"), F.count_if(log == 2).alias("purchases"), F.sum("price").alias("revenue"))
    return players.groupBy("day").agg(
        F.count("user_id").alias("players"), *[F.sum(c).alias(c) for c in ("clicks", "hits", "ad_clicks", "purchases")],
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def take_delivery(spark: SparkSession, delivery: dict[str, DataFrame], number: int, tables_dir: str) -> None:
    """Add a delivery of the logs to the event tables and write the report of its days anew.

    Events that the tables hold already are left out, so a delivery taken again changes
    nothing. Only stored events of the delivery's days are read.
    """
    days: set = set()
    for name, rows in delivery.items():
        merge_events(spark, rows, f"{tables_dir}/{name}", LOG_IDS[name], (EVENT_DATE, _day("ts")), copies_identical=True)
        days |= {row[0] for row in rows.select(_day("ts")).distinct().collect()}
    if days:
        stored = {name: read_event_table(spark, f"{tables_dir}/{name}", SCHEMAS[name], (EVENT_DATE, T.DateType()))
                  .filter(F.col(EVENT_DATE).isin(list(days))) for name in LOG_IDS}
        versioned_sink(f"{tables_dir}/report")(report_days(stored), number)


def read_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report as it stands: of each day, the row written last."""
    return latest_versions(spark, f"{tables_dir}/report", ["day"], REPORT)


def daily_game_report(spark: SparkSession, folder: str, days_each: int = 14, tables_dir: str | None = None) -> DataFrame:
    """Players, clicks, hits, ad clicks, purchases and revenue of each UTC day.

    The logs are taken in deliveries of what was received in ``days_each`` days, in order.
    """
    tables_dir = tables_dir or run_dir(spark, "game_report")
    logs = {name: read_table(spark, folder, name) for name in LOG_IDS}
    part = F.floor(F.unix_seconds("received_at") / (86400 * days_each))
    numbers = sorted({row[0] for rows in logs.values() for row in rows.select(part).distinct().collect()})
    for number in numbers:
        take_delivery(spark, {name: rows.filter(part == number) for name, rows in logs.items()}, number, tables_dir)
    return read_report(spark, tables_dir)


# DuckDB statement stating the same result over the raw tables, for tests.
DAILY_GAME_REPORT_SQL = """
WITH g AS (SELECT DISTINCT ON (click_id) * FROM gameclicks),
    a AS (SELECT DISTINCT ON (ad_click_id) * FROM adclicks),
    b AS (SELECT DISTINCT ON (tx_id) * FROM buyclicks),
    u AS (SELECT ts::DATE AS day, 'g' AS log, user_id, is_hit, NULL::DOUBLE AS price FROM g
          UNION ALL SELECT ts::DATE, 'a', NULL, NULL, NULL FROM a UNION ALL SELECT ts::DATE, 'b', NULL, NULL, price FROM b)
SELECT day, count(DISTINCT user_id) AS players, count(*) FILTER (WHERE log = 'g') AS clicks,
       count(*) FILTER (WHERE is_hit = 1) AS hits, count(*) FILTER (WHERE log = 'a') AS ad_clicks,
       count(*) FILTER (WHERE log = 'b') AS purchases, coalesce(sum(price) FILTER (WHERE NOT isnan(price)), 0.0) AS revenue
FROM u GROUP BY day"""
