"""Streaming jobs over the click logs of the game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.sensors import timely
from quarry.sources.tables import ADCLICKS, BUYCLICKS
from quarry.streaming.sensor_stream import run_query, table_stream

PURCHASES_AFTER_ADS = T.StructType([
    T.StructField("ad_click_id", T.LongType()), T.StructField("tx_id", T.LongType()),
    T.StructField("session_id", T.LongType()), T.StructField("ad_id", T.IntegerType()),
    T.StructField("price", T.DoubleType())])


def purchases_after_ads(ads: DataFrame, buys: DataFrame, within: str, bound: str) -> DataFrame:
    """Pairs of an ad click and a purchase of the same session up to ``within`` after it.

    Events received more than ``bound`` after their own time are left out, and repeats count
    once. The bound and the join's limits on time tell Spark when an event can find no more
    partners, so its state holds only recent events.
    """
    clicks = timely(ads.withColumnRenamed("ts", "click_ts"), bound, "click_ts").select(
        "ad_click_id", "click_ts", "session_id", "ad_id").dropDuplicates(["ad_click_id", "click_ts"])
    sales = timely(buys.withColumnRenamed("ts", "sale_ts"), bound, "sale_ts").select(
        "tx_id", "sale_ts", F.col("session_id").alias("sale_session"), "price").dropDuplicates(["tx_id", "sale_ts"])
    return clicks.join(sales, (F.col("session_id") == F.col("sale_session")) & F.col("sale_ts").between(
        F.col("click_ts"), F.col("click_ts") + F.expr(f"INTERVAL {within}"))).select(*PURCHASES_AFTER_ADS.names)


def start_purchases_after_ads(spark: SparkSession, ads_path: str, buys_path: str, table: str, checkpoint: str,
                              within: str = "5 minutes", bound: str = "10 minutes", available_now: bool = True,
                              trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending the pairs to a Parquet table, each exactly once, also across restarts."""
    pairs = purchases_after_ads(table_stream(spark, ads_path, ADCLICKS, max_files_per_trigger),
                                table_stream(spark, buys_path, BUYCLICKS, max_files_per_trigger), within, bound)
    writer = pairs.writeStream.format("parquet").outputMode("append").option("path", table)
    return run_query(writer, checkpoint, available_now, trigger)
