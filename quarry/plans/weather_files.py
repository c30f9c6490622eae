"""Ingest weather observation CSV files into tables with declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_dir
from quarry.sources.delimited import nan_count, read_csv
from quarry.sources.tables import DAILY_WEATHER, MINUTE_WEATHER

SCHEMAS = {"minute_weather": MINUTE_WEATHER, "daily_weather": DAILY_WEATHER}


def ingest_weather_csv(spark: SparkSession, csv_paths: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Read each named CSV (header, empty field = null, ``NaN`` = NaN) with its declared
    schema, write it as a Parquet table under ``out_dir`` and report rows and NaN values.

    The report is computed from the written tables, so it describes what was stored.
    """
    out_dir = out_dir or run_dir(spark, "weather_tables")
    report = None
    for name, path in csv_paths.items():
        table = f"{out_dir}/{name}"
        read_csv(spark, path, SCHEMAS[name]).write.mode("errorifexists").parquet(table)
        stored = spark.read.schema(SCHEMAS[name]).parquet(table)
        row = stored.agg(F.lit(name).alias("table"), F.count("*").alias("rows"),
                         nan_count(stored).alias("nan_values"))
        report = row if report is None else report.unionByName(row)
    return report
