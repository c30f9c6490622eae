"""Parallel reads of relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import GAMECLICKS


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on a numeric ``column``.

    The bounds only place the cut points: the first range has no lower limit and the
    last no upper limit, so rows outside ``[lower, upper]`` are read too, and the result
    is the whole table whatever the bounds. Each range is one task and one query, so the
    database sees ``partitions`` concurrent scans.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def declared(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``rows`` with the columns, names and types of ``schema``.

    Databases return names in their own case and types of their own, such as decimals for
    whole numbers; columns are found by name whatever its case.
    """
    names = {name.lower(): name for name in rows.columns}
    return rows.select(*[F.col(f"`{names[field.name.lower()]}`").cast(field.dataType).alias(field.name)
                         for field in schema.fields])


def read_click_log_jdbc(spark: SparkSession, url: str, table: str = "gameclicks", lower: int | None = None,
                        upper: int | None = None, partitions: int = 8,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """The game click log from a database table, split by click_id ranges.

    Without bounds, one query reads the click_id range first so the cut points spread
    over the ids actually stored.
    """
    if lower is None or upper is None:
        bounds = spark.read.jdbc(url, f"(SELECT MIN(click_id) AS lo, MAX(click_id) AS hi FROM {table}) b",
                                 properties=properties or {}).first()
        lower = bounds["LO"] if "LO" in bounds else bounds["lo"]
        upper = bounds["HI"] if "HI" in bounds else bounds["hi"]
        if lower is None:
            lower, upper = 0, 0
    rows = read_jdbc_ranges(spark, url, table, "click_id", int(lower), int(upper), partitions, properties)
    return declared(rows, GAMECLICKS)
