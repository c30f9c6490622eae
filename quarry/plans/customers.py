"""Customer jobs: names looked up in reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def customer_nation_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer with the name of their nation; customers of no listed nation are left out."""
    customers, nations = read_table(spark, folder, "customer"), read_table(spark, folder, "nation")
    return (customers.join(nations, F.col("c_nationkey") == F.col("n_nationkey"))
            .select("c_custkey", "c_name", "c_nationkey", "n_name"))


# DuckDB statement stating the same result over the raw tables, for tests.
CUSTOMER_NATION_JOIN_SQL = """
SELECT c_custkey, c_name, c_nationkey, n_name FROM customer JOIN nation ON c_nationkey = n_nationkey"""
