"""Read document collections with a declared nested schema and store them as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_documents(spark: SparkSession, path: str, schema: T.StructType,
                   fmt: str = "json") -> DataFrame:
    """Documents at ``path`` (JSON lines or Parquet) read with ``schema``.

    A field absent from a document reads as null, and an absent sub-document is a null
    struct. Values are kept as stored; JSON timestamps are read as ISO-8601 text.
    """
    reader = spark.read.schema(schema)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE").option("timestampFormat",
                                                            "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
    return reader.format(fmt).load(path)


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as a Parquet table at a new ``path``."""
    df.write.mode("errorifexists").parquet(path)
