"""Delimited text: CSV with a header and declared types, and comma-separated files with '#'
comment lines whose fields are cast by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps are written and read with microseconds and an explicit offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# What the reader takes for null: an empty field becomes this, a quoted empty text does not.
_NULL = "\0"


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """CSV with a header line; null as an empty field, empty text as "", NaN as the text NaN.

    One line is one row, so that large files can be read in parts: text with a line break is
    refused with an error.
    """
    refused = F.raise_error(F.lit("text with a line break cannot be written as CSV"))
    cols = [F.when(F.col(f.name).rlike("[\r\n]"), refused).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields]
    (df.select(*cols).write.mode("errorifexists").option("header", header).option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').option("timestampFormat", TIMESTAMP_FORMAT).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """CSV read with declared names and types; an empty field is null, "" is empty text and NaN stays NaN.

    Declaring the schema avoids the extra pass that type inference makes over the data;
    without one, types are inferred from the files (one more full read).
    """
    reader = spark.read.option("header", header).option("nullValue", _NULL).option("nanValue", "NaN")
    reader = reader.option("timestampFormat", TIMESTAMP_FORMAT)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("mode", "FAILFAST").csv(path)


def nan_count(df: DataFrame) -> F.Column:
    """Aggregate counting NaN values over every floating column of ``df``."""
    terms = [F.count_if(F.isnan(F.col(f.name))) for f in df.schema.fields
             if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    total = F.lit(0).cast("long")
    for t in terms:
        total = total + t
    return total


def read_commented_lines(spark: SparkSession, path: str, fields: list[tuple[str, T.DataType]],
                         comment: str = "#", sep: str = ",") -> DataFrame:
    """Lines of ``path`` that do not start with ``comment``, cut at ``sep`` and cast by position.

    No quoting or trimming; a field beyond the end of a short line, or an empty field,
    is null, and a field that does not parse as its type is null too.
    """
    lines = spark.read.option("lineSep", "\n").text(path).filter(~F.col("value").startswith(comment))
    parts = F.split(F.col("value"), sep, -1)
    cols = []
    for i, (name, dtype) in enumerate(fields):
        raw = F.get(parts, i)
        raw = F.when(raw == "", F.lit(None)).otherwise(raw)
        cols.append((raw if isinstance(dtype, T.StringType) else raw.try_cast(dtype)).alias(name))
    return lines.select(*cols)
