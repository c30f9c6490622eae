"""Plain-text readers and writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``line`` per newline-terminated line of the text files at ``path``.

    Only ``\\n`` ends a line, so a carriage return stays inside the line.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_delimited_text(df: DataFrame, path: str, sep: str = "\t",
                         single_file: bool = False, escape: bool = False) -> None:
    """Write each row as its fields (as text) joined by ``sep``, one row per line.

    With ``single_file`` the rows are shuffled into one partition just before the write
    (``repartition(1)``), so everything upstream still runs in parallel; otherwise each
    task writes its own part file. Nulls are written as empty fields. With ``escape``, tabs,
    line breaks and backslashes inside fields are written as \\t, \\n and \\\\.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    if escape:
        fields = [F.replace(F.replace(F.replace(f, F.lit("\\"), F.lit("\\\\")), F.lit("\t"), F.lit("\\t")),
                            F.lit("\n"), F.lit("\\n")) for f in fields]
    line = F.concat_ws(sep, *fields)
    out = df.select(line.alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_escaped_text(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read tab-separated lines written with ``escape``, cast to the types of ``schema``."""
    fields = F.split("line", "\t", -1)

    def plain(field: Column) -> Column:
        # An escaped backslash ends no other escape, so the text is cut there first.
        parts = F.split(field, r"\\\\", -1)
        return F.array_join(F.transform(parts, lambda p: F.replace(
            F.replace(p, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n"))), "\\")

    wanted = T.StructType.fromDDL(schema)
    return read_lines(spark, path).select(
        *[plain(F.get(fields, i)).cast(f.dataType).alias(f.name) for i, f in enumerate(wanted.fields)])


def read_word_count_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read ``word<sep>count`` lines back; the count follows the last separator."""
    last = F.substring_index(F.col("line"), sep, -1)
    word_len = F.length("line") - F.length(last) - F.lit(len(sep))
    return read_lines(spark, path).select(
        F.substring(F.col("line"), F.lit(1), word_len).alias("word"),
        last.cast("long").alias("count"),
    )
