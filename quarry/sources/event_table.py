"""An append-only Parquet table that holds each event id once, safe to re-run.

The table is a folder of batch folders ``batch=<n>``. A merge writes only the incoming
events whose id is not yet in the table, as a new batch, and commits it by writing a
marker file last. Readers take committed batches only, so a merge that dies half way
leaves the table as it was, and running the same merge again adds nothing.

A table may be partitioned by a column derived from each event (such as its date) that
copies of one event share. A merge then reads stored ids only from the partitions that
the incoming events fall in, so loading a day of events does not scan the whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITTED = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def _batch_numbers(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    jvm, fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("batch="):
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), _COMMITTED))
            found.append((int(name.split("=", 1)[1]), status.getPath().toString(), done))
    return sorted(found)


def committed_batches(spark: SparkSession, table: str) -> list[str]:
    """Folders of the committed batches of ``table``, oldest first."""
    return [path for _, path, done in _batch_numbers(spark, table) if done]


def read_event_table(spark: SparkSession, table: str, schema: T.StructType,
                     partition: tuple[str, T.DataType] | None = None) -> DataFrame:
    """All committed rows of ``table``; an empty frame before the first merge.

    With ``partition`` (name and type of the partition column) that column is read from
    the folder names and comes last; a filter on it prunes whole folders.
    """
    full = T.StructType(schema.fields + ([T.StructField(partition[0], partition[1])] if partition else []))
    batches = committed_batches(spark, table)
    if not batches:
        return spark.createDataFrame([], full)
    reader = spark.read.schema(full)
    if partition:
        # With the table as base path, batch and partition folders are both discovered.
        rows = reader.option("basePath", table).parquet(*batches)
        return rows.select(*full.fieldNames())
    return reader.parquet(*batches)


def merge_events(spark: SparkSession, incoming: DataFrame, table: str, id_col: str,
                 partition: tuple[str, Column] | None = None, copies_identical: bool = False) -> None:
    """Add the events of ``incoming`` whose ``id_col`` the table does not hold yet.

    Incoming copies of one event are collapsed first (``distinct`` when copies are
    identical, a hash aggregate; else one row per id). The anti join against the stored
    ids is a shuffle on the id, which spreads evenly however skewed other columns are.
    With ``partition = (name, expression)`` the rows are written partitioned by that
    expression, and only the stored partitions holding incoming events are read; the
    list of incoming partition values (for dates, one per day) returns to the driver.
    """
    once = incoming.distinct() if copies_identical else incoming.dropDuplicates([id_col])
    schema = incoming.schema
    if partition:
        name, expr = partition
        once = once.withColumn(name, expr)
        ptype = once.schema[name].dataType
        existing = read_event_table(spark, table, schema, (name, ptype))
        values = [r[0] for r in once.select(name).distinct().collect()]
        stored = existing.filter(F.col(name).isin(values)).select(name, id_col)
        new_rows = once.join(stored, [name, id_col], "left_anti")
    else:
        existing = read_event_table(spark, table, schema).select(id_col)
        new_rows = once.join(existing, id_col, "left_anti")
    jvm, fs, root = _fs(spark, table)
    number = max([n for n, _, _ in _batch_numbers(spark, table)], default=0) + 1
    batch = f"{table.rstrip('/')}/batch={number}"
    keep = [*incoming.columns, *([partition[0]] if partition else [])]
    writer = new_rows.select(*keep).write.mode("errorifexists")
    if partition:
        writer = writer.partitionBy(partition[0])
    writer.parquet(batch)
    fs.create(jvm.org.apache.hadoop.fs.Path(batch, _COMMITTED)).close()
