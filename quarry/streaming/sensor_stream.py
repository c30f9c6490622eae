"""Structured Streaming jobs over the weather-station feed.

The feed arrives as Parquet files in a landing folder. Each job keeps its progress in a
checkpoint folder, so it can be stopped and restarted at any point: a restart resumes
after the last committed micro-batch, and a micro-batch that was running when the job
died is replayed with the same input and the same batch id.

Window results are handed to a sink per trigger (update mode): each trigger writes the
windows it changed into a new attempt folder under its batch id and commits it with a
marker file. A replayed batch recomputes the same rows, so once one attempt of a batch is
committed a replay writes nothing; readers take one committed attempt per batch and the
current value of a window is its row from the highest batch id. Nothing is deleted; a
long-running stream gathers one small folder per trigger, so readers of many triggers
should store ``window_stats_table`` as a compacted table now and then and read that.
Decoded records go to Spark's file sink, whose commit log makes appends exactly-once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import sensors
from quarry.sources.tables import SENSOR_FEED

#: Files of a landing folder that one micro-batch takes at most, so that a backlog is worked off
#: in steps.
FILES_PER_TRIGGER = 1000


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``path`` as a stream."""
    return table_stream(spark, path, SENSOR_FEED, max_files_per_trigger)


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table that grows at ``path`` as a stream: a landing folder of Parquet files, or one file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        # A file stream source lists folders; a one-file glob under its folder reads a lone file.
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def socket_feed(spark: SparkSession, host: str, port: int, station: str) -> DataFrame:
    """Lines of one station read live from a socket, shaped like the feed table.

    ``received_at`` is the arrival time Spark stamps on each line and ``seq_no`` is null.
    Spark's socket source keeps no replayable offsets, so a restart cannot recover lines
    sent while the job was down; land the feed in files where that matters.
    """
    lines = (spark.readStream.format("socket").option("host", host).option("port", port)
             .option("includeTimestamp", True).load())
    return lines.select(F.lit(None).cast("long").alias("seq_no"), F.col("timestamp").alias("received_at"),
                        F.lit(station).alias("station"), F.col("value").alias("line"))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


_COMMITTED = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed_attempts(spark: SparkSession, out_dir: str) -> dict[int, str]:
    """One committed attempt folder per batch id of a versioned sink."""
    jvm, root, fs = _fs(spark, out_dir)
    found: dict[int, str] = {}
    if not fs.exists(root):
        return found
    for batch in fs.listStatus(root):
        name = batch.getPath().getName()
        if not name.startswith("batch_id="):
            continue
        for attempt in sorted(fs.listStatus(batch.getPath()), key=lambda st: st.getPath().getName()):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), _COMMITTED)):
                found[int(name.split("=", 1)[1])] = attempt.getPath().toString()
                break
    return found


def versioned_sink(out_dir: str):
    """foreachBatch sink writing each trigger's updated rows under ``batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        jvm, target, fs = _fs(spark, f"{out_dir}/batch_id={batch_id}")
        if fs.exists(target):
            for attempt in fs.listStatus(target):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), _COMMITTED)):
                    return
        path = f"{out_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(path)
        fs.create(jvm.org.apache.hadoop.fs.Path(path, _COMMITTED)).close()
    return write


def latest_versions(spark: SparkSession, out_dir: str, keys: list[str], schema) -> DataFrame:
    """Current rows of a versioned sink: for each key, the row of the highest batch id."""
    attempts = _committed_attempts(spark, out_dir)
    if not attempts:
        return spark.createDataFrame([], schema)
    # One read of all committed attempt folders; batch_id (and attempt) come from the
    # folder names by partition discovery.
    versions = spark.read.option("basePath", out_dir).parquet(*attempts.values())
    cols = schema.fieldNames()
    best = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in cols if c not in keys]), "batch_id").alias("v"))
    out = best.select(*keys, "v.*")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def run_query(query_writer, checkpoint: str, available_now: bool, trigger: str | None):
    writer = query_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def start_window_stats(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       watermark: str | None = None, available_now: bool = True,
                       trigger: str | None = None, max_files_per_trigger: int | None = None,
                       bound: str | None = None):
    """Start the sliding-window statistics stream; returns the StreamingQuery.

    With ``bound``, only readings received within it of their own time count, whatever the
    batches, and the state of windows that it has closed is released.
    """
    feed = feed_stream(spark, source, max_files_per_trigger)
    if bound:
        rows = sensors.timely(sensors.readings(feed, "received_at"), bound).dropDuplicates(["station", "line", "event_ts"])
    else:
        rows = sensors.distinct_readings(sensors.readings(feed), watermark)
    stats = sensors.window_stats(rows)
    writer = stats.writeStream.outputMode("update").foreachBatch(versioned_sink(out_dir))
    return run_query(writer, checkpoint, available_now, trigger)


def start_window_values(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        watermark: str | None = None, available_now: bool = True,
                        trigger: str | None = None, max_files_per_trigger: int | None = None):
    """Start the stream listing every reading of each sliding window."""
    rows = sensors.distinct_readings(sensors.readings(feed_stream(spark, source, max_files_per_trigger)),
                                     watermark)
    values = sensors.window_values(rows)
    writer = values.writeStream.outputMode("update").foreachBatch(versioned_sink(out_dir))
    return run_query(writer, checkpoint, available_now, trigger)


def start_record_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                        available_now: bool = True, trigger: str | None = None,
                        max_files_per_trigger: int | None = None):
    """Start decoding the feed into an append-only Parquet table (exactly once)."""
    records = sensors.decode_records(feed_stream(spark, source, max_files_per_trigger))
    writer = records.writeStream.format("parquet").outputMode("append").option("path", table)
    return run_query(writer, checkpoint, available_now, trigger)


_WINDOW_KEYS = [T.StructField("station", T.StringType()), T.StructField("window_start", T.TimestampType()),
                T.StructField("window_end", T.TimestampType())]
WINDOW_STATS = T.StructType(_WINDOW_KEYS + [
    T.StructField("readings", T.LongType()), T.StructField("min_dir", T.IntegerType()),
    T.StructField("max_dir", T.IntegerType())])
WINDOW_VALUES = T.StructType(_WINDOW_KEYS + [
    T.StructField("readings", T.ArrayType(T.StructType([
        T.StructField("event_ts", T.TimestampType()), T.StructField("dir", T.IntegerType())])))])


def window_stats_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current statistics of every window written by ``start_window_stats``."""
    return latest_versions(spark, out_dir, ["station", "window_start"], WINDOW_STATS)


def window_values_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current readings of every window written by ``start_window_values``."""
    return latest_versions(spark, out_dir, ["station", "window_start"], WINDOW_VALUES)
