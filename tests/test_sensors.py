import pytest
from pyspark.sql import functions as F

from quarry.operators import sensors as ops
from quarry.plans import sensors as plan
from quarry.sources.tables import SENSOR_FEED, read_table
from quarry.streaming import sensor_stream
from tests.helpers import assert_same_rows, duck_rows

_DEC = ["seq_no", "station", "event_ts", "record_type", "field_pos", "key", "value", "unit"]
_WIN = ["station", "window_start", "window_end", "readings", "min_dir", "max_dir"]
CASES = [
    (plan.extract_wind_direction, plan.EXTRACT_WIND_DIRECTION_SQL, ["seq_no", "station", "event_ts", "dir"]),
    (plan.decode_sensor_records, plan.DECODE_SENSOR_RECORDS_SQL, _DEC),
    (plan.stream_wind_direction_windows, plan.STREAM_WIND_DIRECTION_WINDOWS_SQL, _WIN),
    (plan.stream_window_values, plan.STREAM_WINDOW_VALUES_SQL,
     ["station", "window_start", "window_end", "readings"]),
    (plan.stream_sensor_records_to_table, plan.STREAM_SENSOR_RECORDS_TO_TABLE_SQL, _DEC),
    (plan.sensor_key_summary, plan.SENSOR_KEY_SUMMARY_SQL,
     ["station", "record_type", "key", "unit", "readings", "min_value", "max_value", "mean_value"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_sql(spark, request, folder_fixture, job, sql, cols):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql), cols)


# Made-up lines: wind readings in neighbouring windows, one with all fields and one with a
# single field, between records of other types.
SAMPLE = [
    "1772323203\t0R1,Dn=301D,Dm=312D,Dx=330D,Sn=1.1M,Sm=2.0M,Sx=3.5M",
    "1772323204\t0R3,Rc=0.25M,Rd=40s,Ri=1.2M",
    "1772323206\t0R1,Dm=007D",
    "1772323206\t0R5,Th=-4.5C",
]


def _feed(spark, lines, station="s1", start=0):
    import datetime
    t = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame([(start + i, t, station, line) for i, line in enumerate(lines)], SENSOR_FEED)


def test_sample_lines(spark):
    feed = _feed(spark, SAMPLE)
    dirs = [r["dir"] for r in ops.wind_direction_rows(feed).orderBy("seq_no").collect()]
    assert dirs == [312, 7]
    assert ops.decode_records(feed).count() == 11
    wins = ops.window_stats(ops.distinct_readings(ops.readings(feed))).orderBy("window_start").collect()
    assert [(r["window_start"].timestamp(), r["readings"], r["min_dir"], r["max_dir"]) for r in wins] == [
        (1772323195, 1, 312, 312), (1772323200, 2, 7, 312), (1772323205, 1, 7, 7)]


def test_epoch_beyond_the_range_of_timestamps(spark):
    # Made up: microseconds where seconds belong.
    feed = _feed(spark, ["1772323203000000\t0R1,Dm=10D", "1772323203\t0R1,Dm=20D"])
    assert [(r["seq_no"], r["value"]) for r in ops.decode_records(feed).collect()] == [(1, 20.0)]
    assert {r["seq_no"]: r["event_ts"] is None for r in ops.wind_direction_rows(feed).collect()} == {0: True, 1: False}


def test_malformed_lines_and_fields(spark):
    # Made-up feed lines with the kinds of damage the station sends.
    feed = _feed(spark, [
        "1772323015 0R1,Dm=271D",          # space instead of tab
        "",                                 # empty
        "hello world",                      # not a record
        "1772323015\t0R1,Dm=06",            # truncated: no unit
        "1772323015\t0R1,Dn=#D,Dm=7#,Sx=-1.5M,Q=1D,Ta=1.C,Dx=12DD",  # bad fields among good ones
        "1772323015\t0R5",                  # type only
        "x1772323015\t0R1,Dm=3D",           # junk before the epoch
    ])
    got = sorted((r["seq_no"], r["field_pos"], r["key"], r["value"], r["unit"]) for r in ops.decode_records(feed).collect())
    assert got == [(4, 2, "Dm", 7.0, "#"), (4, 3, "Sx", -1.5, "M")]
    dirs = {r["seq_no"]: (r["dir"], r["event_ts"]) for r in ops.wind_direction_rows(feed).collect()}
    assert dirs[0][0] == 271 and dirs[0][1] is None
    assert dirs[3][0] == 6 and dirs[4][0] == 7 and dirs[6][1] is None


def test_repeats_count_once_and_boundaries(spark):
    feed = _feed(spark, [
        "1772323010\t0R1,Dm=100D",   # on a window boundary
        "1772323010\t0R1,Dm=100D",   # sent again
        "1772323019\t0R1,Dm=200D",
        "1772323040\t0R1,Dm=300D",   # after a gap longer than a window
    ])
    wins = {r["window_start"].timestamp(): r["readings"] for r in
            ops.window_stats(ops.distinct_readings(ops.readings(feed))).collect()}
    assert wins == {1772323005: 1, 1772323010: 2, 1772323015: 1, 1772323035: 1, 1772323040: 1}


def _land(spark, folder, lines, station, start):
    _feed(spark, lines, station, start).coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    landing, out, ck, table, tck = (f"{scratch}/{n}" for n in ("landing", "out", "ck", "table", "tck"))
    _land(spark, landing, SAMPLE[:3], "s1", 0)
    for start in (sensor_stream.start_window_stats(spark, landing, out, ck),
                  sensor_stream.start_record_ingest(spark, landing, table, tck)):
        start.awaitTermination()
    # A late line for an old window, a repeat, and a new station arrive before the restart.
    _land(spark, landing, SAMPLE[3:] + [SAMPLE[0], "1772323001\t0R1,Dm=010D"], "s1", 100)
    _land(spark, landing, SAMPLE, "s2", 200)
    sensor_stream.start_window_stats(spark, landing, out, ck, max_files_per_trigger=1).awaitTermination()
    sensor_stream.start_record_ingest(spark, landing, table, tck).awaitTermination()
    sensor_stream.start_window_stats(spark, landing, out, ck).awaitTermination()
    feed = spark.read.schema(SENSOR_FEED).parquet(landing)
    want = ops.window_stats(ops.distinct_readings(ops.readings(feed)))
    assert_same_rows(sensor_stream.window_stats_table(spark, out), want.collect(), _WIN)
    got = spark.read.parquet(table)
    assert_same_rows(got, ops.decode_records(feed).collect(), _DEC)
    assert got.count() == ops.decode_records(feed).count()


def test_stream_equals_batch_on_feed(spark, odd, scratch):
    feed = read_table(spark, odd, "sensor_feed")
    want = ops.window_values(ops.distinct_readings(ops.readings(feed)))
    got = plan.stream_window_values(spark, odd, f"{scratch}/w")
    assert_same_rows(got, want.collect(), ["station", "window_start", "window_end", "readings"])
    assert got.filter(F.size("readings") == 0).count() == 0


def test_watermark_drops_only_lines_behind_it(spark, scratch):
    landing, out, ck = (f"{scratch}/{n}" for n in ("landing", "out", "ck"))
    _land(spark, landing, ["1772323100\t0R1,Dm=100D", "1772323200\t0R1,Dm=200D"], "s1", 0)
    q = sensor_stream.start_window_stats(spark, landing, out, ck, watermark="30 seconds")
    q.awaitTermination()
    # One line 10 s behind the newest reading (kept) and one 150 s behind it (dropped).
    _land(spark, landing, ["1772323190\t0R1,Dm=190D", "1772323050\t0R1,Dm=50D"], "s1", 10)
    sensor_stream.start_window_stats(spark, landing, out, ck, watermark="30 seconds").awaitTermination()
    got = {r["window_start"].timestamp(): (r["readings"], r["min_dir"]) for r in
           sensor_stream.window_stats_table(spark, out).collect()}
    assert got[1772323185] == (1, 190) and got[1772323190] == (1, 190)
    assert 1772323050 not in got and 1772323045 not in got


def test_repeated_key_in_a_line(spark):
    # A made-up line carrying the same key twice.
    feed = _feed(spark, ["1772323015\t0R1,Dm=010D,Sm=1.0M,Dm=020D"])
    assert [r["dir"] for r in ops.wind_direction_rows(feed).collect()] == [10]
    got = sorted((r["field_pos"], r["key"], r["value"]) for r in ops.decode_records(feed).collect())
    assert got == [(1, "Dm", 10.0), (2, "Sm", 1.0), (3, "Dm", 20.0)]


def test_socket_feed_has_the_feed_shape(spark):
    # Building the stream does not connect; nothing is started here.
    live = sensor_stream.socket_feed(spark, "localhost", 9, "s1")
    assert live.isStreaming
    assert [(f.name, f.dataType.simpleString()) for f in live.schema.fields] == [
        (f.name, f.dataType.simpleString()) for f in SENSOR_FEED.fields]
    stats = ops.window_stats(ops.distinct_readings(ops.readings(live)))
    assert stats.isStreaming and stats.columns == _WIN
