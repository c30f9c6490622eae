"""Streams with a lateness bound: equal results however the input is cut, and state that is released."""

import pytest

from quarry.plans import clicklogs, sensors
from quarry.sources.tables import read_table
from quarry.streaming import click_stream, sensor_stream
from tests.helpers import assert_same_rows, duck_rows


def _deal(spark, folder, name, target, cuts):
    """Land a table in files by order of arrival."""
    rows = read_table(spark, folder, name).orderBy("received_at").collect()
    bounds = [len(rows) * k // cuts for k in range(cuts + 1)]
    for low, high in zip(bounds, bounds[1:]):
        spark.createDataFrame(rows[low:high], read_table(spark, folder, name).schema).coalesce(1).write.mode("append").parquet(target)
        yield


@pytest.mark.parametrize("cuts", [1, 5])
def test_windows_with_a_bound(spark, odd, scratch, cuts):
    landing, out, checkpoint = (f"{scratch}/{n}" for n in ("landing", "out", "checkpoint"))
    held = []
    for _ in _deal(spark, odd, "sensor_feed", landing, cuts):
        query = sensor_stream.start_window_stats(spark, landing, out, checkpoint, bound="1 minute")
        query.awaitTermination()
        held.append(sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]))
    found = sensor_stream.window_stats_table(spark, out)
    assert_same_rows(found, duck_rows(odd, sensors.STREAM_WINDOW_STATS_WATERMARKED_SQL), found.columns)
    assert held[-1] < found.count() / 10


@pytest.mark.parametrize("cuts, ahead", [(1, 0), (4, 0), (4, 2)])
def test_purchases_after_ads(spark, odd, scratch, cuts, ahead):
    ads, buys, table, checkpoint = (f"{scratch}/{n}" for n in ("ads", "buys", "pairs", "checkpoint"))
    ad_files, buy_files = _deal(spark, odd, "adclicks", ads, cuts), _deal(spark, odd, "buyclicks", buys, cuts)
    next(buy_files)
    for _ in range(ahead):
        next(ad_files)
    # Each start resumes where the one before stopped.
    for _ in range(cuts):
        next(ad_files, None)
        query = click_stream.start_purchases_after_ads(spark, ads, buys, table, checkpoint)
        query.awaitTermination()
        next(buy_files, None)
    held = sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"])
    found = spark.read.schema(click_stream.PURCHASES_AFTER_ADS).parquet(table)
    assert_same_rows(found, duck_rows(odd, clicklogs.STREAM_PURCHASES_AFTER_ADS_SQL), found.columns)
    # Only a run that reads both streams moves the time up to which events are held.
    assert ahead or held < read_table(spark, odd, "adclicks").count() / 10
