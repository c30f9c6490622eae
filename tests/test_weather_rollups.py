"""Minute and daily weather, outages and forecasts, in several session time zones."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.ml import PipelineModel

from quarry.operators import weather
from quarry.plans import humidity, sensors, weather_rollups
from quarry.sources.tables import MINUTE_WEATHER
from tests.helpers import assert_same_rows, duck_rows

START = datetime(2026, 1, 5, 23, 30, tzinfo=timezone.utc)


@pytest.fixture(params=["UTC", "Asia/Kolkata"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("job, sql", [
    (sensors.minute_weather_from_feed, sensors.MINUTE_WEATHER_FROM_FEED_SQL),
    (weather_rollups.daily_weather_from_minutes, weather_rollups.DAILY_WEATHER_FROM_MINUTES_SQL),
    (weather_rollups.station_outages, weather_rollups.STATION_OUTAGES_SQL)])
def test_jobs_agree_with_sql(spark, odd, zone, job, sql):
    found = job(spark, odd)
    if zone == "UTC":
        assert_same_rows(found, duck_rows(odd, sql), found.columns)
    else:
        assert found.count() == len(duck_rows(odd, sql))


def _minutes(spark, values):
    """Rows of one station with an air temperature at the given minutes; a row's other values are null."""
    rows = [(k, "s", START + timedelta(minutes=minute), None, temp, *[None] * 9) for k, (minute, temp) in enumerate(values)]
    return spark.createDataFrame(rows, MINUTE_WEATHER)


def test_outages_across_midnight(spark, zone):
    # Values at minutes 0, 5 and 60, a row without one at 80, and the station's last at 200.
    rows = _minutes(spark, [(0, 1.0), (5, 2.0), (5, None), (60, 3.0), (80, float("nan")), (200, None)])
    got = weather.outages(rows).collect()
    temp = sorted((r["outage_start"].astimezone(timezone.utc) - START, r["minutes"]) for r in got if r["measurement"] == "air_temp")
    assert temp == [(timedelta(minutes=6), 54), (timedelta(minutes=61), 140)]
    assert {(r["measurement"], r["minutes"]) for r in got if r["measurement"] != "air_temp"} == {
        (c, 201) for c in MINUTE_WEATHER.names[3:] if c != "air_temp"}
    assert weather.outages(rows, 55).filter("measurement = 'air_temp'").count() == 1


def test_daily_values_leave_out_missing_ones(spark, zone):
    nine, three = 9 * 60 + 30, 15 * 60 + 30  # minutes from 23:30 to 09:00 and 15:00 of the next day
    rows = _minutes(spark, [(nine - 1, 100.0), (nine, 1.0), (nine + 59, 3.0), (nine + 5, float("nan")), (nine + 60, 100.0),
                            (three + 1440, 5.0)])
    got = {str(r["day"]): (r["air_temp_9am"], r["relative_humidity_3pm"]) for r in weather.daily_weather(rows).collect()}
    assert got == {"2026-01-06": (2.0, None), "2026-01-07": (None, None)}


def test_stored_tree_predicts_as_before(spark, sf001, scratch):
    humidity.store_humidity_tree(spark, sf001, f"{scratch}/model")
    test = humidity.complete_labelled(spark, sf001).filter("side = 'test'")
    again = PipelineModel.load(f"{scratch}/model").transform(test).select("number", "prediction").collect()
    before = humidity.humidity_tree_predictions(spark, sf001, f"{scratch}/predictions").select("number", "prediction")
    assert sorted(again) == sorted(before.collect())
    forecast = humidity.low_humidity_forecast(spark, sf001, f"{scratch}/model")
    complete = weather_rollups.daily_weather_from_minutes(spark, sf001).dropna(subset=humidity.FEATURES)
    assert forecast.count() == complete.count() and {r[0] for r in forecast.select("prediction").distinct().collect()} <= {0.0, 1.0}


def test_tuning_chooses_the_smallest_best_depth(spark, sf001):
    found = humidity.humidity_tree_tuning(spark, sf001, depths=(1, 2, 5), folds=3).collect()
    best = max(r["accuracy"] for r in found)
    assert [r["max_depth"] for r in found if r["chosen"]] == [min(r["max_depth"] for r in found if r["accuracy"] == best)]
    assert 0.5 < best < 1
