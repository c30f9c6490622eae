"""Physical plans: no Python evaluation, filters reach the scan, only needed columns are read."""

import contextlib
import io

import pytest

from quarry.plans import clicklogs, flights, mentions, places, sensors, tweets, weather_profile


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JOBS = [mentions.country_mention_counts, mentions.tweet_line_counts, clicklogs.session_summaries,
        clicklogs.user_click_features, clicklogs.hit_counts, tweets.tweets_term_search,
        weather_profile.describe_columns, weather_profile.cleaning_impact, flights.flight_triplets,
        flights.airport_degree_extremes, places.place_degrees, sensors.decode_sensor_records]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "CartesianProduct" not in plan


def test_threshold_filter_reaches_scan(spark, sf001):
    plan = _plan(clicklogs.high_team_level_clicks(spark, sf001))
    assert "GreaterThan(team_level,1)" in plan


def test_mentions_read_only_text_and_country_rows(spark, sf001):
    plan = _plan(mentions.country_mention_counts(spark, sf001))
    assert "ReadSchema: struct<tweet_text:string>" in plan
    assert "EqualTo(kind,country)" in plan
    assert "BroadcastHashJoin" in plan


def test_lookup_filter_reaches_scan(spark, sf001):
    plan = _plan(tweets.tweet_lookup(spark, sf001, "abc"))
    assert "EqualTo(_id,abc)" in plan


def test_degrees_aggregate_before_shuffle(spark, sf001):
    plan = _plan(flights.airport_in_degrees(spark, sf001))
    assert plan.count("HashAggregate") >= 2 and "ReadSchema: struct<leg_id:bigint,dst:bigint>" in plan
