import math

import pytest

from quarry.operators import missing, profile
from quarry.plans import weather_profile as plan
from quarry.sources.tables import DAILY_MEASURES
from tests.helpers import assert_same_rows, duck_rows

_DAILY = ["number", "station", *DAILY_MEASURES]
_STATS = ["count", "mean", "stddev", "min", "max"]
_MINUTE = ["row_id", "station", "reading_ts", "air_pressure", "air_temp", "avg_wind_direction",
           "avg_wind_speed", "max_wind_direction", "max_wind_speed", "min_wind_direction",
           "min_wind_speed", "rain_accumulation", "rain_duration", "relative_humidity"]

CASES = [
    (plan.describe_columns, plan.DESCRIBE_COLUMNS_SQL, ["column", *_STATS]),
    (plan.null_counts, plan.NULL_COUNTS_SQL, ["column", "nulls"]),
    (plan.global_aggregates, plan.GLOBAL_AGGREGATES_SQL, ["mean", "n", "total", "max"]),
    (plan.humidity_correlation, plan.HUMIDITY_CORRELATION_SQL, ["corr"]),
    (plan.wind_speed_correlation, plan.WIND_SPEED_CORRELATION_SQL, ["corr"]),
    (plan.rain_zero_share, plan.RAIN_ZERO_SHARE_SQL, ["matching", "total_rows", "share"]),
    (plan.sample_every_nth, plan.SAMPLE_EVERY_NTH_SQL, _MINUTE),
    (plan.drop_incomplete_report, plan.DROP_INCOMPLETE_REPORT_SQL, ["before", "after", "dropped"]),
    (plan.drop_incomplete_rows, plan.DROP_INCOMPLETE_ROWS_SQL, _DAILY),
    (plan.drop_incomplete_subset, plan.DROP_INCOMPLETE_SUBSET_SQL, _DAILY),
    (plan.impute_mean, plan.IMPUTE_MEAN_SQL, _DAILY),
    (plan.cleaning_impact, plan.CLEANING_IMPACT_SQL, ["variant", *_STATS]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_sql(spark, request, folder_fixture, job, sql, cols):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql), cols)


NAN = float("nan")


def test_describe_null_nan_constant_and_single(spark):
    df = spark.createDataFrame(
        [(1, 2.0, None, 5.0, 7), (2, NAN, None, 5.0, None), (3, 4.0, None, 5.0, None)],
        "i long, x double, allnull double, const double, one int")
    got = {r["column"]: r for r in profile.describe(df).collect()}
    assert got["x"]["count"] == 2 and got["x"]["mean"] == 3.0
    assert got["allnull"]["count"] == 0 and got["allnull"]["mean"] is None and got["allnull"]["min"] is None
    assert got["const"]["stddev"] == 0.0
    assert got["one"]["count"] == 1 and got["one"]["stddev"] is None and got["one"]["max"] == 7.0


def test_null_counts_do_not_count_nan(spark):
    df = spark.createDataFrame([(None, NAN), (1.0, None), (NAN, 2.0)], "a double, b double")
    got = {r["column"]: r["nulls"] for r in profile.null_counts(df).collect()}
    assert got == {"a": 1, "b": 1}


def test_correlation_null_modes_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (None, 8.0)], "x double, y double")
    zero = profile.pearson(df, "x", "y", nulls="zero").first()["corr"]
    pair = profile.pearson(df, "x", "y", nulls="pairwise").first()["corr"]
    assert math.isclose(zero, -0.2, abs_tol=1e-9) and math.isclose(pair, 1.0, abs_tol=1e-9)
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert profile.pearson(const, "x", "y").first()["corr"] is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert profile.pearson(one, "x", "y").first()["corr"] is None


def test_impute_uses_complete_rows_only(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 10.0), (2, 3.0, 20.0), (3, None, 30.0), (4, 100.0, NAN)], "k long, a double, b double")
    got = {r["k"]: (r["a"], r["b"]) for r in missing.impute_mean(df, ["a", "b"]).collect()}
    assert got[3] == (2.0, 30.0) and got[4] == (100.0, 15.0)


def test_impute_integer_column_truncates_nothing_else(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "k long, a int")
    got = {r["k"]: r["a"] for r in missing.impute_mean(df, ["a"]).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_impute_without_complete_rows_fails(spark):
    df = spark.createDataFrame([(1, None), (2, NAN)], "k long, a double")
    with pytest.raises(ValueError):
        missing.impute_mean(df, ["a"])


def test_every_nth_composes(spark):
    df = spark.range(0, 200).withColumnRenamed("id", "row_id")
    twice = missing.every_nth(missing.every_nth(df, "row_id", 10), "row_id", 3)
    assert sorted(r[0] for r in twice.collect()) == list(range(0, 200, 30))


def test_value_share_of_no_rows(spark):
    df = spark.createDataFrame([], "x double")
    row = profile.value_share(df, "x", 0.0).first()
    assert (row["matching"], row["total_rows"], row["share"]) == (0, 0, None)
