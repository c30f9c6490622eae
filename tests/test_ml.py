import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import classify, cluster, features
from quarry.plans import humidity, segments, weather_clusters
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (humidity.binarize_humidity_label, humidity.BINARIZE_HUMIDITY_LABEL_SQL, ["number", "value", "label"]),
    (humidity.assemble_features, humidity.ASSEMBLE_FEATURES_SQL, ["number", "features"]),
    (humidity.stable_train_test_split, humidity.STABLE_TRAIN_TEST_SPLIT_SQL, ["number", "side"]),
    (weather_clusters.standardize_weather_features, weather_clusters.STANDARDIZE_WEATHER_FEATURES_SQL,
     ["row_id", *weather_clusters.FEATURES]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_sql(spark, request, folder_fixture, job, sql, cols):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql), cols)


def test_binarize_edges(spark):
    df = spark.createDataFrame([(24.99999,), (25.0,), (None,), (float("nan"),), (-1.0,)], "v double")
    got = [r[0] for r in df.select(features.binarize(F.col("v"), 24.99999)).collect()]
    assert got == [0.0, 1.0, None, None, 0.0]


def test_split_is_stable_and_near_fraction(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "number")
    a = features.stable_split(df.repartition(1), "number", 13234, 0.2)
    b = features.stable_split(df.repartition(7).orderBy(F.rand(3)), "number", 13234, 0.2)
    sa = {r["number"]: r["side"] for r in a.collect()}
    sb = {r["number"]: r["side"] for r in b.collect()}
    assert sa == sb
    share = sum(1 for s in sa.values() if s == "test") / len(sa)
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / len(sa)) + 0.005


def test_split_laws_on_weather(spark, sf001):
    sides = humidity.stable_train_test_split(spark, sf001)
    n = sides.count()
    assert sides.select("number").distinct().count() == n
    test = sides.filter("side = 'test'").count()
    assert abs(test / n - 0.2) <= 4 * math.sqrt(0.16 / n) + 0.005


def test_tree_laws(spark, sf001, scratch):
    summary = humidity.tree_model_summary(spark, sf001).first()
    assert summary.depth <= 5 and summary.nodes % 2 == 1
    assert summary.nodes <= 2 ** (summary.depth + 1) - 1
    assert (summary.nodes + 1) / 2 <= summary.train_rows / 20
    split = humidity.stable_train_test_split(spark, sf001)
    assert summary.train_rows == split.filter("side = 'train'").count()
    preds = humidity.humidity_tree_predictions(spark, sf001, f"{scratch}/pred")
    test_numbers = {r[0] for r in split.filter("side = 'test'").select("number").collect()}
    assert {r[0] for r in preds.select("number").collect()} == test_numbers
    ev = humidity.humidity_tree_evaluation(spark, sf001, f"{scratch}/pred").first()
    total = ev.n_00 + ev.n_01 + ev.n_10 + ev.n_11
    assert total == len(test_numbers)
    assert math.isclose(ev.accuracy, (ev.n_00 + ev.n_11) / total)
    majority = max(ev.n_00 + ev.n_01, ev.n_10 + ev.n_11) / total
    assert ev.accuracy >= majority
    with open(next(p for p in __import__("glob").glob(f"{scratch}/pred/part-*.csv"))) as f:
        assert f.readline().strip() == "prediction,label"


def test_confusion_zero_fills_only_predicted_class(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    got = {(r["label"], r["prediction"]): r["n"] for r in classify.confusion_counts(df).collect()}
    assert len(got) == 9 and got[(0.0, 2.0)] == 1 and got[(2.0, 2.0)] == 0 and got[(1.0, 1.0)] == 2
    acc = classify.accuracy(df).first()
    assert acc.accuracy == 0.75 and acc.error == 0.25


def test_standardize_constant_and_sample_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    z, mom = features.standardize(df, ["x", "c"])
    assert [r["x"] for r in z.collect()] == [-1.0, 0.0, 1.0]
    assert [r["c"] for r in z.collect()] == [0.0, 0.0, 0.0]
    assert mom["x"] == (2.0, 1.0)


def _blobs(spark, seed=7):
    rnd = random.Random(seed)
    centres = [(0.0, 0.0), (10.0, 10.0), (-10.0, 10.0)]
    rows = [(i, cx + rnd.gauss(0, 0.5), cy + rnd.gauss(0, 0.5))
            for i, (cx, cy) in enumerate(c for c in centres for _ in range(60))]
    return spark.createDataFrame(rows, "id long, a double, b double"), centres


def test_kmeans_recovers_blobs_and_numbers_centres(spark):
    df, truth = _blobs(spark)
    fit = cluster.fit_kmeans(df, ["a", "b"], 3, seed=1)
    assert fit.centres == sorted(fit.centres)
    for c in truth:
        assert min(math.dist(c, f) for f in fit.centres) < 0.5
    table = cluster.cluster_table(df, ["a", "b"], fit).collect()
    assert sorted(r["size"] for r in table) == [60, 60, 60]


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(1.0, 1.0)] * 5 + [(2.0, 2.0)] * 5, "a double, b double")
    fit = cluster.fit_kmeans(df, ["a", "b"], 4, seed=1)
    assert fit.cost == pytest.approx(0.0)


def test_assign_ties_go_to_smaller_number(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 2.0)], "id long, a double")
    got = {r["id"]: (r["cluster"], r["distance"]) for r in
           cluster.assign(df, ["a"], [(1.0,), (-1.0,), (1.0,)], keep=["id"]).collect()}
    assert got == {1: (0, 1.0), 2: (0, 1.0)}


def _check_clusters(rows_np, centres, sizes, best_cost):
    d2 = ((rows_np[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(axis=2)
    nearest = d2.argmin(axis=1)
    assert list(np.bincount(nearest, minlength=len(centres))) == sizes
    cost = d2.min(axis=1).sum()
    assert cost <= 1.10 * best_cost + 1e-9


def _best_cost(spark, df, cols, k):
    return min(cluster.fit_kmeans(df, cols, k, seed=s, starts=1).cost for s in (11, 23, 37, 51))


def test_weather_regimes_laws(spark, sf001):
    out = weather_clusters.weather_regime_clusters(spark, sf001).orderBy("cluster").collect()
    z = weather_clusters.standardize_weather_features(spark, sf001)
    cols = weather_clusters.FEATURES
    centres = [tuple(r[c] for c in cols) for r in out]
    assert centres == sorted(centres) and [r["cluster"] for r in out] == list(range(12))
    rows_np = np.array([[r[c] for c in cols] for r in z.collect()])
    assert sum(r["size"] for r in out) == len(rows_np)
    _check_clusters(rows_np, centres, [r["size"] for r in out], _best_cost(spark, z, cols, 12))


def test_profiles_flags_follow_centres(spark, sf001):
    for r in weather_clusters.weather_cluster_profiles(spark, sf001).collect():
        assert r["dry"] == (r["relative_humidity"] < -0.5)
        assert r["warm"] == (r["air_temp"] > 0.5)
        assert r["cool"] == (r["air_temp"] < 0.5 and r["relative_humidity"] > 0.5)
        assert r["windy_dry"] == (r["avg_wind_speed"] > 0.5 and r["relative_humidity"] < -0.5)


def test_elbow_costs_close_to_best(spark, sf001):
    ks = [2, 5, 9]
    curve = {r["k"]: r["wsse"] for r in weather_clusters.weather_kmeans_elbow(spark, sf001, ks).collect()}
    z, _ = weather_clusters.standardized_rows(spark, sf001)
    sub = z.filter(F.pmod("row_id", F.lit(3)) == 0)
    for k in ks:
        assert curve[k] <= 1.10 * _best_cost(spark, sub, weather_clusters.FEATURES, k) + 1e-9


def test_user_segments_laws(spark, sf001):
    from quarry.plans import clicklogs
    out = segments.user_segments(spark, sf001).orderBy("cluster").collect()
    rows = clicklogs.user_click_features(spark, sf001).filter("total_spent IS NOT NULL").collect()
    assert sum(r["size"] for r in out) == len(rows)
    raw = np.array([[r["total_clicks"], r["total_hits"], r["total_spent"]] for r in rows], dtype=float)
    mean, sd = raw.mean(axis=0), raw.std(axis=0, ddof=1)
    z = (raw - mean) / sd
    centres = [((r["clicks"] - mean[0]) / sd[0], (r["hits"] - mean[1]) / sd[1], (r["spent"] - mean[2]) / sd[2])
               for r in out]
    assert centres == sorted(centres)
    zdf = spark.createDataFrame([tuple(map(float, v)) for v in z], "a double, b double, c double")
    _check_clusters(z, centres, [r["size"] for r in out], _best_cost(spark, zdf, ["a", "b", "c"], 3))


def test_ad_revenue_segments_laws(spark, sf001):
    from quarry.plans import clicklogs
    out = segments.ad_revenue_segments(spark, sf001).orderBy("cluster").collect()
    rows = clicklogs.user_ad_revenue(spark, sf001).collect()
    assert sum(r["size"] for r in out) == len(rows)
    assert out[0]["ad_clicks"] <= out[1]["ad_clicks"]


def test_user_segment_members_agree_with_segments(spark, sf001):
    seg = {r["cluster"]: r["size"] for r in segments.user_segments(spark, sf001).collect()}
    members = segments.user_segment_members(spark, sf001)
    sizes = {r["cluster"]: r["n"] for r in members.groupBy("cluster").agg(F.count("*").alias("n")).collect()}
    assert sizes == {c: n for c, n in seg.items() if n}
    assert members.select("user_id").distinct().count() == members.count()
    assert members.filter(F.col("distance") < 0).count() == 0


def test_shared_vectors_give_the_same_fit(spark, monkeypatch):
    df, _ = _blobs(spark)
    own = cluster.fit_kmeans(df, ["a", "b"], 3, seed=1, starts=2)
    monkeypatch.setattr(cluster, "SHARED_VECTOR_ROWS", 10)
    vec = cluster.shared_vectors(df, ["a", "b"], df.count())
    try:
        assert vec is not None and vec.storageLevel.useMemory
        shared = cluster.fit_kmeans(df, ["a", "b"], 3, seed=1, starts=2, vectors=vec)
    finally:
        vec.unpersist()
    flat = [x for c in shared.centres for x in c]
    assert flat == pytest.approx([x for c in own.centres for x in c]) and shared.cost == pytest.approx(own.cost)


def test_segments_keep_the_best_of_eight_starts(spark, sf001, monkeypatch):
    fit, starts = cluster.fit_kmeans, []
    monkeypatch.setattr(cluster, "fit_kmeans", lambda *a, **how: starts.append(how["starts"]) or fit(*a, **how))
    segments.user_segments(spark, sf001).count()
    weather_clusters.weather_regime_clusters(spark, sf001).count()
    assert starts == [8, 8]
