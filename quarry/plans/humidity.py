"""Classification jobs: predict low afternoon humidity from 9am daily weather.

Complete daily rows are labelled (afternoon humidity above 24.99999, i.e. 25 or more
once rounded), split by a hash of the row number and the seed, and a depth-limited Gini
tree is trained on the training side only. Predictions pass to the evaluation job through
a CSV file, as the analysis hands them over.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.missing import all_present
from quarry.operators import classify, features, weather
from quarry.session import run_dir
from quarry.sources.tables import read_table

FEATURES = [
    "air_pressure_9am", "air_temp_9am", "avg_wind_direction_9am", "avg_wind_speed_9am",
    "max_wind_direction_9am", "max_wind_speed_9am", "rain_accumulation_9am", "rain_duration_9am",
]
LABEL_SOURCE = "relative_humidity_3pm"
THRESHOLD = 24.99999
SEED = 13234
TEST_FRACTION = 0.2


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_weather")


def complete_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Complete daily rows with ``label`` and a ``side`` of the stable split."""
    daily = _daily(spark, folder)
    rows = daily.filter(all_present(daily))
    rows = rows.withColumn("label", features.binarize(F.col(LABEL_SOURCE), THRESHOLD))
    return features.stable_split(rows, "number", SEED, TEST_FRACTION)


def binarize_humidity_label(spark: SparkSession, folder: str, col: str = LABEL_SOURCE,
                            threshold: float = THRESHOLD) -> DataFrame:
    """Each daily row's value and its 0/1 label (null for a missing value)."""
    return _daily(spark, folder).select(
        "number", F.col(col).alias("value"), features.binarize(F.col(col), threshold).alias("label"))


def stable_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The train or test side of every complete daily row."""
    return complete_labelled(spark, folder).select("number", "side")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight 9am measurements of each row complete in them, as one ordered list."""
    daily = _daily(spark, folder)
    return daily.filter(all_present(daily, FEATURES)).select(
        "number", features.feature_array(FEATURES).alias("features"))


@contextmanager
def _trained(spark: SparkSession, folder: str) -> Iterator[tuple[DataFrame, DataFrame, PipelineModel]]:
    """The labelled rows, kept in memory meanwhile, those of the training side and the tree."""
    rows = complete_labelled(spark, folder).persist()
    try:
        train = rows.filter(F.col("side") == "train")
        yield rows, train, classify.train_tree(train, FEATURES, "label", max_depth=5, min_instances=20, seed=SEED)
    finally:
        rows.unpersist()


def humidity_tree_predictions(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Train the tree, score the test rows and write ``prediction,label`` as CSV with a header.

    Returns ``(number, prediction, label)`` for the test rows.
    """
    out_path = out_path or f"{run_dir(spark, 'humidity_tree')}/predictions"
    with _trained(spark, folder) as (rows, _, model):
        test = rows.filter(F.col("side") == "test")
        scored = model.transform(test).select("number", "prediction", "label")
        scored.select("prediction", "label").write.mode("errorifexists").csv(out_path, header=True)
    return scored


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Predictions CSV with a header; columns are found by name."""
    return spark.read.csv(path, header=True, inferSchema=False).select(
        F.col("prediction").cast("double"), F.col("label").cast("double"))


def humidity_tree_evaluation(spark: SparkSession, folder: str, predictions_path: str | None = None) -> DataFrame:
    """Accuracy, error and confusion counts of stored predictions.

    Without a path, runs ``humidity_tree_predictions`` first and evaluates its file.
    """
    if predictions_path is None:
        predictions_path = f"{run_dir(spark, 'humidity_tree')}/predictions"
        humidity_tree_predictions(spark, folder, predictions_path)
    return classify.evaluation_row(read_predictions(spark, predictions_path))


def tree_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Depth, node count and training rows of the trained tree."""
    with _trained(spark, folder) as (_, train, model):
        depth, nodes = classify.tree_size(model)
        n = train.count()
    return spark.createDataFrame([(depth, nodes, n)], "depth int, nodes int, train_rows bigint")


def store_humidity_tree(spark: SparkSession, folder: str, path: str) -> None:
    """Train the humidity tree on the daily table and store it at ``path``."""
    with _trained(spark, folder) as (_, _, model):
        model.save(path)


def low_humidity_forecast(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The afternoon humidity class of each day of the minute table, from its morning values.

    Scores with the tree stored at ``model_path``; without a path, one is trained and stored
    first. Days that lack a morning value the tree needs have no forecast.
    """
    if model_path is None:
        model_path = f"{run_dir(spark, 'humidity_tree')}/model"
        store_humidity_tree(spark, folder, model_path)
    days = weather.daily_weather(read_table(spark, folder, "minute_weather"))
    return PipelineModel.load(model_path).transform(days.filter(all_present(days, FEATURES))).select(
        "station", "day", "prediction")


def humidity_tree_tuning(spark: SparkSession, folder: str, depths: tuple[int, ...] = tuple(range(1, 11)),
                         folds: int = 5) -> DataFrame:
    """Cross-validated accuracy of the humidity tree for each depth limit, and the limit to choose.

    Only training rows take part. A row's fold follows from its number and the seed. The small
    fits run as concurrent jobs on cached rows; one count of correct rows for each comes back.
    """
    rows = complete_labelled(spark, folder).filter(F.col("side") == "train").withColumn(
        "fold", F.pmod(features.split_position(F.col("number"), SEED), F.lit(folds)))
    rows = rows.select(*FEATURES, "label", "fold").persist()
    try:
        n = rows.count()

        def correct(job: tuple[int, int]) -> int:
            depth, fold = job
            others = rows.filter(F.col("fold") != fold)
            if others.isEmpty():
                return 0
            model = classify.train_tree(others, FEATURES, "label", max_depth=depth, min_instances=20, seed=SEED)
            return model.transform(rows.filter(F.col("fold") == fold)).filter("prediction = label").count()

        jobs = [(depth, fold) for depth in depths for fold in range(folds)]
        with ThreadPoolExecutor(max_workers=8) as pool:
            counts = list(pool.map(correct, jobs))
    finally:
        rows.unpersist()
    right = {depth: sum(c for (d, _), c in zip(jobs, counts) if d == depth) for depth in depths}
    best = max(right, key=lambda depth: (right[depth], -depth))
    return spark.createDataFrame([(depth, right[depth] / n if n else None, depth == best) for depth in depths],
                                 "max_depth int, accuracy double, chosen boolean")


# DuckDB statements stating the same results over the raw tables, for tests.
BINARIZE_HUMIDITY_LABEL_SQL = """
SELECT number, relative_humidity_3pm AS value,
       CASE WHEN relative_humidity_3pm IS NULL OR isnan(relative_humidity_3pm) THEN NULL
            WHEN relative_humidity_3pm > 24.99999 THEN 1.0 ELSE 0.0 END AS label
FROM daily_weather"""

ASSEMBLE_FEATURES_SQL = "SELECT number, [" + ", ".join(FEATURES) + "] AS features FROM daily_weather WHERE " + \
    " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES)

_COMPLETE_DAILY = " AND ".join(
    ["number IS NOT NULL", "station IS NOT NULL"]
    + [f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES + ["relative_humidity_9am", LABEL_SOURCE]])

STABLE_TRAIN_TEST_SPLIT_SQL = f"""
SELECT number,
       CASE WHEN ('0x' || substr(md5('{SEED}:' || number::VARCHAR), 1, 15))::BIGINT
                 < {features.split_threshold(TEST_FRACTION)} THEN 'test' ELSE 'train' END AS side
FROM daily_weather WHERE {_COMPLETE_DAILY}"""
