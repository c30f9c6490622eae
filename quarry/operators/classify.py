"""Decision-tree classification with MLlib and the metrics that score it."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def train_tree(train: DataFrame, features: list[str], label: str, max_depth: int = 5,
               min_instances: int = 20, impurity: str = "gini", seed: int = 13234) -> PipelineModel:
    """Fit an assembler plus decision tree pipeline on complete training rows."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    tree = DecisionTreeClassifier(labelCol=label, featuresCol="features", predictionCol="prediction",
                                  maxDepth=max_depth, minInstancesPerNode=min_instances,
                                  impurity=impurity, seed=seed)
    return Pipeline(stages=[assembler, tree]).fit(train)


def tree_size(model: PipelineModel) -> tuple[int, int]:
    """Depth and node count of the tree in a fitted pipeline."""
    tree = model.stages[-1]
    return tree.depth, tree.numNodes


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label, and its complement; null with no rows."""
    hit = (F.col(prediction) == F.col(label)).cast("double")
    return scored.agg(F.avg(hit).alias("accuracy")).withColumn("error", F.lit(1.0) - F.col("accuracy"))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(label, prediction, n)`` for every pair of classes seen as a label or a prediction.

    The counts come from one aggregation; the class list (a handful of values) returns
    to the driver to lay out the zero-filled grid.
    """
    spark = scored.sparkSession
    counts = scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count("*").alias("n"))
    pairs = counts.select("label", "prediction").collect()
    classes = sorted({r["label"] for r in pairs} | {r["prediction"] for r in pairs},
                     key=lambda v: (v is None, v))
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes],
                                 "label double, prediction double")
    return (grid.join(counts, [grid["label"].eqNullSafe(counts["label"]),
                               grid["prediction"].eqNullSafe(counts["prediction"])], "left")
            .select(grid["label"], grid["prediction"], F.coalesce(counts["n"], F.lit(0)).alias("n")))


def evaluation_row(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, error and the four counts of a 0/1 classifier, in one aggregation."""
    l, p = F.col(label), F.col(prediction)
    out = scored.agg(
        F.avg((p == l).cast("double")).alias("accuracy"),
        F.count_if((l == 0) & (p == 0)).alias("n_00"), F.count_if((l == 0) & (p == 1)).alias("n_01"),
        F.count_if((l == 1) & (p == 0)).alias("n_10"), F.count_if((l == 1) & (p == 1)).alias("n_11"))
    return out.select("accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error"),
                      "n_00", "n_01", "n_10", "n_11")
