"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Few texts are confirmed as toxic and most others were never judged, so they can't serve as
clean examples. The risk of a classifier on clean texts is therefore estimated from the
unlabelled ones less the toxic share among them, and held at zero or more, which keeps a
flexible classifier from fitting the correction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.tables import documents, fold, with_text_columns
from quarry.llm.wordhash import PUNCTUATION, text_slices

#: Features are hashes of words and of their first bytes, taken modulo this size.
FEATURES = 1 << 22
PREFIXES = (4, 5, 6)
#: Bounds of the training sample: texts of either kind, and characters of all together.
SAMPLE_TEXTS, SAMPLE_CHARS = 6000, 24_000_000
#: A feature takes part when so many toxic texts of the sample have it, and when so large a
#: share of all texts that have it must be toxic, going by its frequency in either sample.
LEAST_TOXIC_TEXTS, LEAST_PRECISION = 3, 0.6
THRESHOLD = 0.7


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    for _, _, words in text_slices(column, PUNCTUATION):
        found = np.stack(words.hashes(*PREFIXES)).T
        found = ((found + np.arange(1 + len(PREFIXES), dtype=np.uint64)) % np.uint64(FEATURES)).astype(np.int32)
        for low, high in zip(words.first, words.first[1:]):
            yield np.unique(found[low:high])


@dataclass
class Model:
    """Weights of a few features; all others count for nothing."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        at = np.searchsorted(features, self.features)
        at = np.minimum(at, max(0, len(features) - 1))
        has = features[at] == self.features if len(features) else np.zeros(len(self.features), bool)
        return float(1 / (1 + np.exp(-(self.bias + self.weights[has].sum()))))


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 400,
          rate: float = 0.05, decay: float = 1e-4) -> Model:
    """Fit a logistic classifier by the non-negative risk of positive and unlabelled texts.

    ``prior`` is the toxic share among the unlabelled texts. Without toxic texts, the model
    gives every text a score of 0.01 or less.
    """
    empty = Model(np.empty(0, np.int32), np.empty(0), -5.0)
    if not toxic or not unlabelled:
        return empty
    in_toxic = np.bincount(np.concatenate(toxic), minlength=FEATURES)
    in_others = np.bincount(np.concatenate(unlabelled), minlength=FEATURES)
    precision = prior * (in_toxic / len(toxic)) / ((in_others + 0.5) / len(unlabelled))
    chosen = np.flatnonzero((in_toxic >= LEAST_TOXIC_TEXTS) & (precision >= LEAST_PRECISION)).astype(np.int32)
    if not len(chosen):
        return empty

    def rows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        own = [np.searchsorted(chosen, t[np.isin(t, chosen, assume_unique=True)]) for t in texts]
        return np.concatenate(own), np.repeat(np.arange(len(own)), [len(x) for x in own])

    (toxic_at, toxic_row), (other_at, other_row) = rows(toxic), rows(unlabelled)
    weights, moments = np.zeros(len(chosen) + 1), np.zeros((2, len(chosen) + 1))
    weights[-1] = -2.0
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))

    def spread(slope: np.ndarray, at: np.ndarray, row: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(at, slope[row], len(chosen)), slope.sum()) / len(slope)

    for k in range(1, rounds + 1):
        on_toxic = weights[-1] + np.bincount(toxic_row, weights[toxic_at], len(toxic))
        on_others = weights[-1] + np.bincount(other_row, weights[other_at], len(unlabelled))
        clean_risk = np.logaddexp(0, on_others).mean() - prior * np.logaddexp(0, on_toxic).mean()
        as_clean = (spread(sigmoid(on_others), other_at, other_row)
                    - prior * spread(sigmoid(on_toxic), toxic_at, toxic_row))
        slope = prior * spread(-sigmoid(-on_toxic), toxic_at, toxic_row) + as_clean if clean_risk >= 0 else -as_clean
        slope[:-1] += decay * weights[:-1]
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.999 * moments[1] + 0.001 * slope ** 2
        weights -= rate * (moments[0] / (1 - 0.9 ** k)) / (np.sqrt(moments[1] / (1 - 0.999 ** k)) + 1e-8)
    return Model(chosen, weights[:-1], float(weights[-1]))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          toxic_col: str = "toxic") -> Model:
    """Train on a bounded, even sample of the labelled toxic texts and of all texts.

    The toxic share of the labelled texts is the class prior.
    """
    judged = labels.filter(F.col(toxic_col).isNotNull())
    n, positive = judged.agg(F.count("*"), F.sum(F.col(toxic_col).cast("long"))).first()
    total, chars = docs.agg(F.count("*"), F.sum(F.length(text_col))).first()
    if not positive or not total:
        return train([], [], 0.0)
    most = min(SAMPLE_TEXTS, max(1, int(SAMPLE_CHARS / max(1, (chars or 0) / total))))
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    toxic = judged.filter(F.col(toxic_col) == 1).select(F.col(id_col).alias("id")).filter(drawn < most / 3 / positive)
    ids = [row["id"] for row in toxic.distinct().collect()]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(
        F.broadcast(docs.sparkSession.createDataFrame([(i,) for i in ids], "toxic_id long")),
        F.col("id") == F.col("toxic_id"), "left")
    unlabelled = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30) < most * 2 / 3 / total

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([f.tobytes() for f in text_features(batch.column(2))], pa.binary())],
                ["toxic", "unlabelled", "features"])

    sample = (rows.select(F.col("toxic_id").isNotNull().alias("toxic"), F.coalesce(unlabelled, F.lit(False))
                          .alias("unlabelled"), "text").filter("toxic or unlabelled")
              .mapInArrow(features, "toxic boolean, unlabelled boolean, features binary").collect())
    return train([np.frombuffer(r["features"], np.int32) for r in sample if r["toxic"]],
                 [np.frombuffer(r["features"], np.int32) for r in sample if r["unlabelled"]], positive / n)


def score_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from 0.7 on) in place of any columns so named.

    A text that is null or empty has no features and gets the score of the bias.
    """
    def convert(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([model.score(f) for f in text_features(texts)], pa.float64())]

    scored = with_text_columns(docs, text_col, {"score": T.DoubleType()}, lambda: convert)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two of three folds."""
    docs = documents(spark, sf_dir).select("doc_id", "text").withColumn("held_out", fold("doc_id", 3) == 1)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(fold("doc_id", 3) != 1)
    model = learn(docs.filter("not held_out"), labels)
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")
