"""Feature preparation: labels from thresholds, feature lists, standard scores and splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A row's split position is the first 15 hex digits of md5("<seed>:<key>"), a number in
# [0, 16**15); it is compared with an integer threshold, so any engine with md5 can
# reproduce the split exactly.
_SPLIT_DIGITS = 15
_SPLIT_STEPS = 16 ** _SPLIT_DIGITS


def binarize(value: Column, threshold: float) -> Column:
    """1.0 when ``value`` is strictly above ``threshold``, 0.0 when not, null when null or NaN."""
    v = value.cast("double")
    return (F.when(v.isNull() | F.isnan(v), F.lit(None).cast("double"))
            .when(v > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0)))


def feature_array(cols: list[str]) -> Column:
    """The named columns, in order, as one ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def split_position(key: Column, seed: int) -> Column:
    """An integer in [0, 16**15) fixed by the key and the seed alone, uniform over keys."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, _SPLIT_DIGITS), 16, 10).cast("long")


def split_threshold(test_fraction: float) -> int:
    """Positions below this integer go to the test side."""
    return int(test_fraction * _SPLIT_STEPS)


def stable_split(df: DataFrame, key: str, seed: int, test_fraction: float,
                 side_col: str = "side") -> DataFrame:
    """Label each row 'train' or 'test' by a hash of its key and the seed.

    Unlike ``randomSplit``, the side of a row does not depend on partitioning or row
    order, so reruns and rescaled clusters give the same split.
    """
    pos = split_position(F.col(key), seed)
    test = pos < F.lit(split_threshold(test_fraction))
    return df.withColumn(side_col, F.when(test, "test").otherwise("train"))


def moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and sample standard deviation of each column, from one aggregation."""
    row = df.agg(*[e for c in cols for e in (F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, cols: list[str], keep: list[str] | None = None
                ) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Standard scores ``(x - mean) / sd`` of ``cols`` (0.0 where sd is 0 or undefined).

    Returns the scored rows (``keep`` columns first) and the moments used, so that
    centres can be mapped back to original units.
    """
    mom = moments(df, cols)
    scored = []
    for c in cols:
        m, s = mom[c]
        if s is None or s == 0 or m is None:
            scored.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            scored.append(((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c))
    return df.select(*[F.col(k) for k in (keep or [])], *scored), mom
