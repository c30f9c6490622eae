"""Column expressions for missing values: null everywhere, and NaN in floating columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def is_missing(df: DataFrame, col: str) -> Column:
    """True when ``col`` is null, or NaN for a floating column."""
    c = F.col(col)
    return (c.isNull() | F.isnan(c)) if is_floating(df, col) else c.isNull()


def present(df: DataFrame, col: str) -> Column:
    """``col`` with NaN turned into null, so aggregates skip both."""
    c = F.col(col)
    return F.when(~F.isnan(c), c) if is_floating(df, col) else c


def all_present(df: DataFrame, cols: list[str] | None = None) -> Column:
    """True when none of ``cols`` (default: all columns) is missing."""
    cols = df.columns if cols is None else cols
    if not cols:
        return F.lit(True)
    return ~reduce(lambda a, b: a | b, [is_missing(df, c) for c in cols])
