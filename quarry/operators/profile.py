"""Column profiles: summary statistics, null counts, correlation and value shares.

Every profile is one aggregation over the table, however many columns it covers, so a
wide table costs one scan; per-column results are turned into rows afterwards with
``inline`` over the one-row result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.missing import present

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def _stat_exprs(df: DataFrame, col: str, i: int) -> list:
    v = present(df, col).cast("double")
    return [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]


def describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``(column, count, mean, stddev, min, max)`` per numeric column, typed.

    Null and NaN both count as missing; stddev uses the n - 1 divisor and is null below
    two values.
    """
    cols = numeric_columns(df) if cols is None else cols
    exprs = [e for i, c in enumerate(cols) for e in _stat_exprs(df, c, i)]
    wide = df.agg(*exprs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """``(column, nulls)`` for every column; NaN is a value and is not counted."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("nulls"))
                     for i, c in enumerate(df.columns)])
    return wide.select(F.inline(rows))


def global_aggregates(df: DataFrame, col: str) -> DataFrame:
    """Mean, count, sum and maximum of ``col`` over its non-null, non-NaN values."""
    v = present(df, col).cast("double")
    return df.agg(F.avg(v).alias("mean"), F.count(v).alias("n"), F.sum(v).alias("total"),
                  F.max(v).alias("max"))


def pearson(df: DataFrame, x: str, y: str, nulls: str = "pairwise", name: str = "corr") -> DataFrame:
    """Pearson correlation of ``x`` and ``y``.

    ``nulls="zero"`` counts a null as 0.0 over every row; ``"pairwise"`` skips rows with a
    null on either side. A constant column or fewer than two rows gives null rather than
    a division error.
    """
    if nulls == "zero":
        xc = F.coalesce(F.col(x).cast("double"), F.lit(0.0))
        yc = F.coalesce(F.col(y).cast("double"), F.lit(0.0))
    elif nulls == "pairwise":
        xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    else:
        raise ValueError("nulls must be 'zero' or 'pairwise'")
    sxy, sxx, syy = F.regr_sxy(yc, xc), F.regr_sxx(yc, xc), F.regr_syy(yc, xc)
    return df.agg(F.when((sxx == 0) | (syy == 0), F.lit(None).cast("double"))
                  .otherwise(F.try_divide(sxy, F.sqrt(sxx * syy))).alias(name))


def value_share(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` (null and NaN never do), all rows and the share."""
    c = F.col(col)
    eq = (c == F.lit(value))
    if isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType)):
        eq = eq & ~F.isnan(c)
    out = df.agg(F.count_if(eq).alias("matching"), F.count("*").alias("total_rows"))
    return out.withColumn("share", F.try_divide(F.col("matching").cast("double"), F.col("total_rows")))
