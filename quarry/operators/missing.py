"""Missing data: systematic samples, dropping incomplete rows and mean imputation.

A value is missing when it is null, or NaN in a floating column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.missing import all_present, is_missing, present


def every_nth(df: DataFrame, id_col: str, n: int) -> DataFrame:
    """Rows whose ``id_col`` is a multiple of ``n``: a systematic sample by stored id."""
    if n < 1:
        raise ValueError("n must be a positive integer")
    return df.filter(F.pmod(F.col(id_col), F.lit(n)) == 0)


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with no missing value in ``cols`` (default: every column)."""
    return df.filter(all_present(df, cols))


def dropped_report(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows before and after dropping incomplete rows, and how many were lost, in one pass."""
    out = df.agg(F.count("*").alias("before"), F.count_if(all_present(df, cols)).alias("after"))
    return out.withColumn("dropped", F.col("before") - F.col("after"))


def complete_means(df: DataFrame, cols: list[str]) -> dict[str, float]:
    """Mean of each of ``cols`` over the rows complete in every column of ``df``.

    One aggregation; the single result row comes back to the driver. Raises when no
    row is complete.
    """
    complete = all_present(df)
    row = df.agg(F.count_if(complete).alias("_n"),
                 *[F.avg(F.when(complete, F.col(c).cast("double"))).alias(c) for c in cols]).first()
    if not row["_n"]:
        raise ValueError("no complete row to take means from")
    return {c: row[c] for c in cols}


def fill_missing(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Replace null and NaN in each named column by its value; other columns unchanged."""
    return df.select(*[
        F.when(is_missing(df, c), F.lit(values[c]).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
        if c in values else F.col(c)
        for c in df.columns])


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill missing values of ``cols`` with their means over fully complete rows."""
    return fill_missing(df, complete_means(df, cols))


def cleaning_impact(df: DataFrame, col: str, impute_cols: list[str]) -> DataFrame:
    """Statistics of ``col`` as read, after dropping incomplete rows and after imputation.

    The means for imputation take one aggregation; the three variants are then profiled
    together in a second one, with each variant expressed as a conditional column.
    """
    means = complete_means(df, impute_cols)
    complete = all_present(df)
    raw = present(df, col).cast("double")
    dropped = F.when(complete, raw)
    imputed = F.when(is_missing(df, col), F.lit(means.get(col))).otherwise(F.col(col)).cast("double")
    stats = []
    for tag, v in (("raw", raw), ("dropped", dropped), ("imputed", imputed)):
        stats += [F.count(v).alias(f"{tag}_count"), F.avg(v).alias(f"{tag}_mean"),
                  F.stddev_samp(v).alias(f"{tag}_stddev"), F.min(v).alias(f"{tag}_min"),
                  F.max(v).alias(f"{tag}_max")]
    wide = df.agg(*stats)
    rows = F.array(*[
        F.struct(F.lit(tag).alias("variant"), F.col(f"{tag}_count").alias("count"),
                 F.col(f"{tag}_mean").alias("mean"), F.col(f"{tag}_stddev").alias("stddev"),
                 F.col(f"{tag}_min").alias("min"), F.col(f"{tag}_max").alias("max"))
        for tag in ("raw", "dropped", "imputed")])
    return wide.select(F.inline(rows))
