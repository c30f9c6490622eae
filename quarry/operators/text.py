"""Word counts and dictionary mentions over free text.

Text is cut into lines at newlines and lines into tokens at single spaces, with no
trimming or case folding: the token is compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import lines_of, space_tokens


def text_lines(df: DataFrame, text_col: str, drop_empty: bool = False) -> DataFrame:
    """One row ``line`` per line of ``text_col``; null text gives no line.

    With ``drop_empty`` lines of length 0 are removed; lines of spaces stay.
    """
    lines = df.select(F.explode(lines_of(text_col)).alias("line"))
    if drop_empty:
        lines = lines.filter(F.length("line") > 0)
    return lines


def line_counts(df: DataFrame, text_col: str) -> DataFrame:
    """All lines, non-empty lines and empty lines of ``text_col``, in one pass with no explode."""
    lines = lines_of(text_col)
    nonempty = F.size(F.filter(lines, lambda l: F.length(l) > 0))
    agg = df.filter(F.col(text_col).isNotNull()).agg(
        F.coalesce(F.sum(F.size(lines)), F.lit(0)).cast("long").alias("all_lines"),
        F.coalesce(F.sum(nonempty), F.lit(0)).cast("long").alias("nonempty_lines"))
    return agg.withColumn("empty_lines", F.col("all_lines") - F.col("nonempty_lines"))


def tokens(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row ``word`` per space-separated token of each line, empty tokens included."""
    return lines.select(F.explode(space_tokens(line_col)).alias("word"))


def word_counts(df: DataFrame, text_col: str) -> DataFrame:
    """``(word, count)`` for every distinct token of ``text_col``.

    The aggregation combines counts inside each task before the shuffle, so frequent
    tokens (including the empty token) never concentrate raw rows in one task.
    """
    return tokens(text_lines(df, text_col)).groupBy("word").agg(F.count("*").alias("count"))


def country_dictionary(places: DataFrame) -> DataFrame:
    """Dictionary ``(code, country)`` of the country rows of a place table, names trimmed."""
    return (places.filter(F.col("kind") == "country")
            .select(F.col("code"),
                    F.regexp_replace("name", r"^\s+|\s+$", "").alias("country"))
            .filter(F.col("country").isNotNull())
            .distinct())


def mention_counts(df: DataFrame, text_col: str, dictionary: DataFrame,
                   entity_col: str = "country", key_col: str = "code") -> DataFrame:
    """``(key, entity, mentions)``: exact-token occurrences of each dictionary entity.

    Empty lines are dropped first. The planner broadcasts a dictionary of few bytes, so only
    matching tokens reach the aggregation. Entities never mentioned have no row.
    """
    toks = tokens(text_lines(df, text_col, drop_empty=True))
    dic = dictionary.select(key_col, entity_col)
    return (toks.join(dic, toks["word"] == dic[entity_col], "inner")
            .groupBy(key_col, entity_col)
            .agg(F.count("*").alias("mentions")))


def mention_summary(counts: DataFrame, mentions_col: str = "mentions") -> DataFrame:
    """Entities mentioned, total mentions and mean mentions per mentioned entity."""
    return counts.agg(
        F.count("*").alias("countries"),
        F.coalesce(F.sum(mentions_col), F.lit(0)).cast("long").alias("total_mentions"),
        F.avg(F.col(mentions_col).cast("double")).alias("mean_mentions"))


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must break ties), numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by one small merge, so
    only k rows per task are shuffled.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
