"""Word-count and country-mention jobs over tweet text.

The dictionary is the country list of the place table; a mention is a space-separated
token of a non-empty tweet line exactly equal to a trimmed country name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as ops
from quarry.session import run_dir
from quarry.sources.tables import read_table
from quarry.sources.text import read_word_count_text, write_delimited_text

# Example country names for the lookup job.
DEFAULT_LOOKUP_COUNTRIES = ["Eulo", "Karosa", "Morqua"]


def _dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.country_dictionary(read_table(spark, folder, "geo_places"))


def _tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweets").select("tweet_text")


def country_mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(code, country, mentions)`` for every country mentioned at least once."""
    return ops.mention_counts(_tweets(spark, folder), "tweet_text", _dictionary(spark, folder))


def country_mention_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Countries mentioned, total mentions and mean mentions per mentioned country."""
    return ops.mention_summary(country_mention_counts(spark, folder))


def top_mentioned_countries(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` most mentioned countries; equal counts go to the smaller code."""
    top = ops.top_k(country_mention_counts(spark, folder), k,
                    [F.col("mentions").desc(), F.col("code").asc()])
    return top.select("rank", "code", "country", "mentions")


def country_mention_lookup(spark: SparkSession, folder: str,
                           names: list[str] | None = None) -> DataFrame:
    """Mention counts of the named countries; the dictionary is cut to them before the join."""
    names = sorted(set(DEFAULT_LOOKUP_COUNTRIES if names is None else names))
    dic = _dictionary(spark, folder).filter(F.col("country").isin(names))
    return ops.mention_counts(_tweets(spark, folder), "tweet_text", dic)


def tweet_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of tweet text before and after removing empty lines."""
    return ops.line_counts(_tweets(spark, folder), "tweet_text")


def word_count_to_text(spark: SparkSession, folder: str, out_path: str | None = None,
                       single_file: bool = True) -> DataFrame:
    """Count every space-separated token of the tweet text and write one text file.

    The file holds one ``word<TAB>count`` line per token; the returned DataFrame reads
    that file back, so it shows exactly what was written. Counting runs in parallel and
    only the final write is a single task; for vocabularies too large for one writer,
    ``single_file=False`` writes one part file per task instead.
    """
    out_path = out_path or f"{run_dir(spark, 'word_count')}/counts"
    counts = ops.word_counts(_tweets(spark, folder), "tweet_text")
    write_delimited_text(counts, out_path, sep="\t", single_file=single_file)
    return read_word_count_text(spark, out_path)


# DuckDB statements stating the same results over the raw tables, for tests.
_LINES_SQL = """
    dict AS (
        SELECT DISTINCT code, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS country
        FROM geo_places WHERE kind = 'country' AND name IS NOT NULL),
    lines AS (
        SELECT unnest(string_split(tweet_text, chr(10))) AS line
        FROM tweets WHERE tweet_text IS NOT NULL),
    toks AS (
        SELECT unnest(string_split(line, ' ')) AS word FROM lines WHERE length(line) > 0),
    counts AS (
        SELECT d.code, d.country, count(*) AS mentions
        FROM toks JOIN dict d ON toks.word = d.country GROUP BY d.code, d.country)
"""

COUNTRY_MENTION_COUNTS_SQL = f"WITH {_LINES_SQL} SELECT code, country, mentions FROM counts"

COUNTRY_MENTION_SUMMARY_SQL = f"""WITH {_LINES_SQL}
SELECT count(*) AS countries, coalesce(sum(mentions), 0)::BIGINT AS total_mentions,
       avg(mentions)::DOUBLE AS mean_mentions FROM counts"""

TOP_MENTIONED_COUNTRIES_SQL = f"""WITH {_LINES_SQL}
SELECT row_number() OVER (ORDER BY mentions DESC, code) AS rank, code, country, mentions
FROM counts ORDER BY mentions DESC, code LIMIT 3"""

COUNTRY_MENTION_LOOKUP_SQL = f"""WITH {_LINES_SQL}
SELECT code, country, mentions FROM counts WHERE country IN ('Eulo', 'Karosa', 'Morqua')"""

TWEET_LINE_COUNTS_SQL = """
WITH lines AS (
    SELECT unnest(string_split(tweet_text, chr(10))) AS line FROM tweets
    WHERE tweet_text IS NOT NULL)
SELECT count(*) AS all_lines, count(*) FILTER (WHERE length(line) > 0) AS nonempty_lines,
       count(*) FILTER (WHERE length(line) = 0) AS empty_lines FROM lines"""

WORD_COUNT_SQL = """
WITH lines AS (
    SELECT unnest(string_split(tweet_text, chr(10))) AS line FROM tweets
    WHERE tweet_text IS NOT NULL)
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM lines) GROUP BY word"""
