"""Tweet document jobs: ingestion with a nested schema, field predicates, search and lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import documents as ops
from quarry.session import run_dir
from quarry.sources.documents import read_documents, write_table
from quarry.sources.tables import TWEETS, read_table, table_path

# Example search parameters.
DEFAULT_SUBSTRING = "http://"
DEFAULT_INCLUDE = ["fenris"]
DEFAULT_EXCLUDE = ["zendra"]
DEFAULT_LOCATION = "Fenris"
DEFAULT_PATTERN = "Fans"


def _tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweets")


def ingest_tweet_documents(spark: SparkSession, folder: str, out_path: str | None = None,
                           source: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the tweets with the declared nested schema and write them as a table.

    ``source`` defaults to the folder's tweets table; JSON-lines exports work with
    ``fmt="json"``. Returns the written table.
    """
    out_path = out_path or f"{run_dir(spark, 'tweets')}/tweets"
    docs = read_documents(spark, source or table_path(folder, "tweets"), TWEETS, fmt)
    write_table(docs.select(*TWEETS.fieldNames()), out_path)
    return spark.read.schema(TWEETS).parquet(out_path)


def located_tweet_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets whose author location is present (empty text counts as present)."""
    return ops.count_matching(_tweets(spark, folder), ops.field_present("account.location"), "located")


def followers_exceed_friends_count(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets whose author has more followers than friends."""
    cond = ops.field_greater("account.followers_count", "account.friends_count")
    return ops.count_matching(_tweets(spark, folder), cond, "tweets")


def tweets_with_substring(spark: SparkSession, folder: str, s: str = DEFAULT_SUBSTRING) -> DataFrame:
    """Text of every tweet containing ``s``."""
    return _tweets(spark, folder).filter(ops.contains_substring("tweet_text", s)).select("tweet_text")


def tweets_term_search(spark: SparkSession, folder: str, include: list[str] | None = None,
                       exclude: list[str] | None = None) -> DataFrame:
    """Text of tweets with an include term and no exclude term, as whole words in any case."""
    include = DEFAULT_INCLUDE if include is None else include
    exclude = DEFAULT_EXCLUDE if exclude is None else exclude
    cond = ops.term_search("tweet_text", include, exclude)
    return _tweets(spark, folder).filter(cond).select("tweet_text")


def located_tweets_matching_pattern(spark: SparkSession, folder: str, location: str = DEFAULT_LOCATION,
                                    pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Id and friend count of tweets from ``location`` whose text matches ``pattern``."""
    cond = ops.equals_and_matches("account.location", location, "tweet_text", pattern)
    return _tweets(spark, folder).filter(cond).select(
        "_id", F.col("account.friends_count").alias("friends_count"))


def top_friends_author(spark: SparkSession, folder: str, location: str = DEFAULT_LOCATION,
                       pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Among those tweets, the author with the most friends (ties to the smallest id)."""
    cond = ops.equals_and_matches("account.location", location, "tweet_text", pattern)
    rows = _tweets(spark, folder).filter(cond).select(
        "_id", "user_name", F.col("account.friends_count").alias("friends_count"))
    return ops.argmax_by(rows, "friends_count", "_id")


def daily_top_hashtags(spark: SparkSession, folder: str, most: int = 3) -> DataFrame:
    """The ``most`` used hashtags of each UTC day, by the number of tweets that have them."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    tags = _tweets(spark, folder).select(day.alias("day"), F.explode(ops.hashtags("tweet_text")).alias("hashtag"))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("tweets"), "hashtag"))
    return (tags.groupBy("day", "hashtag").agg(F.count("*").alias("tweets")).withColumn("place", place)
            .filter(F.col("place") <= most).select("day", "place", "hashtag", "tweets"))


def tweet_lookup(spark: SparkSession, folder: str, tweet_id: str | None = None) -> DataFrame:
    """Author name of the tweet with ``tweet_id``.

    Without an id, looks up the tweet found by ``top_friends_author``, as the analysis
    does: find the id first, then fetch the author by id.
    """
    if tweet_id is None:
        found = top_friends_author(spark, folder).select("_id").collect()
        if not found:
            return _tweets(spark, folder).select("_id", "user_name").limit(0)
        tweet_id = found[0]["_id"]
    return _tweets(spark, folder).filter(F.col("_id") == F.lit(tweet_id)).select("_id", "user_name")


def tweet_field_projection(spark: SparkSession, folder: str, paths: list[str] | None = None,
                           keep_id: bool = True) -> DataFrame:
    """The chosen fields of every tweet, nested as they are stored, with or without its id."""
    paths = ["account.friends_count"] if paths is None else paths
    return ops.project_paths(_tweets(spark, folder), paths, "_id" if keep_id else None)


# DuckDB statements stating the same results over the raw tables, for tests.
INGEST_TWEET_DOCUMENTS_SQL = "SELECT _id, created_at, user_name, tweet_text, account FROM tweets"

LOCATED_TWEET_COUNT_SQL = "SELECT count(*) AS located FROM tweets WHERE account.location IS NOT NULL"

FOLLOWERS_EXCEED_FRIENDS_COUNT_SQL = """
SELECT count(*) AS tweets FROM tweets WHERE account.followers_count > account.friends_count"""

TWEETS_WITH_SUBSTRING_SQL = "SELECT tweet_text FROM tweets WHERE contains(tweet_text, 'http://')"

TWEETS_TERM_SEARCH_SQL = r"""
WITH t AS (
    SELECT tweet_text,
           list_transform(regexp_extract_all(tweet_text, '[\p{L}\p{N}_]+'), lambda x: lower(x)) AS terms
    FROM tweets WHERE tweet_text IS NOT NULL)
SELECT tweet_text FROM t
WHERE list_has_any(terms, ['fenris']) AND NOT list_has_any(terms, ['zendra'])"""

LOCATED_TWEETS_MATCHING_PATTERN_SQL = """
SELECT _id, account.friends_count AS friends_count FROM tweets
WHERE account.location = 'Fenris' AND regexp_matches(tweet_text, 'Fans')"""

TOP_FRIENDS_AUTHOR_SQL = """
SELECT _id, user_name, account.friends_count AS friends_count FROM tweets
WHERE account.location = 'Fenris' AND regexp_matches(tweet_text, 'Fans')
  AND account.friends_count IS NOT NULL
ORDER BY friends_count DESC, _id LIMIT 1"""

TWEET_FIELD_PROJECTION_SQL = """
SELECT _id, CASE WHEN account IS NOT NULL THEN struct_pack(friends_count := account.friends_count) END AS account
FROM tweets"""

TWEET_LOOKUP_SQL = f"""
SELECT _id, user_name FROM tweets WHERE _id = (SELECT _id FROM ({TOP_FRIENDS_AUTHOR_SQL}))"""

DAILY_TOP_HASHTAGS_SQL = r"""
WITH t AS (SELECT _id, created_at::DATE AS day, unnest(regexp_extract_all(tweet_text, '#([\pL\p{Nd}_]+)', 1)) AS tag FROM tweets),
    c AS (SELECT day, lower(tag) AS hashtag, count(DISTINCT _id) AS tweets FROM t GROUP BY ALL),
    p AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY tweets DESC, hashtag)::INT AS place FROM c)
SELECT day, place, hashtag, tweets FROM p WHERE place <= 3"""
