"""Click-log jobs of the online game: ingestion, hit statistics, joins and per-user features."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import clicks as ops
from quarry.session import run_dir, shared_dir
from quarry.sources.event_table import merge_events, read_event_table
from quarry.sources.tables import SCHEMAS, read_table, table_path
from quarry.streaming import click_stream
from quarry.streaming.sensor_stream import FILES_PER_TRIGGER

# The three logs and the id of one event in each.
LOG_IDS = {"gameclicks": "click_id", "adclicks": "ad_click_id", "buyclicks": "tx_id"}
# Event tables are partitioned by the UTC date of the event; copies share it.
EVENT_DATE = "event_date"


def _log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def ingest_click_logs(spark: SparkSession, folder: str, tables_dir: str | None = None) -> DataFrame:
    """Merge the three logs into tables with one row per event id and report the counts.

    ``tables_dir`` defaults to a folder under the shared folder named after the input
    folder, so running the job again over the same input changes nothing. Tables are
    partitioned by event date, so a merge compares incoming ids only with the stored ids
    of the same days. The date is that in UTC whatever the session's time zone.
    """
    if tables_dir is None:
        tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
        tables_dir = f"{shared_dir(spark)}/quarry/click_tables/{tag}"
    report = []
    for name, id_col in LOG_IDS.items():
        log = _log(spark, folder, name)
        rows_read = log.count()
        table = f"{tables_dir}/{name}"
        merge_events(spark, log, table, id_col, (EVENT_DATE, F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))), copies_identical=True)
        stored = read_event_table(spark, table, SCHEMAS[name], (EVENT_DATE, T.DateType()))
        written = stored.count()
        report.append((name, rows_read, written))
    return spark.createDataFrame(report, "log string, rows_read bigint, events_written bigint")


def high_team_level_clicks(spark: SparkSession, folder: str, threshold: int = 1) -> DataFrame:
    """Distinct game clicks above a team level; the filter reaches the Parquet scan."""
    game = ops.filter_above(_log(spark, folder, "gameclicks"), "team_level", threshold)
    return ops.distinct_events(game, "click_id", ["click_id", "user_id", "team_level"])


def hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct game clicks per is_hit value, null included."""
    game = ops.distinct_events(_log(spark, folder, "gameclicks"), "click_id", ["is_hit"])
    return ops.value_counts(game, "is_hit", "clicks")


def hit_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and non-null count of is_hit over distinct game clicks."""
    game = ops.distinct_events(_log(spark, folder, "gameclicks"), "click_id", ["is_hit"])
    return ops.mean_and_count(game, "is_hit", "hit_rate", "hit_values")


def clicks_join_adclicks(spark: SparkSession, folder: str) -> DataFrame:
    """Every game click paired with every ad click of the same user."""
    game_raw, ads_raw = _log(spark, folder, "gameclicks"), _log(spark, folder, "adclicks")
    game = ops.distinct_events(game_raw, "click_id", ["user_id", "team_level", "is_hit"])
    ads = ops.distinct_events(ads_raw, "ad_click_id", ["user_id", "ad_id", "ad_category"])
    return ops.pair_by_user(game, ads, game_raw=game_raw, ads_raw=ads_raw).select(
        "user_id", "click_id", "team_level", "is_hit", "ad_click_id", "ad_id", "ad_category")


def session_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per session from the three logs."""
    out = ops.session_summaries(_log(spark, folder, "gameclicks"), _log(spark, folder, "adclicks"),
                                _log(spark, folder, "buyclicks"))
    return out.select("session_id", "user_id", "team_level", "platform", "count_gameclicks",
                      "count_hits", "count_adclicks", "count_buys", "revenue", "avg_price")


def user_purchase_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and total price per buying user."""
    return ops.user_purchase_totals(_log(spark, folder, "buyclicks"))


def user_click_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, hits and spend per user who both played and bought."""
    return ops.user_click_features(_log(spark, folder, "gameclicks"), _log(spark, folder, "buyclicks"))


def user_ad_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Ad clicks and revenue per user of the ad or purchase log."""
    return ops.user_ad_revenue(_log(spark, folder, "adclicks"), _log(spark, folder, "buyclicks"))


def ad_purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks, credited purchases and revenue of every ad."""
    return ops.ad_purchase_attribution(_log(spark, folder, "adclicks"), _log(spark, folder, "buyclicks"))


def player_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many players of each first day came back, by days since then."""
    return ops.retention(_log(spark, folder, "gameclicks"))


def stream_purchases_after_ads(spark: SparkSession, folder: str, within: str = "5 minutes", bound: str = "10 minutes",
                               work_dir: str | None = None) -> DataFrame:
    """Run the stream that pairs purchases with the ad clicks shortly before them, and return the pairs."""
    work_dir = work_dir or run_dir(spark, "purchases_after_ads")
    query = click_stream.start_purchases_after_ads(
        spark, table_path(folder, "adclicks"), table_path(folder, "buyclicks"), f"{work_dir}/pairs",
        f"{work_dir}/checkpoint", within, bound, max_files_per_trigger=FILES_PER_TRIGGER)
    query.awaitTermination()
    return spark.read.schema(click_stream.PURCHASES_AFTER_ADS).parquet(f"{work_dir}/pairs")


def click_log_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the game click log, in no set order."""
    return _log(spark, folder, "gameclicks").limit(n)


# DuckDB statements stating the same results over the raw tables, for tests.
_DEDUP = """
    g AS (SELECT DISTINCT ON (click_id) * FROM gameclicks),
    a AS (SELECT DISTINCT ON (ad_click_id) * FROM adclicks),
    b AS (SELECT DISTINCT ON (tx_id) * FROM buyclicks)
"""

HIGH_TEAM_LEVEL_CLICKS_SQL = f"""WITH {_DEDUP}
SELECT click_id, user_id, team_level FROM g WHERE team_level > 1"""

HIT_COUNTS_SQL = f"WITH {_DEDUP} SELECT is_hit, count(*) AS clicks FROM g GROUP BY is_hit"

HIT_RATE_SUMMARY_SQL = f"""WITH {_DEDUP}
SELECT avg(is_hit)::DOUBLE AS hit_rate, count(is_hit) AS hit_values FROM g"""

CLICKS_JOIN_ADCLICKS_SQL = f"""WITH {_DEDUP}
SELECT g.user_id, g.click_id, g.team_level, g.is_hit, a.ad_click_id, a.ad_id, a.ad_category
FROM g JOIN a ON g.user_id = a.user_id"""

SESSION_SUMMARIES_SQL = f"""WITH {_DEDUP},
    u AS (
        SELECT session_id, user_id, 'g' AS log, team_level, lower(trim(platform)) AS platform,
               is_hit, NULL::DOUBLE AS price FROM g
        UNION ALL SELECT session_id, user_id, 'a', NULL, NULL, NULL, NULL FROM a
        UNION ALL SELECT session_id, user_id, 'b', NULL, NULL, NULL, price FROM b)
SELECT session_id, max(user_id) AS user_id, max(team_level) AS team_level,
       min(platform) AS platform,
       count(*) FILTER (WHERE log = 'g') AS count_gameclicks,
       count(*) FILTER (WHERE log = 'g' AND is_hit = 1) AS count_hits,
       count(*) FILTER (WHERE log = 'a') AS count_adclicks,
       count(*) FILTER (WHERE log = 'b') AS count_buys,
       coalesce(sum(price), 0.0) AS revenue, avg(price) AS avg_price
FROM u GROUP BY session_id"""

USER_PURCHASE_TOTALS_SQL = f"""WITH {_DEDUP}
SELECT user_id, count(*) AS purchases, sum(price) AS total_price FROM b GROUP BY user_id"""

USER_CLICK_FEATURES_SQL = f"""WITH {_DEDUP},
    gu AS (SELECT user_id, count(*) AS total_clicks,
                  count(*) FILTER (WHERE is_hit = 1) AS total_hits FROM g GROUP BY user_id),
    bu AS (SELECT user_id, sum(price) AS total_spent FROM b GROUP BY user_id)
SELECT gu.user_id, total_clicks, total_hits, total_spent FROM gu JOIN bu USING (user_id)"""

USER_AD_REVENUE_SQL = f"""WITH {_DEDUP},
    au AS (SELECT user_id, count(*) AS n FROM a GROUP BY user_id),
    bu AS (SELECT user_id, sum(price) AS s FROM b GROUP BY user_id)
SELECT coalesce(au.user_id, bu.user_id) AS user_id, coalesce(au.n, 0) AS total_ad_clicks,
       coalesce(bu.s, 0.0) AS revenue
FROM au FULL OUTER JOIN bu ON au.user_id = bu.user_id"""

INGEST_CLICK_LOGS_SQL = """
SELECT 'gameclicks' AS log, count(*) AS rows_read, count(DISTINCT click_id) AS events_written
FROM gameclicks
UNION ALL SELECT 'adclicks', count(*), count(DISTINCT ad_click_id) FROM adclicks
UNION ALL SELECT 'buyclicks', count(*), count(DISTINCT tx_id) FROM buyclicks"""

AD_PURCHASE_ATTRIBUTION_SQL = f"""WITH {_DEDUP},
    credited AS (SELECT tx_id, price, (SELECT ad_id FROM a WHERE a.session_id = b.session_id AND a.ts <= b.ts
                                       ORDER BY a.ts DESC, ad_click_id DESC LIMIT 1) AS ad_id FROM b)
SELECT ad_id, count(*) AS ad_clicks,
       (SELECT count(*) FROM credited c WHERE c.ad_id = a.ad_id) AS purchases,
       (SELECT coalesce(sum(price), 0.0) FROM credited c WHERE c.ad_id = a.ad_id) AS revenue
FROM a GROUP BY ad_id"""

PLAYER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, ts::DATE AS day FROM gameclicks),
    f AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM d),
    c AS (SELECT cohort_day, (day - cohort_day)::INT AS days_later, count(*) AS players FROM f GROUP BY ALL)
SELECT *, players / max(players) FILTER (WHERE days_later = 0) OVER (PARTITION BY cohort_day) AS share FROM c"""

STREAM_PURCHASES_AFTER_ADS_SQL = f"""WITH {_DEDUP},
    ta AS (SELECT * FROM a WHERE received_at BETWEEN ts AND ts + INTERVAL 10 MINUTE),
    tb AS (SELECT * FROM b WHERE received_at BETWEEN ts AND ts + INTERVAL 10 MINUTE)
SELECT ad_click_id, tx_id, ta.session_id, ad_id, price
FROM ta JOIN tb ON ta.session_id = tb.session_id AND tb.ts BETWEEN ta.ts AND ta.ts + INTERVAL 5 MINUTE"""
