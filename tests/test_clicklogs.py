from collections import Counter

import pytest
from pyspark.sql import functions as F
from quarry.plans import clicklogs as plan
from quarry.sources.tables import read_table
from tests.helpers import assert_same_rows, assert_same_rows_in_spark, duck_rows, rows_of

CASES = [
    (plan.high_team_level_clicks, plan.HIGH_TEAM_LEVEL_CLICKS_SQL, ["click_id", "user_id", "team_level"]),
    (plan.hit_counts, plan.HIT_COUNTS_SQL, ["is_hit", "clicks"]),
    (plan.hit_rate_summary, plan.HIT_RATE_SUMMARY_SQL, ["hit_rate", "hit_values"]),
    (plan.session_summaries, plan.SESSION_SUMMARIES_SQL,
     ["session_id", "user_id", "team_level", "platform", "count_gameclicks", "count_hits",
      "count_adclicks", "count_buys", "revenue", "avg_price"]),
    (plan.user_purchase_totals, plan.USER_PURCHASE_TOTALS_SQL, ["user_id", "purchases", "total_price"]),
    (plan.user_click_features, plan.USER_CLICK_FEATURES_SQL,
     ["user_id", "total_clicks", "total_hits", "total_spent"]),
    (plan.user_ad_revenue, plan.USER_AD_REVENUE_SQL, ["user_id", "total_ad_clicks", "revenue"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_sql(spark, request, folder_fixture, job, sql, cols):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql), cols)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_pairs_match_sql(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    cols = ["user_id", "click_id", "team_level", "is_hit", "ad_click_id", "ad_id", "ad_category"]
    assert_same_rows_in_spark(spark, plan.clicks_join_adclicks(spark, folder), folder,
                              plan.CLICKS_JOIN_ADCLICKS_SQL, cols)


def test_ingest_is_rerunnable(spark, odd, scratch):
    cols = ["log", "rows_read", "events_written"]
    expected = duck_rows(odd, plan.INGEST_CLICK_LOGS_SQL)
    first = plan.ingest_click_logs(spark, odd, f"{scratch}/tables")
    assert_same_rows(first, expected, cols)
    again = plan.ingest_click_logs(spark, odd, f"{scratch}/tables")
    assert_same_rows(again, expected, cols)
    from pyspark.sql import types as T

    from quarry.sources.event_table import read_event_table
    from quarry.sources.tables import SCHEMAS
    table = read_event_table(spark, f"{scratch}/tables/gameclicks", SCHEMAS["gameclicks"],
                             (plan.EVENT_DATE, T.DateType())).drop(plan.EVENT_DATE)
    source = read_table(spark, odd, "gameclicks").distinct()
    assert table.count() == source.count()
    assert table.exceptAll(source).count() == 0 and source.exceptAll(table).count() == 0


def test_ingest_overlapping_delivery(spark, scratch):
    from quarry.sources.event_table import merge_events, read_event_table
    schema = "click_id bigint, v string"
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], schema)
    second = spark.createDataFrame([(2, "b"), (3, "c"), (3, "c")], schema)
    merge_events(spark, first, f"{scratch}/t", "click_id")
    merge_events(spark, second, f"{scratch}/t", "click_id")
    merge_events(spark, second, f"{scratch}/t", "click_id")
    got = sorted(tuple(r) for r in read_event_table(spark, f"{scratch}/t", first.schema).collect())
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_partitioned_merge_reads_only_incoming_days(spark, scratch):
    from pyspark.sql import types as T

    from quarry.sources.event_table import merge_events, read_event_table
    schema = "click_id bigint, ts string, v string"
    day1 = spark.createDataFrame([(1, "2026-03-01 10:00:00", "a"), (2, "2026-03-01 11:00:00", "b")], schema)
    day2 = spark.createDataFrame([(2, "2026-03-01 11:00:00", "b"), (3, "2026-03-02 09:00:00", "c"),
                                  (3, "2026-03-02 09:00:00", "c")], schema)
    day1, day2 = (d.withColumn("ts", F.to_timestamp("ts")) for d in (day1, day2))
    part = ("event_date", F.to_date("ts"))
    for batch in (day1, day2, day2):
        merge_events(spark, batch, f"{scratch}/t", "click_id", part, copies_identical=True)
    stored = read_event_table(spark, f"{scratch}/t", day1.schema, ("event_date", T.DateType()))
    assert sorted((r["click_id"], str(r["event_date"])) for r in stored.collect()) == [
        (1, "2026-03-01"), (2, "2026-03-01"), (3, "2026-03-02")]
    only_day2 = stored.filter(F.col("event_date") == F.lit("2026-03-02").cast("date"))
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        only_day2.explain("formatted")
    assert "PartitionFilters" in buf.getvalue()


def test_preview_rows_come_from_the_table(spark, odd):
    got = plan.click_log_preview(spark, odd, 5)
    cols = got.columns
    table = Counter(rows_of(read_table(spark, odd, "gameclicks"), cols))
    preview = Counter(rows_of(got, cols))
    assert sum(preview.values()) == 5
    assert all(table[r] >= n for r, n in preview.items())
