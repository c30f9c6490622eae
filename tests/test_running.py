"""Totals over time, and the joins built on them, against plain loops over made-up events."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from quarry.operators import running
from quarry.plans import clicklogs, flights, game_report
from tests.helpers import assert_same_rows, duck_rows

START = datetime(2026, 3, 1, 20)


def test_running_totals_across_periods(spark):
    rng = random.Random(1)
    rows = [(rng.choice("ab"), rng.randrange(60), rng.choice([None, 1, 2, 3])) for _ in range(80)]
    table = spark.createDataFrame(rows, "key string, at long, n int")
    for before in (False, True):
        got = running.running(table, ["key"], "at", {"total": (F.sum, F.col("n")), "most": (F.max, F.col("n"))},
                              before, period=7).collect()
        assert len(got) == len(rows)
        for r in got:
            seen = [n for key, at, n in rows if key == r["key"] and n and (at < r["at"] or at == r["at"] and not before)]
            assert (r["total"], r["most"]) == ((sum(seen), max(seen)) if seen else (None, None))


def _logs(spark):
    # Made-up clicks and purchases with equal times, across midnight, and repeated rows.
    rng = random.Random(2)
    ads = [(k, START + timedelta(minutes=rng.randrange(600)), rng.randrange(3), rng.randrange(5)) for k in range(60)]
    buys = [(k, START + timedelta(minutes=rng.randrange(600)), rng.randrange(4), rng.choice([None, 1.0, 2.5]))
            for k in range(60)]
    return ads, buys, spark.createDataFrame(ads + ads[:9], "ad_click_id long, ts timestamp, session_id long, ad_id int"), \
        spark.createDataFrame(buys + buys[:9], "tx_id long, ts timestamp, session_id long, price double")


def test_connections_equal_all_pairs(spark):
    rng = random.Random(3)
    # Parallel legs, loops and legs of one time.
    legs = [(k, rng.randrange(4), rng.randrange(5), START + timedelta(minutes=20 * rng.randrange(60))) for k in range(150)]
    got = running.connections(spark.createDataFrame(legs, "leg_id long, src long, dst long, dep_ts timestamp"), 3).collect()
    assert len(got) == len(legs)
    for r in got:
        onward = [b for b in legs if b[1] == r["dst"] and r["dep_ts"] < b[3] <= r["dep_ts"] + timedelta(hours=3)]
        assert (r["onward_legs"], r["onward_airports"]) == (len(onward), len({b[2] for b in onward}))


def test_jobs_agree_with_sql(spark, odd):
    for job, sql in [(flights.flight_connections, flights.FLIGHT_CONNECTIONS_SQL),
                     (clicklogs.ad_purchase_attribution, clicklogs.AD_PURCHASE_ATTRIBUTION_SQL),
                     (clicklogs.player_retention, clicklogs.PLAYER_RETENTION_SQL)]:
        found = job(spark, odd)
        assert_same_rows(found, duck_rows(odd, sql), found.columns)


def test_report_does_not_depend_on_deliveries(spark, odd, scratch):
    want = duck_rows(odd, game_report.DAILY_GAME_REPORT_SQL)
    found = game_report.daily_game_report(spark, odd, 40, f"{scratch}/report")
    assert_same_rows(found, want, found.columns)
    # The same rows delivered once more, under another number, change nothing.
    logs = {name: spark.read.parquet(f"{odd}/{name}.parquet") for name in clicklogs.LOG_IDS}
    game_report.take_delivery(spark, logs, 10_000, f"{scratch}/report")
    assert_same_rows(game_report.read_report(spark, f"{scratch}/report"), want, found.columns)
