import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from quarry.operators import documents as ops
from quarry.plans import tweets as plan
from quarry.sources.documents import read_documents
from quarry.sources.tables import TWEETS
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (plan.daily_top_hashtags, plan.DAILY_TOP_HASHTAGS_SQL, ["day", "place", "hashtag", "tweets"]),
    (plan.located_tweet_count, plan.LOCATED_TWEET_COUNT_SQL, ["located"]),
    (plan.followers_exceed_friends_count, plan.FOLLOWERS_EXCEED_FRIENDS_COUNT_SQL, ["tweets"]),
    (plan.tweets_with_substring, plan.TWEETS_WITH_SUBSTRING_SQL, ["tweet_text"]),
    (plan.tweets_term_search, plan.TWEETS_TERM_SEARCH_SQL, ["tweet_text"]),
    (plan.located_tweets_matching_pattern, plan.LOCATED_TWEETS_MATCHING_PATTERN_SQL,
     ["_id", "friends_count"]),
    (plan.top_friends_author, plan.TOP_FRIENDS_AUTHOR_SQL, ["_id", "user_name", "friends_count"]),
    (plan.tweet_lookup, plan.TWEET_LOOKUP_SQL, ["_id", "user_name"]),
    (plan.tweet_field_projection, plan.TWEET_FIELD_PROJECTION_SQL, ["_id", "account"]),
    (plan.ingest_tweet_documents, plan.INGEST_TWEET_DOCUMENTS_SQL,
     ["_id", "created_at", "user_name", "tweet_text", "account"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_sql(spark, request, folder_fixture, job, sql, cols):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql), cols)


def _docs(spark, texts):
    return spark.createDataFrame([Row(_id=str(i), tweet_text=t) for i, t in enumerate(texts)],
                                 "_id string, tweet_text string")


def test_term_search_whole_words_any_case(spark):
    docs = _docs(spark, [
        "England wins!", "ENGLAND, again", "Englandia fans", "england -UEFA", "uefa only",
        "Ärger in Köln", None, "", "snake_case england_fans",
    ])

    def hits(inc, exc):
        return sorted(r["_id"] for r in docs.filter(ops.term_search("tweet_text", inc, exc)).collect())

    assert hits(["England"], []) == ["0", "1", "3"]
    assert hits(["england"], ["UEFA"]) == ["0", "1"]
    assert hits(["uefa"], ["uefa"]) == []
    assert hits(["köln"], []) == ["5"]
    assert hits(["england_fans"], []) == ["8"]


def test_null_account_and_fields(spark):
    schema = "_id string, account struct<location:string,followers_count:int,friends_count:int>"
    rows = [("a", None), ("b", ("", 5, 1)), ("c", (None, 1, 5)), ("d", ("  ", None, 1)),
            ("e", ("X", 3, None))]
    df = spark.createDataFrame(rows, schema)
    assert df.agg(F.count_if(ops.field_present("account.location"))).first()[0] == 3
    cond = ops.field_greater("account.followers_count", "account.friends_count")
    assert sorted(r["_id"] for r in df.filter(cond).collect()) == ["b"]


def test_read_documents_missing_fields_are_null(spark, scratch):
    # Made-up documents for the test: one has no account, one lacks a nested field.
    docs = [
        {"_id": "1", "created_at": "2026-03-01T00:00:00.000000Z", "user_name": "u1",
         "tweet_text": "hi", "account": {"location": "X", "followers_count": 3, "friends_count": 4}},
        {"_id": "2", "created_at": "2026-03-01T00:00:01.500000Z", "user_name": "u2"},
        {"_id": "3", "created_at": "2026-03-01T00:00:02.000000Z", "user_name": "u3",
         "tweet_text": " Ünïcode ", "account": {"followers_count": 7}},
    ]
    path = f"{scratch}/docs.json"
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(d) for d in docs))
    got = {r["_id"]: r for r in read_documents(spark, path, TWEETS, "json").collect()}
    assert got["2"]["account"] is None and got["2"]["tweet_text"] is None
    assert got["3"]["account"].asDict() == {"location": None, "followers_count": 7, "friends_count": None}
    assert got["3"]["tweet_text"] == " Ünïcode "
    assert got["2"]["created_at"].microsecond == 500000


def test_project_paths_keeps_nesting(spark):
    df = spark.createDataFrame([("a", "t", ("L", 1, 2)), ("b", "u", None)],
                               "_id string, tweet_text string, "
                               "account struct<location:string,followers_count:int,friends_count:int>")
    out = ops.project_paths(df, ["account.friends_count"])
    assert out.columns == ["_id", "account"]
    got = {r["_id"]: r["account"] for r in out.collect()}
    assert got["a"].asDict() == {"friends_count": 2} and got["b"] is None


def test_projection_without_the_id(spark, odd):
    got = plan.tweet_field_projection(spark, odd, keep_id=False)
    assert got.columns == ["account"]
    assert_same_rows(got, plan.tweet_field_projection(spark, odd).select("account"), ["account"])


def test_projection_keeps_deep_nesting(spark):
    rows = spark.createDataFrame([(1, ((5, "x"), 2)), (2, (None, 3)), (3, None)],
                                 "_id int, a struct<b:struct<c:int,d:string>,e:int>")
    got = ops.project_paths(rows, ["a.b.c", "a.e"])
    assert got.schema["a"].dataType.simpleString() == "struct<b:struct<c:int>,e:int>"
    assert [r.asDict(True)["a"] for r in got.orderBy("_id").collect()] == [{"b": {"c": 5}, "e": 2}, {"b": None, "e": 3}, None]


def test_hashtags(spark):
    # Made-up texts.
    rows = spark.createDataFrame([("##Été_1! x#b #B #-",), (None,), ("no tags #",)], "t string")
    assert [r[0] for r in rows.select(ops.hashtags("t")).collect()] == [["été_1", "b"], None, []]
