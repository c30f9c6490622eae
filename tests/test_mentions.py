import pytest
from pyspark.sql import Row
from pyspark.sql import types as T

from quarry.operators import text as ops
from quarry.plans import mentions as plan
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (plan.country_mention_counts, plan.COUNTRY_MENTION_COUNTS_SQL, ["code", "country", "mentions"]),
    (plan.country_mention_summary, plan.COUNTRY_MENTION_SUMMARY_SQL,
     ["countries", "total_mentions", "mean_mentions"]),
    (plan.top_mentioned_countries, plan.TOP_MENTIONED_COUNTRIES_SQL,
     ["rank", "code", "country", "mentions"]),
    (plan.country_mention_lookup, plan.COUNTRY_MENTION_LOOKUP_SQL, ["code", "country", "mentions"]),
    (plan.tweet_line_counts, plan.TWEET_LINE_COUNTS_SQL,
     ["all_lines", "nonempty_lines", "empty_lines"]),
    (plan.word_count_to_text, plan.WORD_COUNT_SQL, ["word", "count"]),
]


@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_sql(spark, request, folder_fixture, job, sql, cols):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(job(spark, folder), duck_rows(folder, sql), cols)


def _docs(spark, texts):
    schema = T.StructType([T.StructField("tweet_text", T.StringType())])
    return spark.createDataFrame([(t,) for t in texts], schema)


def _dict(spark, pairs):
    return spark.createDataFrame([Row(code=c, country=n) for c, n in pairs])


def test_exact_tokens_only(spark):
    # Made-up tweet lines and country names for the test.
    docs = _docs(spark, [
        "Valmora valmora VALMORA Valmora! #Valmora  Valmora",
        "\tValmora Mar Azul\nValmora",
        "",
        None,
        "Mar Azul Mar",
    ])
    dic = _dict(spark, [("VAL", "Valmora"), ("MAZ", "Mar Azul"), ("NOP", "Nowhere")])
    got = ops.mention_counts(docs, "tweet_text", dic)
    # "\tValmora" keeps its tab; the two-word name never matches a single token.
    assert_same_rows(got, [{"code": "VAL", "country": "Valmora", "mentions": 3}],
                     ["code", "country", "mentions"])


def test_word_counts_keep_empty_tokens(spark):
    docs = _docs(spark, ["a  b", " a", "", None, "a\tb a"])
    got = ops.word_counts(docs, "tweet_text")
    expected = [
        {"word": "a", "count": 3}, {"word": "b", "count": 1}, {"word": "", "count": 3},
        {"word": "a\tb", "count": 1},
    ]
    assert_same_rows(got, expected, ["word", "count"])


def test_word_counts_split_law(spark):
    texts = ["x y x", "y  z", "", "z\nx", None, "q"]
    whole = {r["word"]: r["count"] for r in ops.word_counts(_docs(spark, texts), "tweet_text").collect()}
    parts = {}
    for chunk in (texts[:2], texts[2:]):
        for r in ops.word_counts(_docs(spark, chunk), "tweet_text").collect():
            parts[r["word"]] = parts.get(r["word"], 0) + r["count"]
    assert whole == parts


def test_line_counts(spark):
    docs = _docs(spark, ["a\n\nb", "", " ", None, "\t"])
    row = ops.line_counts(docs, "tweet_text").collect()[0]
    assert (row.all_lines, row.nonempty_lines, row.empty_lines) == (6, 4, 2)


def test_summary_without_mentions(spark):
    empty = _dict(spark, [("A", "x")]).filter("false").withColumn("mentions", ops.F.lit(1).cast("long"))
    row = ops.mention_summary(empty).collect()[0]
    assert (row.countries, row.total_mentions, row.mean_mentions) == (0, 0, None)


def test_top_k_ties_go_to_smaller_code(spark):
    counts = spark.createDataFrame([
        Row(code="B", country="b", mentions=5), Row(code="A", country="a", mentions=5),
        Row(code="C", country="c", mentions=9), Row(code="D", country="d", mentions=1)])
    got = ops.top_k(counts, 3, [ops.F.col("mentions").desc(), ops.F.col("code")]).collect()
    assert [(r["rank"], r["code"]) for r in got] == [(1, "C"), (2, "A"), (3, "B")]


def test_word_count_writes_one_text_file(spark, odd, scratch):
    import glob
    out = f"{scratch}/wc"
    got = {r["word"]: r["count"] for r in plan.word_count_to_text(spark, odd, out).collect()}
    parts = [p for p in glob.glob(f"{out}/part-*") if not p.endswith(".crc")]
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8", newline="") as f:
        lines = f.read().split("\n")
    assert lines[-1] == ""
    written = {}
    for line in lines[:-1]:
        word, _, count = line.rpartition("\t")
        written[word] = int(count)
    assert written == got and sum(written.values()) > 0


def test_counts_do_not_depend_on_the_join(spark):
    # Made-up tweet lines for the test.
    docs = _docs(spark, ["Valmora Nox  Valmora", "Nox\nValmora!", None, ""])
    dic = _dict(spark, [("VAL", "Valmora"), ("NOX", "Nox"), ("ZZZ", "Zed")])
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    try:
        for value in (usual, "-1"):
            spark.conf.set(threshold, value)
            got = sorted(tuple(r) for r in ops.mention_counts(docs, "tweet_text", dic).collect())
            assert got == [("NOX", "Nox", 2), ("VAL", "Valmora", 2)]
    finally:
        spark.conf.set(threshold, usual)
