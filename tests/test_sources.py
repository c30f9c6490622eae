import math

import pytest
from pyspark.sql import types as T

from quarry.sources.delimited import read_commented_lines, read_csv, write_csv
from quarry.sources.jdbc import declared
from quarry.sources.tables import GAMECLICKS
from quarry.sources.text import read_lines, read_word_count_text, write_delimited_text

FIELDS = [("place_id", T.IntegerType()), ("name", T.StringType()), ("population", T.LongType())]


def test_commented_lines_by_position(spark, scratch):
    path = f"{scratch}/metros.csv"
    # A made-up place file with a comment line in the middle and damaged rows.
    with open(path, "w") as f:
        f.write("#place_id,name,population\n1,Alpha,100\n#note in the middle\n2, Beta,\n3\n4,Gamma,x\n")
    got = sorted(tuple(r) for r in read_commented_lines(spark, path, FIELDS).collect())
    # A space after the comma stays; a short row and a bad number give nulls.
    assert got == [(1, "Alpha", 100), (2, " Beta", None), (3, None, None), (4, "Gamma", None)]


def test_text_output_path_must_be_new(spark, scratch):
    df = spark.createDataFrame([("a\tb", 2), ("", 3)], "word string, count bigint")
    write_delimited_text(df, f"{scratch}/out", single_file=True)
    got = sorted(tuple(r) for r in read_word_count_text(spark, f"{scratch}/out").collect())
    assert got == [("", 3), ("a\tb", 2)]
    with pytest.raises(Exception):
        write_delimited_text(df, f"{scratch}/out")


def test_lines_keep_carriage_returns(spark, scratch):
    path = f"{scratch}/t.txt"
    with open(path, "w", newline="") as f:
        f.write("one\r\ntwo\n")
    assert [r["line"] for r in read_lines(spark, path).collect()] == ["one\r", "two"]


def test_csv_round_trip_keeps_null_and_nan(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("x", T.DoubleType())])
    df = spark.createDataFrame([(1, "a", float("nan")), (2, None, None), (3, "c,d", 1.5)], schema)
    write_csv(df, f"{scratch}/csv")
    got = {r["k"]: (r["s"], r["x"]) for r in read_csv(spark, f"{scratch}/csv", schema).collect()}
    assert math.isnan(got[1][1]) and got[2] == (None, None) and got[3] == ("c,d", 1.5)
    text = spark.createDataFrame([(1, " a ", 1.0), (2, "", None), (3, 'say "x"\t,', 0.5)], schema)
    write_csv(text, f"{scratch}/text")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/text", schema).collect())) == sorted(map(tuple, text.collect()))
    with pytest.raises(Exception, match="line break"):
        write_csv(spark.createDataFrame([(1, "a\nb", None)], schema), f"{scratch}/broken")
    inferred = read_csv(spark, f"{scratch}/csv")
    assert dict(inferred.dtypes)["k"] in ("int", "bigint")


def test_database_rows_get_the_declared_columns(spark):
    # Made up: names in capitals, whole numbers as decimals and a column the log does not have.
    rows = spark.range(1).selectExpr("CAST(7 AS DECIMAL(38, 0)) AS CLICK_ID", "1 AS EXTRA", *[
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name.upper()}" for f in GAMECLICKS.fields[1:]])
    got = declared(rows, GAMECLICKS)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in GAMECLICKS]
    assert got.first()["click_id"] == 7
