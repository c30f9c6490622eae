"""Shared checks: run DuckDB statements over a folder of tables and compare results."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{folder}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> list[dict]:
    """Result rows as dicts; NULL stays None and NaN stays NaN."""
    cur = duck(folder).execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(obj, columns, digits=6):
    """Rows of a Spark DataFrame, a pandas frame or a list of Rows as normalised tuples."""
    if hasattr(obj, "collect"):
        records = [r.asDict(recursive=False) for r in obj.collect()]
    elif isinstance(obj, pd.DataFrame):
        records = obj.to_dict("records")
    else:
        records = [r.asDict() if hasattr(r, "asDict") else r for r in obj]
    out = []
    for rec in records:
        vals = []
        for c in columns:
            v = rec[c]
            if v is not None and not isinstance(v, (str, bytes, list, tuple, dict)) and pd.isna(v) \
                    and not (isinstance(v, float) and math.isnan(v)):
                v = None
            vals.append(_norm(v, digits))
        out.append(tuple(vals))
    return out


def assert_same_rows(actual, expected, columns, digits=6):
    """Equal as multisets after rounding floats to ``digits`` places."""
    a = Counter(rows_of(actual, columns, digits))
    e = Counter(rows_of(expected, columns, digits))
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}")


def assert_same_rows_in_spark(spark, actual, folder, sql, columns, digits=6):
    """Multiset equality checked inside Spark, for results too large to collect."""
    from pyspark.sql import functions as F

    table = duck(folder).sql(sql).to_arrow_table()
    types = dict(actual.select(*columns).dtypes)
    expected = spark.createDataFrame(table).select(*[F.col(c).cast(types[c]) for c in columns])

    def canon(df):
        return df.select(*[F.round(c, digits).alias(c) if t in ("double", "float") else F.col(c)
                           for c, t in df.select(*columns).dtypes])

    import tempfile
    path = tempfile.mkdtemp(prefix="quarry-cmp-") + "/actual"
    actual.select(*columns).write.parquet(path)
    a, e = canon(spark.read.parquet(path)), canon(expected)
    assert a.count() == e.count()
    assert a.exceptAll(e).count() == 0
    assert e.exceptAll(a).count() == 0
