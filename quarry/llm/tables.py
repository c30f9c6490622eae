"""Reading the corpus tables and storing intermediate ones on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import run_dir


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


#: Names of the folders that ``stored`` made in this process; each is unique.
_made: set[str] = set()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, which cuts its lineage.

    Later jobs read the files, so a lost executor costs them nothing that was computed
    before.
    """
    path = run_dir(df.sparkSession, job)
    _made.add(path.rpartition("/")[2])
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` wrote, once no later table is made from them.

    Files that anything else wrote stay.
    """
    for table in tables:
        context = table.sparkSession.sparkContext
        for folder in {file.rpartition("/")[0] for file in table.inputFiles()}:
            if folder.rpartition("/")[2] not in _made:
                continue
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column so named."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(id_column: str, folds: int) -> F.Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def with_text_columns(docs: DataFrame, text_col: str, columns: dict[str, T.DataType],
                      start: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """``docs`` with columns computed from its texts, in place of any columns so named.

    ``start`` runs once in each task and returns the function that turns a batch of texts
    into one Arrow array for each new column.
    """
    kept = docs.drop(*columns)
    schema = T.StructType([*kept.schema.fields, *[T.StructField(n, kind) for n, kind in columns.items()]])
    at = kept.columns.index(text_col)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = start()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, *convert(batch.column(at))], schema.names)

    return kept.mapInArrow(compute, schema)


#: Parts into which the rows of one group are dealt before they get the group's totals.
SALTS = 1024


def with_group_totals(rows: DataFrame, key: list[str], spread_by: str,
                      totals: dict[str, tuple[F.Column, Callable[[str], F.Column]]]) -> DataFrame:
    """``rows`` with totals over all rows that are equal in ``key``, which must not be null.

    Each total is an aggregate of rows and the one that combines such aggregates. A group's
    rows are dealt by ``spread_by`` over many parts, so that a group with a large share of
    all rows neither gathers in one task nor is joined in one.
    """
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    parts = rows.groupBy(*key, "_salt").agg(*[first.alias(name) for name, (first, _) in totals.items()])
    groups = parts.groupBy(*key).agg(*[then(name).alias(name) for name, (_, then) in totals.items()])
    return _join_dealt(rows, parts, key, groups)


def with_group_columns(rows: DataFrame, key: list[str], spread_by: str, groups: DataFrame) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row for each value of ``key``.

    Rows of a large group are dealt over many parts, as in ``with_group_totals``.
    """
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS)))
    return _join_dealt(rows, rows.select(*key, "_salt").distinct(), key, groups)


def _join_dealt(rows: DataFrame, parts: DataFrame, key: list[str], groups: DataFrame) -> DataFrame:
    dealt = parts.select(*key, "_salt").join(groups, key)
    return rows.join(dealt, [*key, "_salt"]).drop("_salt")
