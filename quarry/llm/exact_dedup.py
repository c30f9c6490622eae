"""Exact duplicates found by comparing lists of chunk identifiers.

Each text is cut where its own content says so, and every chunk is replaced by a short
identifier. Texts are equal when their ordered lists of identifiers are, so only these
lists travel between machines, however long the texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import documents, stored, with_group_totals, unused_name

#: Shortest and longest chunk in bytes; a cut follows about every ``2 ** CUT_BITS`` bytes.
MIN_CHUNK, MAX_CHUNK, CUT_BITS = 256, 1 << 16, 11

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
_RECIPE = "row_key long, row_id long, text_sha256 string, chunk_ids array<long>, chunk_digests array<binary>"


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end; equal passages are cut alike wherever they stand."""
    size = len(text)
    if size <= MIN_CHUNK:
        return [size]
    rolling = _GEAR[np.frombuffer(text, np.uint8)]
    for step in (1, 2, 4, 8):
        rolling[step:] += rolling[:-step] << np.uint32(step)
    ends, last = [], 0
    for cut in [*(np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1).tolist(), size]:
        while cut - last > MAX_CHUNK:
            last += MAX_CHUNK
            ends.append(last)
        if cut - last >= MIN_CHUNK or cut == size > last:
            last = cut
            ends.append(last)
    return ends


def _recipes(id_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key = TaskContext.get().partitionId() << 40
    for batch in batches:
        whole, ids, digests = [], [], []
        for text in batch.column(1):
            text = (text.as_py() or "").encode()
            whole.append(hashlib.sha256(text).hexdigest())
            start, own = 0, []
            for end in chunk_ends(text):
                own.append(hashlib.sha256(text[start:end]).digest())
                start = end
            ids.append([int.from_bytes(x[:id_bytes], "little", signed=True) for x in own])
            digests.append(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(key, key + len(batch)), pa.int64()), batch.column(0), pa.array(whole, pa.string()), pa.array(ids, pa.list_(pa.int64())),
             pa.array(digests, pa.list_(pa.binary()))],
            ["row_key", "row_id", "text_sha256", "chunk_ids", "chunk_digests"])
        key += len(batch)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     id_bytes: int = 8) -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it is the one kept.

    Returns ``id_col``, keep_id (the largest id of the group), group_size, kept and
    text_sha256. Texts are equal when identical; null counts as empty, so nulls and empty
    texts form one group. Of repeated rows that share the largest id, one is kept. An empty
    table gives no rows.

    A chunk's identifier is the start of its SHA-256. Identifiers are verified over the
    whole corpus: should two chunks share one (at 64 bits, some tens of cases among 10**11
    chunks), texts that hold it are compared by full digests.
    """
    recipes = stored(
        docs.select(F.col(id_col).cast("long").alias("row_id"), F.col(text_col).cast("string"))
        .mapInArrow(lambda batches: _recipes(id_bytes, batches), _RECIPE), "chunk-recipes")
    chunks = recipes.select(F.explode(F.arrays_zip("chunk_ids", "chunk_digests")).alias("c"))
    shared = (chunks.groupBy("c.chunk_ids")
              .agg(F.min("c.chunk_digests").alias("low"), F.max("c.chunk_digests").alias("high"))
              .filter("low != high").select("chunk_ids").collect())
    exact = F.array().cast("array<binary>")
    if shared:
        unclear = F.array(*[F.lit(row[0]).cast("long") for row in shared])
        exact = F.when(F.arrays_overlap("chunk_ids", unclear), F.col("chunk_digests")).otherwise(exact)

    order = F.coalesce("row_id", F.lit(-1 << 63))
    rows = with_group_totals(
        recipes.select("row_key", "row_id", "text_sha256", "chunk_ids", exact.alias("exact")),
        ["chunk_ids", "exact"], "row_key",
        {"keep_id": (F.max("row_id"), F.max), "group_size": (F.count("*"), F.sum), "last": (F.max(order), F.max),
         "keep_key": (F.max_by("row_key", order), lambda keys: F.max_by(keys, "last"))})
    return rows.select(
        F.col("row_id").alias(id_col), "keep_id", "group_size",
        (F.col("row_key") == F.col("keep_key")).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text.

    Rows are told apart by id and text, so a text stays where its id also has another one.
    """
    dropped = (exact_duplicates(docs, id_col, text_col).filter(~F.col(id_col).eqNullSafe(F.col("keep_id")))
               .select(F.col(id_col).alias("dropped_id"), F.col("text_sha256").alias("dropped_text")))
    digest = unused_name(docs, "text_digest")
    rows = docs.withColumn(digest, F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"), 256))
    same = (rows[id_col] == dropped["dropped_id"]) & (rows[digest] == dropped["dropped_text"])
    return (rows.join(dropped.hint("shuffle_hash"), same, "left_anti")
            .dropDuplicates([id_col, digest]).drop(digest))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents; of equal texts, the largest doc_id stays."""
    return exact_duplicates(documents(spark, sf_dir))
