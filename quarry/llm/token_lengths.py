"""Exact histogram of encoded document lengths, which answers questions about context limits."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.tables import documents, stored, with_text_columns

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space so long that the pattern can't take it, in characters that it takes for white space.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Lengths whose running sums are computed in one group.
GROUPED_LENGTHS = 1024


def count_tokens(coder: tiktoken.Encoding, text: str) -> int:
    """The length of a text in tokens.

    The pattern takes white space as one piece, less its last character where a word follows.
    Long runs are cut out by that rule and encoded by themselves.
    """
    n = at = 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        n += len(coder.encode_ordinary(text[at:run.start()])) + len(coder._encode_single_piece(text[run.start():end]))
        at = end
    return n + len(coder.encode_ordinary(text[at:]))


def with_length(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with n_tokens, the length of each text in tokens; null counts as empty.

    ``ranks_path`` names a file of byte-pair ranks, one base64 token and its rank a line.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        pairs = (line.split() for line in ranks.value.splitlines() if line)
        coder = tiktoken.Encoding("ranks", pat_str=_SPLIT, special_tokens={},
                                  mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        return lambda texts: [pa.array([count_tokens(coder, t.as_py() or "") for t in texts], pa.int64())]

    return with_text_columns(docs, text_col, {"n_tokens": T.LongType()}, start)


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, with what a context limit of that length means.

    Returns length, n_documents, n_longer (documents beyond it), tokens_longer (all their
    tokens), truncated_total (tokens left when every document is cut to this length) and
    share_fitting (documents of at most this length, as a share). Null lengths are left out;
    an empty table gives no rows.

    Documents are counted by length first, so all later sums run over distinct lengths. The
    counts are stored, so that texts are encoded only once.
    """
    counts = stored(lengths.filter(F.col(length_col).isNotNull())
                    .groupBy(F.col(length_col).cast("long").alias("length"))
                    .agg(F.count("*").alias("n_documents")), "length-counts")
    counts = (counts
              .withColumn("group", F.floor(F.col("length") / GROUPED_LENGTHS))
              .withColumn("tokens", F.col("length") * F.col("n_documents")))
    groups = counts.groupBy("group").agg(F.sum("n_documents").alias("n"), F.sum("tokens").alias("t"))
    # One row for each 1,024 lengths: as few as the longest document is long.
    beyond = Window.orderBy(F.desc("group")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    groups = groups.select(
        "group", F.coalesce(F.sum("n").over(beyond), F.lit(0)).alias("n_beyond"),
        F.coalesce(F.sum("t").over(beyond), F.lit(0)).alias("t_beyond"),
        F.sum("n").over(everything).alias("n_all"), F.sum("t").over(everything).alias("t_all"))
    within = Window.partitionBy("group").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("n_within", F.coalesce(F.sum("n_documents").over(within), F.lit(0)))
            .withColumn("t_within", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(groups, "group")
            .withColumn("n_longer", F.col("n_within") + F.col("n_beyond"))
            .withColumn("tokens_longer", F.col("t_within") + F.col("t_beyond"))
            .select("length", "n_documents", "n_longer", "tokens_longer",
                    (F.col("t_all") - F.col("tokens_longer") + F.col("length") * F.col("n_longer"))
                    .alias("truncated_total"),
                    (1 - F.col("n_longer") / F.col("n_all")).alias("share_fitting")))


def quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least this share of the documents do not exceed."""
    return histogram.filter(F.col("share_fitting") >= share - 1e-12).agg(F.min("length")).first()[0]


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens left when every document is cut to ``limit`` tokens."""
    shorter = F.when(F.col("length") <= limit, F.col("length")).otherwise(limit)
    return histogram.agg(F.sum(shorter * F.col("n_documents"))).first()[0] or 0


def document_length_histogram(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Histogram of the token lengths of all documents."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return length_histogram(with_length(documents(spark, sf_dir).select("text"), path))
