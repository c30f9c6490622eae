"""Credentials in texts, told from examples by who owns the copies.

A key that many owners publish comes from a manual or a template; one that a single owner
has looks live. Besides the assignments, access keys and hexadecimal keys that their form
gives away, this finds long random tokens without such a form.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import documents, stored, with_group_columns

#: Kinds of credentials in the order in which spans of one start are listed: pattern, the
#: group that holds the secret, and the least length of that group.
KINDS = {
    "assign": (re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Kind of a token that only its randomness gives away.
TOKEN = "token"
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}(?![A-Za-z0-9_-])")
#: Bits per character that a random token has at least.
LEAST_ENTROPY = 3.5

_SPANS = "array<struct<start:long,place:int,label:string,secret:string>>"
_FOUND = f"row_key long, id long, owner string, repository string, spans {_SPANS}"


def _random(token: str) -> bool:
    if token.isalpha() or not any(map(str.isalpha, token)) or not any(map(str.isdigit, token)):
        return False
    return -sum(n / len(token) * math.log2(n / len(token)) for n in Counter(token).values()) >= LEAST_ENTROPY


def spans_of(text: str) -> list[tuple[int, int, str, str]]:
    """Start, place of the kind, ``kind:start:end`` and a digest of the secret, in order."""
    found = [(m.start(), place, m.end(), kind, m[group]) for place, (kind, (pattern, group, least))
             in enumerate(KINDS.items()) for m in pattern.finditer(text) if len(m[group]) >= least]
    # Both lists go by their starts, so one walk tells which tokens lie apart from all spans.
    taken, next_span, reached = sorted((start, end) for start, _, end, _, _ in found), 0, 0
    for m in _TOKEN.finditer(text):
        while next_span < len(taken) and taken[next_span][0] < m.end():
            reached = max(reached, taken[next_span][1])
            next_span += 1
        if reached <= m.start() and _random(m[0]):
            found.append((m.start(), len(KINDS), m.end(), TOKEN, m[0]))
    return [(start, place, f"{kind}:{start}:{end}", hashlib.sha256(secret.encode()).hexdigest()[:32])
            for start, place, end, kind, secret in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key = TaskContext.get().partitionId() << 40
    fields = [("start", pa.int64()), ("place", pa.int32()), ("label", pa.string()), ("secret", pa.string())]
    for batch in batches:
        found = [[dict(zip(("start", "place", "label", "secret"), s)) for s in spans_of(text.as_py() or "")]
                 for text in batch.column(3)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(key, key + len(batch)), pa.int64()), *batch.columns[:3],
             pa.array(found, pa.list_(pa.struct(fields)))], ["row_key", "id", "owner", "repository", "spans"])
        key += len(batch)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str | None = None) -> DataFrame:
    """The credentials of each row of ``docs`` and how widely they are copied.

    Returns ``id_col``; n_assign, n_access and n_hex; base_spans and spans, which list
    ``kind:start:end`` by start and then kind, joined by commas (positions in code points,
    ends exclusive), base_spans without the random tokens; ownership, a label for each of the
    spans, ``specific`` if one owner alone has the secret, else ``copied``; n_repositories, the
    number of repositories with each secret; and n_owner_specific and n_widely_copied, the
    spans by label. Null texts count as empty and
    have none. A null owner counts as one owner. Without ``repository_col`` each text is a
    repository of its own, and rows with equal texts are copies of one. Repeated rows are
    scanned each for itself.
    """
    repository = F.col(repository_col).cast("string") if repository_col else F.md5(F.col(text_col).cast("string"))
    found = stored(docs.select(F.col(id_col).cast("long").alias("id"),
                               F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
                               F.coalesce(repository, F.lit("")).alias("repository"), F.col(text_col).cast("string"))
                   .mapInArrow(_scan, _FOUND), "secrets")
    each = found.select("row_key", "owner", "repository", F.explode("spans").alias("s")).select(
        "row_key", "owner", "repository", "s.*")
    # Counting repositories within owners first leaves at most one row for each owner.
    owned = (each.groupBy("secret", "owner", "repository").agg(F.count("*").alias("n"))
             .groupBy("secret", "owner").agg(F.count("*").alias("n"))
             .groupBy("secret").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories")))
    specific = F.col("n_owners") == 1
    judged = (with_group_columns(each, ["secret"], "row_key", owned)
              .withColumn("specific", specific)
              .groupBy("row_key").agg(
                  F.sort_array(F.collect_list(F.struct(
                      "start", "place", "label", F.when(F.col("specific"), "specific").otherwise("copied").alias("ownership"),
                      "n_repositories"))).alias("all_spans"),
                  F.count_if("specific").alias("n_specific"), F.count("*").alias("n_spans")))

    def listed(spans: str, field: str = "label") -> F.Column:
        return F.coalesce(F.array_join(F.transform(spans, lambda s: s[field]), ","), F.lit(""))

    def count(place: int) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["place"] == place)).cast("long")

    base = found.select("row_key", "id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
                        F.filter("spans", lambda s: s["place"] < len(KINDS)).alias("base"))
    return base.join(judged, "row_key", "left").select(
        F.col("id").alias(id_col), *[f"n_{kind}" for kind in KINDS], listed("base").alias("base_spans"),
        listed("all_spans").alias("spans"), listed("all_spans", "ownership").alias("ownership"),
        F.coalesce(F.transform("all_spans", lambda s: s["n_repositories"]), F.array().cast("array<long>"))
        .alias("n_repositories"), F.coalesce("n_specific", F.lit(0)).alias("n_owner_specific"),
        F.coalesce(F.col("n_spans") - F.col("n_specific"), F.lit(0)).alias("n_widely_copied"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in all documents; a document's source is its owner."""
    return find_secrets(documents(spark, sf_dir)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "ownership",
        "n_owner_specific", "n_widely_copied")
