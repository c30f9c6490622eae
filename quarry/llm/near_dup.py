"""Near-duplicate documents: an exact similarity join on word shingles.

Two sets that are similar enough share tokens among their rarest ones. Each document
publishes a prefix of its tokens, rarest first. A document whose prefix holds frequent
tokens publishes a longer one and in return asks partners to share more of it, so that
frequent tokens alone make no candidates.

The output is one component per document and not all links, which lets large groups be
joined in time that grows with their size: every document is first compared with one
central partner, its star, and only documents of different components are then paired.
Documents around one star are paired by the differences from it that they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.tables import discard, documents, stored, with_group_columns, with_group_totals
from quarry.llm.wordhash import WHITE_SPACE, mix, text_slices

#: Most tokens that a document may ask its partners to share.
MAX_MATCHES = 8
#: Other documents that are expected to hold a token which no count has found to be frequent.
CHANCE_PARTNERS = 0.05
#: Tokens counted together in a task, and frequent tokens sent to all tasks (12 bytes each).
COUNTED_TOKENS, FREQUENT_TOKENS = 1 << 22, 1 << 20
#: Size of the filter that spares tasks the hashing of texts without a candidate.
FILTER_BITS = 1 << 26

_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Turns the order of unsigned numbers into that of signed ones.
_SIGN = np.uint64(1 << 63)
_LAST = pa.struct([("count", pa.int32()), ("token", pa.int64())])


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of ``size`` words.

    A text with fewer words has one shingle of all of them, a text without words none.
    """
    for _, _, words in text_slices(column, WHITE_SPACE):
        hashes, = words.hashes()
        rolled = np.full(max(0, len(hashes) - size + 1), np.uint64(size))
        for k in range(size):
            rolled = mix(rolled * _STEP + hashes[k:k + len(rolled)])
        for low, high in zip(words.first, words.first[1:]):
            if high - low >= size:
                yield np.unique(rolled[low:high - size + 1])
            elif high > low:
                whole = np.full(1, high - low, np.uint64)
                for k in range(low, high):
                    whole = mix(whole * _STEP + hashes[k:k + 1])
                yield whole
            else:
                yield np.empty(0, np.uint64)


def _as_lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate([*arrays, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def frequent_tokens(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of the corpus, sorted, and in how many documents they are.

    Every document is counted. A task passes on what it saw at least twice, so a shingle
    that is rare everywhere may be missed; the counts only order tokens and estimate costs,
    and no result depends on them.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            tokens, n = np.unique(np.concatenate([*held, np.empty(0, np.uint64)]), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(tokens[n > 1].view(np.int64)), pa.array(n[n > 1].astype(np.int64))], ["token", "n"])

        total = 0
        for batch in batches:
            for tokens in shingle_sets(batch.column(0), size):
                held.append(tokens)
                total += len(tokens)
                if total > COUNTED_TOKENS:
                    yield counted()
                    held.clear()
                    total = 0
        yield counted()

    counts = stored(texts.mapInArrow(repeated, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")),
                    "token-counts")
    sizes = counts.groupBy(F.floor(F.log2("n") * 4).alias("level")).agg(F.count("*").alias("k")).collect()
    least, total = 1 << 62, 0
    for level, k in sorted(map(tuple, sizes), reverse=True):
        total += k
        if total > FREQUENT_TOKENS:
            break
        least = level
    found = counts.filter(F.floor(F.log2("n") * 4) >= least).toArrow()
    tokens, n = found["token"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(tokens)
    return tokens[order], np.minimum(n[order], 1 << 30).astype(np.int32)


def prefix(tokens: np.ndarray, counts: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """How many tokens partners must share, and where the tokens of the prefix are, in order.

    ``counts`` estimates the documents that hold each token. A longer prefix costs entries in
    the lists of its tokens; each candidate costs moving and comparing a whole set.
    """
    order = np.argsort(counts, kind="stable")
    required = (percent * len(tokens) + 99) // 100
    most = min(MAX_MATCHES, required)
    shortest = len(tokens) - required + 1
    partners = np.cumsum(counts[order[:shortest + most - 1]] - 1 + CHANCE_PARTNERS)[shortest - 1:]
    asked = np.arange(1, most + 1)
    matches = int(np.argmin(asked + partners + len(tokens) * partners / asked)) + 1
    return matches, order[:shortest + matches - 1]


def _prefixes(rows: DataFrame, size: int, percent: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(frequent_tokens(rows.select("text"), size))

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, n = shared.value
        for batch in batches:
            sizes, keys, central, matches, prefixes, last = [], [], [], [], [], []
            for tokens in shingle_sets(batch.column(1), size):
                counts = np.ones(len(tokens), np.int32)
                if len(frequent) and len(tokens):
                    at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
                    counts = np.where(frequent[at] == tokens, n[at], 1)
                asked, own = prefix(tokens, counts, percent) if len(tokens) else (0, np.empty(0, np.int64))
                last.append({"count": int(counts[own[-1]]), "token": int((tokens[own] ^ _SIGN).view(np.int64)[-1])}
                            if len(own) else None)
                sizes.append(len(tokens))
                keys.append(hashlib.sha256(tokens.tobytes()).digest()[:16])
                central.append(float(np.mean(counts > 1)) if len(tokens) else 0.0)
                matches.append(asked)
                prefixes.append(tokens[own])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(central, pa.float64()), pa.array(matches, pa.int32()), _as_lists(prefixes), pa.array(last, _LAST)],
                ["id", "n", "set_key", "central", "matches", "prefix", "last"])

    published = stored(rows.mapInArrow(publish, "id long, n long, set_key binary, central double, matches int, "
                                                "prefix array<long>, last struct<count:int,token:long>"), "prefixes")
    shared.destroy()
    return published


def _can_link(one: Callable[[str], Column], other: Callable[[str], Column], percent: int) -> Column:
    """Whether two documents can be similar enough, going by their sizes and prefixes.

    Of the two, the one whose prefix ends first shares no token of it that is on no list: the
    other document's prefix would hold it.
    """
    usable = (F.when(one("last") < other("last"), one("usable")).when(one("last") > other("last"), other("usable"))
              .otherwise(F.least(one("usable"), other("usable"))))
    return (100 + percent) * F.least(usable, one("n"), other("n")) >= percent * (one("n") + other("n"))


def _sets_of(rows: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """id and tokens of the rows whose id is among ``ids``, and of a few others.

    Tasks get a bitmap of fixed size with the ids' hashes, so texts need not be joined with
    ids and stay where they are read.
    """
    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    bits = ids.select(slot(ids.columns[0]).alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy()
            wanted = (shared.value[slots >> 6] >> (slots & 63)) & 1 == 1
            batch = batch.filter(pa.array(wanted))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), _as_lists(list(shingle_sets(batch.column(1), size)))], ["id", "tokens"])

    sets = stored(rows.filter("id is not null").select("id", "text", slot("id").alias("slot")).mapInArrow(
        hashed, "id long, tokens array<long>"), "token-sets")
    shared.destroy()
    return sets


def _compare(pairs: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """``pairs`` (a, b) with n_a, united (size of the union) and differ (tokens of just one of both)."""
    sets = _sets_of(rows, pairs.select("a").union(pairs.select("b")), size)
    both = (pairs.join(sets.withColumnsRenamed({"id": "a", "tokens": "tokens_a"}), "a")
            .join(sets.withColumnsRenamed({"id": "b", "tokens": "tokens_b"}), "b"))
    return both.select(
        "a", "b", F.size("tokens_a").alias("n_a"), (F.size("tokens_a") + F.size("tokens_b")).alias("n_both"),
        F.concat(F.array_except("tokens_a", "tokens_b"), F.array_except("tokens_b", "tokens_a")).alias("differ")
    ).select("a", "b", "n_a", F.expr("(n_both + size(differ)) div 2").alias("united"), "differ")


def _similar(percent: int) -> Column:
    return F.size("differ") * 100 <= F.col("united") * (100 - percent)


def _around_stars(stars: DataFrame, percent: int) -> DataFrame:
    """Documents near their star, each by its differences from what is usual around that star.

    With D for a document's number of differences and n for its size, two documents of one
    star that share k differences have n + n' - D - D' + 2k tokens in common, counted twice.
    They are similar when their excesses, (100 + percent) * D - (100 - percent) * n, add up
    to no more than 2 * (100 + percent) * k. ``closest`` is the document with the least excess.
    Differences that most documents of a star have are few; they change sides, so that none
    is shared by most.
    """
    near = stored(stars.filter("differ is not null").select(
        F.col("a").alias("id"), F.col("b").alias("star"), F.col("n_a").alias("n"), "differ"), "differences")
    members = near.groupBy("star").agg(F.count("*").alias("members"))
    counts = near.select("star", F.explode("differ").alias("token")).groupBy("star", "token").agg(F.count("*").alias("k"))
    usual = (with_group_columns(counts, ["star"], "token", members).filter("2 * k > members").groupBy("star").agg(F.collect_list("token").alias("usual")))
    usual = members.join(usual, "star", "left").select(
        "star", F.coalesce("usual", F.array().cast("array<bigint>")).alias("usual"))
    changed = with_group_columns(near, ["star"], "id", usual).select("id", "star", "n", F.concat(
        F.array_except("differ", "usual"), F.array_except("usual", "differ")).alias("differ"))
    excess = (100 + percent) * F.size("differ") - (100 - percent) * F.col("n")
    return stored(with_group_totals(changed.withColumn("excess", excess), ["star"], "id", {
        "closest": (F.min(F.struct("excess", "id")), F.min)}), "differences")


def _parts_can_link(percent: int) -> Column:
    """Whether any document of one part can link with one of another, as in ``_can_link``."""
    usable = (F.when(F.col("latest_a") < F.col("earliest_b"), F.col("most_usable_a"))
              .when(F.col("latest_b") < F.col("earliest_a"), F.col("most_usable_b"))
              .otherwise(F.greatest("most_usable_a", "most_usable_b")))
    return (100 + percent) * F.least(usable, "most_a", "most_b") >= percent * (F.col("least_a") + F.col("least_b"))


def _across(entries: DataFrame, key: list[str], part: list[str], apart: Column, bounds: list[Column] = ()) -> DataFrame:
    """Pairs of entries that are equal in ``key`` and whose parts meet the condition ``apart``.

    Parts are paired before their entries, so the entries of one part never meet each other.
    ``bounds`` are aggregates over a part's entries for use in the condition.
    """
    parts = entries.groupBy(*key, *part).agg(*bounds) if bounds else entries.select(*key, *part).distinct()
    one, other = ([df.withColumnsRenamed({c: f"{c}_{side}" for c in df.columns if c not in key}) for df in (parts, entries)]
                  for side in "ab")
    crossed = one[0].join(other[0], key).filter(apart).select(*key, *[f"{c}_{side}" for c in part for side in "ab"])
    return (crossed.join(one[1], [*key, *[f"{c}_a" for c in part]])
            .join(other[1], [*key, *[f"{c}_b" for c in part]]))


def _beside(around: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents around one star, but in different components, that may be similar.

    The core of a star are the documents that are similar to the closest one by their excess
    alone, and so of one component. The excess of all others is greater than that of the
    closest with its sign changed. This tells how many differences a document shares with any
    partner in the core or outside it, so partners share one among all but the last of
    these, rarest first.
    """
    closest, step = F.col("closest.excess"), 2 * (100 + percent)
    with_core = F.greatest(F.ceil((F.col("excess") + closest) / step), F.lit(1))
    with_other = F.floor((F.col("excess") - closest) / step) + 1
    in_core = (F.col("excess") + closest <= 0) | (F.col("id") == F.col("closest.id"))
    changes = stored(around.join(first.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "star", F.xxhash64("differ").alias("text"), F.coalesce("component", "id").alias("component"),
        in_core.alias("core"), with_core.alias("needed_with_core"), with_other.alias("needed_with_other"),
        F.explode("differ").alias("token")), "differences")
    crossing = changes.groupBy("star", "token").agg(
        F.count("*").alias("k"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low != high")
    own = Window.partitionBy("id", "text")
    ranked = (changes.join(crossing.select("star", "token", "k"), ["star", "token"])
              .withColumn("left", F.count("*").over(own) - F.row_number().over(own.orderBy("k", "token")) + 1))
    # Documents outside the core meet it and each other, by lists of different lengths.
    core_list, other_list = (F.struct(F.lit(of_core).alias("core_list"), F.col(needed).alias("needed"))
                             for of_core, needed in ((True, "needed_with_core"), (False, "needed_with_other")))
    core_own = F.struct(F.lit(True).alias("core_list"), F.col("needed_with_other").alias("needed"))
    lists = F.when(F.col("core"), F.array(core_own)).otherwise(F.array(core_list, other_list))
    listed = (ranked.select("*", F.inline(lists)).filter("left >= needed")
              .select("star", "token", "core_list", "core", "id", "component"))
    return (_across(listed, ["star", "token", "core_list"], ["component", "core"],
                    F.expr("component_a < component_b and core_list = (core_a != core_b)"))
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 3, percent: int = 90) -> DataFrame:
    """The component of similar documents to which each document belongs.

    Two documents link when the Jaccard similarity of their sets of ``size``-word shingles
    is at least ``percent`` %. Returns ``id_col``, n_shingles and component_id, the smallest
    id that can be reached by links, one row per row of ``docs``. Capital ASCII letters count as
    small ones, and words are separated by ASCII white space. A text that is null or has no
    words has no shingles and links with nothing. Rows that share an id are one document
    with the links of all its texts. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    published = _prefixes(rows, size, percent)
    # Texts without shingles stay apart, each under its own id.
    classes = stored(with_group_totals(
        published.select("id", "n", "set_key", F.when(F.col("n") == 0, F.col("id")).otherwise(0).alias("alone"))
        .fillna(0, ["alone"]), ["set_key", "alone"], "id", {"twin": (F.min("id"), F.min)}).select("id", "n", "twin"),
        "classes")
    single = classes.filter("id = twin and n > 0").select("id")

    entries = published.select("id", "prefix").join(single, "id").select("id", F.explode("prefix").alias("token"))
    common = entries.groupBy("token").agg(F.count("*").alias("k")).filter("k > 1").select("token")
    entries = stored(entries.join(common, "token"), "entries")
    about = (published.select("id", "n", "matches", "central", "last", F.size("prefix").alias("published"))
             .join(entries.groupBy("id").agg(F.count("*").alias("listed")), "id")
             .withColumn("usable", F.col("n") - F.col("published") + F.col("listed")).drop("published", "listed"))
    listed, entries = entries, stored(entries.join(about, "id"), "entries")
    discard(listed)

    # Two documents that are similar to a third are at least so similar to each other.
    near_percent = max(0, 2 * percent - 100)
    # The document with most of its tokens in many others leads the list of a token.
    leads = entries.groupBy("token").agg(F.max(F.struct(
        "central", (-F.col("id")).alias("order"), "id", "n", "usable", "last", "matches")).alias("lead"))
    stars = (entries.join(leads, "token").filter("id != lead.id")
             .filter(_can_link(F.col, lambda name: F.col(f"lead.{name}"), near_percent))
             .groupBy("id", F.col("lead.id").alias("star")).agg(
                 F.count("*").alias("k"), F.min(F.least("matches", "lead.matches")).alias("m"))
             .filter("2 * k >= m").groupBy("id").agg(F.max(F.struct("k", -F.col("star"))).alias("best"))
             .select(F.col("id").alias("a"), (-F.col("best.col2")).alias("b")))
    near = F.size("differ") * 100 <= F.col("united") * (100 - near_percent)
    stars = stored(_compare(stored(stars, "links"), rows, size).select(
        "a", "b", "n_a", _similar(percent).alias("similar"), (F.size("differ") / F.col("united")).alias("distance"),
        F.when(near, F.col("differ")).alias("differ")), "links")
    around = _around_stars(stars, percent)
    first = components(stars.filter("similar").select("a", "b").union(
        around.filter("excess + closest.excess <= 0").select("id", "closest.id")))

    beside = _beside(around, first, percent)

    # All the rest share tokens of their prefixes.
    placed = stored(
        entries.select("id", "n", "usable", "last", "matches", "token")
        .join(first.withColumnRenamed("node", "id"), "id", "left")
        .join(stars.select(F.col("a").alias("id"), F.col("b").alias("star"), "distance",
                           F.when(F.col("differ").isNotNull(), F.col("b")).alias("around")), "id", "left")
        .withColumns({"component": F.coalesce("component", "id"), "around": F.coalesce("around", "id")}), "entries")
    apart = (F.col("star_a") == F.col("star_b")) & (
        F.abs(F.col("distance_a") - F.col("distance_b")) > 1 - percent / 100 + 1e-9)
    bounds = [F.min("n").alias("least"), F.max("n").alias("most"), F.max("usable").alias("most_usable"),
              F.min("last").alias("earliest"), F.max("last").alias("latest")]
    rest = (_across(placed, ["token"], ["component", "around"], F.expr("component_a < component_b and around_a != around_b")
                    & _parts_can_link(percent), bounds)
            .filter(_can_link(lambda name: F.col(f"{name}_a"), lambda name: F.col(f"{name}_b"), percent))
            .filter(~F.coalesce(apart, F.lit(False)))
            .groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
            .agg(F.count("*").alias("k"), F.min(F.least("matches_a", "matches_b")).alias("matches"))
            .filter("k >= matches").select("a", "b"))
    more = stored(_compare(stored(rest.union(beside), "links"), rows, size)
                  .filter(_similar(percent)).select("a", "b"), "links")
    final = components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    return classes.select("id", "n", "twin").join(final, F.col("twin") == F.col("node"), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "twin", "id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 3,
                     percent: int = 90) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id."""
    dropped = (near_duplicates(docs, id_col, text_col, size, percent)
               .filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("dropped_id")))
    return docs.join(dropped.hint("shuffle_hash"), docs[id_col] == dropped["dropped_id"], "left_anti")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of near-duplicates among all documents, by three-word shingles at 90 %."""
    return near_duplicates(documents(spark, sf_dir))
