"""Passages of benchmark items in training documents, found in a positional inverted index.

The index lists every place in the corpus of each word that the benchmark has. Only the two
rarest words of a passage are looked up: their lists, moved by the words' offsets in the
passage, meet where it may begin. What they find is compared with the document word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import documents, stored

#: Consecutive words of an item that make a passage.
PASSAGE_WORDS = 10

#: No word is empty, so this term marks the end of each document in the index.
END = ""

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def lowered(word: Column) -> Column:
    """The word with small letters for capital ASCII ones."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, _CAPITALS, _CAPITALS.lower()))


def _split(text: Column) -> Column:
    """The words of a text as they are written, between two empty ones."""
    return F.split(F.concat(F.lit("."), F.coalesce(text.cast("string"), F.lit("")), F.lit(".")),
                   r"[\x00-/:-@\[-`{-\x7F]+")


def words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters, digits and all characters beyond ASCII.

    Capital ASCII letters are lowered. Null has no words.
    """
    return F.transform(F.array_remove(_split(text), ""), lowered)


def passages(items: DataFrame, id_col: str, text_col: str, size: int = PASSAGE_WORDS) -> DataFrame:
    """(item, phrase) for each run of ``size`` words of an item; a shorter item is one phrase."""
    runs = _bind(words(F.col(text_col)), lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(1))), lambda k: F.slice(w, k, size))))
    return items.select(F.col(id_col).cast("string").alias("item"), F.explode(runs).alias("phrase")).distinct()


def index_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The stored index: (term, doc, place) for each place, from 1, of one of ``terms`` in a document.

    The term ``END``, if asked for, has one place in each document, the one after its last word.
    """
    each = docs.select("doc", F.posexplode(_split(F.col("text"))).alias("place", "word")).filter("place > 0")
    return stored(each.select(lowered(F.col("word")).alias("term"), "doc", "place").join(terms, "term"), "word-index")


def rarest_terms(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``phrases`` (number, phrase) with ``first`` and ``second``, the rarest words and their offsets.

    A phrase with a word that the corpus lacks occurs nowhere and is left out. The second is
    the first again in a phrase of one word.
    """
    each = phrases.select("number", "phrase", F.posexplode("phrase").alias("offset", "term")).join(counts, "term")
    ranked = each.groupBy("number", "phrase").agg(
        F.sort_array(F.collect_list(F.struct("n", "offset", "term"))).alias("ranked"))
    return ranked.filter(F.size("ranked") == F.size("phrase")).select(
        "number", "phrase", F.col("ranked")[0].alias("first"),
        F.coalesce(F.get("ranked", F.lit(1)), F.col("ranked")[0]).alias("second"))


def look_up(phrases: DataFrame, index: DataFrame, slack: int = 0) -> DataFrame:
    """(number, phrase, doc, start): where the two rarest words of a phrase stand as far apart as in it.

    With ``slack``, the second may stand up to so many words before or after its place, which
    also finds passages with words put in, left out or changed.
    """
    width = 2 * slack + 1
    start = F.col("place") - F.col("first.offset")
    first = phrases.join(index, F.col("first.term") == F.col("term")).select(
        "number", "phrase", "doc", start.alias("start"), F.col("second.term").alias("term"),
        (start + F.col("second.offset")).alias("due"))
    due = F.array(*[F.floor((F.col("due") + k) / width) for k in {-slack, slack}])
    first = first.withColumn("part", F.explode(F.array_distinct(due)))
    return (first.join(index.withColumn("part", F.floor(F.col("place") / width)), ["term", "doc", "part"])
            .filter(F.abs(F.col("place") - F.col("due")) <= slack).select("number", "phrase", "doc", "start").distinct())


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, text); rows that share an id and a text are one document."""
    text = F.col(text_col).cast("string")
    return docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("doc"),
                       text.alias("text"))


def find_passages(docs: DataFrame, items: DataFrame, size: int = PASSAGE_WORDS,
                  slack: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Where passages of ``items`` (item, text) occur in ``docs`` (doc, text).

    Returns three tables: (doc, start, length, number, exact), the places at which passage
    ``number`` stands word by word (exact) or, with ``slack``, its two rarest words stand about
    as far apart as in it; (number, item), the items that have each passage; and the index.
    """
    phrases = stored(passages(items, "item", "text", size).groupBy("phrase").agg(F.collect_list("item").alias("items"))
                     .withColumn("number", F.monotonically_increasing_id()), "passages")
    end = docs.sparkSession.range(1).select(F.lit(END).alias("term"))
    terms = stored(phrases.select(F.explode("phrase").alias("term")).distinct().union(end), "passage-terms")
    index = index_terms(docs, terms)
    counts = index.groupBy("term").agg(F.count("*").alias("n"))
    ranked = stored(rarest_terms(phrases.select("number", "phrase"), counts), "ranked-passages")
    rarest = ranked.select(F.explode(F.array("first.term", "second.term")).alias("term")).distinct()
    near = stored(look_up(ranked, index.join(rarest, "term"), slack), "passage-places")
    # All places of a document are compared with its words at once.
    length = F.size("phrase")
    grouped = near.groupBy("doc").agg(F.collect_list(F.struct("start", length.alias("length"), "number", "phrase"))
                                      .alias("places"))
    compared = docs.join(grouped, "doc").select("doc", F.explode(_bind(
        words(F.col("text")), lambda w: F.transform("places", lambda p: F.struct(
            p["start"].alias("start"), p["length"].alias("length"), p["number"].alias("number"),
            ((p["start"] > 0) & (F.slice(w, F.greatest(p["start"], F.lit(1)), p["length"]) == p["phrase"]))
            .alias("exact"))))).alias("p")).select("doc", "p.*").distinct()
    return (compared if slack else compared.filter("exact"),
            phrases.select("number", F.explode("items").alias("item")), index)


def _covered(places: Column) -> Column:
    """How many words lie in at least one of the places (start, length), sorted by start."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(places, start, lambda so_far, p: F.struct(
        F.greatest(so_far["end"], p["start"] + p["length"]).alias("end"),
        (so_far["n"] + F.greatest(p["start"] + p["length"] - F.greatest(so_far["end"], p["start"]), F.lit(0))).alias("n")),
        lambda found: found["n"])


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", size: int = PASSAGE_WORDS) -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns ``id_col``; n_words; n_hit, its words that lie in a passage of ``size`` words which
    an item has too (all words of an item of fewer); and items, the sorted ids of these items
    as strings. Null texts have no words, and items without words or id are never found.
    Repeated rows give repeated results. Empty tables give no rows or no hits.
    """
    keyed = _keyed(docs, id_col, text_col)
    known = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    places, owners, index = find_passages(keyed, known.filter("item IS NOT NULL"), size)
    places = stored(places, "passages-found")
    hits = places.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("places"))
    found = (places.select("doc", "number").distinct().join(owners, "number").select("doc", "item").distinct()
             .groupBy("doc").agg(F.sort_array(F.collect_list("item")).alias("items")))
    return (index.filter(F.col("term") == END).select("doc", (F.col("place") - 1).cast("long").alias("n_words"))
            .join(hits.join(found, "doc").select("doc", _covered(F.col("places")).cast("long").alias("n_hit"), "items"),
                  "doc", "left")
            .select(F.col("doc.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    found = contamination(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
