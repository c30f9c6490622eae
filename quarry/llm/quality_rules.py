"""A ledger of quality rules: each rule is evaluated once and leaves a bit.

The ledger stores the measurements of every text and one bit per failed rule. A policy is a
named set of rules; applying one, or asking what a rule alone would reject, reads the bits
and never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import documents, unused_name

#: ASCII white space; everything else belongs to words.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Each rule fails a text when its condition over the measurements holds. The position of
#: a rule is the position of its bit, so new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "2 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
}
#: Versioned policies: the rules that reject a text.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols"),
    "v2": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "short_words"),
}
WINDOW = 5


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _count_of(characters: str, text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _covered(windows: Column) -> Column:
    """Words in the windows whose hash occurs twice or more in the array of hashes.

    The windows are sorted by hash, which brings equal ones together; the places of these,
    in order, each add the words up to the next place, five at most.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = _bind(placed, lambda p: F.filter(
        p, lambda x, k: x["h"].eqNullSafe(F.get(p, k - 1)["h"]) | x["h"].eqNullSafe(F.get(p, k + 1)["h"])))
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    return _bind(starts, lambda s: F.aggregate(
        F.transform(s, lambda i, k: F.coalesce(F.least(F.get(s, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, n: total + n))


def _repeated_words(words: Column) -> Column:
    def of_hashes(h: Column) -> Column:
        windows = F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, WINDOW)]))
        return _bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
                     .otherwise(_covered(w)))

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measurements of each text and the failure bits of all rules.

    Adds n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words (long) and
    failed_rules (long); columns of these names are replaced. Words are separated by ASCII
    white space. Null counts as an empty text, for which all measurements are 0. Lines
    without a word count neither as lines nor as repeats.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def ledger(t: Column) -> Column:
        words = F.filter(F.split(t, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
        lines = F.filter(F.split(t, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
        return F.struct(
            _bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                            _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
            _bind(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("l"),
            (F.length(t) - _count_of(SPACES, t)).cast("long").alias("word_chars"),
            _count_of(SYMBOLS, t).cast("long").alias("n_symbols"))

    name = unused_name(docs, "measured")
    measured = F.col(name)
    found = docs.withColumn(name, _bind(text, ledger)).withColumns({
        "n_words": measured["w"]["n_words"], "word_chars": measured["word_chars"], "n_symbols": measured["n_symbols"],
        "n_lines": measured["l"]["n_lines"], "n_dup_lines": measured["l"]["n_dup_lines"],
        "n_repeat_words": measured["w"]["n_repeat_words"]}).drop(name)
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return found.withColumn("failed_rules", reduce(Column.bitwiseOR, bits).cast("long"))


def mask(policy: str) -> int:
    """The bits of the rules of a policy."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str, bits: str = "failed_rules") -> Column:
    """Whether a text with these failure bits fails none of the policy's rules."""
    return F.col(bits).bitwiseAND(F.lit(mask(policy))) == 0


def keep_passing(docs: DataFrame, policy: str, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that fail no rule of the policy, with their columns as they are."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return measure(rows).filter(passes(policy)).select("row.*")


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts kept again without it.

    The ledger is first counted by its distinct bits, of which there are few.
    """
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask(policy))).alias("bits")).agg(
        F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).alias("bit"))
                      for rule in POLICIES[policy]])
    return (counts.select("bits", "n", F.explode(rules).alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone")))


def document_quality(spark: SparkSession, sf_dir: str, policy: str = "v1") -> DataFrame:
    """Measurements, failure bits and verdict for every document."""
    return measure(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), (passes("base") & passes(policy)).alias("kept"), "failed_rules")
