"""Language identification by compression.

Each language has a dictionary of sample text. A text belongs to the language whose
dictionary lets zstandard write it in the fewest bytes; where two languages come close, the
answer is marked as rejected.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.tables import documents, fold, with_text_columns

#: Size of one language's dictionary, and of all together when there are many languages.
DICTIONARY_BYTES, ALL_DICTIONARIES_BYTES = 1 << 17, 1 << 25
#: Characters that one training text gives to a dictionary.
SNIPPET_CHARS = 1500
#: A text is compressed in blocks, so that its end is told by the dictionaries as well as its start.
BLOCK_BYTES = 4096
#: The second-best language must need this share of bytes more, else the answer is rejected.
LEAST_MARGIN = 0.01
UNKNOWN = "und"

_BETWEEN_WORDS = re.compile(r"[\W\d_]+")


def plain_words(text: str) -> bytes:
    """The words of a text with single spaces between; layout and figures say little of its language."""
    return _BETWEEN_WORDS.sub(" ", text).strip().lower().encode()


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A dictionary of sample text for each language of ``labelled``.

    Distinct texts are drawn evenly by their hash; how many depends on the size of the
    dictionary only, so what reaches the driver is bounded by ``ALL_DICTIONARIES_BYTES``.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        "lang is not null and text is not null and text != ''")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return {}
    size = min(DICTIONARY_BYTES, ALL_DICTIONARIES_BYTES // len(counts))
    wanted = 4 * (size // SNIPPET_CHARS + 1)
    shares = F.create_map(*[x for lang, n in counts.items() for x in (F.lit(lang), F.lit(min(1.0, wanted / n)))])
    at = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - SNIPPET_CHARS, F.lit(1)))
    drawn = (rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30))
             .select("lang", F.substr("text", (at + 1).cast("int"), F.lit(SNIPPET_CHARS)).alias("snippet")).distinct())
    snippets = defaultdict(list)
    for row in drawn.orderBy(F.xxhash64("snippet"), "lang").toLocalIterator():
        snippets[row["lang"]].append(plain_words(row["snippet"]))
    return {lang: b" ".join(own)[:size] for lang, own in sorted(snippets.items())}


def _predictor(samples: dict[str, bytes]):
    names = list(samples)
    coders = []
    for sample in samples.values():
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=3)
        coders.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False))

    def predict(text: str | None) -> tuple[str, float, bool]:
        if not text or not names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        data = plain_words(text)
        blocks = [data[k:k + BLOCK_BYTES] for k in range(0, len(data), BLOCK_BYTES)]
        sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in coders], float)
        best = int(np.argmin(sizes))
        rest = np.delete(sizes, best)
        margin = (rest.min() - sizes[best]) / sizes[best] if len(rest) else 1.0
        return names[best], float(1 / np.exp(np.maximum(sizes[best] - sizes, -700)).sum()), bool(margin < LEAST_MARGIN)

    return predict


def identify_language(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and rejected in place of any columns so named.

    lang_pred is the language whose dictionary suits the whole text best; on a tie, the first
    in alphabetical order. score, from 0 to 1, falls as other languages come closer, and
    rejected marks narrow margins. A text that is null or has no letter gets ``und``, score 0
    and rejected, as every text does when no language was learnt.
    """

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        predict = _predictor(samples)

        def convert(texts: pa.Array) -> list[pa.Array]:
            found = [predict(text.as_py()) for text in texts]
            return [pa.array([f[k] for f in found], kind)
                    for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]

        return convert

    return with_text_columns(docs, text_col, {
        "lang_pred": T.StringType(), "score": T.DoubleType(), "rejected": T.BooleanType()}, start)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three of four folds of the labelled ones."""
    docs = documents(spark, sf_dir).withColumn("held_out", fold("doc_id", 4) == 2)
    samples = language_samples(docs.filter("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), samples).drop("text")
