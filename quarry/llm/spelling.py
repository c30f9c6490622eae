"""Spelling variants: words that differ by one letter, grouped under the most frequent one.

Every edit of a word by one letter is tried against Bloom filters of the vocabulary, which
are small enough to broadcast. Only the edits that pass are joined with the vocabulary, which
removes those that passed by chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.wordhash import mix

#: Letters of words after ASCII capitals are lowered.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint32)
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000
#: Bits of the filters for each word, and their bytes in all. Beyond that size more edits
#: pass by chance and go to the join, which keeps the result the same.
WORD_BITS = 16
FILTER_BYTES = 128 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
#: A random number for each letter.
_VALUES = mix(np.arange(1, 0x101, dtype=np.uint64) * np.uint64(_BASE))
#: Words whose edits are hashed at once.
_SLICE = 20_000


def _count(least_length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    # A run of fewer letters matches nowhere, a longer one matches whole.
    word = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def done() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                               ["word", "n"])
            counts.clear()
            return found

        for batch in batches:
            for text in batch.column(0):
                # Bytes are lowered by ASCII rules.
                counts.update(word.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield done()
        yield done()

    return count


def vocabulary(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) for each word of at least this length and number of occurrences.

    Words are longest runs of ASCII and Latin-1 letters (U+00C0 to U+00FF); only ASCII
    capitals are lowered. Null texts have none.
    """
    return (docs.select(F.col(text_col).cast("string")).mapInArrow(_count(least_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of words of one length: their places in the column and their code points, a row each."""
    lengths = np.array([len(w) for w in words.to_pylist()], np.int64)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for at in range(0, len(places), _SLICE):
            chosen = places[at:at + _SLICE]
            text = "".join(words.take(pa.array(chosen)).to_pylist())
            yield chosen, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, length)


def _powers(size: int) -> np.ndarray:
    return np.array([pow(_BASE, k, 1 << 64) for k in range(size)], np.uint64)


def _sums(letters: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, ... letters of each word, before mixing."""
    sums = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    np.cumsum(_VALUES[letters] * _powers(letters.shape[1]), axis=1, out=sums[:, 1:])
    return sums


class Filters:
    """Blocked Bloom filters, one for each word length: a word sets four bits of one 64-bit block."""

    def __init__(self, n_words: dict[int, int]):
        bits = min(WORD_BITS, FILTER_BYTES * 8 / max(1, sum(n_words.values())))
        self.sizes = {length: int(n * bits / 64) + 1 for length, n in n_words.items()}
        self.starts = dict(zip(self.sizes, np.cumsum([0, *self.sizes.values()]).tolist()))
        self.blocks = np.zeros(sum(self.sizes.values()), np.uint64)

    def place(self, length: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word of a length, given its unmixed hash, and the bits it sets there."""
        h = mix(sums)
        block = ((h >> np.uint64(32)) * np.uint64(self.sizes[length]) >> np.uint64(32)) + np.uint64(self.starts[length])
        bits = np.zeros_like(h)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << (h >> np.uint64(shift) & np.uint64(63))
        return block.astype(np.int64), bits

    def may_hold(self, length: int, sums: np.ndarray) -> np.ndarray:
        if length not in self.sizes:
            return np.zeros(sums.shape, bool)
        block, bits = self.place(length, sums)
        return self.blocks[block] & bits == bits


def build_filters(words: DataFrame) -> Filters:
    """Filters that hold every word of the column ``word``.

    Tasks find the block and bits of their words, Spark joins the bits of each block, and the
    driver receives the blocks, at most ``FILTER_BYTES`` of them.
    """
    filters = Filters({r[0]: r[1] for r in words.groupBy(F.length("word")).agg(F.count("*")).collect()})

    def bits_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0)):
                block, bits = filters.place(letters.shape[1], _sums(letters)[:, -1])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    found = words.select("word").mapInArrow(bits_of, "block long, bits long").groupBy("block").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return filters


def possible_neighbours(words: DataFrame, filters: Filters) -> DataFrame:
    """(word, other): edits of each word by one letter that pass the filters.

    Only deletions and replacements by a later letter are tried, since the other word of a
    pair finds the rest. Each edit is tried once.
    """
    shared = words.sparkSession.sparkContext.broadcast(filters)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for places, letters in _by_length(batch.column(0)):
                words = batch.column(0).take(pa.array(places)).to_pylist()
                length, sums, powers = letters.shape[1], _sums(letters), _powers(letters.shape[1])
                own, other = [], []
                for k in range(length):
                    shorter = sums[:, k] + (sums[:, -1] - sums[:, k + 1]) * _INVERSE
                    # Any letter of a row of equal ones leaves the same word.
                    first = letters[:, k] != letters[:, k - 1] if k else np.ones(len(letters), bool)
                    for w in np.flatnonzero(first & known.may_hold(length - 1, shorter)):
                        own.append(words[w])
                        other.append(words[w][:k] + words[w][k + 1:])
                    change = (_VALUES[LETTERS][None, :] - _VALUES[letters[:, k]][:, None]) * powers[k]
                    row, letter = np.nonzero(LETTERS[None, :] > letters[:, k][:, None])
                    held = known.may_hold(length, sums[row, -1] + change[row, letter])
                    for w, a in zip(row[held], letter[held]):
                        own.append(words[w])
                        other.append(words[w][:k] + chr(LETTERS[a]) + words[w][k + 1:])
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.string()), pa.array(other, pa.string())],
                                                 ["word", "other"])

    return words.select("word").mapInArrow(probe, "word string, other string")


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for each two words that differ by one inserted, deleted or replaced letter, both ways."""
    possible = possible_neighbours(words, build_filters(words))
    pairs = stored(possible.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
                   .join(words, "word"), "near-words")
    return pairs.select("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")).union(
        pairs.select("other", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last of the forms that lead on from each word of ``forms`` (word, form).

    Every round follows twice as many forms as the one before.
    """
    reached = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not reached.filter("moved").isEmpty():
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached = stored(reached.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
    return reached.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 6, least_count: int = 5,
                      times: int = 5) -> DataFrame:
    """Each word of the vocabulary with the word it is a variant of.

    A word's form is the most frequent word that differs from it by one letter (the first in
    code-point order among equals), if that occurs at least ``times`` as often, and its root
    the last of the forms that lead on from it, or the word itself. Returns word, form, root,
    n (occurrences), n_near (words that differ by one letter) and form_n. Documents that
    repeat count each time. An empty table, or one without such words, gives no rows.
    """
    words = stored(vocabulary(docs, text_col, least_length, least_count), "vocabulary")
    near = neighbours(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    formed = F.when(-F.col("best.n") >= times * F.col("n"), F.col("best"))
    found = stored(words.join(near, "word", "left").select(
        "word", formed["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-formed["n"]).alias("form_n")), "word-forms")
    return found.join(roots(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
