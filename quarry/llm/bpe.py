"""Byte-pair encoding with an index from each pair of symbols to all its occurrences.

The distinct new words of a batch are laid out in one sequence of symbols. Pairs are then
merged for all words together, lowest rank first, and only the entries of neighbouring
pairs change. A vocabulary file in the JSON format of the ``tokenizers`` library with word
ends (``</w>``) gives ranks and ids.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.tables import documents, with_text_columns

WORD_END = "</w>"
#: Words whose encoding a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 300_000

_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

# Vocabularies are applied with the letters of Unicode 16, while the ``regex`` package also knows
# later ones and Python may not know the small letters of recent capitals.
#: Letters added after Unicode 16, as code points or ranges of them.
_LATER_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
    10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
    3D000-3FC3F"""
#: Small letters of capitals added since Unicode 16.
_RECENT_CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB,
    0xA7DC: 0x019B, **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}

_LATER = "".join("-".join(chr(int(end, 16)) for end in part.split("-")) for part in _LATER_LETTERS.split())
_RECENT = {*map(chr, _RECENT_CAPITALS), *re.findall(f"[{_LATER}]", "".join(map(chr, range(0x40000))))}
#: Signs from the first recent letter on; few texts of most languages have many.
_HIGH = re.compile(f"[{min(_RECENT)}-{chr(0x10FFFF)}]")
_PARTS_WITH_RECENT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}--[{_LATER}]]+|\p{{N}}|[[^\s\p{{L}}\p{{N}}]||[{_LATER}]]+", regex.V1)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class PairEncoder:
    """Encodes texts by a vocabulary; remembers the words that it has met."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        ids = model["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in model["added_tokens"]}
        self.tokens = {i: t for t, i in [*ids.items(), *self.special.items()]}
        letters = _byte_letters()
        self.inner = [ids[x] for x in letters]
        self.final = [ids[x + WORD_END] for x in letters]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        #: Rank and merged symbol by pair; a pair is one number, left symbol * 2**20 + right symbol.
        self.merges = {(ids[a] << 20) + ids[b]: (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.rules = [(pair >> 20, pair & 0xFFFFF, whole) for pair, (_, whole) in self.merges.items()]
        self.pairs = np.array(sorted(self.merges))
        self.ranks = np.array([self.merges[pair][0] for pair in self.pairs.tolist()])
        self.known: dict[str, tuple[bytes, str]] = {}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word, given as its bytes."""
        if not words:
            return []
        inner, final = self.inner, self.final
        symbols: list[int] = []
        bounds = [0]
        for word in words:
            symbols += [inner[b] for b in word]
            symbols[-1] = final[word[-1]]
            symbols.append(-1)
            bounds.append(len(symbols))
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        merges = self.merges

        # The index: for each rank, its pair and where that pair stands.
        flat = np.array(symbols)
        keys = (flat[:-1] << 20) + flat[1:]
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = np.flatnonzero((self.pairs[at] == keys) & (flat[:-1] >= 0) & (flat[1:] >= 0))
        found = found[np.argsort(self.ranks[at[found]], kind="stable")]
        ranks, edges = np.unique(self.ranks[at[found]], return_index=True)
        places = {rank: part.tolist() for rank, part in zip(ranks.tolist(), np.split(found, edges[1:]))}
        active = ranks.tolist()
        while active:
            rank = heapq.heappop(active)
            found = places.pop(rank)
            found.sort()
            left, right, whole = self.rules[rank]
            for k, at in enumerate(found):
                other = after[at]
                if symbols[at] != left or symbols[other] != right:
                    continue
                symbols[at], symbols[other] = whole, -2
                following = after[at] = after[other]
                before[following] = at
                preceding = before[at]
                lower = False
                if (old := symbols[preceding]) >= 0 and (rule := merges.get((old << 20) + whole)):
                    if rule[0] in places:
                        places[rule[0]].append(preceding)
                    else:
                        heapq.heappush(active, rule[0])
                        places[rule[0]] = [preceding]
                    lower = rule[0] < rank
                if (old := symbols[following]) >= 0 and (rule := merges.get((whole << 20) + old)):
                    if rule[0] in places:
                        places[rule[0]].append(at)
                    else:
                        heapq.heappush(active, rule[0])
                        places[rule[0]] = [at]
                    lower |= rule[0] < rank
                if lower and k + 1 < len(found):
                    # A pair of lower rank has come up: it goes first, the rest of these wait.
                    if rank not in places:
                        heapq.heappush(active, rank)
                    places[rank] = places.get(rank, []) + found[k + 1:]
                    break
        return [[s for s in symbols[a:b] if s >= 0] for a, b in zip(bounds, bounds[1:])]

    def learn(self, words: Iterable[str]) -> None:
        """Encode words and remember the outcome."""
        words = list(words)
        tokens = self.tokens
        for word, ids in zip(words, self.merge([w.encode() for w in words])):
            self.known[word] = (struct.pack(f"<{len(ids)}I", *ids), " ".join([tokens[i] for i in ids]))

    def words(self, text: str) -> list[str]:
        """The words of a text, special tokens among them."""
        if self.cut and "<|" in text:
            pieces = self.cut.split(text)
            return [w for k, piece in enumerate(pieces) for w in ([piece] if k % 2 else normal_words(piece))]
        return normal_words(text)

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text, its ids as little-endian 32-bit integers, and the decoded text."""
        known = self.known
        split = [self.words(text) for text in texts]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        if not known:
            # No word looks like a special token: "<|" and "|>" are words of their own.
            known.update({t: (struct.pack("<I", i), t) for t, i in self.special.items()})
        self.learn({w for own in split for w in own}.difference(known))
        for own in split:
            pairs = [known[w] for w in own]
            yield b"".join([ids for ids, _ in pairs]), " ".join([text for _, text in pairs])


def normal_words(text: str) -> list[str]:
    """The words of a text in composed, lower-case letters; runs of other signs are words too."""
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    if not text.isascii() and not _RECENT.isdisjoint(_HIGH.findall(text)):
        return _PARTS_WITH_RECENT.findall(text.translate(_RECENT_CAPITALS))
    return _PARTS.findall(text)


def encode_texts(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with n_tokens, token_ids and decoded_text in place of any columns so named.

    token_ids is binary: each id as a little-endian unsigned 32-bit integer. Tokens are
    those of the ``tokenizers`` library without added special tokens; strings of special
    tokens within a text become those tokens. decoded_text joins the tokens by spaces, as
    a vocabulary without a decoder does. Null counts as an empty text, which has no tokens.
    Every row is encoded by itself: repeated rows and ids give repeated results.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = PairEncoder(shared.value)

        def convert(texts: pa.Array) -> list[pa.Array]:
            ids, decoded = [], []
            for low in range(0, len(texts), 512):
                for own, text in encoder.encode([t or "" for t in texts[low:low + 512].to_pylist()]):
                    ids.append(own)
                    decoded.append(text)
            return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array(decoded, pa.string())]

        return convert

    return with_text_columns(docs, text_col, {
        "n_tokens": T.LongType(), "token_ids": T.BinaryType(), "decoded_text": T.StringType()}, start)


def vocabulary_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, sf_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    return encode_texts(docs, vocabulary_path or vocabulary_file()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))
