"""Spelling variants against a comparison of all words, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from quarry.llm import spelling


def _near(a, b):
    """True if one insertion, deletion or replacement turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1:] or len(a) == len(b) and a[k + 1:] == b[k + 1:])


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 8])
def test_variants(spark, monkeypatch, filter_bytes):
    # With filters of a few bytes nearly every edit passes them, and the join must sort them out.
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)
    rng = random.Random(1)
    words = ["".join(rng.choices("abéz", k=rng.choice([6, 7]))) for _ in range(60)] + ["letters", "lettters", "letterss", "ÀÉlong"]
    texts = [" ".join(rng.choices(words, [60 / (k % 20 + 1) ** 2 for k in range(len(words))], k=200)) for _ in range(12)]
    texts += [None, "", "x" * 5000, "Letters, LETTERS; letters-letters letter", texts[0]]
    found = {r["word"]: r for r in spelling.spelling_variants(
        spark.createDataFrame([(t, 1, "n") for t in texts], "text string, n int, word string"), least_count=3, times=2).collect()}
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 3}
    assert set(found) == set(counts)
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        assert (found[word]["n"], found[word]["n_near"], found[word]["form"]) == (n, len(near), forms[word])
        assert found[word]["form_n"] == counts.get(forms[word])
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word]["root"] == root
    assert any(forms.values())


def test_long_chains_of_forms(spark):
    forms = spark.createDataFrame([(str(k), str(k + 1)) for k in range(9)], "word string, form string")
    assert {r["root"] for r in spelling.roots(forms).collect()} == {"9"}


def test_no_words(spark):
    for texts in ([], [(None,)], [("short",)]):
        assert spelling.spelling_variants(spark.createDataFrame(texts, "text string")).count() == 0
