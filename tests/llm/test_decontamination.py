"""Benchmark passages against a search through all texts, on made-up rows."""

import random
import re

from quarry.llm import decontamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination(spark):
    rng = random.Random(2)
    vocabulary = ["the", "of", "Ärger", "ärger", "x1", "日本", *[f"w{k}" for k in range(40)]]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(40)]
    items = [" ".join(texts[k].split()[5:5 + n]) for k, n in enumerate([14, 10, 9, 3, 30, 12, 20, 1])]
    items += [None, "", "the of the of the of the of the of the", "never seen words", items[0], texts[30].upper()]
    texts += [None, "", "!?", "the of " * 200, "(The)" + "-of-the" * 12, f"{items[0]}, {items[1]}... {items[0]}", items[2]]
    rows = [(k, t, "w", 3) for k, t in enumerate(texts)] + [(3, texts[3], "w", 3), (None, texts[0], "w", 3), (5, "another text", "w", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, term string, place int")
    bench = spark.createDataFrame([(k, t, "i") for k, t in enumerate(items)] + [(None, texts[1], "i")], "item_id long, text string, item string")
    windows = {}
    for k, item in enumerate(map(_words, items)):
        for at in range(max(1, len(item) - 9)):
            if item:
                windows.setdefault(tuple(item[at:at + 10]), set()).add(str(k))
    want = []
    for doc_id, text, *_ in rows:
        words, hit, found = _words(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= {*range(at, at + len(window))}
                    found |= owners
        want.append((str(doc_id), len(words), len(hit), sorted(found)))
    got = [(str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"]) for r in decontamination.contamination(docs, bench).collect()]
    assert sorted(got) == sorted(want) and sum(bool(w[2]) for w in want) > 5


def test_near_passages(spark):
    # Made up: the passage word by word, with a word put in between its rare ones, and these far apart.
    phrase = "one two rare four five six seven scarce nine ten"
    texts = [phrase, phrase.replace("five", "five more"), phrase.replace("five", "five" + " more" * 9), "one two four five six seven nine ten " * 3]
    docs = decontamination._keyed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text")
    places, _, _ = decontamination.find_passages(docs, spark.createDataFrame([("a", phrase)], "item string, text string"), slack=2)
    assert sorted((r["doc"]["id"], r["exact"]) for r in places.collect()) == [(0, True), (1, False)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert decontamination.contamination(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in decontamination.contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
