"""Corpus operators against brute force, exact round trips and the tokenizers library, on made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (bpe, components, credentials, exact_dedup, language, mixing, near_dup, page_text,
                        quality_rules, tables, token_lengths, toxicity)

SCHEMA = "doc_id long, text string, source string, lang string, kept string, n_words string, id string, times int"


@pytest.fixture(scope="module")
def texts():
    # Made up: odd texts, exact and near copies, and two long unrelated texts.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    long = " ".join(rng.choices(words, k=300))
    near = long.replace(long.split()[150], "changed", 1)
    return [None, "", " \t\n", "One", "one", "one two", "a b c d e a b c d e", "é😀 & x\nline\nline", long, long, near,
            " ".join(rng.choices(words, k=300)), "<|endoftext|> it's I'LL \x1c ΣΑΣ 123", "x" * 5000, "a a a a a a a a a"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", None, "k", "w", "i", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates(docs, texts):
    for id_bytes in (8, 1):  # short identifiers clash, which the verification must notice
        got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, id_bytes=id_bytes).collect()}
        for i, text in enumerate(texts):
            same = [k for k, t in enumerate(texts) if (t or "") == (text or "")]
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
            assert got[i]["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for t in texts})


def test_exact_duplicates_of_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "b")], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.drop_duplicates(rows).collect())) == [(1, "a"), (2, "c"), (3, "b")]
    kept = exact_dedup.exact_duplicates(rows).filter("kept").collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 2, 3]


def test_chunks_follow_content():
    data = random.Random(1).randbytes(60_000)
    assert exact_dedup.chunk_ends(data)[-1] == len(data) and exact_dedup.chunk_ends(b"") == [0]
    cut = lambda b: {b[x:y] for x, y in zip([0, *exact_dedup.chunk_ends(b)], exact_dedup.chunk_ends(b))}
    assert len(cut(data) & cut(b"moved" + data)) >= len(cut(data)) - 3


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def _check_components(docs, texts, size, percent):
    sets = [_shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    links = [(a, b) for a in root for b in root[:a]
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_dup.near_duplicates(docs, size=size, percent=percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_duplicates(docs, texts):
    _check_components(docs, texts, 3, 90)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates_of_a_large_group(spark, size, percent):
    # Made up: edited copies of a text, many just too different from it but like each other.
    rng = random.Random(percent)
    texts = [[f"w{rng.randrange(500)}" for _ in range(120)]]
    for _ in range(250):
        copy = list(texts[rng.randrange(len(texts))] if rng.random() < 0.3 else texts[0])
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = rng.choice(["new", "other", f"x{rng.random()}"])
        texts.append(copy)
    texts = [" ".join(t) for t in texts]
    rng.shuffle(texts)
    _check_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts, size, percent)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (90, 90)], "a long, b long")
    got = dict(map(tuple, components.components(links).collect()))
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_quality_ledger(docs, texts):
    got = {r["doc_id"]: r for r in quality_rules.measure(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(repeated))
    assert quality_rules.keep_passing(docs, "v1").columns == docs.columns
    alone = {r["rule"]: r["n_failed_alone"] for r in quality_rules.ablations(quality_rules.measure(docs), "base").collect()}
    assert set(alone) == {"few_words", "repeated_windows"}


def test_encoding_equals_the_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(bpe.vocabulary_file())
    for row in bpe.encode_texts(docs, bpe.vocabulary_file()).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert bytes(row["token_ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row["decoded_text"] == library.decode(ids, skip_special_tokens=False)


def test_encoding_of_all_characters_equals_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(bpe.vocabulary_file())
    with open(bpe.vocabulary_file(), encoding="utf-8") as file:
        encoder = bpe.PairEncoder(file.read())
    # Each character between a letter and a digit, but for surrogates and those of private use.
    signs = [chr(c) for c in [*range(0xD800), *range(0xF900, 0x40000)]]
    for low in range(0, len(signs), 20_000):
        texts = [f"a{sign}1" for sign in signs[low:low + 20_000]]
        known = library.encode_batch(texts, add_special_tokens=False)
        assert [t for t, own, (ids, _) in zip(texts, known, encoder.encode(texts))
                if ids != b"".join(i.to_bytes(4, "little") for i in own.ids)] == []


def test_secrets(spark):
    # Made-up credentials: one template key with two owners, one random token of a single owner.
    rows = [(1, "secret = 'abcdefgh1' x", "a"), (2, "é secret: abcdefgh1", "b"), (3, "id q7Zx93kLmP0vTr55YwBn2 end", "a"),
            (4, None, None), (5, "password=short token=" + "0af3" * 8, "c")]
    got = {r["doc_id"]: r for r in credentials.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[1]["spans"] == "assign:0:19" and got[1]["n_widely_copied"] == 1
    assert got[3]["spans"] == "token:3:24" and got[3]["base_spans"] == "" and got[3]["n_owner_specific"] == 1
    assert got[4]["spans"] == "" and got[5]["base_spans"] == "assign:15:53,hex:21:53"


def test_random_tokens_stay_however_many_hold_them(spark):
    # Made-up tokens: of two owners, in 30 copies of one text, in 30 texts of one owner, and a very long one.
    shared, copied, spread = "q7Zx93kLmP0vTr55YwBn2", "Hc4Rt8sWq1Zp6Lm3Xv9Kd", "b2Nf7Jg5Ty0Ue8Io4Pa6S"
    long = "".join(random.Random(3).choices("abcdefghijkmnpqrstuvwxyz23456789", k=300))
    texts = [(shared, "a"), (shared + " ", "b"), *[(copied, "a")] * 30, *[(f"{spread} {k}", "a") for k in range(30)],
             (long, "c")]
    got = credentials.find_secrets(spark.createDataFrame(
        [(k, *row) for k, row in enumerate(texts)], "doc_id long, text string, source string")).collect()
    two_owners = {shared, shared + " "}
    assert {r["doc_id"]: (r["spans"], r["ownership"], r["n_owner_specific"], r["n_widely_copied"]) for r in got} == {
        k: (f"token:0:{300 if text == long else 21}", "copied" if text in two_owners else "specific",
            int(text not in two_owners), int(text in two_owners)) for k, (text, _) in enumerate(texts)}
    assert {tuple(r["n_repositories"]) for r in got if r["doc_id"] > 31} == {(30,), (1,)}


def test_spans_of_a_text_full_of_keys():
    # Made-up credentials next to, within and apart from each other.
    rng = random.Random(9)
    parts = [lambda: "secret=" + rng.choice(["q7Zx93kLmP0vTr55YwBn2", "short", "0af3" * 9]), lambda: "b2Nf7Jg5Ty0Ue8Io4Pa6S",
             lambda: "AKIA" + "A1B2" * 4, lambda: "0af3" * 8, lambda: "word"]
    text = " ".join(rng.choice(parts)() for _ in range(500))
    found = [label.split(":") for _, _, label, _ in credentials.spans_of(text)]
    base = [(int(a), int(b)) for kind, a, b in found if kind != "token"]
    tokens = [(m.start(), m.end()) for m in credentials._TOKEN.finditer(text) if credentials._random(m[0])]
    assert [(int(a), int(b)) for kind, a, b in found if kind == "token"] == [
        (a, b) for a, b in tokens if not any(c < b and a < d for c, d in base)]


def test_mixture_keeps_every_document(docs, texts):
    got = mixing.mixture(docs).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts))) and all(r["places"] for r in got)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r["places"]) for r in got)
    order = sorted((k, place, r["doc_id"]) for r in got for k, place in enumerate(r["places"]))
    assert [r["doc_id"] for r in mixed.collect()] == [doc_id for _, _, doc_id in order]
    small = mixing.mixture(docs, budget=0).collect()
    assert len(small) == len(texts) and not any(r["places"] for r in small)


def test_mixture_keeps_the_largest_of_two_sources_of_nearly_one_size(spark):
    sizes = {"a": 20_110, "b": 20_090, "c": 19_000}  # words, one in each text; a and b differ by 0.1 %
    source = F.when(F.col("id") < sizes["a"], "a").when(F.col("id") < sizes["a"] + sizes["b"], "b").otherwise("c")
    docs = spark.range(sum(sizes.values())).select(F.col("id").alias("doc_id"), F.lit("w").alias("text"),
                                                   source.alias("source"))
    assert mixing.mixture(docs).filter(F.size("places") == 0).count() == 0


def test_frames_are_marked_by_whole_names():
    # Made-up pages.
    texts = lambda page: [text for _, text in page_text.page_blocks(page)]
    assert texts("<div class='content-sidebar-wrap'><article><p class=share-price>a<h2 id='social-impact'>b</h2>"
                 "</article></div>") == ["a", "b"]
    assert texts("<div class='wide sidebar'>no<article>a</article>no</div><p>b") == ["a", "b"]
    assert texts("<article>a<div class='comments'><article>no</article></div></article>"
                 "<nav><article>no</article></nav>") == ["a"]


def test_open_paragraphs_and_compound_names():
    # Made-up pages.
    texts = lambda page: [text for _, text in page_text.page_blocks(page)]
    assert texts("<article><p class=ad>no<p>a</article>") == ["a"]
    assert texts("<article><ul><li class=ad>no<li>a<ul><li>b</ul>c</ul></article>") == ["a", "b", "c"]
    assert texts("<article>a<div class='comment-list'>no</div><div id='comments-section'>no</div><p class='cookie-notice'>no"
                 "<div class='ad-slot'>no</div>b</article>") == ["a", "b"]
    assert texts("<div class=footer>no</div><div class='site-nav'>no</div><div role=complementary>no</div>a") == ["a"]
    assert texts("<div class='has-sidebar'>a</div><div class='main-sidebar-wrap'>b</div><p id='share-price'>c") == ["a", "b", "c"]
    assert texts("<article><header class='entry-header'>a</header><table><tr><td>b<td class=ad>no<td>c<tr><td>d</table></article>"
                 ) == ["a", "b", "c", "d"]


def test_page_text(spark):
    # Made-up pages; the last has no article, and its banner is also on the other one of its kind.
    share = "please subscribe to our weekly letter for more news today"
    rows = [(1, "http://a.example/1", "<nav>Menu</nav><article><h1>T&amp;T</h1><p>one\n two<br>three<p>four"
                                      "<div class='comments'>no</div></article><footer>f</footer>"),
            (2, "http://a.example/2", f"<p>{share}</p><p>first own text</p>"),
            (3, "http://a.example/3", f"<p>{share}</p><script>x='</p>'</script><p>second own text</p>"), (4, None, None)]
    got = {r["page_id"]: r["text"] for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "T&T\none two three\nfour", 2: "first own text", 3: "second own text", 4: ""}


@pytest.mark.parametrize("most_chars", [1, 8_000_000])  # each page in a group of its own, or all in one
def test_page_text_keeps_copies_and_quotes(spark, most_chars):
    # Made-up pages without an article: a banner on all, a copy of the first, and a quote on two of four.
    banner = "please subscribe to our weekly letter for more news today"
    quote = "whoever quotes a whole sentence should not lose it again"
    own = [f"first own text {quote}", f"{quote} second own text", "third own text", "fourth own text"]
    own.append(own[0])
    rows = [(k, f"http://a.example/{k}", f"<p>{banner}</p><p>{text}</p>") for k, text in enumerate(own)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), most_chars=most_chars)
    assert {r["page_id"]: (r["text"], r["n_repeated_words"]) for r in got.collect()} == {
        k: (text, 10) for k, text in enumerate(own)}


@pytest.mark.parametrize("most_chars", [1, 8_000_000])  # each page in a group of its own, or all in one
def test_page_text_drops_unmarked_notices_from_articles(spark, most_chars):
    # Made-up articles: a notice on all but one, also quoted once, a paragraph on two, a copy, and versions of one text.
    notice = "please subscribe to our weekly letter for more news today"
    shared = "whoever quotes a whole sentence should not lose it again"
    own = [" ".join(f"w{k}x{n}" for n in range(20)) for k in range(7)]
    cases = [("a", [own[k], notice], [own[k]]) for k in range(4)]
    cases += [("a", [own[4], shared, notice], [own[4], shared]), ("a", [own[5], shared], [own[5], shared]),
              ("a", [f"{own[6]} {notice} so they say"], [f"{own[6]} {notice} so they say"]), cases[0]]
    cases += [("b", [own[0], f"version {k}"], [own[0], f"version {k}"]) for k in range(6)]
    cases += [("c", [own[k], notice], [own[k], notice]) for k in range(3)]  # too few pages to tell
    rows = [(k, f"http://{host}.example/{k}", f"<article><p>{'<p>'.join(blocks)}</article>")
            for k, (host, blocks, _) in enumerate(cases)]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), most_chars=most_chars)
    assert {r["page_id"]: (r["text"], r["n_repeated_words"]) for r in got.collect()} == {
        k: ("\n".join(text), 10 * (len(blocks) - len(text))) for k, (_, blocks, text) in enumerate(cases)}


def test_passages_against_brute_force():
    # Made up: pages of few different words, so that many passages repeat.
    rng = np.random.default_rng(4)
    for size in (0, 1, 7, 8, 300):
        words, pages = rng.integers(0, 2, size), np.sort(rng.integers(0, 5, size))
        own = [tuple(words[k:k + 8]) if len(set(pages[k:k + 8])) == 1 and k + 8 <= size else k for k in range(size)]
        passages, n_pages = page_text.count_passages(words, pages)
        assert n_pages[passages].tolist() == [len({pages[k] for k in range(size) if own[k] == p}) for p in own]
        begins = n_pages[passages] > 1
        assert page_text.covered(begins).tolist() == [bool(begins[max(0, k - 7):k + 1].any()) for k in range(size)]


def test_only_stored_tables_are_discarded(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/own")
    own, made = spark.read.parquet(f"{tmp_path}/own"), tables.stored(spark.range(3), "test")
    files = made.inputFiles()
    tables.discard(own, made)
    assert own.count() == 3 and not any(os.path.exists(f.removeprefix("file://")) for f in files)


def test_token_lengths_of_long_white_space(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Made up: a word before and after white space of some length, ending in a space or in another sign.
    for size in (9_999, 10_000, 10_001, 200_000):
        texts = [f"one{' ' * size}two", f"one{' ' * size}", f"{' ' * (size - 1)}\n!", f"{chr(0x2003) * size}two"]
        rows = spark.createDataFrame([(t, 1) for t in texts], "text string, n_tokens int")
        lengths = [r["n_tokens"] for r in token_lengths.with_length(rows, ranks).collect()]
        if size < 10_000:
            known = lengths
        assert [n - m for n, m in zip(lengths, known)][:2] == [size - 9_999] * 2
        assert lengths[2] - known[2] == size - 9_999 and lengths[3] > known[3] - 1
    long = spark.createDataFrame([(f"one{' ' * 2_000_000}two",)], "text string")
    assert token_lengths.with_length(long, ranks).first()["n_tokens"] == known[0] + 2_000_000 - 9_999


def test_questions_to_the_histogram(spark):
    lengths = [0, 3, 3, 5, 2000]
    found = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    assert [token_lengths.quantile(found, q) for q in (0.2, 0.5, 0.8, 1)] == [0, 3, 5, 2000]
    assert [token_lengths.truncated_total(found, n) for n in (0, 4, 5000)] == [0, 14 - 4 + 0 + 4, 2011]


def test_length_histogram(spark):
    lengths = [0, 3, 3, 5, 2000, 2000, 5000, None]
    found = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()
    known = lengths[:-1]
    for row in found:
        assert row["truncated_total"] == sum(min(n, row["length"]) for n in known)
        assert row["n_longer"] == sum(n > row["length"] for n in known)
    assert len(found) == len(set(known))


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = language.document_languages(spark, folder).filter("held_out").join(table, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = {r["toxic"]: r["share"] for r in toxicity.document_toxicity(spark, folder).filter("held_out").join(
        labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[1] > 0.75 and found[0] < 0.02


def test_users_columns_stay(spark):
    rows = spark.createDataFrame([(1, "a b", 5, 6), (2, "a b", 5, 6)], "doc_id long, text string, text_digest int, measured int")
    assert [tuple(r) for r in exact_dedup.drop_duplicates(rows).collect()] == [(2, "a b", 5, 6)]
    assert quality_rules.measure(rows).select("text_digest", "measured").distinct().collect() == [(5, 6)]


def test_pipeline_encodes_the_mixture_in_order(spark, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    # Made up: two sources of unlike size, a copy and a text that is too short.
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30)) for _ in range(40)]
    rows = [(k, t, "en", "small" if k < 4 else "large", len(t)) for k, t in enumerate(texts + [texts[0], "short"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = sorted(((r["pass"], r["place"], r["doc_id"], r["n_tokens"]) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()))
    kept = spark.createDataFrame([r for r in rows if r[0] not in (0, 41)], "doc_id long, text string, lang string, source string, n_chars int")
    lengths = {r["doc_id"]: r["n_tokens"] for r in bpe.encode_texts(kept, bpe.vocabulary_file()).collect()}
    want = sorted((k, place, r["doc_id"], lengths[r["doc_id"]]) for r in mixing.mixture(kept).collect()
                  for k, place in enumerate(r["places"]))
    assert got == want and len(got) > len(lengths)


def test_empty_table(spark, docs):
    none = docs.limit(0)
    for found in (exact_dedup.exact_duplicates(none), near_dup.near_duplicates(none), quality_rules.measure(none),
                  credentials.find_secrets(none), mixing.mixture(none), language.identify_language(none, {})):
        assert found.count() == 0
