"""Main text of web pages, with each site's boilerplate found in a suffix array.

The markup settles most blocks: an article is main text, a menu or footer is not. The words
of a host's pages are then laid out in one sequence and its suffixes sorted, which shows the
passages that other pages repeat. Those that most of the host's pages have are boilerplate:
notices within articles, and menus and the like on pages whose markup marks no article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.wordhash import WHITE_SPACE, mix, text_slices

#: Shortest passage, in words, that counts as repeated; a power of two.
RUN_WORDS = 8
#: Pages of a host whose words are sorted together, in characters of text.
GROUPED_CHARS = 8_000_000
#: Fewest articles of a host that show a block they share to be a notice, not a quote.
NOTICE_PAGES = 5

#: Elements whose content is never text, and those that frame a page.
_RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "template", "svg", "math", "canvas", "object"}
_FRAME = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = set("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
              "h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre section summary table tbody td tfoot th "
              "thead tr ul".split())
#: Elements that end when one of these starts, and those that keep the start from ending them.
_ENDED = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_PARAGRAPH = ({"p"}, {"td", "th", "caption", "li", "dd", "button"})
#: Classes, ids and roles that mark a frame.
_FRAME_NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
                   "consent contentinfo cookie cookies disqus footer header menu modal nav navbar navigation newsletter "
                   "notice popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Words that say only where or how a frame is shown; with them and numbers its name may be compound.
_FRAME_PARTS = set("area bar block body bottom box buttons card container form global inner item left links list main "
                   "outer page panel reply right section site slot thread top unit wrap wrapper".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'<>]|"[^"]*"|'[^']*')*)>"""
                  r"""|<(/?)([a-zA-Z][^\s/>]*)([^<>]*)>|<[!?][^>]*>""", re.DOTALL)


def _marks_frame(name: str) -> bool:
    """True for names such as ``sidebar``, ``comment-list`` and ``site_footer``, not for ``has-sidebar``.

    A frame's word stands first or last, so ``main-sidebar-wrap``, which also holds the text beside
    the sidebar, marks none.
    """
    if name in _FRAME_NAMES:
        return True
    parts = re.split("[-_]+", name)
    return bool(_FRAME_NAMES & {parts[0], parts[-1]}) and all(
        part in _FRAME_NAMES or part in _FRAME_PARTS or part.isdigit() for part in parts)


#: What the markup says of a passage. In a frame that only its name marks, an article counts again.
FRAME, NAMED_FRAME, OPEN, ARTICLE = 0, 1, 2, 3


def page_blocks(page: str) -> list[tuple[int, str]]:
    """The blocks of text of a page in order, each with what the markup says of it."""
    blocks: list[tuple[int, str]] = []
    stack: list[tuple[str, int]] = []
    held: list[str] = []
    role, at = OPEN, 0

    def close() -> None:
        if held:
            if text := " ".join("".join(held).split()):
                blocks.append((role, text))
            held.clear()

    def take(raw: str) -> None:
        if raw and role >= OPEN:
            held.append(html.unescape(raw) if "&" in raw else raw)

    def leave(k: int) -> None:
        """End the k-th open element and all within it."""
        nonlocal role
        if stack[k][1] != role:
            close()
            role = stack[k][1]
        del stack[k:]

    def leave_implied(ended: set[str], kept_by: set[str]) -> None:
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in ended:
                return leave(k)
            if stack[k][0] in kept_by:
                return

    while tag := _TAG.search(page, at):
        take(page[at:tag.start()])
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        if name == "br":
            held.append(" ")
        elif name in _BLOCKS:
            close()
        if tag[1] or tag[4]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    leave(k)
                    break
            continue
        if name in _ENDED:
            leave_implied(*_ENDED[name])
        elif name in _BLOCKS:
            leave_implied(*_PARAGRAPH)
        if name in _RAW:
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in _VOID or (tag[3] or tag[6] or "").endswith("/"):
            continue
        marks = {w for m in _NAMES.finditer(tag[3] or tag[6] or "") for w in m[1].strip("\"'").lower().split()}
        inside = role
        if name in _FRAME and not (name == "header" and role == ARTICLE):
            inside = FRAME
        elif name not in ("html", "body", "article", "main") and any(
                _marks_frame(m) for m in marks if not (role == ARTICLE and m.endswith("header"))):
            # Articles in a frame within an article are comments on it or teasers.
            inside = NAMED_FRAME if role in (NAMED_FRAME, OPEN) else FRAME
        elif name in ("article", "main") and role != FRAME:
            inside = ARTICLE
        if inside != role:
            close()
        stack.append((name, role))
        role = inside
    take(page[at:])
    close()
    return blocks


def count_passages(words: np.ndarray, pages: np.ndarray, run: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The passage of ``run`` words that begins at each word, as a number, and on how many pages each stands.

    ``words`` holds a number for each word of all pages in a row and ``pages`` the page of
    each. Ranks of suffixes by their first word are refined to two, four and more words. Where
    a page ends before the passage does, the passage has a number of its own.
    """
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    step = 1
    while step < run:
        following = -1 - np.arange(len(rank))
        following[:-step] = np.where(pages[step:] == pages[:-step], rank[step:], following[:-step])
        rank = np.unique(rank * (2 * len(rank) + 2) + following + len(rank) + 1, return_inverse=True)[1]
        step *= 2
    suffixes = np.argsort(rank, kind="stable")
    # Equal passages stand in the order of their pages.
    begins = np.diff(rank[suffixes], prepend=-1) != 0
    new_page = begins | (np.diff(pages[suffixes], prepend=-1) != 0)
    return rank, np.add.reduceat(new_page, np.flatnonzero(begins), dtype=np.int64) if len(rank) else rank


def covered(begins: np.ndarray, run: int = RUN_WORDS) -> np.ndarray:
    """Which words lie in a passage of ``run`` words that begins where ``begins`` is true."""
    sums = np.concatenate([np.zeros(run, np.int64), np.cumsum(begins)])
    return sums[run:] > sums[:-run]


def _passage_hashes(words: np.ndarray, run: int = RUN_WORDS) -> np.ndarray:
    """A hash of the passage that begins at each word but the last ``run - 1``; equal for equal words anywhere."""
    size = max(0, len(words) - run + 1)
    found = np.zeros(size, np.uint64)
    for k in range(run):
        found = mix(found * np.uint64(3) + words[k:k + size])
    return found.view(np.int64)


def _block_words(pages: list[tuple[str, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all blocks in a row, and where each block begins, with the end."""
    hashes, bounds = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, words in text_slices(pa.array([text for own in pages for text in own], pa.string()), WHITE_SPACE):
        bounds.append(words.first[1:] + bounds[-1][-1])
        hashes += words.hashes()
    return np.concatenate(hashes), np.concatenate(bounds)


def _page_of_words(pages: list[tuple[str, ...]], first: np.ndarray) -> np.ndarray:
    return np.repeat(np.repeat(np.arange(len(pages)), [len(own) for own in pages]), np.diff(first))


def _parsed(pages: DataFrame) -> DataFrame:
    """The blocks of ``pages`` (id, url, host, html): those of the article, or without one all outside frames."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles, kept = [], []
            for page in batch.column(3):
                blocks = page_blocks(page.as_py() or "")
                article = any(role == ARTICLE for role, _ in blocks)
                articles.append(article)
                kept.append([text for role, text in blocks if role == ARTICLE or not article])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(articles, pa.bool_()), pa.array(kept, pa.list_(pa.string()))],
                ["id", "url", "host", "article", "blocks"])

    return pages.mapInArrow(parse, "id long, url string, host string, article boolean, blocks array<string>")


def _groups(batches: Iterator[pa.RecordBatch], most_chars: int) -> Iterator[tuple[list, list[tuple[str, ...]]]]:
    """Distinct pages of one host and kind each, in groups of bounded size.

    Rows (host, article, page, blocks) come in order, so that copies follow each other.
    """
    site, last, found, size = None, None, [], 0
    for batch in batches:
        for *key, blocks in zip(*(column.to_pylist() for column in batch.columns)):
            if key == last:
                continue
            if found and (key[:2] != site or size > most_chars):
                yield site, found
                found, size = [], 0
            site, last = key[:2], key
            found.append(tuple(blocks))
            size += sum(map(len, blocks))
    if found:
        yield site, found


def _frequent_passages(pages: DataFrame, most_chars: int) -> DataFrame:
    """(host, article, n, passages) of each group of pages: its size, and what more than half of it have.

    A passage that more than half of all pages of a host have is so frequent in at least one group.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (host, article), blocks in _groups(batches, most_chars):
            words, first = _block_words(blocks)
            of_word = _page_of_words(blocks, first)
            passages, n_pages = count_passages(words, of_word)
            hashes = _passage_hashes(words)
            whole = of_word[:len(hashes)] == of_word[len(of_word) - len(hashes):]
            frequent = np.unique(hashes[whole & (2 * n_pages[passages[:len(hashes)]] > len(blocks))])
            yield pa.RecordBatch.from_arrays(
                [pa.array([host], pa.string()), pa.array([article], pa.bool_()), pa.array([len(blocks)], pa.int64()),
                 pa.array([frequent], pa.list_(pa.int64()))], ["host", "article", "n", "passages"])

    order = ["host", "article", "page"]
    texts = _parsed(pages).filter(F.size("blocks") > 0).select("host", "article", F.xxhash64("blocks").alias("page"), "blocks")
    return (texts.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(search, "host string, article boolean, n long, passages array<long>"))


def common_passages(pages: DataFrame, most_chars: int = GROUPED_CHARS) -> DataFrame:
    """(host, article, common): hashes of the passages that more than half of a host's distinct pages have.

    ``pages`` are rows (id, url, host, html); those with an article are compared with each
    other, and so are those without. The suffixes of each group of pages are sorted in one
    task. What is frequent in a group is then counted on all pages of the host.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.intersect1d(_passage_hashes(_block_words([tuple(blocks)])[0]), passages) for blocks, passages
                     in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist())]
            rows = pa.array(np.repeat(np.arange(len(found)), [len(own) for own in found]), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(column.take(rows) for column in batch.columns[:4]),
                 pa.array(np.concatenate([np.empty(0, np.int64), *found]).astype(np.int64))],
                ["host", "article", "n_pages", "page", "passage"])

    site = ["host", "article"]
    least = F.when(F.col("article"), NOTICE_PAGES).otherwise(2)
    groups = stored(_frequent_passages(pages, most_chars), "frequent-passages")
    sizes = groups.groupBy(*site).agg(F.sum("n").alias("n_pages")).filter(F.col("n_pages") >= least)
    # Stored, so that the planner knows how small the lists are and moves no pages to join them.
    sought = stored(groups.select(*site, F.explode("passages").alias("passage")).join(sizes, site)
                    .groupBy(*site, "n_pages").agg(F.collect_set("passage").alias("passages")), "sought-passages")
    found = (_parsed(pages.join(sought.select("host"), "host", "left_semi").select("id", "url", "host", "html"))
             .join(sought, site)
             .select(*site, "n_pages", F.xxhash64("blocks").alias("page"), "blocks", "passages")
             .mapInArrow(find, "host string, article boolean, n_pages long, page long, passage long"))
    return (found.distinct().groupBy(*site, "n_pages", "passage").agg(F.count("*").alias("n"))
            .filter((2 * F.col("n") > F.col("n_pages")) & (F.col("n") >= least))
            .groupBy(*site).agg(F.collect_list("passage").alias("common")))


def _boilerplate(words: np.ndarray, first: np.ndarray, common: list[int], article: bool) -> np.ndarray:
    """Which words of a page, whose blocks begin at ``first``, are boilerplate."""
    begins = np.zeros(len(words), bool)
    hashes = _passage_hashes(words)
    begins[:len(hashes)] = np.isin(hashes, np.array(common, np.int64))
    gone = covered(begins)
    if article:
        # A notice is a block of its own; within other blocks the passage is a quote.
        for a, b in zip(first, first[1:]):
            gone[a:b] = gone[a:b].all()
        # An article that consists mostly of such blocks is one of many versions of a text.
        gone &= 2 * gone.sum() < len(gone)
    return gone


def _texts(pages: DataFrame) -> DataFrame:
    """The text of each page (id, url, article, blocks, common) less its boilerplate, and how many words that is."""
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for article, blocks, common in zip(*(column.to_pylist() for column in batch.columns[2:])):
                n_gone = 0
                if common:
                    words, first = _block_words([tuple(blocks)])
                    gone = _boilerplate(words, first, common, article)
                    n_gone = int(gone.sum())
                    blocks = [" ".join(w for w, g in zip(text.split(" "), gone[a:b]) if not g) if gone[a:b].any() else text
                              for text, a, b in zip(blocks, first, first[1:])]
                texts.append("\n".join(text for text in blocks if text))
                removed.append(n_gone)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                ["id", "url", "text", "n_repeated_words"])

    return pages.mapInArrow(strip, "id long, url string, text string, n_repeated_words long")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
              most_chars: int = GROUPED_CHARS) -> DataFrame:
    """The main text of each page.

    Returns ``id_col``, ``url_col``, text, n_chars and n_repeated_words. Blocks are joined by
    line breaks; white space within a block becomes one space. Null pages count as empty and
    have an empty text. Pages without a URL form one host. Repeated rows give repeated
    results, copies of one page count as one page, and an empty table gives no rows.

    A page's text is its article, or without one what stands outside frames, less the
    passages that more than half of the host's distinct pages of the same kind have. An
    article loses only whole blocks, such as a notice that no markup tells from the text,
    and only if at least ``NOTICE_PAGES`` articles have them and they are less than half of
    it. n_repeated_words counts the words so removed. ``most_chars`` bounds the characters
    that one task compares at a time and changes no result.
    """
    host = F.coalesce(F.regexp_extract(F.lower(F.col(url_col).cast("string")), r"^[a-z]+://([^/?#]*)", 1), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        host.alias("host"), F.col(html_col).cast("string").alias("html"))
    common = stored(common_passages(rows, most_chars), "common-passages")
    # To parse all pages once more takes less than to store their texts.
    found = _texts(_parsed(rows).join(common, ["host", "article"], "left").select("id", "url", "article", "blocks", "common"))
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text",
                        F.length("text").cast("long").alias("n_chars"), "n_repeated_words")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
