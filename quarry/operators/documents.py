"""Queries over nested documents: field predicates, text search, projection and lookup.

Documents are rows with nested struct columns; a dotted path such as ``account.location``
names a field inside a struct. A missing or null struct makes every field under it null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import search_terms


def field_present(path: str) -> Column:
    """True when the field at ``path`` (and every struct above it) is not null."""
    return F.col(path).isNotNull()


def field_greater(left: str, right: str) -> Column:
    """``left > right`` between two fields of one document; a null on either side matches nothing."""
    return F.col(left) > F.col(right)


def count_matching(df: DataFrame, cond: Column, name: str) -> DataFrame:
    """One row: how many documents satisfy ``cond``."""
    return df.agg(F.count_if(cond).alias(name))


def contains_substring(text_col: str, s: str) -> Column:
    """Case-sensitive substring test; null text never matches."""
    return F.col(text_col).contains(s)


def term_search(text_col: str, include: list[str], exclude: list[str] | None = None) -> Column:
    """Whole-word, case-insensitive search: any include term and no exclude term.

    Terms are maximal runs of Unicode letters, digits and underscores, lower-cased, so
    punctuation next to a word does not matter and a term inside a longer word never
    matches. Null text never matches.
    """
    inc = sorted({t.lower() for t in include})
    if not inc:
        raise ValueError("term_search needs at least one include term")
    exc = sorted({t.lower() for t in (exclude or [])})
    terms = search_terms(text_col)
    hit = F.exists(terms, lambda t: t.isin(inc))
    if exc:
        hit = hit & ~F.exists(terms, lambda t: t.isin(exc))
    return hit


def hashtags(text_col: str) -> Column:
    """The distinct hashtags of a text, lower-cased and without the ``#``; none for a null text."""
    found = F.regexp_extract_all(F.col(text_col), F.lit(r"#([\p{L}\p{Nd}_]+)"), F.lit(1))
    return F.array_distinct(F.transform(found, F.lower))


def equals_and_matches(field: str, value: str, text_col: str, pattern: str) -> Column:
    """``field == value`` exactly and ``pattern`` found anywhere in the text (case-sensitive)."""
    return (F.col(field) == F.lit(value)) & F.col(text_col).rlike(pattern)


def project_paths(df: DataFrame, paths: list[str], keep_id: str | None = "_id") -> DataFrame:
    """Keep the named paths with their nesting, e.g. ``account.friends_count`` stays under
    ``account``; the id column stays unless ``keep_id`` is None."""
    cols = _nested(paths)
    return df.select(*([F.col(keep_id)] if keep_id and keep_id not in {p.partition(".")[0] for p in paths} else []), *cols)


def _nested(paths: list[str], outer: str = "") -> list[Column]:
    """A column for each first part of ``paths``, which lie within the field ``outer``.

    A field asked for whole stays whole, and a null one null.
    """
    parts: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        parts.setdefault(head, []).append(rest)
    cols = []
    for head, rest in parts.items():
        value = F.col(outer + head)
        if "" not in rest:
            value = F.when(value.isNotNull(), F.struct(*_nested(rest, f"{outer}{head}.")))
        cols.append(value.alias(head))
    return cols


def argmax_by(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """The row with the largest non-null ``value_col``, ties to the smallest ``key_col``.

    Planned as a per-task top-1 and one merge of a row per task.
    """
    return (df.filter(F.col(value_col).isNotNull())
            .orderBy(F.col(value_col).desc(), F.col(key_col).asc()).limit(1))
