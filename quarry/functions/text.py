"""Column expressions for lines, space-separated tokens and search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A search term: a maximal run of Unicode letters, digits and underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]+"


def lines_of(text: Column | str) -> Column:
    """Array of the lines of a text, cut at each newline; null text gives null.

    An empty text gives one empty line, and a trailing newline gives a trailing empty line.
    """
    return F.split(F.col(text) if isinstance(text, str) else text, "\n", -1)


def space_tokens(line: Column | str) -> Column:
    """Array of the tokens of a line, cut at every single space.

    Nothing is trimmed or case-folded, so doubled, leading or trailing spaces give empty
    tokens, and tabs stay inside tokens.
    """
    return F.split(F.col(line) if isinstance(line, str) else line, " ", -1)


def search_terms(text: Column | str) -> Column:
    """Distinct lower-cased terms (runs of letters, digits and underscores) of a text.

    Terms are cut first and lower-cased after, so a letter whose lower case grows a
    combining mark cannot split a term.
    """
    col = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(col, F.lit(TERM_PATTERN), 0)
    return F.array_distinct(F.transform(runs, lambda t: F.lower(t)))
