"""Unicode-aware text helpers.

Spark's ``trim`` removes only spaces and Java's ``\\s`` is ASCII, while the
collected texts carry NBSP, ideographic spaces and newlines.  ``WS`` spells
out every character Python's ``str.isspace`` accepts; the same class works in
Java regexes and in RE2 (DuckDB).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: ASCII controls, space, NEL, NBSP, OGHAM space mark,
# U+2000..U+200A, line/paragraph separators, narrow NBSP, medium math space,
# ideographic space.
WS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
NON_WS = "[^" + WS[1:]

# Full-width digits and their ASCII values.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def blank(c: Column) -> Column:
    """True when ``c`` is NULL or holds only Unicode whitespace."""
    return c.isNull() | c.rlike("^" + WS + "*$")


def strip_ws(c: Column) -> Column:
    """``c`` with leading and trailing Unicode whitespace removed."""
    return F.regexp_replace(c, "^" + WS + "+|" + WS + "+$", "")


def ws_tokens(c: Column) -> Column:
    """Array of the whitespace-separated tokens of ``c`` (empty for NULL)."""
    return F.coalesce(F.regexp_extract_all(c, F.lit("(" + NON_WS + "+)"), 1), F.array().cast("array<string>"))


def ascii_digits(c: Column) -> Column:
    """``c`` with full-width digits mapped to ASCII."""
    return F.translate(c, FULLWIDTH_DIGITS, ASCII_DIGITS)
