"""Whitespace handling that follows Unicode rules, as Column expressions.

Spark's ``trim`` removes only blanks (U+0020). Scraped text carries tabs,
newlines, no-break spaces and other Unicode separators, so these helpers use a
Unicode-aware whitespace class instead. The class is Java's Unicode ``\\s``
plus the information separators U+001C..U+001F, which text tools commonly
count as whitespace too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Regex class of whitespace characters (used with the ``(?U)`` flag).
WS = r"[\s\x{1c}-\x{1f}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(c, rf"(?U)^{WS}+|{WS}+$", "")


def collapse_ws(c: Column) -> Column:
    """Replace every run of Unicode whitespace by one blank, then strip."""
    return strip_ws(F.regexp_replace(c, rf"(?U){WS}+", " "))


def is_blank(c: Column) -> Column:
    """True when the value is null or only whitespace."""
    return c.isNull() | (strip_ws(c) == "")


def blank_to_null(c: Column) -> Column:
    """Null for an empty string, the value otherwise."""
    return F.when(c != "", c)


def normalise_title(c: Column) -> Column:
    """Whitespace runs collapsed to one blank; null or all-blank gives null."""
    return blank_to_null(collapse_ws(c))
