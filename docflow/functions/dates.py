"""Date parsing, displayed-date normalisation and month chunking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docflow.functions.text import strip_ws


def parse_iso_date(c: Column) -> Column:
    """A ``yyyy-MM-dd`` calendar date (year 1 or later) after trimming, else null."""
    s = strip_ws(c)
    return F.when(
        s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.substring(s, 1, 4) != "0000"),
        F.try_to_date(s, "yyyy-MM-dd"),
    )


def displayed_date_iso(c: Column) -> Column:
    """ISO form of a ``d/m/yyyy`` displayed date, or null when not a real date.

    Day and month may have one or two digits, the year has four and must be 1
    or later; ``30/02/2019`` and ``00/00/0000`` give null.
    """
    s = strip_ws(c)
    pat = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    iso = F.concat_ws(
        "-",
        F.regexp_extract(s, pat, 3),
        F.lpad(F.regexp_extract(s, pat, 2), 2, "0"),
        F.lpad(F.regexp_extract(s, pat, 1), 2, "0"),
    )
    return F.when(
        s.rlike(pat) & (F.regexp_extract(s, pat, 3) != "0000"),
        F.date_format(F.try_to_date(iso, "yyyy-MM-dd"), "yyyy-MM-dd"),
    )


def published_date(c: Column) -> Column:
    """Normalised publication date: ISO when parsable, else the trimmed text.

    Null or empty input gives null; all-blank input gives the empty string,
    as trimming leaves nothing to parse.
    """
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(
        F.coalesce(displayed_date_iso(c), strip_ws(c))
    )


def month_label(d: Column) -> Column:
    """``yyyy-MM`` label of a date."""
    return F.date_format(d, "yyyy-MM")


def month_span(start: Column, end: Column) -> Column:
    """Months from the month of ``start`` to the month of ``end``."""
    return (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))


def chunk_count(start: Column, end: Column, months: Column) -> Column:
    """Number of ``months``-month chunks from the month of ``start`` to ``end``."""
    return F.floor(month_span(start, end) / months).cast("int") + 1


def chunk_bounds(start: Column, end: Column, months: Column, k: Column) -> tuple[Column, Column]:
    """Inclusive bounds of chunk ``k`` (from 0).

    Chunk ``k`` starts on the first day of the start month plus ``k * months``
    months, raised to ``start``; it ends the day before the next chunk start,
    lowered to ``end``. Chunks are counted from the start month, not aligned to
    calendar quarters or years. Steps longer than the range count as the range,
    which gives the same chunk and can't overflow a date.
    """
    months = F.least(months, month_span(start, end) + 1)
    first = F.trunc(start, "MM")
    lo = F.greatest(F.add_months(first, k * months), start)
    hi = F.least(F.date_sub(F.add_months(first, (k + 1) * months), 1), end)
    return lo, hi
