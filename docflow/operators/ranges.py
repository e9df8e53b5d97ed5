"""Joining rows to inclusive date ranges without a nested-loop join.

Published dates are stored as text and compared as text, so a range
``[lo, hi]`` (ISO dates) also takes odd texts that fall between by code point.
A join on ``lo <= text <= hi`` alone is a nested loop over both sides. Here
it becomes an equi-join on the year: cutting strings to their first four
characters keeps their order, and among four-digit strings text order is
number order, so a text with a four-digit prefix can only fall in a range
whose years (listed, one row per year) include that prefix. The exact range
test then runs on the matched pairs only. Texts without a four-digit prefix
(rare unparsed dates) are joined with a broadcast of whichever side is
small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.operators.joins import BROADCAST_BYTES, broadcast_if_small

_YEAR = "__year"
_RANGE_YEAR = "__range_year"


def _year_of(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{4}"), F.substring(text, 1, 4))


def range_join(rows: DataFrame, text_col: str, ranges: DataFrame, lo: str = "lo", hi: str = "hi",
               how: str = "inner", max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Rows whose ``text_col`` lies in ``[lo, hi]`` of a range, joined to it.

    ``ranges`` holds ``lo`` and ``hi`` as ``yyyy-MM-dd`` text. ``how`` is
    ``inner`` (one row per row and matching range, with the range's columns)
    or ``left_semi`` (each row in any range once). Null texts match nothing.
    A side is broadcast only when its values take at most ``max_bytes``.
    """
    years = ranges.withColumn(
        _RANGE_YEAR,
        F.explode(F.sequence(F.substring(lo, 1, 4).cast("int"), F.substring(hi, 1, 4).cast("int"))),
    ).withColumn(_RANGE_YEAR, F.lpad(F.col(_RANGE_YEAR).cast("string"), 4, "0"))
    keyed = rows.withColumn(_YEAR, _year_of(F.col(text_col)))
    inside = F.col(text_col).between(F.col(lo), F.col(hi))
    by_year = keyed.filter(F.col(_YEAR).isNotNull()).join(
        broadcast_if_small(years, max_bytes), (F.col(_YEAR) == F.col(_RANGE_YEAR)) & inside, how
    )
    odd = keyed.filter(F.col(_YEAR).isNull() & F.col(text_col).isNotNull())
    small_ranges = broadcast_if_small(ranges, max_bytes)
    if small_ranges is ranges:
        odd = broadcast_if_small(odd, max_bytes)
    odd = odd.join(small_ranges, inside, how)
    cols = [*rows.columns, *([] if how == "left_semi" else ranges.columns)]
    return by_year.select(*cols).unionByName(odd.select(*cols))


def overlap_join(rows: DataFrame, start: str, end: str, ranges: DataFrame, lo: str = "lo", hi: str = "hi",
                 extra: Column | None = None, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Rows whose interval from ``start`` to ``end`` shares a day with a range, joined to it.

    All four are inclusive and compared as text; ``lo`` and ``hi`` are ``yyyy-MM-dd``.
    Both sides are listed under every year they touch and meet in the first
    year they share, which makes this an equi-join too. ``extra`` is a further
    condition. Intervals whose ends have no four-digit year are compared with
    every range, one side broadcast if it is small.
    """
    def years(first: Column, last: Column) -> Column:
        return F.sequence(F.substring(first, 1, 4).cast("int"), F.substring(last, 1, 4).cast("int"))

    first, last = F.least(start, end), F.greatest(start, end)
    overlap = (F.col(start) <= F.col(hi)) & (F.col(end) >= F.col(lo))
    overlap = overlap if extra is None else overlap & extra
    dated = _year_of(F.col(start)).isNotNull() & _year_of(F.col(end)).isNotNull()
    keyed = rows.filter(dated).withColumn(_YEAR, F.explode(years(first, last)))
    by_year = ranges.withColumn(_RANGE_YEAR, F.explode(years(F.col(lo), F.col(hi))))
    met = F.col(_YEAR) == F.greatest(F.substring(first, 1, 4).cast("int"), F.substring(lo, 1, 4).cast("int"))
    joined = keyed.join(broadcast_if_small(by_year, max_bytes), (F.col(_YEAR) == F.col(_RANGE_YEAR)) & met & overlap)
    odd = rows.filter(~dated).join(broadcast_if_small(ranges, max_bytes), overlap)
    cols = [*rows.columns, *ranges.columns]
    return joined.select(*cols).unionByName(odd.select(*cols))
