"""Joins that stay balanced when one key holds a large share of the rows.

A fetch stream is dominated by a few identities fetched over and over; one
may hold a third of all rows. A plain shuffle join sends all rows of such a
key to one task. :func:`salted_join` finds the heaviest keys with their
share of the rows (so the list it broadcasts has a proven size), spreads their rows over
``salts`` sub-keys on the large side, and copies only those keys' rows on the
small side once per sub-key. All other keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

_SALT = "__salt"
_HOT = "__hot"


def heavy_keys(counts: DataFrame, keys: list[str], count_col: str, share: float = 1 / 512) -> DataFrame:
    """The keys that hold at least ``share`` of all rows, so at most ``1 / share`` keys.

    ``counts`` is a per-key count that already exists (for example from a
    partial aggregation), so finding the hot keys needs no extra pass over the
    large side. The result is small by construction and safe to broadcast.
    """
    total = counts.agg(F.sum(count_col).alias("__total"))  # one row
    return counts.crossJoin(F.broadcast(total)).where(F.col(count_col) >= F.col("__total") * F.lit(share)).select(*keys)


def default_salts(big: DataFrame) -> int:
    """Sub-keys per hot key: the session's shuffle partition count, at least 8."""
    try:
        n = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 200
    return max(8, n)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    hot: DataFrame,
    spread_by: Column,
    how: str = "left",
    salts: int | None = None,
) -> DataFrame:
    """Join ``big`` to ``small`` (unique on ``keys``) with hot keys salted.

    ``hot`` lists the heavy keys (bounded, broadcast). ``spread_by`` is a
    column of ``big`` that varies within a key (a sequence number), used to
    pick the sub-key. ``how`` is ``inner`` or ``left``.
    """
    salts = salts or default_salts(big)
    flags = F.broadcast(hot.select(*keys).distinct().withColumn(_HOT, F.lit(True)))
    big_s = big.join(flags, keys, "left").withColumn(
        _SALT, F.when(F.col(_HOT), F.pmod(F.xxhash64(spread_by), F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop(_HOT)
    small_s = small.join(flags, keys, "left").withColumn(
        _SALT,
        F.explode(F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop(_HOT)
    return big_s.join(small_s, [*keys, _SALT], how).drop(_SALT)


#: Most bytes that are broadcast: the rows pass through the driver and stay on every executor.
BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when the values of ``df`` take at most ``max_bytes``, else ``df``.

    The size is summed where the rows lie: every task reports one number. A
    table that grows past the bound is joined by a shuffle instead of
    flooding the executors.
    """
    row_bytes = F.lit(16 * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes = row_bytes + F.coalesce(F.octet_length(field.name), F.lit(0))
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def keep_keys(big: DataFrame, keys: DataFrame, on: list[str], max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Rows of ``big`` whose ``on`` columns occur in ``keys``.

    ``big`` carries large values (document bytes) and ``keys`` names the few
    rows a job needs. When the keys take at most ``max_bytes`` they are
    broadcast and the filter runs inside the scan tasks of ``big``, so only
    the wanted rows ever reach a shuffle; beyond that it is a shuffle
    semi-join.
    """
    return big.join(broadcast_if_small(keys.select(*on), max_bytes), on, "left_semi")
