"""Running (prefix) aggregates over a global order without one-task windows.

A window with an ``orderBy`` and no ``partitionBy`` moves the whole table into
one task. Both operators here range-partition the rows on the order instead
(bounds from a sample, so partitions stay balanced however the key values are
spread), reduce each partition to one row, carry those few rows forward in
partition order, and finish with a window partitioned by range partition.
Each task holds one range partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docflow.operators.joins import heavy_keys, salted_join


def _ranged(df: DataFrame, order_cols: list, partitions: int | None, name: str) -> DataFrame:
    """``df`` range-partitioned on ``order_cols`` with its partition id in ``__pid``, staged.

    Staging fixes each row's partition once, so the per-partition summary and
    the per-partition scan see the same assignment.
    """
    from docflow.session import stage

    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return stage(df.repartitionByRange(n, *order_cols).withColumn("__pid", F.spark_partition_id()), name)


def running_max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with smaller ``order_col``.

    ``order_col`` must be a unique key (an arrival sequence). The first row
    gets null.
    """
    ranged = _ranged(df, [order_col], partitions, "running_max")
    per_part = ranged.groupBy("__pid").agg(F.max(value_col).alias("__pmax"))
    carry = per_part.withColumn(
        "__carry",
        F.max("__pmax").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__pid", "__carry")
    inner = Window.partitionBy("__pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("__in", F.max(value_col).over(inner))
    return (
        scanned.join(F.broadcast(carry), "__pid", "left")
        .withColumn(out_col, F.greatest(F.col("__in"), F.col("__carry")))
        .drop("__pid", "__in", "__carry")
    )


def global_row_number(df: DataFrame, order_cols: list, out_col: str, partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``out_col`` giving each row's position in a total order.

    The rows are range-partitioned on ``order_cols`` (which should be unique
    together), numbered within each range partition, and shifted by the row
    count of all earlier partitions. Only the per-partition counts (one row per
    partition) meet in a single task; the rows themselves never do.
    """
    ranged = _ranged(df, order_cols, partitions, "ranked")
    sizes = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.withColumn(
        "__off",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("__pid", "__off")
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__pid").orderBy(*order_cols)))
    return (
        local.join(F.broadcast(offsets), "__pid")
        .withColumn(out_col, (F.col("__off") + F.col("__local")).cast("long"))
        .drop("__pid", "__local", "__off")
    )


def number_within(ordered: DataFrame, key: str, position: str, out_col: str, salts: int | None = None) -> DataFrame:
    """Replace the global ``position`` of each row by its 1-based place among the rows with its ``key``.

    In the global order the rows of a key must follow each other. The place is
    the distance from the key's first row, so a key with very many rows stays
    spread over tasks.
    """
    firsts = ordered.groupBy(key).agg(F.min(position).alias("__first"), F.count(F.lit(1)).alias("__n"))
    hot = heavy_keys(firsts, [key], "__n")
    placed = salted_join(ordered, firsts.drop("__n"), [key], hot, F.col(position), "inner", salts)
    return placed.withColumn(out_col, F.col(position) - F.col("__first") + 1).drop(position, "__first")
