"""Facts that depend on a global order, without moving all rows into one task."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docflow.session import stage


def with_following(df: DataFrame, key: str, values: dict[str, str]) -> DataFrame:
    """Add columns with values of the row that follows in ascending ``key``.

    ``values`` maps new column names to columns of ``df``. After the last row
    comes the first; a null key sorts last; rows with equal keys follow each
    other in order of the named values. A single row follows itself.

    The keys are cut into ranges of about equal row counts (bounds from a
    quantile sketch of the key column alone). Each range is one window group,
    to which the first row of the next range is lent, so every row moves once.
    """
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.coalesce(F.col(key).cast("double"), F.lit(float("nan")))  # NaN has the last range to itself
    cuts = df.select(number.alias("__key")).approxQuantile("__key", [i / parts for i in range(1, parts)], 0.25 / parts)
    cuts = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    by_range = Bucketizer(splits=cuts, inputCol="__key", outputCol="__range", handleInvalid="keep")
    ranged = by_range.transform(df.withColumn("__key", number)).drop("__key")

    # One row per range: its first key, and the range that precedes it.
    first = by_range.transform(df.select(key, number.alias("__key"))).groupBy("__range").agg(F.min(key).alias("__first")).collect()
    first = sorted((r["__range"], r["__first"]) for r in first)
    lent = F.create_map(*[F.lit(x) for i, (at, _) in enumerate(first) for x in (at, first[i - 1][0])]) if first else None
    heads = F.create_map(*[F.lit(x) for at, value in first if value is not None for x in (at, value)]) if any(v is not None for _, v in first) else None
    if lent is None:
        return df.withColumns({name: F.col(column) for name, column in values.items()})
    is_head = F.col(key).eqNullSafe(heads[F.col("__range")]) if heads is not None else F.lit(True)
    copies = F.when(is_head, F.array(F.struct(F.col("__range").alias("at"), F.lit(False).alias("lent")), F.struct(lent[F.col("__range")].alias("at"), F.lit(True).alias("lent"))))
    copies = copies.otherwise(F.array(F.struct(F.col("__range").alias("at"), F.lit(False).alias("lent"))))
    order = Window.partitionBy("__at").orderBy("__lent", F.col(key).asc_nulls_last(), *values.values())
    return (
        ranged.withColumn("__copy", F.explode(copies))
        .withColumns({"__at": F.col("__copy.at"), "__lent": F.col("__copy.lent")})
        .withColumns({name: F.lead(column).over(order) for name, column in values.items()})
        .where(~F.col("__lent"))
        .drop("__range", "__copy", "__at", "__lent")
    )


def with_running_total(df: DataFrame, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and including each row in ``order``.

    Rows are range-sorted over all tasks; only one subtotal per range meets in
    a single place. The rows are staged once so that ranges can't shift.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage(df.repartitionByRange(parts, *order).withColumn("__part", F.spark_partition_id()), "running_total")
    before, totals = 0, {}
    for row in ranged.groupBy("__part").agg(F.sum(value).alias("total")).orderBy("__part").collect():
        totals[row["__part"]] = before
        before += row["total"] or 0
    if not totals:
        return ranged.withColumn(out, F.col(value)).drop("__part")
    offset = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])[F.col("__part")]
    inside = Window.partitionBy("__part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumn(out, offset + F.sum(value).over(inside)).drop("__part")
