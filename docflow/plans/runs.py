"""Requested runs: argument validation, date chunking and the search plan.

Run arguments arrive as typed text. Each run is validated on its own (a bad
run is reported with a reason, never stops the others), valid runs are cut
into contiguous month chunks, and each chunk is searched once per body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.functions.dates import chunk_bounds, chunk_count, month_label, parse_iso_date
from docflow.functions.text import strip_ws
from docflow.functions.urls import search_url
from docflow.operators.joins import broadcast_if_small

#: Words that switch a flag on (compared case-insensitively).
TRUE_WORDS = ("true", "1", "yes", "on")

#: Keyword standing for "every body" in the search plan join.
_ALL = "\u0000all"


def validate_runs(requests: DataFrame) -> DataFrame:
    """Typed arguments of every requested run, with the first rejection reason.

    Reasons in order: ``missing_date`` (a date null or empty), ``bad_date``
    (not an exact ISO calendar date), ``reversed_range`` (start after end),
    ``bad_months`` (months not a positive integer).
    """
    start_txt, end_txt = strip_ws(F.col("start_date")), strip_ws(F.col("end_date"))
    months_txt = strip_ws(F.col("partition_months"))
    start, end = parse_iso_date(F.col("start_date")), parse_iso_date(F.col("end_date"))
    months = F.when(months_txt.rlike(r"^[+-]?[0-9]+$"), months_txt.try_cast("int"))
    reason = (
        F.when(start_txt.isNull() | end_txt.isNull() | (start_txt == "") | (end_txt == ""), F.lit("missing_date"))
        .when(start.isNull() | end.isNull(), F.lit("bad_date"))
        .when(start > end, F.lit("reversed_range"))
        .when(months.isNull() | (months < 1), F.lit("bad_months"))
    )
    refresh = F.coalesce(F.lower(strip_ws(F.col("refresh_existing"))).isin(*TRUE_WORDS), F.lit(False))
    return requests.select(
        "run_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        start.alias("start_date"),
        end.alias("end_date"),
        months.alias("months"),
        refresh.alias("refresh"),
        strip_ws(F.col("body_filter")).alias("body_filter"),
    )


def partitions(validated: DataFrame) -> DataFrame:
    """Contiguous inclusive chunks of ``months`` months for every valid run."""
    v = validated.filter("valid").withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), chunk_count(F.col("start_date"), F.col("end_date"), F.col("months")) - 1))
    )
    lo, hi = chunk_bounds(F.col("start_date"), F.col("end_date"), F.col("months"), F.col("chunk_no"))
    return v.select(
        "run_id",
        F.col("chunk_no").cast("int").alias("chunk_no"),
        lo.alias("partition_start"),
        hi.alias("partition_end"),
        month_label(lo).alias("partition_date"),
        "body_filter",
        "refresh",
    )


def with_bodies(runs: DataFrame, bodies: DataFrame) -> DataFrame:
    """A row of ``runs`` for each body it selects, with ``body`` and ``site_code``.

    A run's ``body_filter`` (comma-separated names, trimmed) selects bodies by
    exact name; null or empty selects all. The body dimension is joined by
    key: named bodies under their name, and every body under one extra key
    that unfiltered runs ask for.
    """
    wanted = runs.withColumn(
        "want",
        F.explode(
            F.when(F.col("body_filter").isNull() | (F.col("body_filter") == ""), F.array(F.lit(_ALL)))
            .otherwise(F.array_distinct(F.transform(F.split("body_filter", ","), lambda x: strip_ws(x))))
        ),
    )
    dim = bodies.select(F.col("body").alias("want"), "body", "site_code").unionByName(
        bodies.select(F.lit(_ALL).alias("want"), "body", "site_code")
    )
    return wanted.join(broadcast_if_small(dim), "want").drop("want")


def plan_searches(requests: DataFrame, bodies: DataFrame) -> DataFrame:
    """One search per (valid run, chunk, body) with its search URL."""
    planned = with_bodies(partitions(validate_runs(requests)), bodies)
    return planned.select(
        "run_id",
        "partition_date",
        F.date_format("partition_start", "yyyy-MM-dd").alias("partition_start"),
        F.date_format("partition_end", "yyyy-MM-dd").alias("partition_end"),
        "body",
        search_url(F.col("partition_start"), F.col("partition_end"), F.col("site_code")).alias("search_url"),
    )


def rejections(requests: DataFrame) -> DataFrame:
    """Runs per rejection reason (null for valid runs) and their chunk volume."""
    v = validate_runs(requests)
    chunks = F.when(F.col("valid"), chunk_count(F.col("start_date"), F.col("end_date"), F.col("months"))).otherwise(0)
    return v.groupBy("reason").agg(
        F.count(F.lit(1)).alias("runs"), F.sum(chunks).cast("long").alias("chunks")
    )
