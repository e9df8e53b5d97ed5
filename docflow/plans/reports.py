"""Run reports that combine several plans into one summary row or table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.operators.ranges import range_join
from docflow.plans import crawl
from docflow.plans.commit import transform_batch
from docflow.plans.landing import LandPlan
from docflow.plans.run_counts import SEARCH, valid_runs
from docflow.session import stage
from docflow.sources.store import Store

#: Counts that a run reports: of its landing, then of its transform.
REPORTED = ("landed", "unchanged", "ingest_failed", "known", "found", "succeeded", "skipped", "transform_failed")


def repeat_rates(fetches: DataFrame, plan: LandPlan) -> DataFrame:
    """Per body: fetches, landed, unchanged, failed and the unchanged share."""
    j = plan.outcomes.join(fetches.select("fetch_seq", "body"), "fetch_seq")
    s = F.col("status")
    return j.groupBy("body").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(s == "landed").alias("landed"),
        F.count_if(s == "unchanged").alias("unchanged"),
        F.count_if(s == "failed").alias("failed"),
    ).withColumn("unchanged_share", F.col("unchanged") / F.col("fetches"))


def _metric(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(value.cast("long").alias("value")).select(F.lit(name).alias("metric"), "value")


def ingest_summary(pages: DataFrame, landing: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row: expected, found, succeeded, landed, unchanged, failed, skipped.

    ``outcomes`` are those of the landing run, ``landing`` the rows landed before it.

    Each count is a one-row aggregate of its own plan; the rows are stacked
    and folded into columns by one more aggregate (no cross join).
    """
    parsed_ok = stage(crawl.parsed(crawl.ok_pages(pages)), "parsed_result_pages")
    recs = crawl.records(parsed_ok)
    s = F.col("status")
    parts = [
        _metric(crawl.expected_from_parsed(parsed_ok), "expected", F.sum("expected")),
        _metric(recs, "found", F.count(F.lit(1))),
        _metric(recs, "failed_records", F.count_if(s == "failed")),
        _metric(pages, "failed_pages", F.count_if(F.col("status_code") != 200)),
        _metric(crawl.skip_from_records(recs, landing), "skipped", F.count_if(F.col("action") == "skip")),
        _metric(outcomes, "landed", F.count_if(s == "landed")),
        _metric(outcomes, "unchanged", F.count_if(s == "unchanged")),
        _metric(outcomes, "failed_fetches", F.count_if(s == "failed")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)

    def m(name):
        return F.max(F.when(F.col("metric") == name, F.col("value")))

    return stacked.agg(
        m("expected").alias("expected"),
        F.coalesce(m("found"), F.lit(0)).alias("found"),
        (F.coalesce(m("landed"), F.lit(0)) + F.coalesce(m("unchanged"), F.lit(0))).alias("succeeded"),
        F.coalesce(m("landed"), F.lit(0)).alias("landed"),
        F.coalesce(m("unchanged"), F.lit(0)).alias("unchanged"),
        (
            F.coalesce(m("failed_fetches"), F.lit(0)) + F.coalesce(m("failed_records"), F.lit(0))
            + F.coalesce(m("failed_pages"), F.lit(0))
        ).alias("failed"),
        F.coalesce(m("skipped"), F.lit(0)).alias("skipped"),
    )


def run_report(store: Store, runs: DataFrame, fetches: DataFrame, asked: DataFrame, landed: DataFrame, batch_id: int = 1) -> DataFrame:
    """Transform the requested ranges after a landing batch and report per run.

    ``runs`` are validated run requests, ``asked`` the searches each valid one
    covers, ``landed`` the outcomes of the landing batch already committed to
    ``store``. Versions published in any valid range are transformed once, as
    batch ``batch_id``; each run then reports the landing outcomes of the
    fetches it asked for (``known`` ones weren't taken) and the transform
    outcomes inside its range.
    """
    ranges = valid_runs(runs).select("run_id", "lo", "hi")
    landing = store.read("landing", before=batch_id)
    in_some = range_join(landing, "published_date", ranges, how="left_semi")
    outcomes = transform_batch(store, None, None, batch_id, landing=in_some)
    s = F.col("status")
    transformed = (
        range_join(outcomes, "published_date", ranges)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("found"),
            F.count_if(s == "new").alias("succeeded"),
            F.count_if(s == "unchanged").alias("skipped"),
            F.count_if(s.isin("failed", "conflict")).alias("transform_failed"),
        )
    )
    by_search = (
        fetches.select("fetch_seq", *SEARCH).join(landed.select("fetch_seq", "status"), "fetch_seq", "left")
        .groupBy(*SEARCH)
        .agg(
            F.count_if(s == "landed").alias("landed"),
            F.count_if(s == "unchanged").alias("unchanged"),
            F.count_if(s == "failed").alias("ingest_failed"),
            F.count_if(s.isNull()).alias("known"),
        )
    )
    ingested = asked.join(by_search, SEARCH).groupBy("run_id").agg(
        *[F.sum(c).alias(c) for c in ("landed", "unchanged", "ingest_failed", "known")]
    )
    report = runs.join(ingested, "run_id", "left").join(transformed, "run_id", "left")
    return report.select(
        "run_id", "valid", "reason",
        F.when(~F.col("valid"), F.lit("rejected"))
        .when(F.coalesce(F.col("transform_failed"), F.lit(0)) > 0, F.lit("failed"))
        .otherwise(F.lit("succeeded")).alias("status"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in REPORTED],
    )
