"""What each requested run would do on its own: ingest its range, then transform it.

Runs overlap, and each starts from the same stored state, so no run's result
follows from another's. They aren't run one by one, though. Fetches are reduced
to one row for each version and search (month chunk and body) first; a run is
joined to the searches it covers and only those small rows are grouped for
it. An identity that holds much of the fetch stream is a few rows by then.

The order of arrival matters in one place: without refresh, an identity that
is landed already is skipped, be it landed before the run or by an earlier
fetch of the same run. So the first good fetch of an identity lands it and
all later ones are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.functions.dates import published_date
from docflow.functions.hashing import source_identity
from docflow.operators.joins import broadcast_if_small
from docflow.operators.ranges import overlap_join, range_join
from docflow.plans import landing as L
from docflow.plans import transform as T
from docflow.plans.runs import validate_runs, with_bodies
from docflow.session import stage

SEARCH = ["body", "partition_start", "partition_end"]
COUNTS = ["landed", "unchanged", "skipped", "failed", "transform_found", "transform_succeeded", "transform_skipped", "transform_failed"]


def searches_of_runs(runs: DataFrame, bodies: DataFrame, searches: DataFrame) -> DataFrame:
    """``run_id, refresh, lo, hi`` with each of the ``searches`` whose body a run selects and whose dates its range overlaps."""
    wanted = with_bodies(runs, bodies).select("run_id", "refresh", "lo", "hi", F.col("body").alias("wanted"))
    return overlap_join(searches, "partition_start", "partition_end", wanted, extra=F.col("body") == F.col("wanted")).drop("wanted")


def valid_runs(checked: DataFrame) -> DataFrame:
    """``run_id, refresh, body_filter`` of valid runs, with their dates as the texts ``lo`` and ``hi``."""
    return checked.filter("valid").select(
        "run_id", "refresh", "body_filter", F.date_format("start_date", "yyyy-MM-dd").alias("lo"), F.date_format("end_date", "yyyy-MM-dd").alias("hi"))


def fetches_to_take(fetches: DataFrame, asked: DataFrame, landing: DataFrame) -> DataFrame:
    """``fetch_seq`` of the fetches that some run asks for and has to land.

    ``asked`` comes from :func:`searches_of_runs`. A fetch whose identity is
    landed already is left out unless one of the runs refreshes.
    """
    wanted = asked.groupBy(*SEARCH).agg(F.max("refresh").alias("refresh"))
    named = fetches.select("fetch_seq", *SEARCH, source_identity(F.col("body"), F.col("identifier")).alias("source_identity"))
    named = named.join(broadcast_if_small(wanted), SEARCH)
    known = landing.select("source_identity").distinct()
    fresh = named.filter("not refresh").join(known, "source_identity", "left_anti")
    return named.filter("refresh").select("fetch_seq").unionByName(fresh.select("fetch_seq"))


def _transform_counts(status) -> dict:
    return {
        "transform_found": F.count(F.lit(1)), "transform_succeeded": F.count_if(status == "new"),
        "transform_skipped": F.count_if(status == "unchanged"), "transform_failed": F.count_if(status.isin("failed", T.CONFLICT)),
    }


def _counted(df: DataFrame, counts: dict) -> DataFrame:
    return df.groupBy("run_id").agg(*[count.alias(name) for name, count in counts.items()])


def run_counts(requests: DataFrame, bodies: DataFrame, fetches: DataFrame, landing: DataFrame, objects: DataFrame, processed: DataFrame) -> DataFrame:
    """``run_id``, ``status`` and :data:`COUNTS` of every requested run, each starting from the given tables.

    A run takes in the fetches whose search overlaps its dates and whose body
    it selects, then transforms every version landed by then, of any body,
    that was published within its dates. It is ``failed`` when a transform
    fails; invalid requests are ``failed`` without counts.
    """
    checked = validate_runs(requests)
    valid = stage(valid_runs(checked), "valid_runs")
    prepared = stage(L.prepare_fetches(fetches).select(
        "fetch_seq", *SEARCH, "reason", *L.PAIR, "extension", published_date(F.col("published_text")).alias("published_date")), "fetch_facts")
    asked = stage(searches_of_runs(valid, bodies, prepared.select(*SEARCH).distinct()), "searches_of_runs")
    asked = broadcast_if_small(asked)

    # One row for each version and search: how often it was fetched, and its first fetch.
    known = landing.select("source_identity").distinct().withColumn("identity_known", F.lit(True))
    known_versions = landing.select(*L.PAIR).distinct().withColumn("version_known", F.lit(True))
    first = F.struct("fetch_seq", "published_date", "extension")
    good = L.good_fetches(prepared).groupBy(*L.PAIR, *SEARCH).agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("fetches"))
    # An identity and a version go by their first good fetch from here on: a number moves with less than their hashes.
    identities = stage(good.groupBy("source_identity").agg(F.min("first.fetch_seq").alias("identity_no")), "identity_numbers")
    versions = good.groupBy(*L.PAIR).agg(F.min("first.fetch_seq").alias("version_no"))
    good = good.join(identities, "source_identity").join(versions, L.PAIR)
    good = stage(good.join(known_versions, L.PAIR, "left").join(known, "source_identity", "left")
                 .fillna(False, ["identity_known", "version_known"]), "fetched_versions")
    new = good.filter("not version_known").groupBy(*L.PAIR, F.col("first.extension").alias("extension")).agg(F.min("first.fetch_seq").alias("fetch_seq"))
    outcomes = stage(T.fetched_outcomes(new, fetches, processed).drop("fetch_seq"), "fetched_outcomes")
    good = good.withColumn("extension", F.col("first.extension")).join(outcomes, [*L.PAIR, "extension"], "left")

    # With refresh a run lands versions, without it identities.
    named = F.when(F.col("refresh"), F.col("version_no")).otherwise(F.col("identity_no"))
    good = good.select(*SEARCH, "first.fetch_seq", "first.published_date", "status", "fetches", "identity_no", "version_no", "identity_known", "version_known")
    taken = good.join(asked, SEARCH).groupBy("run_id", named.alias("named")).agg(
        F.min(F.struct("fetch_seq", "published_date", "status")).alias("first"), F.sum("fetches").alias("fetches"),
        F.first(F.when(F.col("refresh"), F.col("version_known")).otherwise(F.col("identity_known"))).alias("known"))
    taken = stage(taken, "taken_in").join(broadcast_if_small(valid.select("run_id", "refresh", "lo", "hi")), "run_id")
    lands = (~F.col("known")).cast("long")
    again = F.col("fetches") - lands
    ingested = _counted(taken, {"landed": F.sum(lands), "unchanged": F.sum(F.when(F.col("refresh"), again)), "skipped": F.sum(F.when(~F.col("refresh"), again))})
    landed = taken.filter(~F.col("known") & F.col("first.published_date").between(F.col("lo"), F.col("hi")))
    landed = _counted(landed, _transform_counts(F.col("first.status")))

    # Fetches of an unsupported type fail, unless their identity is skipped by then.
    odd = prepared.filter(F.col("reason") == L.UNSUPPORTED_TYPE).join(known, "source_identity", "left")
    odd = odd.join(identities, "source_identity", "left").select("fetch_seq", *SEARCH, "identity_known", F.col("identity_no").alias("named")).join(asked, SEARCH)
    firsts = taken.filter("not refresh").select("run_id", "named", F.col("first.fetch_seq").alias("landed_seq"))
    skipped = ~F.col("refresh") & (F.coalesce("identity_known", F.lit(False)) | F.coalesce(F.col("landed_seq") < F.col("fetch_seq"), F.lit(False)))
    odd = _counted(odd.join(firsts, ["run_id", "named"], "left"), {"skipped": F.count_if(skipped), "failed": F.count_if(~skipped)})
    unusable = prepared.filter(F.col("reason") == L.MISSING_ID_OR_URL).groupBy(*SEARCH).agg(F.count(F.lit(1)).alias("fetches"))
    unusable = _counted(unusable.join(asked, SEARCH), {"failed": F.sum("fetches")})

    # Versions stored before have the same outcome in every run.
    ranges = valid.select("run_id", "lo", "hi")
    stored = T.plan_transform(range_join(landing, "published_date", ranges, how="left_semi"), objects, processed, None, None).outcomes
    stored = range_join(stage(stored.select("published_date", "status"), "stored_outcomes"), "published_date", ranges)
    stored = _counted(stored, _transform_counts(F.col("status")))

    parts = ingested
    for part in (landed, odd, unusable, stored):
        parts = parts.unionByName(part, allowMissingColumns=True)
    totals = parts.groupBy("run_id").agg(*[F.sum(name).alias(name) for name in COUNTS])
    report = checked.select("run_id", "valid").join(totals, "run_id", "left")
    report = report.select("run_id", "valid", *[F.when(F.col("valid"), F.coalesce(name, F.lit(0))).cast("long").alias(name) for name in COUNTS])
    return report.select("run_id", F.when(F.col("valid") & (F.col("transform_failed") == 0), "succeeded").otherwise("failed").alias("status"), *COUNTS)
