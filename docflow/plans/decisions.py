"""Decisions behind source identities: reunited when split, and known as withdrawn when gone.

A source identity hashes the identifier as scraped, so a stray blank or a
rewritten identifier gives the same decision a second identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.functions.text import is_blank, strip_ws
from docflow.operators.components import components
from docflow.operators.joins import broadcast_if_small, heavy_keys, keep_keys, salted_join
from docflow.operators.scans import global_row_number, number_within
from docflow.plans.audit import PAIR, distinct_landing
from docflow.plans.crawl import SEARCH, expected_from_parsed, ok_pages, parsed, records, results_from_parsed
from docflow.plans.landing import LandPlan
from docflow.session import stage


def decision_ids(versions: DataFrame) -> DataFrame:
    """``source_identity, decision_id`` of identities that belong to a decision with several.

    Identities go together when they share a body and trimmed identifier or a
    source URL, over any number of steps. Both are nodes of a graph with the
    identities; those that only one identity has link nothing and are left
    out first, which is nearly all of them.
    """
    named = F.when(
        ~is_blank(F.col("body")) & ~is_blank(F.col("identifier")),
        F.sha2(F.to_json(F.struct("body", strip_ws(F.col("identifier")).alias("identifier"))), 256),
    )
    linked = F.when(~is_blank(F.col("source_url")), F.sha2(F.to_json(F.struct("source_url")), 256))
    # Identities are hexadecimal, so the smallest node of a component is one of them.
    marks = versions.select("source_identity", F.explode(F.array(named, linked)).alias("mark")).where("mark is not null")
    marks = stage(marks.select("source_identity", F.concat(F.lit("mark "), "mark").alias("mark")).distinct(), "identity_marks")
    ends = marks.groupBy("mark").agg(F.min("source_identity").alias("first"), F.max("source_identity").alias("last"))
    shared = keep_keys(marks, ends.where("first < last"), ["mark"])
    found = components(shared.select(F.col("source_identity").alias("a"), F.col("mark").alias("b")))
    return found.where(~F.col("node").startswith("mark ")).toDF("source_identity", "decision_id")


def reunited_history(landing: DataFrame, plan: LandPlan) -> DataFrame:
    """Every version after a landing run with its decision and its place in the decision's history.

    Equal content under several identities of a decision is one version.
    """
    facts = [*PAIR, "body", "identifier", "source_url", "ingested_at", "fetch_seq"]
    stored = distinct_landing(landing).withColumn("fetch_seq", F.lit(None).cast("long")).select(*facts)
    new = plan.new_versions.withColumn("ingested_at", F.lit(None).cast("timestamp")).select(*facts)
    versions = stage(stored.unionByName(new), "all_versions")

    per_identity = versions.groupBy("source_identity").agg(F.count(F.lit(1)).alias("n"))
    known = salted_join(
        versions.select(*PAIR, "ingested_at", "fetch_seq"), decision_ids(versions), ["source_identity"],
        heavy_keys(per_identity, ["source_identity"], "n"), F.col("file_hash"),
    )
    known = stage(known.withColumn("decision_id", F.coalesce("decision_id", "source_identity")), "decisions_of_versions")

    content = ["decision_id", "file_hash"]
    landed = F.struct(F.col("fetch_seq").isNotNull().alias("is_new"), "ingested_at", "fetch_seq")
    contents = stage(known.groupBy(*content).agg(F.min(landed).alias("landed"), F.count(F.lit(1)).alias("n")), "decision_contents")
    order = ["decision_id", "is_new", "ingested_at", "fetch_seq", "file_hash"]
    numbered = number_within(
        global_row_number(contents.select(*content, "landed.*"), order, "g"), "decision_id", "g", "version_no"
    )
    out = salted_join(
        known.select(*PAIR, "decision_id"), numbered.select(*content, "version_no"), content,
        heavy_keys(contents, content, "n"), F.col("source_identity"), "inner",
    )
    return out.select(*PAIR, "decision_id", "version_no")


def withdrawn(landing: DataFrame, pages: DataFrame) -> DataFrame:
    """Whether each landed decision is still listed, withdrawn, or not to be told from this crawl.

    A decision is withdrawn only when the search it came from was fetched whole
    after it was landed and no search lists it any more.
    """
    newest = distinct_landing(landing).groupBy("source_identity").agg(
        F.max_by(F.struct(*SEARCH, "identifier", "ingested_at"), F.struct("ingested_at", "file_hash")).alias("v")
    ).select("source_identity", "v.*").withColumn("identifier", strip_ws(F.col("identifier")))

    facts = stage(parsed(ok_pages(pages)), "parsed_result_pages")
    results = records(facts).select("page_id", "status", "identifier").join(
        pages.select("page_id", *SEARCH, "fetched_at"), "page_id"
    )
    results = stage(results, "listed_results")
    listed = results.where("status = 'ok'").groupBy("body", "identifier").agg(F.max("fetched_at").alias("last_listed"))

    failed = results.where("status = 'failed'").select(*SEARCH).distinct()
    complete = (
        expected_from_parsed(facts)
        .join(results_from_parsed(facts).groupBy(*SEARCH).agg(F.sum("results").alias("listed")), SEARCH)
        .where("listed >= expected")
        .join(failed, SEARCH, "left_anti")
        .join(pages.groupBy(*SEARCH).agg(F.min("fetched_at").alias("searched_from")), SEARCH)
        .select(*SEARCH, "searched_from")
    )
    status = (
        F.when(F.col("last_listed").isNotNull(), "listed")
        .when(F.col("searched_from") > F.col("ingested_at"), "withdrawn")
        .otherwise("unknown")
    )
    return (
        newest.join(listed, ["body", "identifier"], "left")
        .join(broadcast_if_small(complete), SEARCH, "left")
        .select("source_identity", status.alias("status"), "last_listed")
    )
