"""What a run did, as JSON event lines for the log shippers.

A line holds the UTC ``timestamp``, the ``event`` name and the context of the
record (partition, body, identifier, URL) plus what the outcome adds; fields
that are null are left out, and non-ASCII text is escaped so the lines are
plain ASCII. Lines are written per batch: a batch that runs again replaces
its own lines and adds none twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.operators.jsonlines import ascii_json
from docflow.plans import crawl
from docflow.plans.fetch_facts import record_context
from docflow.plans.transform import CONFLICT, summary
from docflow.session import stage
from docflow.sources.store import Store

LANDING_EVENTS = {"landed": "record_landed", "unchanged": "record_unchanged", "failed": "record_failed"}
TRANSFORM_EVENTS = {
    "new": "record_transformed", "unchanged": "transformation_unchanged",
    "failed": "transformation_failed", CONFLICT: "transformation_failed",
}
TEXTS = ["partition_date", "body", "identifier", "url", "reason", "file_hash", "transformed_file_hash"]
COUNTS = ["expected", "found", "succeeded", "skipped", "failed"]

#: What events of a crawl may tell, in the order of their columns.
CRAWL_FIELDS = [
    "partition_date", "body", "start_date", "end_date", "page_number", "records_found", "expected_results", "identifier", "url",
    "status_code", "reason",
]


def _event(names: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in names.items() for x in kv])[F.col("status")].alias("event")


def _timestamp(at: Column) -> Column:
    return F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp")


def landing_event_lines(fetches: DataFrame, outcomes: DataFrame, at: Column | None = None) -> DataFrame:
    """One ASCII JSON line per landing outcome, keyed by fetch."""
    at = at if at is not None else F.current_timestamp()
    payload = F.struct(
        _timestamp(at), _event(LANDING_EVENTS), "partition_date", "body", "identifier", "url", "reason", "file_hash",
        F.when(F.col("status") == "landed", F.col("file_path")).alias("object_path"),
    )
    return outcomes.join(record_context(fetches), "fetch_seq").select(
        "fetch_seq", ascii_json(F.to_json(payload)).alias("line")
    )


def run_events(fetches: DataFrame, landed: DataFrame, transformed: DataFrame, ingest_summary: DataFrame) -> DataFrame:
    """Every event of a landing run and the transform after it, with its JSON ``line``.

    ``landed`` and ``transformed`` are the outcomes of the two steps. ``ref``
    names the fetch or the transformation; the two summaries have none.
    """
    failed = F.col("status").isin("failed", CONFLICT)
    records = landed.join(record_context(fetches), "fetch_seq").select(
        _event(LANDING_EVENTS), F.col("fetch_seq").cast("string").alias("ref"), "partition_date", "body", "identifier",
        F.when(failed, F.col("url")).alias("url"), F.when(failed, F.col("reason")).alias("reason"),
        F.when(~failed, F.col("file_hash")).alias("file_hash"),
    )
    renditions = transformed.select(
        _event(TRANSFORM_EVENTS), F.col("transformation_identity").alias("ref"), "partition_date", "body", "identifier",
        F.when(failed, F.col("source_url")).alias("url"), F.when(failed, F.col("reason")).alias("reason"),
        F.when(~failed, F.col("transformed_file_hash")).alias("transformed_file_hash"),
    )
    summaries = [
        counts.select(F.lit(event).alias("event"), F.lit("").alias("ref"), *[c for c in COUNTS if c in counts.columns])
        for event, counts in (("run_summary", ingest_summary), ("transformation_summary", summary(transformed)))
    ]
    events = records
    for part in (renditions, *summaries):
        events = events.unionByName(part, allowMissingColumns=True)
    counters = F.when(F.col("ref") == "", F.struct(*COUNTS)).alias("counters")
    line = F.to_json(F.struct(_timestamp(F.current_timestamp()), "event", *TEXTS, counters))
    return events.select("event", "ref", *TEXTS, *COUNTS, ascii_json(line).alias("line"))


def crawl_events(pages: DataFrame, landing: DataFrame) -> DataFrame:
    """Every event of the crawl that fetched ``pages``, before any download, with its JSON ``line``.

    Searches started, result pages, results that can't be used, decisions
    skipped because they are in ``landing`` already, and failed requests.
    A page fetched twice reports twice.
    """
    month = F.substring("partition_start", 1, 7).alias("partition_date")
    searches = pages.groupBy("body", "partition_start", "partition_end").agg(F.min("page_id").alias("page_id")).select(
        F.lit("search_started").alias("event"), "page_id", month, "body",
        F.col("partition_start").alias("start_date"), F.col("partition_end").alias("end_date"),
    )
    parsed = stage(crawl.parsed(crawl.ok_pages(pages)), "parsed_result_pages")
    facts = parsed.select(
        F.lit("search_page").alias("event"), "page_id", month, "body", F.col("page_number").cast("long").alias("page_number"),
        F.col("f.listed").cast("long").alias("records_found"), crawl.stated_total().alias("expected_results"),
    )
    status = F.col("status_code").cast("long")
    requests = pages.filter(F.col("status_code") != 200).select(
        F.lit("request_failed").alias("event"), "page_id", month, "body", "url", status.alias("status_code"),
        F.concat(F.lit("HTTP "), status.cast("string")).alias("reason"),
    )
    listed = crawl.records(parsed).join(parsed.select("page_id", month, "body"), "page_id")
    unusable = listed.filter(F.col("status") == "failed").select(
        F.lit("record_failed").alias("event"), "page_id", "position", "partition_date", "body", "reason"
    )
    known = listed.join(landing.select("source_identity").distinct(), "source_identity", "left_semi").select(
        F.lit("record_skipped_unchanged_check").alias("event"), "page_id", "position", "partition_date", "body", "identifier",
        F.col("source_url").alias("url"),
    )
    events = searches
    for part in (facts, requests, unusable, known):
        events = events.unionByName(part, allowMissingColumns=True)
    line = F.to_json(F.struct(_timestamp(F.current_timestamp()), "event", *CRAWL_FIELDS))
    return events.select("event", "page_id", "position", *CRAWL_FIELDS, ascii_json(line).alias("line"))


def write_events(store: Store, events: DataFrame, batch_id: int) -> DataFrame:
    """Write ``events`` as batch ``batch_id`` and their lines as text beside them; the events as written."""
    store.write("events", events, batch_id)
    written = store.spark.read.parquet(f"{store.path('events')}/batch_id={batch_id}")
    written.select("line").write.mode("overwrite").text(f"{store.path('event_log')}/batch_id={batch_id}")
    return written
