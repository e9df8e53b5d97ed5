"""Runnable jobs over a folder of tables, one function per job.

Every function here takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` with their fixed schemas and returns the job's result as a
DataFrame (lazy: nothing runs until the caller writes or collects it). Jobs
that must write (landing, transform, streams) write below the session's
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.plans import audit as A
from docflow.plans import crawl as C
from docflow.plans import fetch_facts as FF
from docflow.plans import landing as L
from docflow.plans import logs as G
from docflow.plans import reports as R
from docflow.plans import runs as U
from docflow.plans import transform as X
from docflow.plans.commit import batch_objects, batch_outcome_counts, land_batch, transform_batch
from docflow.plans.decisions import reunited_history, withdrawn
from docflow.plans.editions import current_editions
from docflow.plans.editions import version_text_changes as text_changes
from docflow.plans.event_lines import crawl_events, landing_event_lines, run_events, write_events
from docflow.plans.frontier import crawl_frontier as open_urls
from docflow.plans.known_filter import build_filter, look_up
from docflow.plans.repair import restore_missing
from docflow.plans.run_counts import SEARCH, fetches_to_take, run_counts, searches_of_runs, valid_runs
from docflow.plans.sightings import missed_corrections as corrections
from docflow.plans.sightings import served_periods
from docflow.plans.word_index import write_index
from docflow.plans.zone_files import check_files
from docflow.schemas import LANDING_COLUMNS
from docflow.session import checkpoint_root, new_work_dir, stage
from docflow.sources.digests import DigestTable
from docflow.sources.files import write_files
from docflow.sources.store import Store
from docflow.sources.tables import Tables, read_table
from docflow.streaming import dedupe as SD
from docflow.streaming import events as SE
from docflow.streaming import landing as SL

#: Published-date window of the standing landing range report.
RANGE_START, RANGE_END = "2015-06-01", "2016-06-30"

#: Published-date window of the standing transform runs.
TRANSFORM_START, TRANSFORM_END = "2010-01-01", "2022-12-31"


def known_digests(spark: SparkSession, data_dir: str) -> DigestTable:
    """Hashes of the folder's objects that earlier jobs left below the checkpoint folder."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return DigestTable(spark, f"{checkpoint_root(spark)}/object_digests/{name}")


# --- landing ---------------------------------------------------------------------------


def _land(spark: SparkSession, data_dir: str) -> tuple[Tables, L.LandPlan]:
    t = Tables(spark, data_dir)
    return t, L.plan_landing(t.fetches, t.landing_records, t.objects)


def _committed(spark: SparkSession, data_dir: str, name: str) -> tuple[Tables, Store, DataFrame]:
    """Land the fetch batch into a fresh store over the tables, as batch 0."""
    t = Tables(spark, data_dir)
    store = _base_store(spark, data_dir, name)
    return t, store, land_batch(store, t.fetches, 0)


def land_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fetch batch; per fetch: landed, unchanged or failed, with the version's path.

    The run writes new bytes at free paths, then the metadata rows, the
    per-fetch outcomes and their counts; the outcomes are returned as written.
    """
    outcomes = _committed(spark, data_dir, "land_fetches")[2]
    return outcomes.select("fetch_seq", "status", "reason", *L.PAIR, "file_path")


def landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing metadata rows the run appends (partitioned by month), one per newly landed version."""
    store = _committed(spark, data_dir, "landing_rows")[1]
    return store.batch("landing", 0).select(*LANDING_COLUMNS)


def landing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object path of each newly landed version; base path on a first claim."""
    return L.landing_paths(_land(spark, data_dir)[1])


def new_landing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects the run appends to the store: bytes of new versions at paths not yet stored."""
    store = _committed(spark, data_dir, "new_landing_objects")[1]
    return batch_objects(store, 0)


def landing_history_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored plus newly landed versions, the latest of each identity flagged."""
    t, plan = _land(spark, data_dir)
    return L.history_view(t.landing_records, plan)


def land_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the same fetches again after a committed first run: counts per status of the rerun.

    The first run is batch 0 of a fresh store, the rerun batch 1 over it; the
    rerun must write no landing row and no object.
    """
    t, store, _ = _committed(spark, data_dir, "land_rerun")
    land_batch(store, t.fetches, 1)
    return batch_outcome_counts(store, 1)


def first_occurrence_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last fetch and fetch count of each (identity, content hash)."""
    return L.first_occurrence(Tables(spark, data_dir).fetches)


def latest_version_per_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored version of every identity."""
    return L.latest_versions(Tables(spark, data_dir).landing_records)


def unchanged_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each good fetch repeats the latest, an older or no stored version."""
    t = Tables(spark, data_dir)
    return L.unchanged_check(t.fetches, t.landing_records)


def version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version number of every stored and new version of every identity."""
    t = Tables(spark, data_dir)
    return L.version_numbers(t.fetches, t.landing_records)


def fetch_repeat_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per body: how much of the fetch stream repeats, adds a version or fails."""
    t, plan = _land(spark, data_dir)
    return R.repeat_rates(t.fetches, plan)


def write_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an ASCII-only JSON event line per landing outcome, nulls left out."""
    t, plan = _land(spark, data_dir)
    store = Store(spark, new_work_dir(spark, "write_event_lines"))
    return write_events(store, landing_event_lines(t.fetches, plan.outcomes), 0)


# --- runs and search plan -------------------------------------------------------------


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed arguments of every requested run, or the reason it is rejected."""
    return U.validate_runs(read_table(spark, data_dir, "run_requests")).drop("body_filter")


def generate_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month chunks of every valid requested run."""
    v = U.validate_runs(read_table(spark, data_dir, "run_requests"))
    return U.partitions(v).select("run_id", "chunk_no", "partition_start", "partition_end", "partition_date")


def plan_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search URL per valid run, chunk and selected body."""
    t = Tables(spark, data_dir)
    return U.plan_searches(t.run_requests, t.bodies)


def run_request_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per rejection reason and the chunk volume of valid runs."""
    return U.rejections(read_table(spark, data_dir, "run_requests"))


# --- per-fetch facts ------------------------------------------------------------------


def published_date_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO publication date of each fetch, unparsable text kept."""
    return FF.published_dates(read_table(spark, data_dir, "fetches"))


def source_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable identity of every fetch with an identifier."""
    return FF.identity_keys(read_table(spark, data_dir, "fetches"))


def title_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched titles with whitespace collapsed."""
    return FF.clean_titles(read_table(spark, data_dir, "fetches"))


def detect_file_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """File type and stored content type of every fetch."""
    return FF.file_types(read_table(spark, data_dir, "fetches"))


def content_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 and size of every fetch's and every object's bytes."""
    t = Tables(spark, data_dir)
    return FF.content_hashes(t.fetches, t.objects)


def record_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition, body, identifier and fetched URL of every fetch."""
    return FF.record_context(read_table(spark, data_dir, "fetches"))


def identifier_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct identifiers flagged as padded, blank, non-ASCII or unsafe."""
    return FF.identifier_anomalies(read_table(spark, data_dir, "fetches"))


def content_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches whose declared content type disagrees with the detected type."""
    return FF.content_type_mismatches(read_table(spark, data_dir, "fetches"))


def fetch_volume_by_body_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches, bytes and distinct identifiers per body and UTC day."""
    return FF.volume_by_body_day(read_table(spark, data_dir, "fetches"))


def approx_distinct_versions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct identities and versions per body and month."""
    return FF.approx_distinct_versions(read_table(spark, data_dir, "fetches"))


def late_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches stamped earlier than a fetch that arrived before them."""
    return FF.late_fetches(read_table(spark, data_dir, "fetches"))


# --- landing state audits -------------------------------------------------------------


def safe_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-safe form of every identifier and body name in landing."""
    return A.safe_names(read_table(spark, data_dir, "landing_records"))


def processed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed path, transformation identity and output type of every stored version."""
    return X.processed_paths(read_table(spark, data_dir, "landing_records"))


def landing_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions published in the standing window, ranked by date."""
    return A.landing_range(read_table(spark, data_dir, "landing_records"), RANGE_START, RANGE_END)


def attach_landing_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions joined to their objects: present, size, hash check."""
    t = Tables(spark, data_dir)
    return A.attach_bytes(t.landing_records, t.objects, known_digests(spark, data_dir))


def landing_vs_processed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: landed versions against processed renditions."""
    t = Tables(spark, data_dir)
    return A.zone_counts(t.landing_records, t.processed_records)


def object_counts_by_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects and bytes per bucket and month."""
    return A.object_counts(read_table(spark, data_dir, "objects"))


def uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values stored more than once in either zone."""
    t = Tables(spark, data_dir)
    return A.uniqueness(t.landing_records, t.processed_records)


def lineage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage of every processed row back to its landed version and objects."""
    t = Tables(spark, data_dir)
    return A.lineage(t.processed_records, t.landing_records, t.objects, known_digests(spark, data_dir))


def orphan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects that no metadata row names."""
    t = Tables(spark, data_dir)
    return A.orphans(t.objects, t.landing_records, t.processed_records)


def path_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base paths shared by several identities."""
    return A.path_collisions(read_table(spark, data_dir, "landing_records"))


def unparsable_dates_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions with a missing or non-ISO published date."""
    return A.unparsable_dates(read_table(spark, data_dir, "landing_records"))


def versions_per_identity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identities per number of stored versions, per body."""
    return A.versions_distribution(read_table(spark, data_dir, "landing_records"))


def change_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identities, changed identities and versions per month and body."""
    return A.change_rate(read_table(spark, data_dir, "landing_records"))


def shared_content_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content hashes stored under several identities once the fetch batch is landed."""
    t, plan = _land(spark, data_dir)
    rows, _ = L.state_after(t.landing_records, t.objects, plan)
    return A.shared_content(rows)


def transform_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored versions still waiting for a processed rendition."""
    t = Tables(spark, data_dir)
    return A.transform_backlog(t.landing_records, t.processed_records)


def restore_missing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore lost landing objects from any fetched or stored bytes with the recorded hash."""
    t = Tables(spark, data_dir)
    store = Store(spark, new_work_dir(spark, "restore_missing_objects"))
    return restore_missing(store, t.landing_records, t.objects, t.fetches, 0)


def export_current_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and cleaned document of the newest transformed version of every decision."""
    t = Tables(spark, data_dir)
    return current_editions(t.landing_records, t.processed_records, t.objects)


def version_text_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words added and removed between the texts of successive versions of a decision."""
    t = Tables(spark, data_dir)
    return text_changes(t.landing_records, t.objects)


def reunite_split_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version history for each decision that stray blanks or rewritten identifiers split up."""
    t, plan = _land(spark, data_dir)
    return reunited_history(t.landing_records, plan)


def withdrawn_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed decisions that are still listed, withdrawn from the portal, or not to be told."""
    t = Tables(spark, data_dir)
    return withdrawn(t.landing_records, t.result_pages)


def served_version_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the portal served which content of each decision, returns to older content included."""
    t = Tables(spark, data_dir)
    return served_periods(t.fetches, t.landing_records)


def missed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected titles, descriptions, dates and links of versions whose bytes stayed the same."""
    t = Tables(spark, data_dir)
    return corrections(t.fetches, t.landing_records)


def decision_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a word index of the current decisions, with the places of every word."""
    t = Tables(spark, data_dir)
    return write_index(t.landing_records, t.objects, new_work_dir(spark, "decision_word_index"))


def export_zone_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stored object as a file, then check all files against the recorded hashes."""
    t = Tables(spark, data_dir)
    folder = new_work_dir(spark, "zone_files")
    write_files(t.objects, folder)
    return check_files(folder, t.landing_records, t.processed_records)


# --- transform ------------------------------------------------------------------------


def _copy_plan(spark: SparkSession, data_dir: str) -> X.TransformPlan:
    t = Tables(spark, data_dir)
    return X.plan_transform(
        t.landing_records, t.objects, t.processed_records, TRANSFORM_START, TRANSFORM_END, X.COPY_EXTENSIONS,
        table=known_digests(spark, data_dir),
    )


def transform_copy_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy pdf, doc and docx versions of the standing window into the processed zone.

    New renditions get their bytes put at free processed paths and one
    processed row each; conflicts are counted as failures, never updated.
    """
    store = _base_store(spark, data_dir, "transform_copy_documents")
    outcomes = transform_batch(store, TRANSFORM_START, TRANSFORM_END, 0, X.COPY_EXTENSIONS)
    return outcomes.select("transformation_identity", "status", "transformed_file_path", "transformed_file_hash")


def transform_html_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned page of every landed html version to the processed zone; one outcome per version."""
    outcomes = transform_batch(_base_store(spark, data_dir, "transform_html_documents"), None, None, 0, (X.HTML,))
    return outcomes.select(
        "transformation_identity", "status", F.when(F.col("status") == "failed", F.col("reason")).alias("reason"),
        "transformed_file_path", "transformed_file_hash",
    )


def transformation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """found, succeeded, skipped and failed of the copy step."""
    return X.summary(_copy_plan(spark, data_dir).outcomes)


def failure_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the copy step over the standing window ends as failed."""
    return X.failure_gate(_copy_plan(spark, data_dir).outcomes)


def transform_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform every stored version in the standing window: html cleaned, others copied.

    New renditions are stored as bytes and rows; returns one outcome per version.
    """
    return transform_batch(_base_store(spark, data_dir, "transform_documents"), TRANSFORM_START, TRANSFORM_END, 0)


def transform_idempotency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copied renditions against what their landing object yields now."""
    t = Tables(spark, data_dir)
    return X.idempotency_check(t.processed_records, t.objects, known_digests(spark, data_dir))


def extract_decision_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every stored html version."""
    t = Tables(spark, data_dir)
    return C.decision_texts(t.landing_records, t.objects)


# --- crawl ----------------------------------------------------------------------------


def parse_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per listed result of every fetched result page."""
    return C.parse_result_pages(read_table(spark, data_dir, "result_pages"))


def search_page_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated total, listed results and next link of every result page."""
    return C.page_facts(read_table(spark, data_dir, "result_pages"))


def crawl_expected_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated totals of first result pages per search."""
    return C.expected_results(read_table(spark, data_dir, "result_pages"))


def results_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results listed and usable on each page of each search."""
    return C.results_per_page(read_table(spark, data_dir, "result_pages"))


def resolve_result_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute URL and host of every usable result link."""
    return C.resolved_links(read_table(spark, data_dir, "result_pages"))


def allowed_domain_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result links per host and whether the host may be followed."""
    return C.allowed_domain_links(read_table(spark, data_dir, "result_pages"))


def page_chain_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result pages reachable from page 1 along next links, per search."""
    return C.page_chains(read_table(spark, data_dir, "result_pages"))


def skip_known_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result records to fetch, and those skipped as already landed."""
    t = Tables(spark, data_dir)
    return C.skip_known(t.result_pages, t.landing_records, refresh=False)


def known_source_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a small filter of all landed identities, then test it on every listed and every fetched one."""
    t = Tables(spark, data_dir)
    known = stage(build_filter(t.landing_records), "known_sources")
    listed = C.parse_result_pages(t.result_pages).filter(F.col("status") == "ok").select("source_identity")
    return look_up(listed.unionByName(FF.identity_keys(t.fetches).select("source_identity")), known, t.landing_records)


def crawl_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log of the crawl that fetched the result pages; its events and their lines."""
    t = Tables(spark, data_dir)
    store = Store(spark, new_work_dir(spark, "crawl_event_log"))
    return write_events(store, crawl_events(t.result_pages, t.landing_records), 0)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs a resumed crawl must fetch next, with the search that named them."""
    t = Tables(spark, data_dir)
    return open_urls(t.result_pages, t.fetches, t.landing_records)


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated, listed and fetched results and missing pages per search."""
    t = Tables(spark, data_dir)
    return C.search_coverage(t.result_pages, t.fetches)


def detail_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and document link of every fetched HTML detail page."""
    return C.detail_facts(read_table(spark, data_dir, "fetches"))


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """expected, found, succeeded, landed, unchanged, failed and skipped of a landing run."""
    t, plan = _land(spark, data_dir)
    return R.ingest_summary(t.result_pages, t.landing_records, plan.outcomes)


# --- event logs -----------------------------------------------------------------------


def ingest_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of every good shipped log line, written with the quarantined lines."""
    events, _ = G.ingest(read_table(spark, data_dir, "run_log"), new_work_dir(spark, "event_log"))
    return events


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipped log lines that are not good events, as the ingest writes them."""
    _, bad = G.ingest(read_table(spark, data_dir, "run_log"), new_work_dir(spark, "event_log"))
    return bad


def retry_failed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches to repeat for logged failures that no later run made good."""
    t = Tables(spark, data_dir)
    return G.retry_searches(G.events(t.run_log), t.bodies)


def failures_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged failures per event, reason, body and partition."""
    return G.failures_by_reason(G.events(read_table(spark, data_dir, "run_log")))


def event_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per UTC day and type."""
    return G.counts_by_day(G.events(read_table(spark, data_dir, "run_log")))


def request_failures_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests per status and body."""
    return G.request_failures(G.events(read_table(spark, data_dir, "run_log")))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, events and final counters of every logged run."""
    return G.run_durations(read_table(spark, data_dir, "run_log"))


# --- runs that write ------------------------------------------------------------------


def _base_store(spark: SparkSession, data_dir: str, name: str) -> Store:
    t = Tables(spark, data_dir)
    return Store(
        spark, new_work_dir(spark, name),
        {"landing": t.landing_records, "objects": t.objects, "processed": t.processed_records},
    )


def ingest_then_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land what the valid requests ask for, then transform every requested range; report per run.

    One landing batch and one transform serve all requests. A fetch is taken
    if a valid run covers its search and either refreshes or doesn't know the
    decision yet. The transform runs only when landing completed as a process
    (record failures do not stop it). Each run reports its own fetches and the
    versions in its range; it is ``failed`` when any of those failed to
    transform. Rejected runs report ``rejected`` with their reason.
    """
    t = Tables(spark, data_dir)
    store = _base_store(spark, data_dir, "ingest_then_transform")
    runs = U.validate_runs(t.run_requests)
    searches = t.fetches.select(*SEARCH).distinct()
    asked = stage(searches_of_runs(valid_runs(runs), t.bodies, searches), "searches_of_runs")
    try:
        landed = land_batch(store, t.fetches, 0, only=fetches_to_take(t.fetches, asked, t.landing_records))
    except Exception as exc:
        return runs.select(
            "run_id", "valid", "reason", F.lit(f"failed: {type(exc).__name__}").alias("status"),
            *[F.lit(None).cast("long").alias(c) for c in R.REPORTED],
        )
    return R.run_report(store, runs, t.fetches, asked, landed)


def ingest_then_transform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every requested run lands and transforms on its own, with its dates, bodies and refresh switch."""
    t = Tables(spark, data_dir)
    return run_counts(t.run_requests, t.bodies, t.fetches, t.landing_records, t.objects, t.processed_records)


def run_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all fetches, transform all landed versions and write the event log of both steps."""
    t, store, landed = _committed(spark, data_dir, "run_event_log")
    transformed = transform_batch(store, None, None, 0)
    counts = R.ingest_summary(t.result_pages, t.landing_records, landed)
    return write_events(store, run_events(t.fetches, landed, transformed, counts), 0)


def stream_land_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing as a stream over the fetch table; the versions it landed."""
    store = _base_store(spark, data_dir, "stream_land_fetches")
    q = SL.landing_stream(spark, f"{data_dir}/fetches.parquet", store, store.path("_checkpoint"))
    q.awaitTermination()
    return SL.landed_versions(store)


def stream_land_and_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the fetch table as a stream and transform behind it; the final outcome of every version."""
    store = _base_store(spark, data_dir, "stream_land_and_transform")
    SL.landing_stream(spark, f"{data_dir}/fetches.parquet", store, store.path("_landing_checkpoint")).awaitTermination()
    SL.following_stream(spark, f"{data_dir}/landing_records.parquet", store, store.path("_transform_checkpoint")).awaitTermination()
    return SL.followed_outcomes(store)


def stream_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform as a stream over the landing table; outcome of every version."""
    store = _base_store(spark, data_dir, "stream_transform")
    q = SL.transform_stream(spark, f"{data_dir}/landing_records.parquet", store, store.path("_checkpoint"))
    q.awaitTermination()
    return SL.transform_outcomes(store)


def stream_transform_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform as a stream over the landing table; the final outcome of every version, once."""
    store = _base_store(spark, data_dir, "stream_transform_outcomes")
    q = SL.transform_stream(spark, f"{data_dir}/landing_records.parquet", store, store.path("_checkpoint"))
    q.awaitTermination()
    return SL.first_outcomes(store)


def stream_dedupe_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of each (identity, content) version, from a stream of fetches."""
    store = Store(spark, new_work_dir(spark, "stream_dedupe_fetches"))
    q = SD.dedupe_stream(spark, f"{data_dir}/fetches.parquet", store, store.path("_checkpoint"))
    q.awaitTermination()
    return SD.emitted(store)


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of events per type and body, from a stream of shipped lines."""
    store = Store(spark, new_work_dir(spark, "stream_event_counts"))
    q = SE.event_count_stream(spark, f"{data_dir}/run_log.parquet", store, store.path("_checkpoint"))
    q.awaitTermination()
    return SE.current_counts(store)
