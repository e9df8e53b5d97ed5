"""Crawl facts: result pages to records, page facts, coverage and skips.

Each fetched result page is parsed once, in an Arrow-batched Python pass that
returns a struct of raw facts (header text, pager links, listed results with
their links resolved); every rule applied to those facts (counts, dates,
identities, next page, reachability) is a Spark expression or aggregate.
Duplicate page fetches are resolved with a grouped ``min(page_id)`` and a
join on the unique ``page_id``, never with a window over a search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.functions.dates import published_date
from docflow.functions.filetype import starts_like
from docflow.functions.hashing import source_identity
from docflow.functions.text import strip_ws
from docflow.functions.urls import ALLOWED_DOMAIN, host_allowed, query_param
from docflow.operators.html import detail_facts_udf, extract_content_udf, result_page_facts_udf
from docflow.operators.joins import keep_keys
from docflow.plans.landing import MISSING_ID_OR_URL
from docflow.session import stage

SEARCH = ["body", "partition_start"]
RESULTS_PER_PAGE = 10


def ok_pages(pages: DataFrame) -> DataFrame:
    """Result pages fetched with HTTP 200."""
    return pages.filter(F.col("status_code") == 200)


def first_copies(pages: DataFrame) -> DataFrame:
    """One page per (body, partition_start, page_number): the smallest page_id."""
    keep = pages.groupBy(*SEARCH, "page_number").agg(F.min("page_id").alias("page_id"))
    return pages.join(keep.select("page_id"), "page_id", "left_semi")


def parsed(pages: DataFrame) -> DataFrame:
    """Pages with their parsed facts in column ``f``."""
    return pages.withColumn("f", result_page_facts_udf(F.col("url"), F.col("html"))).drop("html")


def records(parsed_pages: DataFrame) -> DataFrame:
    """One row per listed result; results without identifier or link fail."""
    # The outer form adds no filter on the parsed items, so each page is parsed once.
    items = parsed_pages.select("page_id", "body", F.explode_outer("f.items").alias("it")).where("it is not null")
    ok = F.col("it.raw_identifier").isNotNull() & F.col("it.href").isNotNull()
    return items.select(
        "page_id",
        F.col("it.position").alias("position"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.when(~ok, F.lit(MISSING_ID_OR_URL)).alias("reason"),
        F.when(ok, strip_ws(F.col("it.raw_identifier"))).alias("identifier"),
        F.when(ok, F.col("it.absolute")).alias("source_url"),
        F.when(ok, source_identity(F.col("body"), F.col("it.raw_identifier"))).alias("source_identity"),
        F.when(ok, F.col("it.description")).alias("description"),
        F.when(ok, published_date(F.col("it.date_text"))).alias("published_date"),
        F.when(ok, F.col("it.href")).alias("href"),
        F.when(ok, F.lower(F.col("it.host"))).alias("host"),
    )


def parse_result_pages(pages: DataFrame) -> DataFrame:
    """Records of every listed result of every HTTP 200 page (copies each parsed)."""
    return records(parsed(ok_pages(pages))).drop("href", "host")


def stated_total(facts_col: str = "f") -> F.Column:
    """Number of results that a parsed page states for its whole search."""
    txt = F.col(f"{facts_col}.searchhead")
    # Whitespace as in Unicode (a no-break space counts); digits 0-9 only.
    pat = r"(?iU)of\s+([0-9]+)\s+results"
    return F.when(txt.rlike(pat), F.regexp_extract(txt, pat, 1).try_cast("bigint"))


def next_href(page_col: str = "page_number", facts_col: str = "f") -> F.Column:
    """First pager link of a parsed page that names the page after it."""
    def names_next(h):
        v = query_param(h, "pageNumber")
        num = F.when(v.rlike(r"^[0-9]+$"), v.try_cast("long"))
        return num == F.col(page_col).cast("long") + 1

    return F.get(F.filter(F.col(f"{facts_col}.pager_hrefs"), names_next), 0)


def page_facts(pages: DataFrame) -> DataFrame:
    """Per HTTP 200 page: stated total, results listed and the next page link."""
    p = parsed(ok_pages(pages))
    return p.select(
        "page_id",
        stated_total().alias("expected_results"),
        F.col("f.listed").alias("listed"),
        next_href().alias("next_href"),
    )


def expected_results(pages: DataFrame) -> DataFrame:
    """Sum of stated totals over first result pages, per search."""
    return expected_from_parsed(parsed(first_copies(ok_pages(pages).filter(F.col("page_number") == 1))))


def expected_from_parsed(parsed_pages: DataFrame) -> DataFrame:
    """:func:`expected_results` over pages already parsed (copies are resolved here)."""
    firsts = first_copies(parsed_pages.filter(F.col("page_number") == 1))
    return firsts.groupBy(*SEARCH).agg(F.sum(stated_total()).alias("expected"), F.count(F.lit(1)).alias("pages"))


def results_per_page(pages: DataFrame) -> DataFrame:
    """Results listed and results usable on each page of each search."""
    return results_from_parsed(parsed(first_copies(ok_pages(pages))))


def results_from_parsed(parsed_pages: DataFrame) -> DataFrame:
    """:func:`results_per_page` over pages already parsed (copies are resolved here)."""
    p = first_copies(parsed_pages)
    ok_count = F.size(
        F.filter("f.items", lambda it: it["raw_identifier"].isNotNull() & it["href"].isNotNull())
    )
    return p.select(
        *SEARCH, "page_number",
        F.col("f.listed").cast("long").alias("results"),
        ok_count.cast("long").alias("ok_results"),
    )


def resolved_links(pages: DataFrame) -> DataFrame:
    """Every usable result link with its absolute URL and host."""
    r = records(parsed(ok_pages(pages))).filter(F.col("status") == "ok")
    return r.select("page_id", "position", "href", F.col("source_url").alias("absolute"), "host")


def allowed_domain_links(pages: DataFrame, domain: str = ALLOWED_DOMAIN) -> DataFrame:
    """Result links per host, and whether the host is on the allowed domain."""
    links = resolved_links(pages)
    return links.groupBy("host").agg(F.count(F.lit(1)).alias("links")).select(
        "host", F.coalesce(host_allowed(F.col("host"), domain), F.lit(False)).alias("allowed"), "links"
    )


def page_chains(pages: DataFrame) -> DataFrame:
    """Per search: pages reachable from page 1 along next-page links.

    Page p links on when its next link names p + 1 and that page was fetched.
    The chain from page 1 ends at the first page that does not link on, and
    every page before it was fetched, so the chain is a grouped minimum.
    """
    p = parsed(first_copies(ok_pages(pages))).select(
        *SEARCH, "page_number", next_href().isNotNull().alias("has_next")
    )
    succ = p.select(*SEARCH, (F.col("page_number") - 1).alias("page_number"), F.lit(True).alias("succ"))
    linked = p.join(succ, [*SEARCH, "page_number"], "left").withColumn(
        "links_on", F.col("has_next") & F.coalesce(F.col("succ"), F.lit(False))
    )
    agg = linked.groupBy(*SEARCH).agg(
        F.min(F.when((F.col("page_number") >= 1) & ~F.col("links_on"), F.col("page_number"))).alias("last_page"),
        F.max("page_number").alias("max_page"),
        F.max(F.col("page_number") == 1).alias("has_first"),
    )
    return agg.filter("has_first").select(
        *SEARCH,
        F.col("last_page").cast("long").alias("reachable_pages"),
        F.col("last_page").cast("int").alias("last_page"),
        (F.col("max_page") > F.col("last_page")).alias("broken"),
    )


def skip_known(pages: DataFrame, landing: DataFrame, refresh: bool = False) -> DataFrame:
    """Split usable result records into those to fetch and those already landed.

    With ``refresh`` every record is fetched; otherwise a record whose identity
    has any stored version is skipped before its detail page is requested.
    """
    return skip_from_records(records(parsed(ok_pages(pages))), landing, refresh)


def skip_from_records(recs: DataFrame, landing: DataFrame, refresh: bool = False) -> DataFrame:
    """:func:`skip_known` over result records already extracted."""
    r = recs.filter(F.col("status") == "ok").select("page_id", "position", "source_identity")
    if refresh:
        return r.withColumn("action", F.lit("fetch"))
    known = landing.select("source_identity").distinct().withColumn("known", F.lit(True))
    return r.join(known, "source_identity", "left").select(
        "page_id", "position", "source_identity",
        F.when(F.col("known"), F.lit("skip")).otherwise(F.lit("fetch")).alias("action"),
    )


def search_coverage(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per search: stated results, results listed, decisions fetched and pages missing."""
    searches = pages.select(*SEARCH).distinct()
    parsed_ok = stage(parsed(ok_pages(pages)), "parsed_result_pages")
    exp = expected_from_parsed(parsed_ok).select(*SEARCH, "expected")
    listed = results_from_parsed(parsed_ok).groupBy(*SEARCH).agg(F.sum("results").alias("listed"))
    fetched = fetches.groupBy(*SEARCH).agg(F.count(F.lit(1)).alias("fetched"))
    ok_numbers = ok_pages(pages).select(*SEARCH, "page_number").distinct()
    j = searches.join(exp, SEARCH, "left")
    want = F.ceil(F.col("expected") / F.lit(RESULTS_PER_PAGE))
    have = (
        ok_numbers.join(j.select(*SEARCH, "expected"), SEARCH)
        .filter((F.col("page_number") >= 1) & (F.col("page_number") <= want))
        .groupBy(*SEARCH).agg(F.count(F.lit(1)).alias("have"))
    )
    return (
        j.join(listed, SEARCH, "left")
        .join(fetched, SEARCH, "left")
        .join(have, SEARCH, "left")
        .select(
            *SEARCH, "expected",
            F.coalesce("listed", F.lit(0)).cast("long").alias("listed"),
            F.coalesce("fetched", F.lit(0)).cast("long").alias("fetched"),
            F.when(F.col("expected").isNull(), F.lit(0))
            .otherwise(F.greatest(want - F.coalesce("have", F.lit(0)), F.lit(0))).cast("long").alias("missing_pages"),
        )
    )


# --- decision pages ---------------------------------------------------------------------

#: Bytes that read as an HTML document (after Unicode whitespace, any case).
_HTML_START = r"(?iU)^\s*<(!doctype html|html)"


def _utf8(raw):
    """Bytes read as UTF-8, invalid sequences replaced."""
    return F.make_valid_utf8(raw.cast("string"))


def detail_facts(fetches: DataFrame) -> DataFrame:
    """Title, document link and container presence of every fetched HTML page."""
    html = fetches.filter(starts_like(F.col("raw_bytes"), _HTML_START, _utf8, r"(?U)[\s\x{1c}-\x{1f}]"))
    return html.select("fetch_seq", detail_facts_udf(F.col("raw_bytes")).alias("d")).select(
        "fetch_seq", "d.page_title", "d.download_href", "d.has_container"
    )


def decision_texts(landing: DataFrame, objects: DataFrame) -> DataFrame:
    """Visible decision text of every stored html version whose object exists."""
    rows = (
        landing.filter(F.col("file_extension") == "html")
        .select("source_identity", "file_hash", "landing_bucket", "file_path")
        .dropDuplicates(["source_identity", "file_hash"])
    )
    content = objects.select(F.col("bucket").alias("landing_bucket"), F.col("path").alias("file_path"), "content")
    content = keep_keys(content, rows, ["landing_bucket", "file_path"])
    j = rows.join(content, ["landing_bucket", "file_path"])
    x = j.select("source_identity", "file_hash", extract_content_udf(F.col("content")).alias("x"))
    return x.select(
        "source_identity", "file_hash",
        F.when(F.col("x.error").isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.col("x.error").alias("reason"),
        F.col("x.text").alias("text"),
    )
