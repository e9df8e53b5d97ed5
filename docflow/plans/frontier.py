"""The crawl frontier: URLs that fetched pages name but nobody has fetched yet.

A crawl that was stopped resumes from this table. Each result page and each
decision page is parsed once; everything after that compares URLs as exact
text, reduced to one row per URL before it is joined to what was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.functions.text import blank_to_null
from docflow.functions.urls import host_allowed
from docflow.operators.html import resolve_link_udf
from docflow.plans.crawl import detail_facts, next_href, ok_pages, parsed, records
from docflow.session import stage

SEARCH = ["body", "partition_start", "partition_end"]


def _open_urls(found: DataFrame, fetched: DataFrame, source: DataFrame, key: str, kind: str) -> DataFrame:
    """Allowed URLs of ``found`` (url, host, key) that ``fetched`` (url) does not hold, with their search.

    The search is that of the smallest ``key`` of ``source`` that names the URL.
    """
    first = (
        found.where(F.col("url").isNotNull() & F.coalesce(host_allowed(F.col("host")), F.lit(False)))
        .groupBy("url").agg(F.min(key).alias(key))
        .join(fetched.distinct(), "url", "left_anti")
    )
    return first.join(source.select(key, *SEARCH), key).select(F.lit(kind).alias("kind"), "url", *SEARCH)


def crawl_frontier(pages: DataFrame, fetches: DataFrame, landing: DataFrame) -> DataFrame:
    """URLs still to fetch: result pages, detail pages and linked documents, with their search.

    * ``page``: addresses of result pages and of their next pages without an
      HTTP 200 fetch;
    * ``detail``: links of usable results whose identity has no landed
      version, unless a fetch came from that link;
    * ``document``: download links of fetched decision pages, unless a fetch
      took that document.

    Links off the allowed domain and links that resolve to no address are
    left out, each on its own.
    """
    facts = stage(parsed(ok_pages(pages)), "parsed_result_pages")
    links = pages.select("page_id", "url", F.col("url").alias("href")).unionByName(
        facts.select("page_id", "url", next_href().alias("href"))
    )
    own = F.col("url") == F.col("href")
    page_urls = links.where("href is not null").withColumn("to", resolve_link_udf("url", "href")).select(
        "page_id", F.when(own, F.col("url")).otherwise(F.col("to.absolute")).alias("url"), "to.host"
    )

    details = (
        records(facts).where(F.col("status") == "ok")
        .join(landing.select("source_identity").distinct(), "source_identity", "left_anti")
        .select("page_id", F.col("source_url").alias("url"), "host")
    )

    bare = fetches.where(blank_to_null(F.col("document_url")).isNull())
    downloads = (
        detail_facts(bare).where("download_href is not null")
        .join(bare.select("fetch_seq", "source_url"), "fetch_seq")
        .withColumn("to", resolve_link_udf("source_url", "download_href"))
        .select("fetch_seq", F.col("to.absolute").alias("url"), "to.host")
    )
    return (
        _open_urls(page_urls, ok_pages(pages).select("url"), pages, "page_id", "page")
        .unionByName(_open_urls(details, fetches.select(F.col("source_url").alias("url")), pages, "page_id", "detail"))
        .unionByName(
            _open_urls(downloads, fetches.select(F.col("document_url").alias("url")), fetches, "fetch_seq", "document")
        )
    )
