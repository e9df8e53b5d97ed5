"""URL expressions: search URLs, URL paths, hosts and domain checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Search endpoint of the decisions portal.
SEARCH_URL = "https://www.decisions-portal.example/en/search/"

#: Domain the crawl may follow links on (the domain itself and subdomains).
ALLOWED_DOMAIN = "decisions-portal.example"

#: RFC 3986 appendix B split: optional scheme, optional authority, then path.
_PATH_RE = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"


def form_encode(c: Column) -> Column:
    """``application/x-www-form-urlencoded`` value encoding.

    Java's encoder leaves ``*`` alone and escapes ``~``; the form encoding
    used by the portal does the opposite, so both are corrected.
    """
    return F.replace(F.replace(F.url_encode(c), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def search_url(start: Column, end: Column, site_code: Column, page: Column | None = None) -> Column:
    """Search URL of one date chunk and body; ``pageNumber`` only past page 1.

    Parameter order: decisions, from, to, legislationsub (empty), body and the
    optional pageNumber; dates are ``dd/MM/yyyy``, form-encoded.
    """
    url = F.concat(
        F.lit(SEARCH_URL + "?decisions=1&from="), form_encode(F.date_format(start, "dd/MM/yyyy")),
        F.lit("&to="), form_encode(F.date_format(end, "dd/MM/yyyy")),
        F.lit("&legislationsub=&body="), form_encode(site_code),
    )
    if page is None:
        return url
    return F.when(page > 1, F.concat(url, F.lit("&pageNumber="), page.cast("string"))).otherwise(url)


def url_path(url: Column) -> Column:
    """Path part of a URL, without scheme, authority, query or fragment."""
    return F.regexp_extract(url, _PATH_RE, 1)


def query_param(url: Column, name: str) -> Column:
    """First raw value of query parameter ``name``, or null when absent."""
    pat = rf"^[^?#]*\?(?:[^#]*?&)??{name}=([^&#]*)"
    return F.when(url.rlike(pat), F.regexp_extract(url, pat, 1))


def host_allowed(host: Column, domain: str = ALLOWED_DOMAIN) -> Column:
    """The host is ``domain`` or a subdomain of it (case-insensitive)."""
    h, d = F.lower(host), domain.lower()
    return (h == d) | h.endswith("." + d)
