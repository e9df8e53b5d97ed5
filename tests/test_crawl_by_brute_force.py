"""Crawl jobs against a brute-force reading of the same pages.

Each page is read with the plain-Python page reader (its DOM rules are tested
in test_html); every rule after that (status split, identities, dates, copies
of a page, sums, next links, reachability, coverage, skips) is computed here
with loops and dictionaries and compared with the Spark plans, on made-up
pages with odd cases and on the given tables.
"""

import datetime as dt
import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from urllib.parse import urljoin, urlsplit

import pytest

import compare
from builders import fetch, fetches_df
from docflow.operators.html import result_page_facts
from docflow.plans import crawl
from docflow.schemas import LANDING, RESULT_PAGES
from docflow.sources.tables import read_table

DOMAIN = "decisions-portal.example"
MISSING = "result_missing_identifier_or_url"
T = dt.datetime(2026, 1, 5)


def iso_date(text):
    if text is None or text == "":
        return None
    s = text.strip()
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s)
    if m:
        try:
            return dt.date(int(m[3]), int(m[2]), int(m[1])).isoformat()
        except ValueError:
            pass
    return s


def expected_of(head):
    m = re.search(r"of\s+([0-9]+)\s+results", head, re.I)
    return int(m[1]) if m else None


def page_query_number(href):
    query = urlsplit(href).query if "?" in href else ""
    for part in query.split("&"):
        if part.startswith("pageNumber="):
            v = part[len("pageNumber="):]
            return int(v) if v.isdigit() and v.isascii() else None
    return None


class Brute:
    """Every crawl rule over collected page rows, in plain Python."""

    def __init__(self, pages, landing_identities, fetch_counts):
        self.pages = pages
        self.ok = [p for p in pages if p.status_code == 200]
        self.facts = {p.page_id: result_page_facts(p.html, p.url) for p in self.ok}
        self.known = set(landing_identities)
        self.fetch_counts = fetch_counts
        firsts = {}
        for p in self.ok:
            k = (p.body, p.partition_start, p.page_number)
            if k not in firsts or p.page_id < firsts[k].page_id:
                firsts[k] = p
        self.firsts = firsts

    def records(self):
        out = []
        for p in self.ok:
            for it in self.facts[p.page_id]["items"]:
                raw, href = it["raw_identifier"], it["href"]
                if raw is None or href is None:
                    out.append((p.page_id, it["position"], "failed", MISSING, None, None, None, None, None))
                    continue
                sid = hashlib.sha256(f"{p.body}:{raw}".encode()).hexdigest()
                out.append((p.page_id, it["position"], "ok", None, raw.strip(), urljoin(p.url, href), sid,
                            it["description"], iso_date(it["date_text"])))
        return out

    def next_href(self, p):
        for h in self.facts[p.page_id]["pager_hrefs"]:
            if page_query_number(h) == p.page_number + 1:
                return h
        return None

    def page_facts(self):
        return [(p.page_id, expected_of(self.facts[p.page_id]["searchhead"]), self.facts[p.page_id]["listed"],
                 self.next_href(p)) for p in self.ok]

    def expected(self):
        per = defaultdict(list)
        for (body, start, number), p in self.firsts.items():
            if number == 1:
                per[(body, start)].append(expected_of(self.facts[p.page_id]["searchhead"]))
        out = {}
        for k, vals in per.items():
            known = [v for v in vals if v is not None]
            out[k] = (sum(known) if known else None, len(vals))
        return out

    def results_per_page(self):
        return [(b, s, n, self.facts[p.page_id]["listed"],
                 sum(1 for it in self.facts[p.page_id]["items"] if it["raw_identifier"] and it["href"]))
                for (b, s, n), p in self.firsts.items()]

    def links(self):
        out = []
        for p in self.ok:
            for it in self.facts[p.page_id]["items"]:
                if it["raw_identifier"] is None or it["href"] is None:
                    continue
                absolute = urljoin(p.url, it["href"])
                try:
                    host = urlsplit(absolute).hostname
                except ValueError:
                    host = None
                out.append((p.page_id, it["position"], it["href"], absolute, host.lower() if host else None))
        return out

    def allowed(self):
        hosts = Counter(h for *_, h in self.links())
        return [(h, h is not None and (h == DOMAIN or h.endswith("." + DOMAIN)), n) for h, n in hosts.items()]

    def chains(self):
        by_search = defaultdict(dict)
        for (b, s, n), p in self.firsts.items():
            by_search[(b, s)][n] = p
        out = []
        for (b, s), numbered in by_search.items():
            if 1 not in numbered:
                continue
            last = 1
            while last + 1 in numbered and page_query_number(self.next_href(numbered[last]) or "") == last + 1:
                last += 1
            out.append((b, s, last, last, any(n > last for n in numbered)))
        return out

    def skips(self):
        return [(r[0], r[1], r[6], "skip" if r[6] in self.known else "fetch") for r in self.records() if r[2] == "ok"]

    def coverage(self):
        searches = {(p.body, p.partition_start) for p in self.pages}
        expected = self.expected()
        listed = Counter()
        for b, s, _, results, _ in self.results_per_page():
            listed[(b, s)] += results
        ok_numbers = defaultdict(set)
        for p in self.ok:
            ok_numbers[(p.body, p.partition_start)].add(p.page_number)
        out = []
        for k in searches:
            exp = expected.get(k, (None, 0))[0]
            if exp is None:
                missing = 0
            else:
                want = math.ceil(exp / 10)
                missing = max(want - sum(1 for n in ok_numbers[k] if 1 <= n <= want), 0)
            out.append((*k, exp, listed[k], self.fetch_counts.get(k, 0), missing))
        return out


def check(spark, pages_df, landing_df, fetches):
    pages = pages_df.collect()
    counts = Counter((f.body, f.partition_start) for f in fetches.select("body", "partition_start").collect())
    b = Brute(pages, [r.source_identity for r in landing_df.select("source_identity").collect()], counts)
    exp = b.expected()
    cases = {
        "parse_result_pages": (crawl.parse_result_pages(pages_df), b.records()),
        "search_page_facts": (crawl.page_facts(pages_df), b.page_facts()),
        "crawl_expected_results": (crawl.expected_results(pages_df), [(*k, v[0], v[1]) for k, v in exp.items()]),
        "results_per_page": (crawl.results_per_page(pages_df), b.results_per_page()),
        "resolve_result_links": (crawl.resolved_links(pages_df), b.links()),
        "allowed_domain_links": (crawl.allowed_domain_links(pages_df, DOMAIN), b.allowed()),
        "page_chain_reachability": (crawl.page_chains(pages_df), b.chains()),
        "skip_known_sources": (crawl.skip_known(pages_df, landing_df, refresh=False), b.skips()),
        "search_coverage": (crawl.search_coverage(pages_df, fetches), b.coverage()),
    }
    problems = {}
    for name, (df, want) in cases.items():
        d = compare.diff(compare.spark_rows(df), want)
        if d:
            problems[name] = d
    assert not problems, problems
    return b


PAGE_URL = "https://www.decisions-portal.example/en/search/?decisions=1&body=15"


def page(items, head="Shows 1 to 10 of 25 results", pager=()):
    lis = "".join(f'<li class="each-item">{it}</li>' for it in items)
    links = "".join(f'<li><a href="{h}">x</a></li>' for h in pager)
    return (f'<html><body><div class="searchhead">{head} <span>sorted</span></div>'
            f'<ul class="results">{lis}</ul><ul class="pager">{links}</ul></body></html>')


def item(ident, href, date="31/01/2024", desc="D"):
    return (f'<h2 class="title"><a title="{ident}" href="{href}">{ident}</a></h2>'
            f'<span class="date">{date}</span><p class="description">{desc}</p>')


def made_up_pages(spark):
    # Made-up result pages: copies of a page, a failed fetch, a gap in the chain, a
    # non-numeric page link, a no-break space in the header and links of every form.
    a, b2, c = ("Body A", "2024-01-01"), ("Body B", "2024-02-01"), ("Body C", "2024-03-01")
    rows = [
        (1, *a, 1, [item("ADJ-1", "https://www.decisions-portal.example/en/cases/adj-1.html"),
                    item(" ADJ-2 ", "//cdn.elsewhere.example/x.html", date=" 5/2/2024 "),
                    item("ADJ-3", "/en/cases/adj-3.html", date="30/02/2019"),
                    '<h2 class="title"><a title="">  </a></h2>',
                    item("ADJ-4", "?id=4", date="1/1/0000"),
                    item("ADJ-5", "cases/adj-5.html", date="")],
         "Shows 1 to 10 of 25 results", ["?decisions=1&pageNumber=2"], 200),
        (7, *a, 1, [item("ADJ-1", "https://www.decisions-portal.example/en/cases/adj-1.html")],
         "Shows 1 to 10 of 30 results", ["?decisions=1&pageNumber=2"], 200),
        (2, *a, 2, [item("ADJ-6", "HTTPS://WWW.Decisions-Portal.EXAMPLE/en/cases/adj-6.html")],
         "Shows 11 to 20 of 25 results", ["?decisions=1&pageNumber=1", "?decisions=1&pageNumber=3"], 200),
        (4, *a, 4, [item("ADJ-7", "https://decisions-portal.example.net/x.html")], "of 25 results", [], 200),
        (5, *b2, 1, [], "", [], 500),
        (6, *b2, 1, [item("LCR-1", "/en/cases/lcr-1.html")], "Shows 1 to 1 of\u00a012 RESULTS",
         ["?pageNumber=abc", "?decisions=1&pageNumber=2"], 200),
        (8, *b2, 2, [item("LCR-2", "https://sub.decisions-portal.example/y.html")], "of 1,234 results", [], 200),
        (9, *c, 2, [item("ED-1", "/en/cases/ed-1.html")], "of 3 results", [], 200),
    ]
    data = [
        (pid, body, start, start[:8] + "28", number, PAGE_URL, T, status, page(items, head, pager))
        for pid, body, start, number, items, head, pager, status in rows
    ]
    return spark.createDataFrame(data, RESULT_PAGES)


def test_made_up_pages(spark):
    pages = made_up_pages(spark)
    known = hashlib.sha256(b"Body A:ADJ-3").hexdigest()
    landing = spark.createDataFrame(
        [(known, "f" * 64, "ADJ-3", None, None, None, "Body A", None, None, "2024-01", "2024-01-01",
          "2024-01-28", "text/html", "html", "landing", "landing/x.html", T)], LANDING)
    fetches = fetches_df(spark, [fetch(1, "ADJ-1", "A", body="Body A", month="2024-01"),
                                 fetch(2, "ADJ-9", "B", body="Body A", month="2024-01")])
    b = check(spark, pages, landing, fetches)
    chains = {(r[0], r[1]): r[2:] for r in b.chains()}
    assert chains[("Body A", "2024-01-01")] == (2, 2, True)
    assert dict(((k, v[0]) for k, v in b.expected().items()))[("Body B", "2024-02-01")] == 12
    assert sorted(r[3] for r in b.skips() if r[3] == "skip") == ["skip"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    check(spark, read_table(spark, d, "result_pages"), read_table(spark, d, "landing_records"),
          read_table(spark, d, "fetches"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_run_summary(spark, data_root, folder):
    from docflow.plans import landing as L
    from docflow.plans import reports

    d = os.path.join(data_root, folder)
    pages, landing = read_table(spark, d, "result_pages"), read_table(spark, d, "landing_records")
    fetches, objects = read_table(spark, d, "fetches"), read_table(spark, d, "objects")
    plan = L.plan_landing(fetches, landing, objects)
    got = reports.ingest_summary(pages, landing, plan.outcomes).first().asDict()
    b = Brute(pages.collect(), [r.source_identity for r in landing.select("source_identity").collect()], {})
    statuses = Counter(r.status for r in plan.outcomes.select("status").collect())
    records = b.records()
    known = [v for v, _ in b.expected().values() if v is not None]
    want = {
        "expected": sum(known) if known else None,
        "found": len(records),
        "succeeded": statuses["landed"] + statuses["unchanged"],
        "landed": statuses["landed"],
        "unchanged": statuses["unchanged"],
        "failed": statuses["failed"] + sum(1 for r in records if r[2] == "failed")
        + sum(1 for p in b.pages if p.status_code != 200),
        "skipped": sum(1 for r in b.skips() if r[3] == "skip"),
    }
    assert got == want


def looks_like_html(raw):
    return re.match(r"\s*<(!doctype html|html)", bytes(raw).decode("utf-8", "replace"), re.I) is not None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_detail_facts_and_decision_text(spark, data_root, folder):
    from docflow.operators.html import detail_facts, extract_content

    d = os.path.join(data_root, folder)
    fetches = read_table(spark, d, "fetches")
    want = []
    for f in fetches.select("fetch_seq", "raw_bytes").collect():
        if looks_like_html(f.raw_bytes):
            facts = detail_facts(bytes(f.raw_bytes).decode("utf-8", "replace"))
            want.append((f.fetch_seq, facts["page_title"], facts["download_href"], facts["has_container"]))
    assert not compare.diff(compare.spark_rows(crawl.detail_facts(fetches)), want)

    landing, objects = read_table(spark, d, "landing_records"), read_table(spark, d, "objects")
    content = {(o.bucket, o.path): bytes(o.content) for o in objects.collect()}
    versions = {}
    for r in landing.filter("file_extension = 'html'").collect():
        if (r.landing_bucket, r.file_path) in content:
            versions.setdefault((r.source_identity, r.file_hash), (r.landing_bucket, r.file_path))
    want = []
    for (sid, fh), key in versions.items():
        text, _, error = extract_content(content[key].decode("utf-8", "replace"))
        want.append((sid, fh, "failed" if error else "ok", error, text))
    assert not compare.diff(compare.spark_rows(crawl.decision_texts(landing, objects)), want)
