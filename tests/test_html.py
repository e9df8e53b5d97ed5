"""HTML facts on pages written here (made-up decisions and search pages)."""

import datetime as dt

from docflow.operators.html import NO_CONTAINER, detail_facts, extract_content, result_page_facts
from docflow.plans import crawl
from docflow.schemas import RESULT_PAGES

# A made-up search result page in the portal's layout.
SEARCH_PAGE = """<html><body>
<div class="searchhead">Page one of 5871 results <span>newest first</span></div>
<ul class="results">
<li class="each-item"><h2 class="title"><a title="REF/90-1" href="/en/cases/ref-90-1.html">REF/90-1</a></h2>
<span class="date">17/06/2031</span><p class="description" title="A lamp maker and a lighthouse">x</p></li>
<li class="each-item"><h2 class="title"><a href="">  ADJ-2 &amp; co </a></h2><a class="btn" href="//cdn.example/x.html">View</a>
<span class="date"> 5/2/2024 </span><p class="description">
  One <span> Two &amp; Three </span>
</p></li>
<li class="each-item"><h2 class="title"><a title="">  </a></h2><span class="date">n/a</span></li>
<li class="each-item"><h2 class="title"><a title="ADJ-4" href="?q=1">ADJ-4</a></h2></li>
<li class="each-item"><h2 class="title"><a title="ADJ-5" href="rel/page.html">ADJ-5</a></h2></li>
</ul>
<ul class="pager"><li><a href="?decisions=1&amp;pageNumber=x">x</a></li>
<li><a href="?decisions=1&amp;pageNumber=1">1</a></li><li><a href="?decisions=1&amp;pageNumber=2">2</a></li></ul>
</body></html>"""

PAGE_URL = "https://www.decisions-portal.example/en/search/?decisions=1&body=4101"

# A made-up decision page with chrome inside and around the content container.
DECISION_PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a=1;</script></head><body>
<header>Site</header><nav><a href="/">Home</a></nav>
<div class="content"><h1>  ADJ-1 \n Someone v Company  </h1><p>Decision <b>text &amp; more
<p class="cookie">Cookies</p><!-- note --><button>Print</button><form>f</form><div class="no-print">np</div>
<p>Final.</p></div><a class="download" href="/files/ADJ-1.pdf">pdf</a><footer>F</footer></body></html>"""


def test_result_page_facts():
    f = result_page_facts(SEARCH_PAGE, PAGE_URL)
    assert f["listed"] == 5
    items = f["items"]
    assert items[0]["raw_identifier"] == "REF/90-1" and items[0]["description"] == "A lamp maker and a lighthouse"
    assert items[0]["absolute"] == "https://www.decisions-portal.example/en/cases/ref-90-1.html"
    assert items[1]["raw_identifier"] == "  ADJ-2 & co " and items[1]["href"] == "//cdn.example/x.html"
    assert items[1]["absolute"] == "https://cdn.example/x.html" and items[1]["host"] == "cdn.example"
    assert items[1]["description"] == "One Two & Three"
    assert items[2]["raw_identifier"] == "  " and items[2]["href"] is None
    assert items[3]["absolute"] == "https://www.decisions-portal.example/en/search/?q=1"
    assert items[4]["absolute"] == "https://www.decisions-portal.example/en/search/rel/page.html"


def test_records_and_page_facts(spark):
    rows = [(1, "Workplace Adjudication Service", "2031-06-01", "2031-06-30", 1, PAGE_URL,
             dt.datetime(2026, 1, 1), 200, SEARCH_PAGE),
            (2, "Workplace Adjudication Service", "2031-06-01", "2031-06-30", 2, PAGE_URL,
             dt.datetime(2026, 1, 1), 500, "")]
    pages = spark.createDataFrame(rows, RESULT_PAGES)
    recs = {r.position: r for r in crawl.parse_result_pages(pages).collect()}
    assert len(recs) == 5
    assert recs[1].published_date == "2031-06-17" and recs[2].published_date == "2024-02-05"
    assert recs[2].identifier == "ADJ-2 & co"
    assert recs[3].status == "failed" and recs[3].reason == "result_missing_identifier_or_url"
    facts = crawl.page_facts(pages).collect()
    assert len(facts) == 1
    assert facts[0].expected_results == 5871 and facts[0].listed == 5
    assert facts[0].next_href == "?decisions=1&pageNumber=2"


def test_result_count_needs_plain_digits(spark):
    head = '<div class="searchhead">Shows 1 to 10 of 1,234 results</div>'
    rows = [(1, "B", "2031-06-01", "2031-06-30", 1, PAGE_URL, dt.datetime(2026, 1, 1), 200, head)]
    facts = crawl.page_facts(spark.createDataFrame(rows, RESULT_PAGES)).first()
    assert facts.expected_results is None and facts.listed == 0 and facts.next_href is None


def test_decision_page():
    facts = detail_facts(DECISION_PAGE)
    assert facts == {"page_title": "ADJ-1 Someone v Company", "download_href": "/files/ADJ-1.pdf", "has_container": True}
    text, out, err = extract_content(DECISION_PAGE)
    assert err is None
    assert text == "ADJ-1 Someone v Company Decision text & more Final."
    doc = out.decode("utf-8")
    assert "Cookies" not in doc and "Print" not in doc and "Home" not in doc and "<!-- note -->" in doc
    assert extract_content("<html><body><p>none</p></body></html>") == (None, None, NO_CONTAINER)


def test_page_chain(spark):
    def page(pid, n, next_n):
        pager = f'<ul class="pager"><a href="?pageNumber={next_n}">n</a></ul>' if next_n else ""
        return (pid, "B", "2031-06-01", "2031-06-30", n, PAGE_URL, dt.datetime(2026, 1, 1), 200,
                f"<html><body>{pager}</body></html>")
    rows = [page(1, 1, 2), page(2, 2, 3), page(3, 3, None), page(4, 5, None), page(5, 2, 3)]
    got = crawl.page_chains(spark.createDataFrame(rows, RESULT_PAGES)).first()
    assert (got.reachable_pages, got.last_page, got.broken) == (3, 3, True)


def test_detail_facts_filter_html(spark):
    from builders import fetch, fetches_df
    rows = [fetch(1, "ADJ-1", b"\r\n  " + DECISION_PAGE.encode()), fetch(2, "ADJ-2", b"%PDF-1.4 \xff\xfe")]
    got = crawl.detail_facts(fetches_df(spark, rows)).collect()
    assert [(r.fetch_seq, r.page_title, r.has_container) for r in got] == [(1, "ADJ-1 Someone v Company", True)]



def test_results_do_not_depend_on_nesting_or_one_bad_link(spark):
    # A made-up page with open tags all over, a malformed link and list items without end tags.
    items = "".join(f'<li class="each-item"><h2 class="title"><a title="R-{i}" href="{link}">x</a></h2>' for i, link in enumerate(["/a", "http://[bad/x"]))
    items += '<li class="each-item"><span class="date">1/2/2030</span><li class="each-item"><h2 class="title"><a title="R-3" href="/c">x</a></h2>'
    found = result_page_facts("<i>" * 50_000 + f"<ul>{items}</ul>", PAGE_URL)
    assert [(i["raw_identifier"], i["href"]) for i in found["items"]] == [("R-0", "/a"), ("R-1", "http://[bad/x"), (None, None), ("R-3", "/c")]
    assert found["items"][1]["absolute"] is None and found["items"][3]["host"] == "www.decisions-portal.example"
    text, output, error = extract_content('<div class="content">' + "<p>word " * 50_000)
    assert error is None and len(text.split()) == 50_000 and output.count(b"</p>") == 50_000
