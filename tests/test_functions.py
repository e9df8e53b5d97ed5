"""Column expressions on small rows built here, odd values included."""

import datetime as dt
from itertools import groupby

from pyspark.sql import functions as F

from docflow.functions.dates import chunk_bounds, chunk_count, published_date
from docflow.functions.filetype import detect_extension, stored_content_type
from docflow.functions.names import safe_component
from docflow.functions.text import normalise_title
from docflow.functions.urls import host_allowed, search_url
from docflow.plans import runs


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_safe_component(spark):
    values = ["UD893/2008: result", "  ADJ-1\t", "a\tb", "...", "", " . x . ", 'q"<>|*?', "a  b", None]
    got = one_col(spark, values, safe_component)
    assert got == ["UD893_2008_ result", "ADJ-1", "a_b", "unknown", "unknown", "x", "q______", "a b", None]


def test_published_date(spark):
    values = ["31/01/2024", " 7/8/2011 ", "30/02/2019", "31/13/2020", "00/00/0000", "2012-12-07", "n/a", "", "   ", None]
    got = one_col(spark, values, published_date)
    assert got == ["2024-01-31", "2011-08-07", "30/02/2019", "31/13/2020", "00/00/0000", "2012-12-07", "n/a", None, "", None]


def test_title(spark):
    got = one_col(spark, ["\n  UD75/2011  \tOrrin  \tv X", "   ", None, "A B"], normalise_title)
    assert got == ["UD75/2011 Orrin v X", None, None, "A B"]


def test_file_types(spark):
    rows = [
        (bytearray(b"%PDF-1.4"), "application/octet-stream", "https://h/x.bin"),
        (bytearray(b"PK\x03\x04"), "application/vnd.openxmlformats-officedocument.wordprocessingml.document", "https://h/x"),
        (bytearray(b"\xd0\xcf"), None, "https://h/a/X.DOC?dl=1"),
        (bytearray(b"xx"), "Text/HTML; charset=utf-8", "https://h/x"),
        (bytearray(b" \r\n<!DOCTYPE html><html>"), "application/octet-stream", "https://h/x"),
        (bytearray(b"\x89PNG"), "image/png", "https://h/x.png"),
        (bytearray(b"\x89PNG"), None, None),
    ]
    df = spark.createDataFrame(rows, "b binary, ct string, doc string")
    ext = detect_extension(F.col("b"), F.col("ct"), F.col("doc"))
    out = df.withColumn("e", ext).select(
        "e", stored_content_type(F.col("e"), F.col("ct"), F.col("doc"), F.col("b")).alias("t")
    )
    got = [tuple(r) for r in out.collect()]
    assert got == [
        ("pdf", "application/octet-stream"),
        ("docx", "application/vnd.openxmlformats-officedocument.wordprocessingml.document"),
        ("doc", "application/msword"),
        ("html", "text/html"),
        ("html", "text/html"),
        ("bin", "image/png"),
        ("html", "text/html"),
    ]


def chunks_by_day(start, end, months):
    """First and last day of each chunk, found by asking every day of the range which chunk it lies in.

    Months are counted from the one the range starts in; a chunk takes ``months`` of them.
    """
    days = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
    chunk_of = lambda day: ((day.year - start.year) * 12 + day.month - start.month) // months
    return [(found[0], found[-1]) for _, group in groupby(days, chunk_of) if (found := list(group))]


def test_every_day_lies_in_one_chunk(spark):
    cases = [
        (dt.date(2024, 1, 15), dt.date(2024, 3, 5), 1),
        (dt.date(2023, 12, 20), dt.date(2024, 5, 4), 3),
        (dt.date(2024, 2, 1), dt.date(2024, 2, 29), 1),
        (dt.date(2019, 1, 31), dt.date(2021, 2, 28), 5),
        (dt.date(2020, 6, 30), dt.date(2020, 6, 30), 12),
    ]
    df = spark.createDataFrame(cases, "s date, e date, n int")
    k = F.explode(F.sequence(F.lit(0), chunk_count(F.col("s"), F.col("e"), F.col("n")) - 1))
    ex = df.withColumn("k", k)
    lo, hi = chunk_bounds(F.col("s"), F.col("e"), F.col("n"), F.col("k"))
    got = {}
    for r in ex.select("s", "e", "n", "k", lo.alias("lo"), hi.alias("hi")).orderBy("s", "k").collect():
        got.setdefault((r.s, r.e, r.n), []).append((r.lo, r.hi))
    for s, e, n in cases:
        assert got[(s, e, n)] == chunks_by_day(s, e, n)
    assert len(got[cases[0]]) == 3 and len(got[cases[1]]) == 2


def test_validate_runs(spark):
    rows = [
        (1, " 2024-01-15 ", "2024-03-05", "1", "TRUE", None),
        (2, None, "2024-03-05", "1", "yes", None),
        (3, "15/01/2024", "2024-03-05", "1", "on", None),
        (4, "2024-03-05", "2024-01-15", "1", "1", None),
        (5, "2024-01-15", "2024-03-05", "0", "no", None),
        (6, "2024-02-30", "2024-03-05", "1", None, None),
        (7, "2024-01-01", "2024-01-31", "two", "", None),
    ]
    req = spark.createDataFrame(rows, "run_id long, start_date string, end_date string, partition_months string, "
                                      "refresh_existing string, body_filter string").withColumn(
        "requested_at", F.current_timestamp())
    got = {r.run_id: (r.valid, r.reason, r.refresh) for r in runs.validate_runs(req).collect()}
    assert got == {
        1: (True, None, True), 2: (False, "missing_date", True), 3: (False, "bad_date", True),
        4: (False, "reversed_range", True), 5: (False, "bad_months", False), 6: (False, "bad_date", False),
        7: (False, "bad_months", False),
    }


def test_search_url(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 31), "4101")], "s date, e date, c string")
    url = df.select(search_url(F.col("s"), F.col("e"), F.col("c"), F.lit(2))).first()[0]
    assert url == ("https://www.decisions-portal.example/en/search/?decisions=1&from=01%2F01%2F2024"
                   "&to=31%2F01%2F2024&legislationsub=&body=4101&pageNumber=2")


def test_host_allowed(spark):
    got = one_col(spark, ["decisions-portal.example", "WWW.Decisions-Portal.example", "decisions-portal.example.net",
                          "xdecisions-portal.example"], host_allowed)
    assert got == [True, True, False, False]


def test_html_sniff_reads_a_head_but_answers_for_the_whole_document(spark):
    import re

    from docflow.functions.filetype import SNIFF_BYTES, looks_like_html, starts_like
    from docflow.plans.crawl import _HTML_START, _utf8

    # Made-up document starts: whitespace runs that end just before, at and after the sniffed head.
    bodies = [b" " * n + tag for n in (0, SNIFF_BYTES - 20, SNIFF_BYTES - 8, SNIFF_BYTES - 1, SNIFF_BYTES, 3000)
              for tag in (b"<!DOCTYPE html><p>x", b"<HTML>", b"<body>")]
    bodies += [b"\xc2\xa0" * 600 + b"<html>", b"%PDF-1.7" + b"\x00" * 5000, b"", b"\t\r\n<!doctype html>"]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(bodies)], "i int, raw binary")
    got = {r.i: (r.latin, r.utf) for r in df.select(
        "i", looks_like_html(F.col("raw")).alias("latin"),
        starts_like(F.col("raw"), _HTML_START, _utf8, r"(?U)[\s\x{1c}-\x{1f}]").alias("utf"),
    ).collect()}
    for i, b in enumerate(bodies):
        latin = re.match(r"[ \t\n\r\x0b\f]*<(!doctype html|html)", b.decode("latin-1"), re.I) is not None
        utf = re.match(r"\s*<(!doctype html|html)", b.decode("utf-8", "replace"), re.I) is not None
        assert got[i] == (latin, utf), (i, b[:40])


def test_reading_tables_pins_the_session_to_utc(spark, data_root):
    import os

    from docflow.sources.tables import read_table

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    read_table(spark, os.path.join(data_root, "sf0.001"), "fetches")
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "256"


def test_first_of_repeated_query_parameters(spark):
    from docflow.functions.urls import query_param

    df = spark.createDataFrame([("?pageNumber=2&pageNumber=9",), ("?a=1&pageNumber=3&b=&pageNumber=4",), ("?xpageNumber=5",)], "u string")
    assert [r[0] for r in df.select(query_param(F.col("u"), "pageNumber")).collect()] == ["2", "3", None]


def test_a_huge_step_gives_one_chunk(spark):
    from docflow.functions.dates import chunk_bounds, chunk_count

    df = spark.sql("select date'2020-01-15' a, date'2021-03-10' b, 999999999 m, 0 k")
    count = chunk_count(F.col("a"), F.col("b"), F.col("m"))
    row = df.select(count, *chunk_bounds(F.col("a"), F.col("b"), F.col("m"), F.col("k"))).first()
    assert [str(x) for x in row] == ["1", "2020-01-15", "2021-03-10"]
