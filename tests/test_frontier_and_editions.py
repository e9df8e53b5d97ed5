"""The crawl frontier, text changes, stream outcomes and run events on rows made up for the tests."""

import json

from pyspark.sql import functions as F

from builders import T0, empty, fetch, fetches_df, landing_row
from docflow.operators.words import word_changes
from docflow.plans.editions import version_text_changes
from docflow.plans.frontier import crawl_frontier
from docflow.schemas import LANDING, OBJECTS, RESULT_PAGES

HOST = "https://www.decisions-portal.example"


def result_page(page_id, number, links, status=200, next_link=None):
    items = "".join(f"<li class='each-item'><h2 class='title'><a title='{i}' href='{h}'>x</a></h2></li>" for i, h in links)
    pager = f"<ul class='pager'><li><a href='{next_link}'>next</a></li></ul>" if next_link else ""
    url = f"{HOST}/en/search/?pageNumber={number}"
    return (page_id, "B", "2024-01-01", "2024-01-31", number, url, T0, status, f"<html>{items}{pager}</html>")


def test_frontier_lists_each_open_url_once(spark):
    pages = spark.createDataFrame([
        result_page(1, 1, [("A", "/en/a.html"), ("K", "/en/known.html"), ("F", "/en/fetched.html"),
                           ("X", "https://elsewhere.example/x.html"), ("Y", "http://[bad/y")], next_link="?pageNumber=2"),
        result_page(2, 1, [("A", "/en/a.html")], next_link="?pageNumber=2"),
        result_page(3, 3, [], status=500),
    ], RESULT_PAGES)
    known = pages.limit(1).select(F.sha2(F.lit("B:K"), 256)).first()[0]
    landing = spark.createDataFrame([landing_row(known, "h", "p")], LANDING)
    page = b"<!DOCTYPE html><html><a class='download' href='%s'>file</a></html>"
    fetches = fetches_df(spark, [
        fetch(1, "F", page % b"/files/f.pdf", source_url=f"{HOST}/en/fetched.html"),
        fetch(2, "G", page % b"/files/g.pdf", source_url=f"{HOST}/en/g.html"),
        fetch(3, "G", b"%PDF g", source_url=f"{HOST}/en/g.html", document_url=f"{HOST}/files/g.pdf"),
        fetch(4, "H", page % b"http://[bad/h", source_url=f"{HOST}/en/h.html"),
        fetch(5, "I", page % b"/files/i.pdf", source_url=None),
    ])
    got = sorted((r.kind, r.url.removeprefix(HOST)) for r in crawl_frontier(pages, fetches, landing).collect())
    assert got == [
        ("detail", "/en/a.html"), ("document", "/files/f.pdf"),
        ("page", "/en/search/?pageNumber=2"), ("page", "/en/search/?pageNumber=3"),
    ]


def test_frontier_of_empty_tables_is_empty(spark):
    assert crawl_frontier(empty(spark, RESULT_PAGES), fetches_df(spark, []), empty(spark, LANDING)).count() == 0


def test_word_changes_count_repeats_and_ignore_order():
    assert word_changes("a b b", "b a b") == (0, 0)
    assert word_changes("", "a a B") == (3, 0)
    assert word_changes("a a b", "a c") == (1, 2)
    assert word_changes("", "") == (0, 0)


def test_text_changes_follow_the_order_of_landing(spark):
    texts = {"h2": "one two", "h1": "one two three", "h3": "two one", "h4": None}
    ages = {"h2": 1, "h1": 2, "h3": 2, "h4": 3}
    landing = spark.createDataFrame(
        [landing_row("s", h, h, ts=T0.replace(hour=ages[h])) for h in texts] * 2 + [landing_row("other", "h1", "h1")], LANDING
    )
    objects = spark.createDataFrame([
        (h, "landing", bytearray((f"<div class='content'><p>{t}</p></div>" if t else "<p>no container</p>").encode()), None, T0)
        for h, t in texts.items()
    ], OBJECTS)
    got = {tuple(r)[1:] for r in version_text_changes(landing, objects).collect()}
    assert got == {("h1", "h2", True, 1, 0), ("h3", "h1", True, 0, 1)}
