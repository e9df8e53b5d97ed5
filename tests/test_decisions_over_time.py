"""Served periods, split and withdrawn decisions, the word index and exported files on rows made up for the tests."""

import datetime as dt
import os
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from builders import T0, empty, fetch, fetches_df, landing_row
from docflow import jobs
from docflow.functions.hashing import source_identity
from docflow.plans import word_index
from docflow.plans.decisions import decision_ids, withdrawn
from docflow.plans.sightings import missed_corrections, served_periods
from docflow.plans.word_index import find_phrase, write_index
from docflow.plans.zone_files import check_files
from docflow.schemas import LANDING, OBJECTS, PROCESSED, RESULT_PAGES
from docflow.sources.files import file_name, object_path, write_files
from docflow.sources.tables import Tables


def test_periods_return_to_older_content_and_order_late_fetches_by_time(spark):
    made = [fetch(1, "X", "a"), fetch(2, "X", "a"), fetch(3, "X", "b"), fetch(9, "X", "a"), fetch(5, "Y", "a"), fetch(6, None, "a")]
    late = list(fetch(10, "X", "b"))
    late[1] = T0 + dt.timedelta(minutes=4)  # arrived last, fetched before the return to the first text
    rows = served_periods(fetches_df(spark, [*made, tuple(late)]), empty(spark, LANDING)).collect()
    by_identity = {}
    for r in sorted(rows, key=lambda r: r.period_no):
        by_identity.setdefault(r.source_identity, []).append(r)
    x, y = sorted(by_identity.values(), key=len, reverse=True)
    assert [(r.period_no, r.sightings) for r in x] == [(1, 2), (2, 2), (3, 1)]
    assert x[0].file_hash == x[2].file_hash != x[1].file_hash
    assert [r.replaced_at for r in x] == [x[1].first_seen, x[2].first_seen, None]
    assert x[1].last_seen - x[1].first_seen == dt.timedelta(minutes=1)
    assert [(r.sightings, r.replaced_at) for r in y] == [(1, None)]


def test_periods_and_corrections_of_empty_tables_are_empty(spark):
    nothing = fetches_df(spark, []), empty(spark, LANDING)
    assert served_periods(*nothing).count() == 0 and missed_corrections(*nothing).count() == 0


def test_only_the_newest_fetch_corrects_and_white_space_does_not(spark):
    fetches = fetches_df(spark, [
        fetch(1, "X", "a", title="Old"), fetch(2, "X", "a", title=" t\n", description=None, published=" 31/1/2024"),
    ])
    keys = fetches.select(source_identity(F.col("body"), F.col("identifier")), F.sha2("raw_bytes", 256)).first()
    landing = spark.createDataFrame([landing_row(*keys, "p")] * 2, LANDING)
    got = {(r.field, r.stored, r.current, r.fetch_seq) for r in missed_corrections(fetches, landing).collect()}
    assert got == {("title", "T", "t", 2), ("description", "D", None, 2)}


def test_identities_go_together_over_several_steps(spark):
    rows = [
        ("c", "B", " X ", "u1"), ("a", "B", "X", "u2"), ("b", "B", "Z", "u2"), ("d", "B", "Z", None), ("e", "C", "X", " "),
        ("f", "C", " ", " "), ("0", None, "X", None),
    ]
    versions = spark.createDataFrame(rows, "source_identity string, body string, identifier string, source_url string")
    assert {tuple(r) for r in decision_ids(versions).collect()} == {(i, "a") for i in "abcd"}


def listing(page_id, start, stated, identifiers, hour=12, number=1):
    """A result page; an identifier of None makes an unusable result."""
    items = "".join(
        f"<li class='each-item'><h2 class='title'><a title='{i}' href='/d/{n}.html'>x</a></h2></li>" if i else
        "<li class='each-item'><h2 class='title'></h2></li>" for n, i in enumerate(identifiers)
    )
    head = f"<div class='searchhead'>Showing 1 to 10 of {stated} results</div>" if stated is not None else ""
    return (page_id, "B", start, start, number, "https://h.example/s", T0.replace(hour=hour), 200, f"<html>{head}{items}</html>")


def test_only_complete_later_searches_withdraw(spark):
    months = {
        "2024-01-01": (1, ["K"], 12), "2024-02-01": (3, ["K"], 12), "2024-03-01": (None, ["K"], 12),
        "2024-04-01": (2, ["K", None], 12), "2024-05-01": (1, ["K"], 1),
    }
    pages = [listing(n, start, *page) for n, (start, page) in enumerate(months.items())]
    pages.append(listing(9, "2024-06-01", 1, [" moved "], hour=13))

    def landed(identity, identifier, start):
        row = list(landing_row(identity, "h", "p", identifier=identifier, body="B", ts=T0.replace(hour=6)))
        row[10] = start
        return tuple(row)

    landing = [landed(start, "gone", start) for start in [*months, "2024-07-01"]]
    landing += [landed("k", "K", "2024-01-01"), landed("m", "moved", "2024-01-01")]
    got = {r.source_identity: r for r in withdrawn(
        spark.createDataFrame(landing, LANDING), spark.createDataFrame(pages, RESULT_PAGES)).collect()}
    assert {i: r.status for i, r in got.items()} == {
        "2024-01-01": "withdrawn", "2024-02-01": "unknown", "2024-03-01": "unknown", "2024-04-01": "unknown",
        "2024-05-01": "unknown", "2024-07-01": "unknown", "k": "listed", "m": "listed",
    }
    assert got["m"].last_listed.hour == 13 and got["2024-01-01"].last_listed is None


def test_word_index_finds_words_and_phrases(spark, work_dir):
    texts = {"a": "O’Neill v B2, o’neill", "b": "Café b2 v", "c": "…"}
    landing = spark.createDataFrame([landing_row(i, i, i) for i in texts] * 2, LANDING)
    objects = spark.createDataFrame([
        (i, "landing", bytearray(f"<div class='content'><p>{t}</p></div>".encode()), None, T0) for i, t in texts.items()
    ], OBJECTS)
    index = write_index(landing, objects, f"{work_dir}/index")
    got = {(r.word, r.source_identity): (r.positions, r.documents) for r in index.collect()}
    assert got == {
        ("o", "a"): ([1, 5], 1), ("neill", "a"): ([2, 6], 1), ("v", "a"): ([3], 2), ("b2", "a"): ([4], 2),
        ("café", "b"): ([1], 1), ("b2", "b"): ([2], 2), ("v", "b"): ([3], 2),
    }
    assert [tuple(r) for r in find_phrase(index, "V B2").collect()] == [("a", [3])]
    assert [tuple(r) for r in find_phrase(index, "O'Neill").collect()] == [("a", [1, 5])]
    assert find_phrase(index, "B2 O neill v").count() == 0 == find_phrase(index, "!").count()


def test_word_index_of_given_tables_covers_every_word(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    newest = {(r.source_identity, r.file_hash) for r in jobs.latest_version_per_identity(spark, folder).collect()}
    want = {}
    for r in jobs.extract_decision_text(spark, folder).where("status = 'ok'").collect():
        if (r.source_identity, r.file_hash) in newest:
            text = unicodedata.normalize("NFC", r.text)
            for n, word in enumerate(re.findall(r"[^\W_]+", text), 1):
                want.setdefault((word.lower(), r.source_identity), []).append(n)
    got = {(r.word, r.source_identity): r.positions for r in jobs.decision_word_index(spark, folder).collect()}
    assert want and got == want


@pytest.mark.parametrize("path", [
    "landing/B/2024-01/X.html", "a", "a/b", "", "/", "a//b/", ".x/_y", "50% ~/+1", "é" * 300, "x" * 200, "x" * 201, "x" * 199 + "._y/..",
])
def test_file_names_give_back_their_paths(path):
    name = file_name(path)
    assert object_path(name) == path
    assert all(0 < len(part) <= 202 and part[0] != "." for part in name.split("/"))


def test_check_sees_files_changed_lost_and_added(spark, work_dir):
    # A file and a folder of the same name, an empty object, one larger than a piece, and names that need quoting.
    contents = {"a": b"1", "a/b": b"", "big": b"x" * 9_000_001, "ü %41": b"2", "lost": b"3"}
    objects = spark.createDataFrame([(p, "landing", bytearray(c), None, T0) for p, c in contents.items()], OBJECTS)
    hashes = {r.path: r.h for r in objects.select("path", F.sha2("content", 256).alias("h")).collect()}
    landing = spark.createDataFrame([landing_row(p, h, p) for p, h in hashes.items()], LANDING)
    folder = f"{work_dir}/export"
    for _ in range(2):
        write_files(objects, folder)

    def status():
        return {r.path: (r.status, r.size) for r in check_files(folder, landing, empty(spark, PROCESSED)).collect()}

    first = {p: ("ok", len(c)) for p, c in contents.items()}
    assert status() == first
    name = {p: f"{folder}/{file_name('landing/' + p)}" for p in [*contents, "new"]}
    with open(name["a"], "ab") as f:
        f.write(b"!")
    with open(name["new"], "wb") as f:
        f.write(b"new")
    os.remove(name["lost"])
    assert status() == first | {"a": ("changed", 2), "new": ("unrecorded", 3), "lost": ("missing", None)}


def test_check_of_an_empty_export(spark, work_dir):
    write_files(empty(spark, OBJECTS), f"{work_dir}/export")
    assert check_files(f"{work_dir}/export", empty(spark, LANDING), empty(spark, PROCESSED)).count() == 0


def test_word_index_has_one_python_step_at_a_time(spark, work_dir, data_root, monkeypatch):
    """Each further Python step in a job keeps another process with its own memory on every core."""
    steps, stage = [], word_index.stage

    def counted(df, name):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        steps.append(plan.count("ArrowEvalPython"))
        return stage(df, name)

    monkeypatch.setattr(word_index, "stage", counted)
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    write_index(t.landing_records, t.objects, f"{work_dir}/index")
    assert max(steps) == 1
