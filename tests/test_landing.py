"""Landing rules on small fetch batches built here."""

import hashlib
import os

from builders import collect_by, empty_state, fetch, fetches_df
from docflow.plans import landing as L

BODY = "Workplace Adjudication Service"


def sid(identifier, body=BODY):
    return hashlib.sha256(f"{body}:{identifier}".encode()).hexdigest()


def test_a_b_a_stores_two_versions(spark):
    f = fetches_df(spark, [fetch(1, "ADJ-1", "A"), fetch(2, "ADJ-1", "B"), fetch(3, "ADJ-1", "A")])
    landing, objects, _ = empty_state(spark)
    plan = L.plan_landing(f, landing, objects)
    out = collect_by(plan.outcomes, "fetch_seq")
    assert [out[i]["status"] for i in (1, 2, 3)] == ["landed", "landed", "unchanged"]
    assert out[1]["file_path"] == "landing/Workplace Adjudication Service/2024-01/ADJ-1.html"
    assert out[2]["file_path"].endswith("ADJ-1--" + out[2]["file_hash"][:12] + ".html")
    assert out[3]["file_path"] == out[1]["file_path"]
    assert plan.rows.count() == 2 and plan.objects.count() == 2


def test_same_item_twice_is_one_version(spark):
    f = fetches_df(spark, [fetch(1, "ADJ-1", "A"), fetch(2, "ADJ-1", "A")])
    landing, objects, _ = empty_state(spark)
    plan = L.plan_landing(f, landing, objects)
    assert sorted(r.status for r in plan.outcomes.collect()) == ["landed", "unchanged"]
    assert plan.rows.count() == 1


def test_failures_and_identity(spark):
    rows = [
        fetch(1, None, "A"), fetch(2, "   ", "A"), fetch(3, "ADJ-2", "A", source_url=None),
        fetch(4, "ADJ-3", b"\x89PNG", document_url="https://h.example/x.png", content_type="image/png"),
        fetch(5, " ADJ-4 ", "A"),
    ]
    landing, objects, _ = empty_state(spark)
    out = collect_by(L.plan_landing(fetches_df(spark, rows), landing, objects).outcomes, "fetch_seq")
    assert [out[i]["reason"] for i in (1, 2, 3)] == ["result_missing_identifier_or_url"] * 3
    assert out[4]["reason"] == "unsupported_type"
    assert out[5]["source_identity"] == sid(" ADJ-4 ") != sid("ADJ-4")
    assert out[5]["file_path"].endswith("/ADJ-4.html")


def test_sanitised_collision_gets_versioned_path(spark):
    rows = [fetch(1, "UD1/2008", "A"), fetch(2, "UD1:2008", "B")]
    landing, objects, _ = empty_state(spark)
    out = collect_by(L.landing_paths(L.plan_landing(fetches_df(spark, rows), landing, objects)), "fetch_seq")
    assert out[1]["is_base"] and out[1]["file_path"].endswith("/UD1_2008.html")
    assert not out[2]["is_base"] and "--" in out[2]["file_path"]


def test_known_identity_never_takes_base(spark):
    from builders import landing_row
    landing, objects, _ = empty_state(spark)
    prior = spark.createDataFrame([landing_row(sid("ADJ-9"), "f" * 64, "landing/x/ADJ-9.html")], landing.schema)
    out = collect_by(L.plan_landing(fetches_df(spark, [fetch(1, "ADJ-9", "new")]), prior, objects).outcomes, "fetch_seq")
    assert out[1]["status"] == "landed" and "--" in out[1]["file_path"]


def _random_batch(n=60, seed=7):
    import random

    rnd = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        ident = rnd.choice(["A/1", "A:1", "B", " C", "C", "D"])
        rows.append(fetch(i, ident, rnd.choice(["x", "y", "z"]), month=rnd.choice(["2024-01", "2024-02"])))
    return rows


def _store_versions(store):
    return sorted(
        (r.source_identity, r.file_hash, r.file_path)
        for r in store.read("landing").select("source_identity", "file_hash", "file_path").collect()
    )


def test_shared_content_and_backlog_against_brute_force(spark):
    from builders import landing_row
    from docflow.plans import audit as A
    from docflow.schemas import LANDING, PROCESSED

    # Made-up stored versions: one hash under a padded and a plain identifier, an exact copy of a row,
    # a hash under two bodies, and a version already processed.
    rows = [
        landing_row(sid("ADJ-1"), "a" * 64, "landing/x/ADJ-1.html", "ADJ-1"),
        landing_row(sid(" ADJ-1"), "a" * 64, "landing/x/ADJ-1--aaaa.html", " ADJ-1"),
        landing_row(sid(" ADJ-1"), "a" * 64, "landing/x/ADJ-1--aaaa.html", " ADJ-1"),
        landing_row(sid("ADJ-2"), "b" * 64, "landing/x/ADJ-2.html", "ADJ-2"),
        landing_row(sid("ADJ-2", "Other"), "b" * 64, "landing/y/ADJ-2.html", "ADJ-2", body="Other"),
        landing_row(sid("ADJ-3"), "c" * 64, "landing/x/ADJ-3.html", "ADJ-3", published=None),
    ]
    landing = spark.createDataFrame(rows, LANDING)
    processed = spark.createDataFrame(
        [(f"{sid('ADJ-3')}:{'c' * 64}", sid("ADJ-3"), "ADJ-3", None, None, None, BODY, None, None, "2024-01",
          "html", "landing", "landing/x/ADJ-3.html", "c" * 64, "processed", "processed/x.html", "f" * 64,
          None)], PROCESSED)
    shared = {r.file_hash: (r.identities, r.bodies, r.identifiers, r.first_identifier)
              for r in A.shared_content(landing).collect()}
    assert shared == {"a" * 64: (2, 1, 1, "ADJ-1"), "b" * 64: (2, 2, 1, "ADJ-2")}
    backlog = sorted((r.source_identity, r.file_hash) for r in A.transform_backlog(landing, processed).collect())
    assert backlog == sorted({(r[0], r[1]) for r in rows if r[0] != sid("ADJ-3")})


def test_only_paths_in_use_are_refused(spark):
    """Made-up identifiers that end like the hash suffix of an earlier one."""
    page = fetch(1, "X", "one")
    digest = hashlib.sha256(bytes(page[-1])).hexdigest()
    rows = [
        page,  # takes its base path, so its hash-suffixed path stays free
        fetch(2, f"X--{digest[:12]}", "two"),
        fetch(3, "Y", "other"), fetch(4, "Y", "one"),  # the second version takes the hash-suffixed path
        fetch(5, f"Y--{digest[:12]}", "three"),
    ]
    landing, objects, _ = empty_state(spark)
    got = collect_by(L.landing_paths(L.plan_landing(fetches_df(spark, rows), landing, objects)), "fetch_seq")
    assert {seq: row["is_base"] for seq, row in got.items()} == {1: True, 2: True, 3: True, 4: False, 5: False}
    assert got[4]["file_path"] == got[5]["file_path"].replace(got[5]["file_path"].split("/")[-1], f"Y--{digest[:12]}.html")
