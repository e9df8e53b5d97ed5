"""Jobs whose result is not fixed, checked against their purpose on the given tables."""

import json
import os

import pytest
from pyspark.sql import functions as F

from docflow import jobs
from docflow.sources.tables import Tables

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    approx = {(r.body, r.partition_date): (r.identities, r.versions)
              for r in jobs.approx_distinct_versions_by_month(spark, d).collect()}
    exact = {}
    keys = jobs.source_identity_keys(spark, d).join(
        Tables(spark, d).fetches.select("fetch_seq", "body", F.substring("partition_start", 1, 7).alias("pd"),
                                        F.sha2("raw_bytes", 256).alias("h")), "fetch_seq")
    for r in keys.groupBy("body", "pd").agg(
        F.count_distinct("source_identity").alias("i"), F.count_distinct("source_identity", "h").alias("v")
    ).collect():
        exact[(r.body, r.pd)] = (r.i, r.v)
    assert set(approx) == set(exact)
    for k, (i, v) in exact.items():
        assert abs(approx[k][0] - i) <= 0.05 * i and abs(approx[k][1] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_lines(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lines = jobs.write_event_lines(spark, d).collect()
    outcomes = {r.fetch_seq: r for r in jobs.land_fetches(spark, d).collect()}
    assert len(lines) == len(outcomes)
    names = {"landed": "record_landed", "unchanged": "record_unchanged", "failed": "record_failed"}
    for r in lines:
        assert r.line.isascii()
        ev = json.loads(r.line)
        assert None not in ev.values()
        assert ev["event"] == names[outcomes[r.fetch_seq].status]
        assert ev.get("reason") == outcomes[r.fetch_seq].reason


def test_ingest_then_transform(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = jobs.ingest_then_transform(spark, d).collect()
    valid = {r.run_id: r.valid for r in jobs.validate_run_requests(spark, d).collect()}
    assert {r.run_id for r in rows} == set(valid)
    for r in rows:
        assert (r.status == "rejected") == (not valid[r.run_id])
        if valid[r.run_id]:
            assert r.found == r.succeeded + r.skipped + r.transform_failed
            assert r.status == ("failed" if r.transform_failed else "succeeded")


def test_land_rerun_stores_nothing(spark, data_root):
    d = os.path.join(data_root, "odd")
    counts = {r.status: r.fetches for r in jobs.land_rerun(spark, d).collect()}
    first = {r.status: r.fetches for r in jobs.land_fetches(spark, d).groupBy("status").count()
             .withColumnRenamed("count", "fetches").collect()}
    assert counts.get("landed", 0) == 0
    assert counts["failed"] == first["failed"]
    assert counts["unchanged"] == first["landed"] + first["unchanged"]
