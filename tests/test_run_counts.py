"""Every requested run on its own, against a plain loop over runs and fetches in order of arrival."""

import os
from collections import Counter

import builders as B
import pytest

from docflow import jobs
from docflow.functions.dates import published_date
from docflow.operators.ranges import overlap_join
from docflow.plans import landing as L
from docflow.plans import run_counts as R
from docflow.plans.runs import validate_runs
from docflow.schemas import BODIES, LANDING
from docflow.sources.tables import Tables


def counted(df):
    assert df.columns == ["run_id", "status", *R.COUNTS]
    return {row["run_id"]: tuple(row)[1:] for row in df.collect()}


def test_intervals_meet_ranges_once(spark):
    """Intervals of several years, reversed ones and texts that are no dates, against a plain loop."""
    intervals = [("2010-05-01", "2013-02-01"), ("2012-12-31", "2012-12-31"), ("2014-01-01", "2013-01-01"), ("", "2012-01-01"), ("n/a", "z"), ("2009-12-31", "2010-01-01")]
    ranges = [("2010-01-01", "2012-12-31"), ("2013-01-01", "2013-01-01"), ("2009-01-01", "2020-01-01")]
    a, b = spark.createDataFrame(intervals, "a string, b string"), spark.createDataFrame(ranges, "lo string, hi string")
    want = Counter((x, y, lo, hi) for x, y in intervals for lo, hi in ranges if x <= hi and y >= lo)
    for limit in (0, 1 << 20):
        assert Counter(map(tuple, overlap_join(a, "a", "b", b, max_bytes=limit).collect())) == want


def test_one_landing_serves_all_requests(spark, data_root):
    """Each run's fetches are counted once, and decisions known before are taken only for a run that refreshes."""
    folder = os.path.join(data_root, "sf0.01")
    t = Tables(spark, folder)
    rows = {row["run_id"]: row for row in jobs.ingest_then_transform(spark, folder).collect()}
    runs = [row for row in validate_runs(t.run_requests).collect()]
    assert set(rows) == {run["run_id"] for run in runs}
    facts = t.fetches.select("body", "partition_start", "partition_end").collect()
    for run in runs:
        one = rows[run["run_id"]]
        assert (one["status"] == "rejected") == (not run["valid"])
        if run["valid"] and not run["body_filter"]:
            covered = sum(f["partition_start"] <= str(run["end_date"]) and f["partition_end"] >= str(run["start_date"]) for f in facts)
            assert one["landed"] + one["unchanged"] + one["ingest_failed"] + one["known"] == covered

    landing = spark.createDataFrame([B.landing_row(row["source_identity"], "h", "p") for row in L.prepare_fetches(B.fetches_df(spark, [B.fetch(1, "A", "x")])).collect()], LANDING)
    fetches = B.fetches_df(spark, [B.fetch(1, "A", "x"), B.fetch(2, "B", "y"), B.fetch(3, "A", "z", month="2024-02"), B.fetch(4, None, "y"), B.fetch(5, "B", "y", month="2024-05")])
    bodies = spark.createDataFrame([("Workplace Adjudication Service", "1")], BODIES)
    runs = spark.createDataFrame([(1, False, None, "2024-01-01", "2024-01-31"), (2, True, None, "2024-02-01", "2024-02-02")], "run_id long, refresh boolean, body_filter string, lo string, hi string")
    asked = R.searches_of_runs(runs, bodies, fetches.select(*R.SEARCH).distinct())
    assert sorted(row["fetch_seq"] for row in R.fetches_to_take(fetches, asked, landing).collect()) == [2, 3, 4]


def test_rows_kept_for_each_run_carry_numbers_instead_of_hashes(spark, data_root, monkeypatch):
    kept, stage = {}, R.stage
    monkeypatch.setattr(R, "stage", lambda df, name: kept.setdefault(name, stage(df, name)))
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    R.run_counts(t.run_requests, t.bodies, t.fetches, t.landing_records, t.objects, t.processed_records)
    assert dict(kept["taken_in"].dtypes)["named"] == "bigint"
