"""Every job with a DuckDB statement returns exactly the statement's rows."""

import os

import pytest

import compare
from docflow import jobs
from docflow.plans import oracle_sql

FOLDERS = ["sf0.001", "odd"]
CASES = [(n, f) for f in FOLDERS for n in [*oracle_sql.STATEMENTS, *oracle_sql.PARTIAL]]


@pytest.mark.parametrize("name,folder", CASES)
def test_job_matches_statement(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    if name in oracle_sql.PARTIAL:
        df = df.drop("ingested_at")
        sql = oracle_sql.PARTIAL[name]
    else:
        sql = oracle_sql.STATEMENTS[name]
    got = compare.spark_rows(df)
    want = compare.duck_rows(data_dir, sql)
    assert not compare.diff(got, want), compare.diff(got, want)
