"""Small typed tables built in the tests (all values made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from docflow.schemas import FETCHES, LANDING, OBJECTS, PROCESSED

T0 = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def fetch(seq, identifier, content, body="Workplace Adjudication Service", month="2024-01",
          document_url=None, content_type="text/html; charset=utf-8", source_url="https://h.example/d.html",
          published="31/01/2024", title="T", description="D"):
    start = f"{month}-01"
    raw = content if isinstance(content, (bytes, bytearray)) else (
        b"<!DOCTYPE html><html><body><div class='content'><h1>" + content.encode() + b"</h1></div></body></html>"
    )
    return (seq, T0 + dt.timedelta(minutes=seq), body, identifier, title, description, published, source_url,
            document_url, start, f"{month}-28", 1, content_type, bytearray(raw))


def fetches_df(spark, rows):
    return spark.createDataFrame(rows, FETCHES)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def empty_state(spark):
    return empty(spark, LANDING), empty(spark, OBJECTS), empty(spark, PROCESSED)


def collect_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def landing_row(si, fh, path, identifier="X", body="Workplace Adjudication Service", ext="html",
                published="2024-01-31", ts=T0):
    return (si, fh, identifier, "T", "D", published, body, "https://h.example/d.html", None, "2024-01",
            "2024-01-01", "2024-01-31", "text/html", ext, "landing", path, ts)


def with_ts(df, col="stored_at"):
    return df.withColumn(col, F.lit(T0).cast("timestamp"))
