"""Fixed schemas of every table the jobs read or write.

Tables are always read with these schemas, never inferred, so a job sees the
same types whatever files happen to be present.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, B, L, I, T = StringType(), BinaryType(), LongType(), IntegerType(), TimestampType()

BODIES = _s(("body", S), ("site_code", S))

#: One fetched decision: search metadata plus the exact response bytes.
FETCHES = _s(
    ("fetch_seq", L), ("fetched_at", T), ("body", S), ("identifier", S),
    ("title", S), ("description", S), ("published_text", S),
    ("source_url", S), ("document_url", S), ("partition_start", S),
    ("partition_end", S), ("page_number", I), ("content_type", S),
    ("raw_bytes", B),
)

#: Landing metadata, one row per (source_identity, file_hash).
LANDING = _s(
    ("source_identity", S), ("file_hash", S), ("identifier", S), ("title", S),
    ("description", S), ("published_date", S), ("body", S), ("source_url", S),
    ("document_url", S), ("partition_date", S), ("partition_start", S),
    ("partition_end", S), ("source_content_type", S), ("file_extension", S),
    ("landing_bucket", S), ("file_path", S), ("ingested_at", T),
)
LANDING_COLUMNS = [f.name for f in LANDING.fields]

#: Processed metadata, one row per transformation identity.
PROCESSED = _s(
    ("transformation_identity", S), ("source_identity", S), ("identifier", S),
    ("title", S), ("description", S), ("published_date", S), ("body", S),
    ("source_url", S), ("document_url", S), ("partition_date", S),
    ("file_extension", S), ("landing_bucket", S), ("landing_file_path", S),
    ("landing_file_hash", S), ("processed_bucket", S),
    ("transformed_file_path", S), ("transformed_file_hash", S),
    ("transformed_at", T),
)
PROCESSED_COLUMNS = [f.name for f in PROCESSED.fields]

#: Object store of both zones, keyed by path.
OBJECTS = _s(
    ("path", S), ("bucket", S), ("content", B), ("content_type", S),
    ("stored_at", T),
)
OBJECT_COLUMNS = [f.name for f in OBJECTS.fields]

RESULT_PAGES = _s(
    ("page_id", L), ("body", S), ("partition_start", S), ("partition_end", S),
    ("page_number", I), ("url", S), ("fetched_at", T), ("status_code", I),
    ("html", S),
)

RUN_LOG = _s(("file_name", S), ("line_no", I), ("line", S))

RUN_REQUESTS = _s(
    ("run_id", L), ("requested_at", T), ("start_date", S), ("end_date", S),
    ("partition_months", S), ("refresh_existing", S), ("body_filter", S),
)

TABLES = {
    "bodies": BODIES,
    "fetches": FETCHES,
    "landing_records": LANDING,
    "processed_records": PROCESSED,
    "objects": OBJECTS,
    "result_pages": RESULT_PAGES,
    "run_log": RUN_LOG,
    "run_requests": RUN_REQUESTS,
}

#: A typed event parsed from one JSON log line.
EVENT = _s(
    ("file_name", S), ("line_no", I), ("ts", T), ("event", S),
    ("partition_date", S), ("body", S), ("identifier", S), ("url", S),
    ("reason", S), ("file_hash", S), ("transformed_file_hash", S),
    ("status_code", L), ("page_number", L), ("records_found", L),
    ("expected_results", L),
)

__all__ = [
    "BODIES", "FETCHES", "LANDING", "LANDING_COLUMNS", "PROCESSED",
    "PROCESSED_COLUMNS", "OBJECTS", "OBJECT_COLUMNS", "RESULT_PAGES",
    "RUN_LOG", "RUN_REQUESTS", "TABLES", "EVENT", "BooleanType",
]
