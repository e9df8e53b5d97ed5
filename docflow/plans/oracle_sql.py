"""DuckDB statements of the jobs, used as independent checks.

Each statement reads views named after the tables and returns the same rows
(same columns, same order of columns) as the job of the same name. They are
written from the rules, not from the Spark plans: window functions and
correlated subqueries where the Spark jobs use grouped minimums and joins.
The statements live beside the plans they check; this module indexes them.
"""

from docflow.plans import audit_sql
from docflow.plans import decisions_sql
from docflow.plans import editions_sql
from docflow.plans import landing_sql
from docflow.plans import reports_sql
from docflow.plans import runs_sql
from docflow.plans import transform_sql

#: ``landing_rows`` without its run timestamp ``ingested_at``, which SQL cannot know.
PARTIAL: dict[str, str] = {"landing_rows": landing_sql.LANDING_ROWS}

STATEMENTS: dict[str, str] = {
    "land_fetches": landing_sql.LAND_FETCHES,
    "landing_paths": landing_sql.LANDING_PATHS,
    "new_landing_objects": landing_sql.NEW_LANDING_OBJECTS,
    "landing_history_view": landing_sql.LANDING_HISTORY_VIEW,
    "land_rerun": landing_sql.LAND_RERUN,
    "fetch_repeat_rates": reports_sql.FETCH_REPEAT_RATES,
    "stream_land_fetches": reports_sql.STREAM_LAND_FETCHES,
    "stream_dedupe_fetches": reports_sql.STREAM_DEDUPE_FETCHES,
    "validate_run_requests": runs_sql.VALIDATE_RUN_REQUESTS,
    "generate_partitions": runs_sql.GENERATE_PARTITIONS,
    "plan_searches": runs_sql.PLAN_SEARCHES,
    "run_request_rejections": runs_sql.RUN_REQUEST_REJECTIONS,
    "safe_filenames": audit_sql.SAFE_FILENAMES,
    "processed_paths": transform_sql.PROCESSED_PATHS,
    "latest_version_per_identity": landing_sql.LATEST_VERSION_PER_IDENTITY,
    "first_occurrence_in_batch": landing_sql.FIRST_OCCURRENCE_IN_BATCH,
    "version_numbers": landing_sql.VERSION_NUMBERS,
    "unchanged_check": landing_sql.UNCHANGED_CHECK,
    "landing_range": audit_sql.LANDING_RANGE,
    "attach_landing_bytes": audit_sql.ATTACH_LANDING_BYTES,
    "transform_copy_documents": transform_sql.TRANSFORM_COPY_DOCUMENTS,
    "transformation_summary": transform_sql.TRANSFORMATION_SUMMARY,
    "failure_gate": transform_sql.FAILURE_GATE,
    "transform_idempotency_check": transform_sql.TRANSFORM_IDEMPOTENCY_CHECK,
    "landing_vs_processed_counts": audit_sql.LANDING_VS_PROCESSED_COUNTS,
    "object_counts_by_zone_month": audit_sql.OBJECT_COUNTS_BY_ZONE_MONTH,
    "uniqueness_audit": audit_sql.UNIQUENESS_AUDIT,
    "lineage_check": audit_sql.LINEAGE_CHECK,
    "orphan_objects": audit_sql.ORPHAN_OBJECTS,
    "path_collisions": audit_sql.PATH_COLLISIONS,
    "unparsable_dates_audit": audit_sql.UNPARSABLE_DATES_AUDIT,
    "versions_per_identity_distribution": audit_sql.VERSIONS_PER_IDENTITY_DISTRIBUTION,
    "change_rate_by_month": audit_sql.CHANGE_RATE_BY_MONTH,
    "shared_content_identities": audit_sql.SHARED_CONTENT_IDENTITIES,
    "transform_backlog": audit_sql.TRANSFORM_BACKLOG,
    "export_current_decisions": editions_sql.EXPORT_CURRENT_DECISIONS,
    "restore_missing_objects": editions_sql.RESTORE_MISSING_OBJECTS,
    "served_version_periods": decisions_sql.SERVED_VERSION_PERIODS,
    "missed_corrections": decisions_sql.MISSED_CORRECTIONS,
    "reunite_split_decisions": decisions_sql.REUNITE_SPLIT_DECISIONS,
    "export_zone_files": decisions_sql.EXPORT_ZONE_FILES,
}
