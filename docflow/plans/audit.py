"""Audits of the two zones and the object store, and reconciliation counts.

Every audit reads metadata and object keys; object bytes are reduced to a
hash and a length inside the scan, so joins never move content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.functions.hashing import transformation_identity
from docflow.functions.names import landing_base_path, path_month, safe_component
from docflow.functions.text import strip_ws
from docflow.operators.scans import global_row_number
from docflow.schemas import LANDING_COLUMNS, PROCESSED_COLUMNS
from docflow.sources.digests import DigestTable, digests_of

PAIR = ["source_identity", "file_hash"]


def distinct_landing(landing: DataFrame) -> DataFrame:
    """Landing rows with exact copies removed (one per version)."""
    return landing.select(*LANDING_COLUMNS).dropDuplicates(PAIR)


def landing_range(landing: DataFrame, start: str, end: str) -> DataFrame:
    """Landing rows whose published date string lies in ``[start, end]``, ranked.

    The comparison is on the stored text by code point, so unparsed texts that
    fall inside the range by that order are included; null is excluded. Rank
    is the 1-based position by published date, identity and hash.
    """
    rows = distinct_landing(landing.filter(F.col("published_date").between(start, end)))
    ranked = global_row_number(rows, ["published_date", "source_identity", "file_hash"], "rank")
    return ranked.select("rank", *LANDING_COLUMNS)


def attach_bytes(landing: DataFrame, objects: DataFrame, table: DigestTable | None = None) -> DataFrame:
    """Each stored version joined to its object: present, size, hash check."""
    keys = distinct_landing(landing).select(*PAIR, "file_path", "landing_bucket")
    wanted = keys.select(F.col("landing_bucket").alias("bucket"), F.col("file_path").alias("path"))
    obj = digests_of(objects, wanted, table).withColumnsRenamed({"bucket": "landing_bucket", "path": "file_path"})
    j = keys.join(obj, ["landing_bucket", "file_path"], "left")
    return j.select(
        *PAIR, "file_path",
        F.col("content_hash").isNotNull().alias("present"),
        "size",
        F.when(F.col("content_hash").isNotNull(), F.col("content_hash") == F.col("file_hash")).alias("hash_ok"),
    )


def zone_counts(landing: DataFrame, processed: DataFrame) -> DataFrame:
    """Per month: landed versions, processed renditions and the gap."""
    landed = distinct_landing(landing).groupBy("partition_date").agg(F.count(F.lit(1)).alias("landed"))
    done = processed.groupBy("partition_date").agg(F.count(F.lit(1)).alias("processed"))
    j = landed.join(done, "partition_date", "full_outer").fillna(0, ["landed", "processed"])
    return j.select("partition_date", "landed", "processed", (F.col("landed") - F.col("processed")).alias("gap"))


def object_counts(objects: DataFrame) -> DataFrame:
    """Objects and bytes per bucket and month (read from the object path)."""
    return (
        objects.select("bucket", path_month(F.col("path")).alias("month"), F.length("content").alias("n"))
        .groupBy("bucket", "month")
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("n").cast("long").alias("bytes"))
    )


def _dupes(df: DataFrame, table: str, key, cols: list[str]) -> DataFrame:
    return (
        df.withColumn("key_value", key)
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*cols)).alias("variants"))
        .filter("copies > 1")
        .select(F.lit(table).alias("table_name"), "key_value", "copies", (F.col("variants") == 1).alias("identical"))
    )


def uniqueness(landing: DataFrame, processed: DataFrame) -> DataFrame:
    """Key values stored more than once, and whether the copies are identical."""
    lk = transformation_identity(F.col("source_identity"), F.col("file_hash"))
    return _dupes(landing, "landing", lk, LANDING_COLUMNS).unionByName(
        _dupes(processed, "processed", F.col("transformation_identity"), PROCESSED_COLUMNS)
    )


def lineage(processed: DataFrame, landing: DataFrame, objects: DataFrame, table: DigestTable | None = None) -> DataFrame:
    """For each processed row: does its landed version, landing object and output exist and match."""
    lkeys = (
        landing.select(
            "source_identity",
            F.col("landing_bucket"),
            F.col("file_path").alias("landing_file_path"),
            F.col("file_hash").alias("landing_file_hash"),
        )
        .distinct()
        .withColumn("landing_found", F.lit(True))
    )
    wanted = processed.select(F.col("processed_bucket").alias("bucket"), F.col("transformed_file_path").alias("path"))
    digests = digests_of(objects, wanted, table)
    src = objects.select(
        F.col("bucket").alias("landing_bucket"), F.col("path").alias("landing_file_path"),
        F.lit(True).alias("object_found"),
    )
    out = digests.select(
        F.col("bucket").alias("processed_bucket"), F.col("path").alias("transformed_file_path"),
        F.col("content_hash").alias("out_hash"),
    )
    j = (
        processed.join(lkeys, ["source_identity", "landing_bucket", "landing_file_path", "landing_file_hash"], "left")
        .join(src, ["landing_bucket", "landing_file_path"], "left")
        .join(out, ["processed_bucket", "transformed_file_path"], "left")
    )
    return j.select(
        "transformation_identity",
        F.coalesce("landing_found", F.lit(False)).alias("landing_found"),
        (
            F.col("transformation_identity")
            == transformation_identity(F.col("source_identity"), F.col("landing_file_hash"))
        ).alias("identity_ok"),
        F.coalesce("object_found", F.lit(False)).alias("object_found"),
        F.col("out_hash").isNotNull().alias("output_found"),
        F.when(F.col("out_hash").isNotNull(), F.col("out_hash") == F.col("transformed_file_hash")).alias("output_hash_ok"),
    )


def orphans(objects: DataFrame, landing: DataFrame, processed: DataFrame) -> DataFrame:
    """Objects no landing or processed row names."""
    refs = landing.select(F.col("landing_bucket").alias("bucket"), F.col("file_path").alias("path")).unionByName(
        processed.select(F.col("processed_bucket").alias("bucket"), F.col("transformed_file_path").alias("path"))
    )
    return (
        objects.select("path", "bucket", F.length("content").cast("long").alias("size"), "stored_at")
        .join(refs, ["bucket", "path"], "left_anti")
        .select("path", "bucket", "size", "stored_at")
    )


def path_collisions(landing: DataFrame) -> DataFrame:
    """Base paths shared by identities whose identifiers sanitise alike."""
    base = landing_base_path(F.col("body"), F.col("partition_date"), F.col("identifier"), F.col("file_extension"))
    return (
        landing.withColumn("base_path", base)
        .groupBy("base_path")
        .agg(
            F.count_distinct("source_identity").alias("identities"),
            F.max(F.when(F.col("file_path") == F.col("base_path"), F.col("source_identity"))).alias("holder"),
        )
        .filter("identities >= 2")
    )


def unparsable_dates(landing: DataFrame) -> DataFrame:
    """Stored versions whose published date is missing or not ISO, per body and text."""
    iso = F.col("published_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return (
        distinct_landing(landing)
        .filter(F.col("published_date").isNull() | ~iso)
        .groupBy("body", "published_date")
        .agg(F.count(F.lit(1)).alias("versions"))
    )


def versions_distribution(landing: DataFrame) -> DataFrame:
    """How many identities have 1, 2, 3... stored versions, per body."""
    per_identity = (
        landing.select("body", *PAIR).distinct()
        .groupBy("body", "source_identity")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return per_identity.groupBy("body", "versions").agg(F.count(F.lit(1)).alias("identities"))


def change_rate(landing: DataFrame) -> DataFrame:
    """Per month and body: identities, identities with several versions, versions."""
    per_identity = (
        landing.select("partition_date", "body", *PAIR).distinct()
        .groupBy("partition_date", "body", "source_identity")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_identity.groupBy("partition_date", "body").agg(
        F.count(F.lit(1)).alias("identities"),
        F.count_if(F.col("n") >= 2).alias("changed"),
        F.sum("n").cast("long").alias("versions"),
    )


def safe_names(landing: DataFrame) -> DataFrame:
    """Path-safe form of every distinct identifier and body name in landing."""
    values = landing.select(F.col("identifier").alias("value")).unionByName(
        landing.select(F.col("body").alias("value"))
    ).distinct()
    return values.select("value", safe_component(F.col("value")).alias("safe"))


def shared_content(landing: DataFrame) -> DataFrame:
    """Content hashes stored under more than one identity, with how widely they are shared.

    Equal bytes under several identities usually mean one decision split by
    an identifier variant (blanks, dashes) or a placeholder document served
    for many links. Only counts and the smallest identifier are kept, so a
    hash shared by a huge number of identities is still a small partial
    aggregate, never a collected list.
    """
    versions = landing.select("file_hash", "source_identity", "body", strip_ws(F.col("identifier")).alias("identifier"))
    return (
        versions.dropDuplicates(PAIR)
        .groupBy("file_hash")
        .agg(
            F.count(F.lit(1)).alias("identities"),
            F.count_distinct("body").alias("bodies"),
            F.count_distinct("identifier").alias("identifiers"),
            F.min("identifier").alias("first_identifier"),
        )
        .filter("identities >= 2")
    )


def transform_backlog(landing: DataFrame, processed: DataFrame) -> DataFrame:
    """Stored versions that have no processed rendition yet (the transform's open work)."""
    done = processed.select("transformation_identity")
    rows = distinct_landing(landing).withColumn(
        "transformation_identity", transformation_identity(F.col("source_identity"), F.col("file_hash"))
    )
    return rows.join(done, "transformation_identity", "left_anti").select(
        "transformation_identity", *PAIR, "body", "partition_date", "published_date", "file_extension"
    )
