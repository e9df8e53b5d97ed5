"""Repairing the landing zone: lost objects come back from any bytes with the recorded hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.functions.hashing import sha256_hex
from docflow.operators.joins import heavy_keys, keep_keys, salted_join
from docflow.plans.audit import PAIR, distinct_landing
from docflow.schemas import OBJECT_COLUMNS
from docflow.session import stage
from docflow.sources.store import Store


def restore_missing(store: Store, landing: DataFrame, objects: DataFrame, fetches: DataFrame, batch_id: int) -> DataFrame:
    """Write the lost landing objects that some fetch or stored object still holds; one row per lost version.

    A version is lost when no object lies at its bucket and path. Bytes are
    hashed inside their scans; one holder per wanted hash is chosen from the
    hashes alone, and only the chosen bytes move. Each free path is written
    once, existing objects stay as they are, and the batch may run again.
    """
    present = objects.select(F.col("bucket").alias("landing_bucket"), F.col("path").alias("file_path"))
    lost = stage(
        distinct_landing(landing).join(present, ["landing_bucket", "file_path"], "left_anti")
        .select(*PAIR, "landing_bucket", "file_path", "source_content_type"),
        "lost_versions",
    )
    # A holder is a fetch (by number) or an object (by bucket and path).
    none = F.lit(None).cast("string")
    from_fetches = fetches.select(
        F.col("fetch_seq"), none.alias("bucket"), none.alias("path"), F.col("raw_bytes").alias("content")
    )
    from_objects = objects.select(F.lit(None).cast("long").alias("fetch_seq"), "bucket", "path", "content")
    holders = from_fetches.unionByName(from_objects).select(
        sha256_hex(F.col("content")).alias("file_hash"), F.struct("fetch_seq", "bucket", "path").alias("holder")
    )
    chosen = stage(
        keep_keys(holders, lost.select("file_hash").distinct(), ["file_hash"])
        .groupBy("file_hash").agg(F.max("holder").alias("holder")).select("file_hash", "holder.*"),
        "holders",
    )
    fetched = chosen.where("fetch_seq is not null").select("file_hash", "fetch_seq")
    stored = chosen.where("fetch_seq is null").select("file_hash", "bucket", "path")
    content = (
        keep_keys(from_fetches.select("fetch_seq", "content"), fetched, ["fetch_seq"]).join(fetched, "fetch_seq")
        .select("file_hash", "content")
        .unionByName(
            keep_keys(from_objects.drop("fetch_seq"), stored, ["bucket", "path"]).join(stored, ["bucket", "path"])
            .select("file_hash", "content")
        )
    )
    # One placeholder document may be lost under very many identities.
    hot = heavy_keys(lost.groupBy("file_hash").agg(F.count(F.lit(1)).alias("n")), ["file_hash"], "n")
    found = salted_join(lost, content, ["file_hash"], hot, F.col("source_identity"), "left")
    store.write("repairs", found.withColumn("restored_at", F.current_timestamp()), batch_id)
    repairs = store.spark.read.parquet(f"{store.path('repairs')}/batch_id={batch_id}")

    path = ["landing_bucket", "file_path"]
    good = repairs.where("content is not null")
    writers = good.groupBy(*path).agg(F.min(F.struct(*PAIR)).alias("w")).select(*path, "w.*")
    restored = good.join(writers, [*path, *PAIR], "left_semi").select(
        F.col("file_path").alias("path"), F.col("landing_bucket").alias("bucket"), "content",
        F.col("source_content_type").alias("content_type"), F.col("restored_at").alias("stored_at"),
    )
    store.write("landing_objects", restored.select(*OBJECT_COLUMNS), batch_id)
    return repairs.select(*PAIR, *path, F.col("content").isNotNull().alias("restored"), "content")
