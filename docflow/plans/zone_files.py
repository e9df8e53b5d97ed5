"""Checking exported zones: every file against the hashes that the metadata records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.sources.files import hashed_files

KEY = ["bucket", "path"]


def check_files(folder: str, landing: DataFrame, processed: DataFrame) -> DataFrame:
    """One row per exported file or recorded path: ``ok``, ``changed``, ``missing`` or ``unrecorded``.

    Reads the files as they are now, so the check of one export can be repeated.
    """
    recorded = landing.select(
        F.col("landing_bucket").alias("bucket"), F.col("file_path").alias("path"), F.col("file_hash").alias("hash")
    ).unionByName(processed.select(
        F.col("processed_bucket").alias("bucket"), F.col("transformed_file_path").alias("path"),
        F.col("transformed_file_hash").alias("hash"),
    )).where("hash is not null")
    recorded = recorded.groupBy(*KEY).agg(F.min("hash").alias("least"), F.max("hash").alias("greatest"))
    status = (
        F.when(F.col("file_hash").isNull(), "missing")
        .when(F.col("least").isNull(), "unrecorded")
        .when((F.col("least") == F.col("file_hash")) & (F.col("greatest") == F.col("file_hash")), "ok")
        .otherwise("changed")
    )
    files = hashed_files(landing.sparkSession, folder)
    return files.join(recorded, KEY, "full").select(*KEY, "size", "file_hash", status.alias("status"))
