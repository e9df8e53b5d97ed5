"""Streaming de-duplication of fetches by (identity, content hash).

Each micro-batch reduces its fetches to one row per version (the smallest
``fetch_seq``, a partial aggregate), drops versions an earlier batch already
emitted (anti-join against the sink, which is the de-duplication state) and
appends the rest under its batch id. A replayed batch overwrites its own
earlier output, so every version is emitted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from docflow.plans.landing import prepare_fetches
from docflow.schemas import FETCHES
from docflow.sources.store import Store
from docflow.streaming.landing import read_stream

EMITTED = StructType([
    StructField("source_identity", StringType()), StructField("file_hash", StringType()),
    StructField("fetch_seq", LongType()),
])


def dedupe_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
    firsts = (
        prepare_fetches(batch)
        .filter(F.col("source_identity").isNotNull())
        .groupBy("source_identity", "file_hash")
        .agg(F.min("fetch_seq").alias("fetch_seq"))
    )
    seen = store.read("emitted", schema=EMITTED, before=batch_id).select("source_identity", "file_hash")
    store.write("emitted", firsts.join(seen, ["source_identity", "file_hash"], "left_anti"), batch_id)


def dedupe_stream(spark: SparkSession, fetch_path: str, store: Store, checkpoint: str,
                  max_files_per_trigger: int | None = None):
    """Start the de-duplicating stream over the fetch files under ``fetch_path``."""
    return (
        read_stream(spark, FETCHES, fetch_path, max_files_per_trigger).writeStream
        .foreachBatch(lambda df, bid: dedupe_batch(store, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def emitted(store: Store) -> DataFrame:
    """Every version the stream emitted, with its first fetch."""
    return store.read("emitted", schema=EMITTED)
