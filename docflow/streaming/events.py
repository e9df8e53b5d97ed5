"""Running event counts over shipped log lines, as a stateful stream.

Spark's own streaming state does the work: ``dropDuplicates`` on
(file_name, line_no) remembers every line already counted, and the grouped
count and max keep one row per (event, body). Both live in the query's
checkpoint, so a restart neither loses nor double counts lines. Updated
groups are written per micro-batch; the current counts are the newest row
of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.plans.logs import parse_lines, typed_events
from docflow.schemas import RUN_LOG
from docflow.sources.store import Store
from docflow.streaming.landing import read_stream


def event_count_stream(spark: SparkSession, log_path: str, store: Store, checkpoint: str,
                       max_files_per_trigger: int | None = None):
    """Start the running count of events per (event, body) over ``log_path``."""
    lines = read_stream(spark, RUN_LOG, log_path, max_files_per_trigger)
    ev = typed_events(parse_lines(lines))
    counts = ev.groupBy("event", "body").agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_ts"))

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.write("event_counts", batch.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    return (
        counts.writeStream.outputMode("update").foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_counts(store: Store) -> DataFrame:
    """Current count and latest time per (event, body)."""
    rows = store.spark.read.parquet(store.path("event_counts"))
    latest = rows.groupBy("event", "body").agg(F.max_by(F.struct("events", "last_ts"), F.col("batch")).alias("c"))
    return latest.select("event", "body", F.col("c.events").alias("events"), F.col("c.last_ts").alias("last_ts"))
