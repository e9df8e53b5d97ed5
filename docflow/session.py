"""Spark session settings the jobs rely on.

All jobs run with the session time zone pinned to UTC (timestamps and the
``yyyy-MM`` labels are UTC facts), with adaptive query execution on so that
shuffle partition counts follow the data and skewed join partitions are split
at run time, with small Arrow batches because a single HTML page can be
large, and with streaming state in RocksDB so it can outgrow executor memory.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every docflow session carries; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Streaming state (de-duplication of shipped lines grows with the log) is
    # kept in RocksDB on local disk and checkpointed, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Settings the results depend on (UTC dates and month labels) or that keep
#: Arrow batches of whole HTML pages small, and the row groups that a writer of
#: long texts holds in memory; applied to any session a job runs in.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "parquet.block.size": str(16 * 1024 * 1024),
}


def ensure_required(spark: SparkSession) -> None:
    """Apply :data:`REQUIRED_CONF` to ``spark`` where it differs."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(
    app_name: str = "docflow",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for job state, from the session's ``spark.checkpoint.dir``.

    Streaming checkpoints, staged survivor sets and written stores live below
    this folder. On a cluster it must be set to a shared file system. Only a
    local-mode session without the setting gets a fresh folder of its own, so
    that a single-machine run works out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    # ``spark.checkpoint.dir`` is fixed once the context starts; the context's
    # own checkpoint folder is set instead, and later calls find it above.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="docflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below :func:`checkpoint_root` for one run."""
    import uuid

    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def stage(df, name: str):
    """Write ``df`` once to a fresh folder below the checkpoint root and read it back.

    Used for intermediate results that a plan reads several times: the
    lineage is cut, so a reused result is computed once (and survives lost
    executors), and the re-read is a Parquet scan with column pruning and
    pushed filters.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, f"staging/{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)
