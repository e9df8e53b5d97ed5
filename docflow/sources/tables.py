"""Typed readers for the ingestion tables kept as Parquet in one folder.

Each table is ``<folder>/<name>.parquet`` (a file or a directory of parts) and
is read with its fixed schema from :mod:`docflow.schemas`, so projections and
filters of the jobs reach the Parquet scan as pushed filters and a pruned read
schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docflow.schemas import TABLES
from docflow.session import ensure_required


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    The session gets the settings the jobs rely on (UTC time zone, small
    Arrow batches) first, whoever built it.
    """
    ensure_required(spark)
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).fetches``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def stream_source(spark: SparkSession, path: str) -> tuple[str, dict[str, str]]:
    """Folder and reader options to stream the Parquet data at ``path``.

    A streaming file source watches a folder. When ``path`` is a single file
    (a table written as one file), the stream watches its folder restricted
    to that file name; a folder is watched as it is.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, {}
    return str(hpath.getParent().toString()), {"pathGlobFilter": hpath.getName()}


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` unless it exists; a stream can only watch one that does."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
