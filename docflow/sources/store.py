"""An append-only store of landing rows, processed rows and objects.

The store is a folder with one Parquet table per kind (``landing``,
``processed``, an object table for each of the two zones, plus run outputs
such as ``outcomes``), each partitioned by ``batch_id``. Landing and transform
number their batches apart. It may sit on top of base tables written
earlier (read-only). A batch is written into its own ``batch_id=N``
directory with overwrite, so running batch ``N`` again replaces exactly what
it wrote before: nothing is stored twice and nothing earlier is touched.
When batch ``N`` reads the state it builds on, it reads only ``batch_id < N``
(plus the base), so a replay sees the same state as the first attempt.

Commit order inside a batch is: decisions staged, then object bytes, then
metadata rows. A crash in between leaves at worst bytes without metadata
(an orphan that the audit reports), never metadata without bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException

from docflow.schemas import LANDING, OBJECTS, PROCESSED

BASE_BATCH = -1


class Store:
    """Append-only zone tables under ``root`` over optional base DataFrames."""

    schemas = {"landing": LANDING, "processed": PROCESSED, "landing_objects": OBJECTS, "processed_objects": OBJECTS}

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base or {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, schema: StructType | None = None, before: int | None = None) -> DataFrame:
        """Rows of ``table`` from the base and from batches below ``before``."""
        if table == "objects":
            return self.objects(before, before)
        schema = schema or self.schemas[table]
        full = StructType([*schema.fields, StructField("batch_id", LongType(), True)])
        try:
            written = self.spark.read.schema(full).parquet(self.path(table))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            written = self.spark.createDataFrame([], full)
        if before is not None:
            written = written.filter(F.col("batch_id") < before)
        written = written.drop("batch_id")
        base = self.base.get(table)
        if base is None:
            return written
        return base.select(*[f.name for f in schema.fields]).unionByName(written)

    def objects(self, landed_before: int | None = None, processed_before: int | None = None) -> DataFrame:
        """Objects of both zones, each from the batches below its bound, and of the base."""
        written = self.read("landing_objects", before=landed_before).unionByName(
            self.read("processed_objects", before=processed_before)
        )
        base = self.base.get("objects")
        return written if base is None else base.select(*written.columns).unionByName(written)

    def write(self, table: str, df: DataFrame, batch_id: int, partition_by: str | None = None,
              sort_by: list[str] | None = None) -> None:
        """Write ``df`` as batch ``batch_id`` of ``table`` (replacing an earlier attempt).

        ``partition_by`` adds directories per value below the batch (month
        pruning for readers); ``sort_by`` orders rows inside each file so
        Parquet min/max statistics skip row groups on range filters.

        A partitioned write is range-partitioned on ``partition_by`` and
        ``sort_by`` first, so each task writes a few neighbouring directories
        instead of every task writing a small file into every directory. With
        a unique ``sort_by`` a directory holding most rows is still split over
        several tasks.
        """
        keys = [*([partition_by] if partition_by else []), *(sort_by or [])]
        if partition_by:
            df = df.repartitionByRange(*keys)
        if keys:
            df = df.sortWithinPartitions(*keys)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(f"{self.path(table)}/batch_id={batch_id}")

    def batch(self, table: str, batch_id: int, schema: StructType | None = None) -> DataFrame:
        """What batch ``batch_id`` wrote to ``table``."""
        if schema is None:
            return self.spark.read.schema(self.schemas[table]).parquet(f"{self.path(table)}/batch_id={batch_id}")
        return self.spark.read.schema(schema).parquet(f"{self.path(table)}/batch_id={batch_id}")
