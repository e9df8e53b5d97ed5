"""Stored objects as files: one file per object, and hashes of files of any size.

Files lie below ``folder/bucket/`` under the object's own path. Tasks read and
write them through pyarrow, so the folder may be local, mounted, or on any store
that pyarrow knows (``hdfs``, ``s3``, ``gs``).
"""

from __future__ import annotations

import hashlib
import re
import sys
import uuid
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.session import stage
from docflow.sources.tables import make_folder

#: Bytes of a file that a task holds while hashing it.
CHUNK = 4 * 1024 * 1024

#: Bytes of files that one task hashes, about.
TASK_BYTES = 1024**3


def file_name(path: str) -> str:
    """Relative file name of an object path; :func:`object_path` turns it back.

    Folders end in ``~``, because ``a`` and ``a/b`` may both be objects. Names
    over 200 characters go on in a folder below, behind a ``+``. No name starts
    with a dot, which marks unfinished files.
    """
    name = quote(path, safe="/").replace("~", "%7E")
    name = re.sub(r"(^|/)\.", r"\1%2E", name)
    name = re.sub(r"[^/]{200}(?=[^/])", r"\g<0>/+", name).replace("/", "~/")
    return name + "%" if name == "" or name.endswith("/") else name


def object_path(name: str) -> str:
    """Object path that :func:`file_name` gave ``name``."""
    return unquote(name.replace("~/+", "").replace("~/", "/").removesuffix("%"))


def write_files(objects: DataFrame, folder: str) -> None:
    """Write the content of every object below ``folder``.

    A file appears under its name only when it is whole, so tasks may be
    repeated or run twice.
    """
    make_folder(objects.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            for bucket, path, content in batch.itertuples(index=False):
                name = f"{root}/{file_name(f'{bucket}/{path}')}"
                parent, _, last = name.rpartition("/")
                files.create_dir(parent, recursive=True)
                unfinished = f"{parent}/.{uuid.uuid4().hex}"
                with files.open_output_stream(unfinished) as out:
                    out.write(content)
                files.move(unfinished, name)
            yield pd.DataFrame({"files": [len(batch)]})

    written = objects.select("bucket", "path", "content").where("content is not null").mapInPandas(write, "files long")
    written.write.format("noop").mode("overwrite").save()


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """``name, size`` of every file below ``folder``, found by tasks, one level of folders after the other.

    Spark's own file sources leave out empty files.
    """

    def list_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            for above in batch["name"]:
                inside = files.get_file_info(FileSelector(f"{root}/{above}".rstrip("/")))
                rows = [(above + i.base_name, i.size, i.type == FileType.Directory) for i in inside if i.base_name[0] != "."]
                yield pd.DataFrame(rows, columns=["name", "size", "is_folder"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    level, found = spark.createDataFrame([("",)], "name string"), []
    while not level.isEmpty():
        inside = level.repartition(tasks).mapInPandas(list_each, "name string, size long, is_folder boolean")
        inside = stage(inside, "listed_files")
        found.append(inside.where("not is_folder").select("name", "size"))
        level = inside.where("is_folder").select(F.concat("name", F.lit("/")).alias("name"))
    return reduce(DataFrame.unionByName, found)


def hashed_files(spark: SparkSession, folder: str) -> DataFrame:
    """``bucket, path, size, file_hash`` of every file below ``folder``, read piece by piece."""

    def hash_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            rows = []
            for name in batch["name"]:
                digest, size = hashlib.sha256(), 0
                with files.open_input_stream(f"{root}/{name}") as content:
                    while piece := content.read(CHUNK):
                        digest.update(piece)
                        size += len(piece)
                bucket, _, path = object_path(name).partition("/")
                rows.append((bucket, path, size, digest.hexdigest()))
            yield pd.DataFrame(rows, columns=["bucket", "path", "size", "file_hash"])

    listed = listed_files(spark, folder)
    total = listed.agg(F.sum("size")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TASK_BYTES)
    return listed.select("name").repartition(tasks).mapInPandas(
        hash_each, "bucket string, path string, size long, file_hash string"
    )


# Python workers may not have this package installed: ship this module's
# functions by value inside the task closures.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
