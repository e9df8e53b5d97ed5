"""WARC archives with a two-level capture index.

Archives hold one compressed member for each record, so a record can be read
by a range request. The index lists captures by reversed-host URL key, sorted
over all its files and compressed in blocks; beside each index file lies a
sparse directory with the first key of every block. A lookup finds the file
and the block by binary search and reads just that block, then just the
records it wants.

Archives and index lie in a folder that all executors share, given as a path
or URI. Tasks name their files at random and report them, so files of a task
that was lost or ran twice are never listed.
"""

from __future__ import annotations

import json
import re
import zlib
from base64 import b32encode
from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha1
from itertools import chain
from uuid import uuid4

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docflow.session import stage

_URL = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?(?://(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?)?([^#]*)", re.S)
_ARCHIVE_BYTES = 1 << 30
_BLOCK_CAPTURES = 1000
_CAPTURE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | None) -> str:
    """Key that sorts the pages of a host, and the hosts of a domain, side by side.

    ``https://www.News.example.org/A?b#c`` becomes ``org,example,news)/a?b``.
    Null gives an empty key.
    """
    host, path = _URL.match((url or "").strip().lower()).groups()
    if host is None:
        return path
    return ",".join(reversed(host.removeprefix("www.").split("."))) + ")" + (path or "/")


@F.pandas_udf(T.StringType())
def _url_keys(urls: pd.Series) -> pd.Series:
    return urls.map(url_key)


def capture_key(url: Column, page_id: Column) -> Column:
    """URL key and capture number; the index is sorted by both."""
    return F.concat_ws(" ", _url_keys(F.coalesce(url, F.lit(""))), F.coalesce(F.lpad(page_id.cast("string"), 20, "0"), F.lit("-")))


def _packed(data: bytes, level: int = 4) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A WARC record of a fetched page, or a revisit of the page ``refers_to``.

    A revisit keeps the HTTP header, which states the length of the payload it
    leaves out, and the payload's digest.
    """
    digest = b32encode(sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"\s", lambda blank: f"%{ord(blank[0]):02X}", url or "")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        *([("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")] if refers_to is not None else []),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    header = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """``page_id``, length and digest of the full payload, type and ``refers_to`` of a record.

    The digest of a stored payload is computed anew; a mismatch is an error.
    """
    header, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    if fields["WARC-Type"] == "response" and (len(payload) != length or b32encode(sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page = lambda name: int(found) if (found := fields.get(name, "")[10:-1]) else None
    return page("WARC-Record-ID"), length, digest, fields["WARC-Type"], page("WARC-Refers-To")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id, url, html``); one row for each capture.

    Null html is an empty payload. Of pages with equal payloads of at least
    ``least_bytes``, the one with the smallest ``page_id`` is stored and the
    others refer to it; a null ``page_id`` is always stored. Only payloads
    that do repeat are joined back.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    repeated = pages.where(F.octet_length("html") >= least_bytes).groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("times"))
    repeated = stage(repeated.where("times > 1 and first is not null").drop("times"), "repeated_payloads")
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")
    known = pages.join(repeated, digest == repeated["digest"], "left").select("page_id", "url", "html", refers_to, capture_key(F.col("url"), F.col("page_id")).alias("key"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        for frame in frames:
            places = []
            for row in frame.itertuples(index=False):
                if out is None or at > _ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                number = lambda value: None if pd.isna(value) else int(value)
                member = _packed(record(number(row.page_id), row.url, row.html.encode(), number(row.refers_to)))
                out.write(member)
                places.append((row.key, name, at, len(member)))
                at += len(member)
            yield pd.DataFrame(places, columns=["key", "file", "start", "length"])
        if out:
            out.close()

    return stage(known.mapInPandas(write, "key string, file string, start long, length long"), "captures")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the index of ``captures``; returns the first key and name of each index file, sorted.

    There are at most as many index files as shuffle partitions.
    """
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = FileSystem.from_uri(folder)
        name, blocks, waiting, at = f"{uuid4().hex}.index", [], [], 0
        out = None
        for frame in chain(frames, [None]):
            waiting += [] if frame is None else list(frame.itertuples(index=False, name=None))
            while len(waiting) >= _BLOCK_CAPTURES or frame is None and waiting:
                block, waiting = waiting[:_BLOCK_CAPTURES], waiting[_BLOCK_CAPTURES:]
                out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                data = _packed("\n".join(map(json.dumps, block)).encode())
                out.write(data)
                blocks.append((block[0][0], at, len(data)))
                at += len(data)
        if out:
            out.close()
            with system.open_output_stream(f"{root}/{name}.directory", compression=None) as directory:
                directory.write(json.dumps(blocks).encode())
            yield pd.DataFrame({"first": [blocks[0][0]], "name": [name]})

    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.select("key", "file", "start", "length").repartitionByRange(parts, "key").sortWithinPartitions("key", "file", "start")
    return sorted((row["first"], row["name"]) for row in ordered.mapInPandas(write, "first string, name string").collect())


class Index:
    """Reads captures of an archive folder by key; keeps the directory and block it used last."""

    def __init__(self, folder: str, files: list[tuple[str, str]]):
        self.system, self.root = FileSystem.from_uri(folder)
        self.first, self.names = [first for first, _ in files], [name for _, name in files]
        self.file = self.block = self.archive = None
        self.directory, self.captures, self.reader = [], {}, None

    def _range(self, name: str, start: int, length: int) -> bytes:
        if name != self.archive:
            self.archive, self.reader = name, self.system.open_input_file(f"{self.root}/{name}")
        self.reader.seek(start)
        return zlib.decompress(self.reader.read(length), 31)

    def find(self, key: str) -> list[tuple[str, int, int]]:
        """File, start and length of each record with this key."""
        at = max(0, bisect_right(self.first, key) - 1)
        if not self.names:
            return []
        if self.names[at] != self.file:
            self.file, self.block = self.names[at], None
            with self.system.open_input_stream(f"{self.root}/{self.file}.directory", compression=None) as directory:
                self.directory = json.loads(directory.read())
        found, place = [], max(0, bisect_right(self.directory, key, key=lambda block: block[0]) - 1)
        while place >= 0:
            first, start, length = self.directory[place]
            if place != self.block:
                self.block, self.captures = place, {}
                for line in self._range(self.file, start, length).decode().split("\n"):
                    capture, *where = json.loads(line)
                    self.captures.setdefault(capture, []).append(tuple(where))
            found += self.captures.get(key, [])
            if first != key:
                break
            place -= 1  # captures of one key may begin in the block before
        return found

    def read(self, key: str) -> list[bytes]:
        """The records with this key."""
        return [self._range(*where) for where in sorted(self.find(key))]


def look_up(keys: DataFrame, folder: str, files: list[tuple[str, str]]) -> DataFrame:
    """Read every capture whose ``key`` is in ``keys``, in key order, and state what its record says.

    Keys that aren't in the index give no row; repeated keys count once.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = Index(folder, files)
        for frame in frames:
            rows = [parse(record) for key in frame["key"] for record in index.read(key)]
            found = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keys.select("key").distinct().repartitionByRange(parts, "key").sortWithinPartitions("key")
    return ordered.mapInPandas(read, _CAPTURE)
