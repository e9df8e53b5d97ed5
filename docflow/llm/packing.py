"""Best-fit packing of documents into sequences of a fixed number of tokens.

Pieces arrive in shuffled order and go into the open bin they fill best. Only
a fixed number of bins is open at any time; when another is needed, the
fullest closes first. Open bins are kept by their free space, and a bitset
marks which free spaces occur, so finding the best fit is one shift and one
lowest-bit operation whatever the number of bins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm.tokens import REMEMBERED, tokenizer

#: Pieces packed by one task. Each task leaves some bins part-filled at its end.
PIECES_PER_TASK = 200_000


class OpenBins:
    """At most ``limit`` open bins of ``size`` tokens."""

    def __init__(self, size: int, limit: int, first: int = 0):
        self.size, self.limit, self.next, self.count = size, limit, first, 0
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = 0  # bit s is set if a bin with s free tokens is open

    def put(self, length: int) -> tuple[int, int]:
        """Number of the bin that takes a piece of ``length`` tokens, and the place there."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.count == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            number, space = self.next, self.size
            self.next += 1
        if space > length:
            self.by_space[space - length].append(number)
            self.spaces |= 1 << (space - length)
            self.count += 1
        return number, self.size - space

    def _take(self, space: int) -> int:
        bins = self.by_space[space]
        number = bins.pop()
        self.count -= 1
        if not bins:
            self.spaces &= ~(1 << space)
        return number


def token_pieces(docs: DataFrame, path: str, size: int = 2048, end_id: int = 0, remember: int = REMEMBERED) -> DataFrame:
    """Documents as runs of at most ``size`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    A document is the ids of its text (null counts as empty) and ``end_id``.
    Only a longer one is cut, every ``size`` tokens. The ids themselves stay
    in the task; ``ids_crc32`` is the checksum of a piece's ids as
    little-endian unsigned 32-bit numbers.
    """
    end = end_id.to_bytes(4, "little")

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = tokenizer(path, remember)
        for frame in frames:
            rows = []
            for doc_id, ids in zip(frame["doc_id"], known.ids([text or "" for text in frame["text"]]), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": frame["doc_id"].dtype})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, size: int = 2048, open_bins: int = 1024, tasks: int = 1) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence each goes to and its place there.

    ``length`` must be from 1 to ``size``. Pieces are dealt to ``tasks`` by a
    hash of their row and packed there in its order: an online best fit does
    well on a shuffled stream, copies of a document part ways, and a task that
    runs again packs alike.
    """
    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins = None
        for frame in frames:
            if bins is None:
                bins = OpenBins(size, open_bins, int(frame["__task"].iloc[0]) << 40)
            placed = [bins.put(length) for length in frame["length"].tolist()]
            yield frame.drop(columns=["__task", "__order"]).assign(
                sequence_id=[number for number, _ in placed], offset=[at for _, at in placed]
            )

    dealt = pieces.withColumn("__order", F.xxhash64("doc_id", "piece", F.monotonically_increasing_id())).repartition(tasks, "__order")
    ordered = dealt.sortWithinPartitions("__order", "doc_id", "piece").withColumn("__task", F.spark_partition_id())
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ordered.mapInPandas(fill, schema)


def pack_documents(docs: DataFrame, path: str, size: int = 2048, remember: int = REMEMBERED) -> DataFrame:
    """Cut and pack all ``docs`` (``doc_id, text``) into sequences of at most ``size`` tokens.

    Repeated documents are packed as often as they occur; an empty table
    packs into nothing. Tokenizing moves no text: only the pieces' lengths
    and checksums are shuffled. ``remember`` bounds the words whose ids a task
    keeps, for executors with little memory.
    """
    return pack(token_pieces(docs, path, size, remember=remember), size, tasks=max(1, ceil(docs.count() / PIECES_PER_TASK)))
