"""Near-duplicate documents by the bit distance of 64-bit SimHash fingerprints.

All pairs of fingerprints within a few differing bits are linked, with a
hierarchical index over bit patterns:

* Upper nodes fix a mask of bits and their pattern. Two fingerprints within
  ``distance`` bits agree on at least one of ``distance + 1`` blocks of bits,
  and again on a block of the rest, so every link lies below a common node. A
  node that is still crowded is divided again in the same way.
* Below a node, fingerprints are sorted by Gray rank, which puts those with
  long shared patterns side by side. Runs of them form groups that keep the
  bits all members share. A search adds up the differences from the root down
  and leaves out a whole group once they exceed the distance.

Only distinct fingerprints are searched, and a node reports a spanning set of
its links, never all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from docflow.llm.text import WORD, slices
from docflow.operators.components import components
from docflow.operators.joins import broadcast_if_small
from docflow.session import stage

_FIND_WORDS = re.compile(WORD).findall
_CASE = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
_SEED = 42
_HELD = 50_000  # rows looked at together when nodes are small
ALL_BITS = (1 << 64) - 1


def simhash(text: str | None, shingle: int = 3) -> int:
    """A bit is set if it is set in over half the hashes of the text's word shingles, repeats included.

    Only A-Z are lower-cased. A text with fewer words is one shingle; one
    without words, or null, gives zero.
    """
    ones, total, words = np.zeros(64, np.int64), 0, []
    for part in slices((text or "").translate(_CASE), 200_000):
        words += _FIND_WORDS(part)
        if len(words) >= shingle:
            runs = zip(*(words[i:] for i in range(shingle)))
            hashes = np.array([xxh64_intdigest(run, _SEED) for run in map(" ".join, runs)], np.uint64)
            ones += _bits(hashes)
            total += len(hashes)
            words = words[len(words) - shingle + 1:]
    if not total:
        return xxh64_intdigest(" ".join(words), _SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def _bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start:start + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return counts


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column as a signed 64-bit integer with the same bits."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(text, shingle) for text in texts], np.uint64).view(np.int64))

    return hashed(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each bit pattern in Gray order, in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ values >> np.uint64(shift)
    return values


class GrayIndex:
    """Fingerprints below one node: groups of ``fan`` by Gray order, and groups of groups."""

    def __init__(self, values: np.ndarray, fan: int = 16):
        self.order = np.argsort(gray_rank(values), kind="stable")
        self.values = values[self.order]
        self.fan = fan
        #: From the lowest level up: the bits shared in each group, and their pattern.
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        shared, pattern = np.full(len(values), ALL_BITS, np.uint64), self.values
        while len(shared) > fan:
            cuts = np.arange(0, len(shared), fan)
            ones = np.bitwise_and.reduceat(pattern | ~shared, cuts)
            zeros = np.bitwise_and.reduceat(~pattern | ~shared, cuts)
            known = np.bitwise_and.reduceat(shared, cuts)
            shared, pattern = known & (ones | zeros), known & ones
            self.levels.append((shared, pattern))

    def near(self, value: np.uint64, distance: int) -> np.ndarray:
        """Places (in the given order) of the fingerprints within ``distance`` bits of ``value``."""
        alive = np.arange(len(self.levels[-1][0]) if self.levels else len(self.values))
        for level in range(len(self.levels) - 1, -1, -1):
            shared, pattern = self.levels[level]
            alive = alive[np.bitwise_count((pattern[alive] ^ value) & shared[alive]) <= distance]
            below = len(self.levels[level - 1][0]) if level else len(self.values)
            alive = (alive[:, None] * self.fan + np.arange(self.fan)).ravel()
            alive = alive[alive < below]
        return self.order[alive[np.bitwise_count(self.values[alive] ^ value) <= distance]]


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Pairs of places that connect all fingerprints linked directly or through others.

    A group of n linked fingerprints gives n - 1 pairs.
    """
    if len(values) == 2:
        return [(0, 1)] if int(values[0] ^ values[1]).bit_count() <= distance else []
    index, waiting, links = GrayIndex(values), np.ones(len(values), bool), []
    for first in range(len(values)):
        reached = [first] if waiting[first] else []
        waiting[first] = False
        while reached:
            found = index.near(values[reached.pop()], distance)
            found = found[waiting[found]]
            waiting[found] = False
            links += [(first, int(other)) for other in found]
            reached += found.tolist()
    return links


def finer_masks(mask: int, distance: int) -> list[int]:
    """``mask`` with one more block of bits each: the free bits in ``distance + 1`` blocks."""
    free = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(free[i * len(free) // (distance + 1):(i + 1) * len(free) // (distance + 1)]) for i in range(distance + 1)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _below(nodes: DataFrame, masks: list[int], distance: int) -> DataFrame:
    """Rows of ``nodes`` dealt to finer nodes; ``mask`` holds the bits that a row's node fixes."""
    fixed = lambda mask: F.lit(_signed(mask)).cast("long")
    finer = F.create_map(*[x for mask in masks for x in (fixed(mask), F.array(*map(fixed, finer_masks(mask, distance))))])
    return nodes.withColumn("mask", F.explode(finer[F.col("mask")])).withColumn("pattern", F.col("hash").bitwiseAND(F.col("mask")))


def links(hashes: DataFrame, distance: int = 3, crowded: int = 50_000) -> DataFrame:
    """``a, b``: nodes whose fingerprints differ by at most ``distance`` bits, or are linked through others.

    ``hashes`` has ``hash`` (distinct) and ``node``. Nodes of the index with
    over ``crowded`` fingerprints are divided further until none is left or
    all bits are fixed.
    """
    masks = [0]
    nodes = hashes.withColumn("mask", F.lit(0).cast("long"))
    for _ in range(2):
        nodes = _below(nodes, masks, distance)
        masks = sorted({finer for mask in masks for finer in finer_masks(mask, distance)})
    settled = []
    while True:
        sizes = nodes.groupBy("mask", "pattern").count().where((F.col("count") > crowded) & (F.bit_count("mask") < 60))
        full = stage(sizes.select("mask", "pattern"), "crowded_nodes")
        masks = [row["mask"] & ALL_BITS for row in full.select("mask").distinct().collect()]  # at most four to the power of the level
        if not masks:
            settled.append(nodes)
            break
        settled.append(nodes.join(full, ["mask", "pattern"], "left_anti"))
        nodes = _below(nodes.join(full, ["mask", "pattern"], "left_semi").drop("pattern"), masks, distance)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by node; those of one node, or of many small ones, are held."""
        held, enough = [], _HELD
        for frame in chain(frames, [None]):
            held += [] if frame is None else [frame]
            if not held or frame is not None and sum(map(len, held)) < enough:
                continue
            rows = pd.concat(held)
            nodes = rows[["mask", "pattern"]].to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero((nodes[1:] != nodes[:-1]).any(1)) + 1, [len(rows)]))
            last = cuts[-1 if frame is None else -2]  # the last node may go on in the next frame
            hashes, names, pairs = rows["hash"].to_numpy().view(np.uint64), rows["node"].to_numpy(), []
            for run in np.flatnonzero((np.diff(cuts) > 1) & (cuts[1:] <= last)):
                start, end = cuts[run], cuts[run + 1]
                pairs += [(names[start + a], names[start + b]) for a, b in spanning_links(hashes[start:end], distance)]
            held = [rows.iloc[last:]]
            enough = max(_HELD, 2 * len(held[0]))
            if pairs:
                yield pd.DataFrame(pairs, columns=["a", "b"])

    every = settled[0]
    for more in settled[1:]:
        every = every.unionByName(more)
    every = every.select("mask", "pattern", "hash", "node").repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", "node")
    return every.mapInPandas(search, "a long, b long").distinct()


def _groups(hashed: DataFrame, distance: int) -> DataFrame:
    """``hash, first``: the smallest ``name`` among all rows of ``hashed`` (``hash, name``) that links lead to.

    Fingerprints themselves are the nodes, so rows need no names of their own.
    """
    nodes = stage(hashed.groupBy("hash").agg(F.min("name").alias("name")), "simhash_nodes")
    linked = components(links(nodes.select("hash", F.col("hash").alias("node")), distance)).withColumnRenamed("node", "hash")
    linked = stage(linked.join(nodes, "hash"), "linked_nodes")
    named = linked.join(linked.groupBy("component").agg(F.min("name").alias("first")), "component").select("hash", "component", "first")
    first = F.when(F.col("component").isNull(), F.col("name")).otherwise(F.col("first"))
    return nodes.join(named, "hash", "left").select("hash", first.alias("first"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, hash, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked if their fingerprints differ by at most ``distance``
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included. Null, empty and blank texts share the fingerprint
    zero and are linked like others. Rows with a null ``doc_id`` are grouped
    too, but never name a group unless it has no other row. An empty table
    gives an empty result.
    """
    hashed = stage(docs.select(F.col("doc_id").alias("name"), fingerprint(F.col("text"), shingle).alias("hash")), "simhash")
    return hashed.join(_groups(hashed, distance), "hash").select(F.col("name").alias("doc_id"), "hash", F.col("first").alias("component_id"))


def keep_one(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: the one with the smallest ``doc_id``, null only if all are.

    Of several rows with that ``doc_id``, the one whose text has the smallest
    hash stays. Unlike texts stay, also if their ids are equal or null. The
    columns of ``docs`` are kept as they are.
    """
    keys = ["__key", "__check"]  # 128 bits of id and text, which name a row and its exact copies
    keyed = docs.withColumns({"__key": F.xxhash64("text", "doc_id"), "__check": F.xxhash64(F.lit(1), "text", "doc_id")})
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *keys)
    hashed = stage(keyed.select(name.alias("name"), fingerprint(F.col("text"), shingle).alias("hash")), "simhash")
    rows = hashed.join(_groups(hashed, distance), "hash").select("name.__key", "name.__check", (F.col("name") == F.col("first")).alias("kept"))
    odd = rows.groupBy(keys).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("not kept or n > 1")
    # Few, as a rule; while they take little room, the texts needn't be shuffled to leave them out.
    odd = broadcast_if_small(stage(odd, "dropped_documents"))
    copied = odd.where("kept")
    if copied.isEmpty():
        return keyed.join(odd, keys, "left_anti").select(docs.columns)
    one = keyed.join(copied, keys, "left_semi").groupBy(keys).agg(F.first(F.struct(*docs.columns)).alias("row"))
    return keyed.join(odd, keys, "left_anti").select(docs.columns).unionByName(one.select("row.*"))
