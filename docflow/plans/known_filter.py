"""A small filter of landed identities, which crawlers load to skip known decisions.

An identity is a SHA-256 in hex, so its own digits serve as hashes: the first two
name one of 256 blocks, the next eight are its print. A block is the sorted
prints of its identities, four bytes each. A known identity is always found.
An unknown one is taken for known only if ten digits agree, one time in a million
with a million identities; a hit is looked up exactly before a download is
skipped. Later identities are merged into the blocks without the earlier ones.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prints_of(identities: DataFrame) -> DataFrame:
    """``block, print`` of each different ``source_identity``."""
    identity = F.lower("source_identity")
    return identities.select(F.substring(identity, 1, 2).alias("block"), F.substring(identity, 3, 8).alias("print")).where("print is not null").distinct()


def unpacked(known: DataFrame) -> DataFrame:
    """The prints of a filter, a row for each."""
    at = F.explode(F.sequence(F.lit(0), (F.octet_length("prints") / 4).cast("int") - 1)).alias("at")
    return known.select("block", F.hex("prints").alias("digits"), at).select("block", F.lower(F.expr("substring(digits, at * 8 + 1, 8)")).alias("print"))


def build_filter(identities: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``block, prints`` of all ``identities``, merged with those of the filter ``known``.

    There are 256 rows at most. Repeated identities, also over several merges, change nothing.
    """
    prints = prints_of(identities)
    if known is not None:
        prints = prints.unionByName(unpacked(known)).distinct()
    return prints.groupBy("block").agg(F.unhex(F.array_join(F.sort_array(F.collect_list("print")), "")).alias("prints"))


def look_up(candidates: DataFrame, known: DataFrame, landing: DataFrame) -> DataFrame:
    """``source_identity, known, maybe_known`` of each different candidate.

    ``maybe_known`` is the filter's answer alone; only its hits are looked up in ``landing``.
    """
    keyed = candidates.select("source_identity").where("source_identity is not null").distinct().withColumns({
        "block": F.substring("source_identity", 1, 2), "print": F.substring("source_identity", 3, 8)})
    asked = keyed.join(unpacked(known).withColumn("maybe", F.lit(True)), ["block", "print"], "left")
    hits = asked.where("maybe").select("source_identity")
    found = landing.select("source_identity").distinct().join(hits, "source_identity", "left_semi").withColumn("found", F.lit(True))
    return asked.join(found, "source_identity", "left").select(
        "source_identity", F.coalesce("found", F.lit(False)).alias("known"), F.coalesce("maybe", F.lit(False)).alias("maybe_known"))


class KnownSources:
    """A loaded filter for a crawler's process: ``identity in known``."""

    def __init__(self, known: DataFrame):
        self.blocks = {row["block"]: bytes(row["prints"]) for row in known.collect()}

    def __contains__(self, identity: str) -> bool:
        prints, wanted = self.blocks.get(identity[:2], b""), bytes.fromhex(identity[2:10])
        place = bisect_left(range(len(prints) // 4), wanted, key=lambda at: prints[4 * at:4 * at + 4])
        return prints[4 * place:4 * place + 4] == wanted
