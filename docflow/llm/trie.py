"""The prefix trie of conversations, with totals of every subtree by parallel tree contraction.

Conversations that begin with the same turns share a path from the root. Each
node stands for one distinct sequence of first turns and is named by the
smallest conversation that begins with it and its depth. The key of a sequence
is the exclusive-or of hashes of its turns and their places, so it can be
carried over from one range of rows to the next, and dropping the last turn
gives the parent's key. Turn texts are hashed where they are read and never
move.

Totals of subtrees come from contracting the tree. Chains of nodes with a
single child are compressed into their ends by pointer doubling, then all
leaves are raked into their parents. After a compression every inner node has
two or more children, so each round removes over half of the nodes, however
deep the tree. Expanding the chains again, last first, gives every node its
total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflow.session import stage

#: Conversation ids hashed by one row of an intermediate table, at most.
_IDS = 4096


def running(ranged: DataFrame, group: str, order: list[str | Column], values: dict[str, str],
            total: Callable[[str], Column], add: Callable[[Column, Column], Column]) -> DataFrame:
    """Add totals over the rows of a group up to each row in ``order``; ``values`` maps their names to columns.

    ``ranged`` comes from a stored table, range-sorted by group and order, with
    the number of its range in ``__part``. A group that spans several ranges,
    as one with most of the rows does, is summed in each range apart; what the
    earlier ranges hold is added then. There is at most one such group for
    each range, so that table is small.
    """
    parts = ranged.groupBy("__part", group).agg(*[total(value).alias(f"__total_{out}") for out, value in values.items()])
    earlier = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("__part", group, F.lag("__part").over(Window.partitionBy(group).orderBy("__part")).alias("__before"),
                           *[total(f"__total_{out}").over(earlier).alias(f"__carried_{out}") for out in values])
    carried = carried.where("__before is not null").drop("__before")
    inside = Window.partitionBy("__part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumns({out: total(value).over(inside) for out, value in values.items()})
    summed = summed.join(F.broadcast(carried), ["__part", group], "left")
    return summed.withColumns({out: F.coalesce(add(F.col(f"__carried_{out}"), F.col(out)), out) for out in values}).drop(*[f"__carried_{out}" for out in values])


def numbered(turns: DataFrame, order: list[Column], out: str) -> DataFrame:
    """``turns`` with ``out``, from 1 in each ``conv_id`` by ``order``, and ``__part``, the range a row lies in."""
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = turns.repartitionByRange(parts, "conv_id", *order).withColumn("__part", F.spark_partition_id())
    ranged = stage(ranged, "turns").withColumn("__one", F.lit(1).cast("long"))
    return running(ranged, "conv_id", order, {out: "__one"}, F.sum, lambda a, b: a + b).drop("__one")


def prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, key, parent_key, chars`` for each turn of ``conv_id, turn, role, text``.

    ``depth`` is the turn's place, ``key`` names the sequence of turns up to
    it by 128 bits, ``chars`` are the code points of its text.
    """
    said = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    hashed = turns.select("conv_id", "turn", F.length(said[1]).cast("long").alias("chars"), *[F.xxhash64(F.lit(seed), *said).alias(f"__said{seed}") for seed in (1, 2)])
    order = [F.col(name).asc_nulls_first() for name in ("turn", "__said1", "__said2")]
    placed = numbered(hashed, order, "depth")
    placed = placed.withColumns({f"__at{seed}": F.xxhash64("depth", f"__said{seed}") for seed in (1, 2)})
    keyed = running(placed, "conv_id", order, {"k1": "__at1", "k2": "__at2"}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    parent = F.struct(*[F.col(f"k{seed}").bitwiseXOR(F.col(f"__at{seed}")).alias(f"k{seed}") for seed in (1, 2)])
    return keyed.select("conv_id", "depth", F.struct("k1", "k2").alias("key"), parent.alias("parent_key"), "chars")


def build(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's ``nodes`` and where each conversation ``ends``.

    ``turns`` has ``conv_id, turn, role, text`` and is read in order of
    ``turn``, null first; equal numbers are put in a fixed order. A null role
    or text counts as empty. ``conversations`` lists every ``conv_id``, once or
    more; those without turns end at the root. Rows with a null ``conv_id``
    belong to no conversation. Without conversations there is no node, not even a root.

    ``nodes``: ``conv_id`` (the smallest that begins with the node's turns),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved``, the code points that needn't be
    stored or read again because conversations share turns, both summed over
    the node's subtree. The node's last turn is the one at place ``depth``
    of ``conv_id``. ``ends``: ``conv_id, depth, member``, a row for each conversation.
    """
    conversations = conversations.where("conv_id is not null").select("conv_id").distinct()
    rooted = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.struct(F.lit(0).cast("long").alias("k1"), F.lit(0).cast("long").alias("k2")).alias("key"),
                                  F.lit(None).cast("struct<k1:bigint,k2:bigint>").alias("parent_key"), F.lit(0).cast("long").alias("chars"))
    begun = stage(prefixes(turns.where("conv_id is not null")).unionByName(rooted), "begun")
    nodes = begun.groupBy("depth", "key").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("parent_key").alias("parent_key"), F.first("chars").alias("chars"))
    nodes = stage(nodes, "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["depth", "parent_key"], "left")
    node, parent = F.struct("conv_id", "depth"), F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    nodes = stage(nodes.select(node.alias("node"), F.when(F.col("parent_conv_id").isNotNull(), parent).alias("parent"), "key", "n_convs", "chars"), "linked")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stage(nodes.join(children, "node", "left").fillna(0, "n_children"), "trie")
    own = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    totals = subtree_totals(own, ["n_leaves", "saved"])
    result = nodes.join(totals, "node").select("node.*", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved")

    last = begun.groupBy("conv_id").agg(F.max(F.struct("depth", "key")).alias("last")).select(F.col("conv_id").alias("member"), "last.*")
    ends = last.join(nodes.select("node.*", "key"), ["depth", "key"]).select("conv_id", "depth", "member")
    return result, ends


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, from ``node, parent`` and each node's own values.

    ``parent`` is null for a root; there may be several. Every round is
    written to the shared folder, so a lost executor costs no earlier one.
    """
    via = [f"via_{value}" for value in values]  # what compressed nodes between this one and its parent add to the parent
    active = stage(nodes.select("node", "parent", *values, *[F.lit(0).cast("long").alias(name) for name in via]), "contraction")
    raked, chains = [], []
    while not active.isEmpty():
        children = active.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("children"), F.min("node").alias("child"), *[F.min(name).alias(f"child_{name}") for name in via])
        seen = stage(active.join(children, "node", "left"), "contraction")

        # Compress: each node with a single child learns what lies between it and the end of its chain.
        single = seen.where("children = 1").select(
            "node", F.col("child").alias("end"), *[(F.col(value) + F.col(f"child_{name}")).alias(value) for value, name in zip(values, via)])
        chain = stage(single, "contraction")
        while not (further := chain.select(F.col("node").alias("end"), F.col("end").alias("next"), *[F.col(value).alias(f"next_{value}") for value in values])
                   .join(chain.select("end"), "end", "left_semi")).isEmpty():
            chain = stage(chain.join(further, "end", "left").select(
                "node", F.coalesce("next", "end").alias("end"), *[(F.col(value) + F.coalesce(f"next_{value}", F.lit(0))).alias(value) for value in values]), "contraction")
        chains.append(chain)
        tops = chain.join(seen.select("node", "parent", *via), "node").join(chain.select(F.col("node").alias("parent")), "parent", "left_anti")
        tops = tops.select(F.col("end").alias("node"), F.col("parent").alias("above"), *[(F.col(value) + F.col(name)).alias(f"above_{name}") for value, name in zip(values, via)])
        rest = seen.where("children is null or children > 1").join(tops.withColumn("moved", F.lit(True)), "node", "left").select(
            "node", F.when(F.col("moved"), F.col("above")).otherwise(F.col("parent")).alias("parent"), "children", *values,
            *[F.coalesce(f"above_{name}", name).alias(name) for name in via])
        rest = stage(rest, "contraction")

        # Rake: leaves have their totals and hand them to their parents.
        leaves = rest.where("children is null")
        raked.append(leaves.select("node", *values))
        gained = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *[F.sum(F.col(value) + F.col(name)).alias(f"gained_{value}") for value, name in zip(values, via)])
        active = stage(rest.where("children > 1").join(gained, "node", "left").select(
            "node", "parent", *[(F.col(value) + F.coalesce(f"gained_{value}", F.lit(0))).alias(value) for value in values], *via), "contraction")

    totals = None
    for leaves, chain in zip(reversed(raked), reversed(chains)):
        totals = leaves if totals is None else totals.unionByName(leaves)
        ended = totals.select(F.col("node").alias("end"), *[F.col(value).alias(f"end_{value}") for value in values])
        totals = stage(totals.unionByName(chain.join(ended, "end").select("node", *[(F.col(value) + F.col(f"end_{value}")).alias(value) for value in values])), "totals")
    return nodes.select("node", *values) if totals is None else totals


def member_digests(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: a digest of the conversations that end at each node where any does.

    It is the SHA-256 of their decimal ids in ascending order, joined by
    commas. Ids are put together in bounded runs first; only these runs pass
    through the one task that a node's digest needs.
    """
    runs = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / _IDS).alias("run")).agg(F.array_join(F.sort_array(F.collect_set("member")), ",").alias("ids"))

    def digested(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here, digest, found = None, None, []
        for frame in frames:
            for conv_id, depth, ids in zip(frame["conv_id"], frame["depth"], frame["ids"], strict=True):
                if (conv_id, depth) == here:
                    digest.update(b"," + ids.encode())
                    continue
                if here:
                    found.append((*here, digest.hexdigest()))
                here, digest = (conv_id, depth), hashlib.sha256(ids.encode())
            yield pd.DataFrame(found, columns=["conv_id", "depth", "ends_sha256"]).astype({"conv_id": "int64", "depth": "int64"})
            found = []
        if here:
            yield pd.DataFrame([(*here, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    ordered = runs.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "run").select("conv_id", "depth", "ids")
    return ordered.mapInPandas(digested, "conv_id long, depth long, ends_sha256 string")
