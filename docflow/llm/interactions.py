"""How the filters of a cleaning chain interact, from relations of failing ids.

Each filter is run once over all documents and leaves a table with the ids it
fails. What a filter removes after others have run is its table without the ids
that theirs hold. One left-anti join with each filter's table extends all sets of
filters before it at once, so there are as many joins as filters, though far
more sets. Only ids and small labels move. Any order of the filters is then put
together from counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflow.llm.text import WORD
from docflow.session import stage


def removals(docs: DataFrame, failing: dict[str, DataFrame], losses: list[str]) -> DataFrame:
    """What each filter removes after each set of others: ``part, filter, before, removed`` and the ``losses``.

    ``docs`` has a unique ``id``, its ``part`` and a 0 or 1 in each column of
    ``losses``; ``failing`` has for each filter, named by one letter, a table
    of the ids it fails. ``before`` names the filters that ran before, in
    order of name. Where nothing is removed there is no row.
    """
    left = None
    for name, ids in sorted(failing.items()):
        first = docs.join(ids, "id", "left_semi").withColumns({"filter": F.lit(name), "before": F.lit("")})
        left = first if left is None else left.unionByName(first)
    left = stage(left, "first_removals")
    for other, ids in sorted(failing.items()):
        # Whatever is removed after some filters is also removed after ``other`` too, unless that fails it.
        later = left.where(F.col("filter") != other).join(ids, "id", "left_anti").withColumn("before", F.concat("before", F.lit(other)))
        left = left.unionByName(later)
        if other != max(failing):
            left = stage(left, "later_removals")
    return left.groupBy("part", "filter", "before").agg(F.count(F.lit(1)).alias("removed"), *[F.sum(loss).cast("long").alias(loss) for loss in losses])


def orders(docs: DataFrame, failing: dict[str, DataFrame], losses: list[str]) -> DataFrame:
    """Every order of the filters, step by step: ``part, filter_order, step, filter`` and counts.

    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its
    filter, but removed before), ``unique_fails`` (failing no other filter),
    the ``losses`` among the removed, and ``shapley``: what its filter
    removes, summed over all orders. A part has all steps, zeros included.
    """
    names = sorted(failing)
    removed = stage(removals(docs, failing, losses), "removals")
    steps = [("".join(order), step + 1, name, "".join(sorted(order[:step])), "".join(sorted(set(names) - {name})))
             for order in permutations(names) for step, name in enumerate(order)]
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, before string, others string")
    parts = docs.groupBy("part").agg(F.count(F.lit(1)).alias("documents")).select("part", "documents", F.explode(F.array(*map(F.lit, names))).alias("filter"))
    every = parts.join(F.broadcast(steps), "filter")  # a row for each part, order and step
    alone = removed.select("part", "filter", F.col("before").alias("others"), F.col("removed").alias("unique_fails"))
    fails = removed.where("before = ''").select("part", "filter", F.col("removed").alias("fails"))
    table = every.join(removed, ["part", "filter", "before"], "left").join(alone, ["part", "filter", "others"], "left").join(fails, ["part", "filter"], "left")
    table = table.fillna(0, ["removed", "unique_fails", "fails", *losses])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return table.select(
        "part", "filter_order", "step", "filter", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", *losses, F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def text_rules(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too few words, repetitive, shouting, or with symbols of code and tables."""
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failing_ids(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Documents under a number of their own as ``id``, and the ids that fail each filter.

    Filters ``A`` to ``D`` are :func:`text_rules`; ``E`` fails a text that a
    smaller ``doc_id`` has too. A null text counts as empty, a null ``doc_id``
    as the greatest. Rows that share a ``doc_id`` are judged apart and aren't
    copies of each other. All columns but ``text`` are kept.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.withColumn("text", text).withColumn("__fails", F.struct(*[rule.alias(name) for name, rule in text_rules(F.col("text")).items()]))
    judged = judged.withColumns({"__text": F.unhex(F.sha2("text", 256)), "id": F.monotonically_increasing_id()}).drop("text")
    judged = stage(judged, "judged")
    failing = {name: stage(judged.where(f"__fails.{name}").select("id"), f"failing_{name}") for name in "ABCD"}
    firsts = judged.groupBy("__text").agg(F.min("doc_id").alias("doc_id")).withColumnRenamed("__text", "first_text")
    copies = judged.join(firsts, judged["doc_id"].eqNullSafe(firsts["doc_id"]) & (F.col("__text") == F.col("first_text")), "left_anti")
    failing["E"] = stage(copies.select("id"), "failing_E")
    return judged.drop("__fails", "__text"), failing
