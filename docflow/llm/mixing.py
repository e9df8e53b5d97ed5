"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of words its source has sent up to and
including it, divided by the source's target. Sources advance evenly in
virtual time, so taking documents in order of finish time until the word
budget is spent gives each source its target. A source may be passed through
more than once.

The plan of a mix is one small row per source: a document's place in the
shuffle is a hash of its id and text, so each pass of a source ends at a known
hash. Applying the plan needs no shuffle of the texts. Only a table in which
whole documents repeat, id included, is written again first, with a number for
each row, or all copies would be taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflow.llm.ordering import with_running_total
from docflow.llm.text import WORD
from docflow.session import stage

#: Spans of a source's shuffle: two to the power of this.
_SPAN_BITS = 10


def words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, passes: int) -> DataFrame:
    """Targets of sources from their ``source_size``.

    Sources in order of name (null last) carry the ``weights`` in turn and
    divide ``share`` times all words by weight, but none gets more than
    ``passes`` times its size; what it can't use goes to the others by weight.

    The common rate (words for each unit of weight) follows from the sources
    in order of size per weight: with the first k capped, the rest share what
    is left, and the right k gives the highest rate. One row per source meets
    in one task here.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(ordered) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
    weighed = weighed.withColumn("__cap", F.col("source_size") * F.lit(float(passes)))
    everyone = Window.partitionBy()
    by_need = Window.orderBy(F.col("__cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("__cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    rate = (F.sum("source_size").over(everyone) * F.lit(float(share)) - before) / left
    return (
        weighed.withColumn("__rate", rate)
        .withColumn("target", F.least("__cap", F.col("weight") * F.max("__rate").over(everyone)))
        .drop("__cap", "__rate")
    )


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, passes: int = 2) -> DataFrame:
    """One row per source: ``source, source_size, target`` and ``ends``, from :func:`shuffled` documents.

    ``ends`` has, for each pass, the place in the shuffle
    up to which the mix takes documents; null where the pass takes none.
    Null texts have no words. An empty table gives an empty plan.
    """
    sized = stage(docs.select("source", F.col("__place").alias("place"), words(F.col("text")).alias("size")), "mix_sizes")
    # Spans of the shuffle keep a source with most of the rows out of one task.
    span = F.shiftrightunsigned("place", 63 - _SPAN_BITS).alias("span")
    spans = sized.groupBy("source", span).agg(F.sum("size").alias("span_size"))
    targets = source_targets(spans.groupBy("source").agg(F.sum("span_size").alias("source_size")), weights, share, passes)
    targets = stage(targets, "mix_targets")
    in_source = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("before", F.coalesce(F.sum("span_size").over(in_source), F.lit(0)))
    spans = spans.join(targets.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    in_span = Window.partitionBy("source", "span").orderBy("place")
    rows = (
        sized.withColumn("span", span)
        .withColumn("sent", F.sum("size").over(in_span.rangeBetween(Window.unboundedPreceding, 0)))
        .alias("d")
        .join(spans.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.span") == F.col("s.span")))
        .where("target > 0")
        .select("d.source", "place", "size", F.posexplode(F.array(*[F.lit(i) for i in range(passes)])).alias("pass", "again"), (F.col("before") + F.col("sent")).alias("sent"), "source_size", "target")
        .withColumn("finish", (F.col("again") * F.col("source_size") + F.col("sent")) / F.col("target"))
        .drop("again", "sent", "source_size", "target")
    )
    queue = with_running_total(rows, ["finish", "source", "place", "pass"], "size", "spent")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    taken = queue.where(F.col("spent") <= F.lit(budget + 0.5))
    ends = taken.groupBy("source", "pass").agg(F.max("place").alias("end"), F.max("finish").alias("finish"))
    ends = ends.groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("pass", "end"))).alias("__ends"))
    plan = targets.alias("t").join(ends.alias("e"), F.col("t.source").eqNullSafe(F.col("e.source")), "left")
    return stage(
        plan.select("t.source", "source_size", "target", F.array(*[F.col("__ends")[F.lit(i)] for i in range(passes)]).alias("ends")),
        "mix_plan",
    )


def shuffled(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` with ``__place``, each row's own place in the shuffle of its source, not negative.

    Documents with null or equal ids are told apart by their text.
    """
    def place(*more: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text", *more), 1)

    if docs.where("text <> ''").select(place().alias("place")).groupBy("place").count().where("count > 1").isEmpty():
        return docs.withColumn("__place", place())
    numbered = stage(docs.withColumn("__copy", F.monotonically_increasing_id()), "mix_copies")
    return numbered.withColumn("__place", place("__copy")).drop("__copy")


def times_taken(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """:func:`shuffled` documents with ``source_size``, ``target`` and ``times``: how often the mix takes each document.

    The plan is a stored table, so Spark broadcasts it when its files are
    small and joins by shuffle otherwise.
    """
    plan = plan.select(F.col("source").alias("__source"), "source_size", "target", "ends")
    joined = docs.join(plan, docs["source"].eqNullSafe(plan["__source"]), "left")
    times = F.aggregate("ends", F.lit(0), lambda n, end: n + F.when(F.col("__place") <= end, 1).otherwise(0))
    return joined.withColumn("times", times).drop("__source", "ends")


def mix(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mixed documents, with the columns of ``docs``, a row for each time a document is taken.

    Rows are sorted over all files by virtual time, so reading the files in
    order draws from all sources at their target rates.
    """
    docs = shuffled(docs.select("doc_id", "source", "text", F.struct("*").alias("__row")), seed)
    taken = times_taken(docs, mix_plan(docs, **options))
    # The shuffle is uniform, so a place is also the share of its source sent before it.
    sent = (F.col("__pass") + F.col("__place") / F.lit(2.0**63)) * F.col("source_size") / F.col("target")
    return (
        taken.where("times > 0")
        .withColumn("__pass", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
        .withColumn("__sent", sent)
        .orderBy("__sent", "__place")
        .select("__row.*")
    )
