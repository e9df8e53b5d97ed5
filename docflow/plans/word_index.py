"""A word index of the current decisions, for finding words and phrases.

The index is a table sorted by word. Its files hold separate ranges of words
and carry the smallest and greatest word of each part, so that a lookup reads
the few parts that can hold its words.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.operators.joins import heavy_keys, salted_join
from docflow.operators.words import composed_udf
from docflow.plans.audit import PAIR
from docflow.plans.crawl import decision_texts
from docflow.plans.landing import latest_versions
from docflow.session import stage

#: A word: letters, marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{N}]+"


def words_of(texts: DataFrame) -> DataFrame:
    """``word, source_identity, positions`` of every word of every text."""
    words = F.regexp_extract_all(composed_udf("text"), F.lit(WORD), F.lit(0))
    places = texts.select("source_identity", F.posexplode(words).alias("place", "word"))
    return places.groupBy(F.lower("word").alias("word"), "source_identity").agg(
        F.sort_array(F.collect_list((F.col("place") + 1).cast("int"))).alias("positions")
    )


def write_index(landing: DataFrame, objects: DataFrame, folder: str) -> DataFrame:
    """Index the newest version of every decision below ``folder``; the index as written.

    The positions of a word in one document meet in one row, whose size the
    document bounds. Words that are in most documents are spread over files.
    """
    # Kept first, so that cleaning a page and composing its text don't hold Python memory side by side.
    texts = stage(decision_texts(latest_rows(landing), objects).select("source_identity", "status", "text"), "decision_texts")
    texts = texts.where(F.col("status") == "ok")
    places = stage(words_of(texts.select("source_identity", "text")), "word_places")
    counts = stage(places.groupBy("word").agg(F.count(F.lit(1)).alias("documents")), "word_counts")
    index = salted_join(
        places, counts, ["word"], heavy_keys(counts, ["word"], "documents"), F.col("source_identity"), "inner"
    )
    order = ["word", "source_identity"]
    index = index.select(*order, "positions", "documents").repartitionByRange(*order).sortWithinPartitions(*order)
    index.write.parquet(folder)
    return open_index(landing.sparkSession, folder)


def latest_rows(landing: DataFrame) -> DataFrame:
    """Landing rows of the newest version of every decision."""
    return landing.join(latest_versions(landing).select(*PAIR), PAIR, "left_semi")


def open_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index that :func:`write_index` left in ``folder``."""
    return spark.read.schema("word string, source_identity string, positions array<int>, documents long").parquet(folder)


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """``source_identity, positions`` of the documents with the words of ``phrase`` in a row.

    ``positions`` are the places where the phrase begins. A phrase without
    words is found nowhere.
    """
    text = index.sparkSession.range(1).select(F.lit(unicodedata.normalize("NFC", phrase)).alias("text"))
    words = text.select(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower)).first()[0]
    if not words:
        return index.select("source_identity", "positions").limit(0)

    def begins(n: int) -> DataFrame:
        """Where the phrase would begin for its word ``n`` to stand right."""
        return index.where(F.col("word") == words[n]).select(
            "source_identity", F.transform("positions", lambda place: place - n).alias(f"at{n}")
        )

    found = reduce(lambda left, right: left.join(right, "source_identity"), map(begins, range(len(words))))
    places = reduce(F.array_intersect, [F.col(f"at{n}") for n in range(len(words))])
    return found.select("source_identity", places.alias("positions")).where(F.size("positions") > 0)
