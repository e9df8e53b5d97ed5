"""Editions of a decision: the current one for readers, and what changed between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.functions.hashing import transformation_identity
from docflow.operators.joins import keep_keys
from docflow.operators.scans import global_row_number
from docflow.operators.words import word_changes_udf
from docflow.plans.audit import PAIR, distinct_landing
from docflow.plans.crawl import decision_texts
from docflow.session import stage

EXPORTED = [
    *PAIR, "identifier", "title", "description", "published_date", "body", "source_url", "document_url", "file_extension",
]


def current_editions(landing: DataFrame, processed: DataFrame, objects: DataFrame) -> DataFrame:
    """Metadata and cleaned document of the newest transformed version of every decision.

    A version counts as transformed when its processed row and the object it
    names both exist. ``outdated`` tells that a later version is landed but
    not transformed yet. Bytes are read for the chosen versions only.
    """
    stored = objects.select(F.col("bucket").alias("processed_bucket"), F.col("path").alias("transformed_file_path"))
    renditions = processed.select("transformation_identity", *stored.columns).join(stored, stored.columns, "left_semi")
    versions = (
        distinct_landing(landing)
        .withColumn("transformation_identity", transformation_identity(F.col("source_identity"), F.col("file_hash")))
        .join(renditions, "transformation_identity", "left")
        .withColumn("age", F.struct("ingested_at", "file_hash"))
    )
    available = F.when(F.col("transformed_file_path").isNotNull(), F.col("age"))
    newest = versions.groupBy("source_identity").agg(
        F.max_by(F.struct(*EXPORTED[1:], *stored.columns), available).alias("v"),
        F.max(available).alias("shown"),
        F.max("age").alias("latest"),
    )
    chosen = stage(
        newest.where("shown is not null").select("source_identity", "v.*", (F.col("latest") > F.col("shown")).alias("outdated")),
        "current_editions",
    )
    documents = objects.select(
        F.col("bucket").alias("processed_bucket"), F.col("path").alias("transformed_file_path"), "content"
    )
    content = keep_keys(documents, chosen, stored.columns)
    return chosen.join(content, stored.columns).select(*EXPORTED, "content", "outdated")


def version_text_changes(landing: DataFrame, objects: DataFrame) -> DataFrame:
    """Words added and removed between the visible texts of successive versions.

    Tells real amendments from changes of markup only. Versions find their
    predecessor by position in one global order, so a decision with very many
    versions is spread over tasks.
    """
    texts = stage(decision_texts(landing, objects).where(F.col("status") == "ok").select(*PAIR, "text"), "decision_texts")
    ages = distinct_landing(landing).select(*PAIR, "ingested_at")
    ordered = stage(
        global_row_number(texts.select(*PAIR).join(ages, PAIR), ["source_identity", "ingested_at", "file_hash"], "n"),
        "ordered_versions",
    )
    before = ordered.select(
        "source_identity", (F.col("n") + 1).alias("n"), F.col("file_hash").alias("previous_file_hash")
    )
    previous = texts.withColumnsRenamed({"file_hash": "previous_file_hash", "text": "previous_text"})
    both = (
        ordered.join(before, ["source_identity", "n"])
        .join(texts, PAIR)
        .join(previous, ["source_identity", "previous_file_hash"])
        .withColumn("words", word_changes_udf("previous_text", "text"))
    )
    return both.select(
        *PAIR, "previous_file_hash", (F.col("text") != F.col("previous_text")).alias("text_changed"),
        F.col("words.added").alias("words_added"), F.col("words.removed").alias("words_removed"),
    )
