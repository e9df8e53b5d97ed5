"""Corpus preparation jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm import archive, article, digest, interactions, language, mixing, neighbours, packing, simhash, tokens, toxicity
from docflow.llm.ordering import with_following
from docflow.session import ensure_required, new_work_dir, stage

#: Sequence length, in tokens, that documents are packed for.
SEQUENCE = 2048


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table of the folder, with the session settings that whole texts need.

    Python workers are told where this library lies, so that on one machine
    it needn't be installed. A cluster gets it by ``--py-files``.
    """
    ensure_required(spark)
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and a copy whose second half is replaced by the next document's start.

    Shows how the likeness of fingerprints follows real likeness: half the
    text is shared with the edited copy, little with the next document.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", digest.fingerprint(F.col("text")))
    docs = with_following(docs, "doc_id", {"next_text": "text", "next_fingerprint": "fingerprint"})
    n_chars = F.length("text").cast("long")
    edited = F.expr("concat(left(text, length(text) - length(text) div 2), left(next_text, length(text) div 2))")
    docs = docs.select("doc_id", n_chars.alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    docs = docs.withColumn("edited_fingerprint", digest.fingerprint(F.col("edited")))
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        digest.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        digest.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix by source weights takes each document, in words."""
    docs = mixing.shuffled(read(spark, data_dir, "documents").select("doc_id", "source", "text"))
    taken = mixing.times_taken(docs, mixing.mix_plan(docs)).withColumn("size", mixing.words(F.col("text")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on three quarters of the labelled ones.

    The other quarter, by a checksum of the id, is marked ``held_out`` to
    measure accuracy on.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("hash"), 16, "0")).alias("fingerprint"), "component_id")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of :data:`SEQUENCE` tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), vocabulary(), SEQUENCE)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a sequence."""
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("n_tokens", tokens.token_count(F.col("text"), vocabulary()))
    n_bytes = F.octet_length("text").cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > SEQUENCE).alias("over_limit"))


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read every one back through the capture index."""
    pages = read(spark, data_dir, "pages")
    folder = new_work_dir(spark, "archives")
    captures = archive.write_archives(pages, folder)
    return archive.look_up(captures, folder, archive.write_index(captures, folder))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, data_dir, "pages").withColumn("text", article.extract(F.col("html")))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained on four fifths of the labelled ones.

    The other fifth, by a checksum of the id, is marked ``held_out`` to
    measure accuracy on.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.fit(docs.where(~held_out), read(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and every order of five filters, what each step removes and which good or toxic documents go."""
    labels = read(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good_lost"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic_lost"))
    docs, failing = interactions.failing_ids(read(spark, data_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")))
    docs = stage(docs.join(labels, "doc_id", "left").fillna(0, ["good_lost", "toxic_lost"]).drop("doc_id"), "audited")
    return interactions.orders(docs, failing, ["good_lost", "toxic_lost"]).drop("filter")
