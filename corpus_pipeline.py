"""From raw documents to packed training sequences.

``STAGES`` names the steps in order; each takes ``(spark, docs, data_dir)`` and
returns a DataFrame. All but the last return documents with the columns they
got. :func:`run` applies them to the ``documents`` table of a folder; each
stage's result is written to the shared folder and read again, so a stage
never runs twice and a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm import language, mixing, packing, simhash
from docflow.llm.jobs import SEQUENCE, read, vocabulary
from docflow.session import stage


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; those without text or letters go.

    If no document has a label to learn languages from, all with letters stay.
    """
    model = language.fit(docs)
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = language.identify(docs.select(F.struct("*").alias("row"), "text"), model)
    return known.where(F.col("lang_pred") != language.UNDETERMINED).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ by three bits or fewer."""
    return simhash.keep_one(docs, shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn from all sources at their target rates; some come twice, some not at all."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of a fixed number of tokens.

    Executors still hold memory from sorting texts here, so tasks remember fewer words.
    """
    return packing.pack_documents(docs, vocabulary(), SEQUENCE, remember=100_000)


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
