"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.session import stage


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); the component is its smallest node.

    Each round links every node's greater neighbours, and then its smaller
    ones, to the smallest node it knows of. This keeps components whole,
    never adds edges, and flattens chains in a logarithmic number of rounds.
    Smallest neighbours come from partial aggregates and joins, so a node with
    very many edges is never gathered in one place. Rounds are written to the
    shared folder, so a lost executor costs no earlier round.
    """
    edges = _tidy(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _tidy(large)
        least = _smallest(large.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = large.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a")
        small = joined.select("b", "least").union(joined.select("a", "least")).toDF("a", "b")
        new = _tidy(small)
        if _same(new, edges):
            return new.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                new.select("a", "a").distinct()
            )
        edges = new


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge once, the smaller node in ``a``, without loops; written to the shared folder."""
    return stage(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "components")


def _smallest(edges: DataFrame) -> DataFrame:
    """For each node in ``a`` the smallest of itself and its neighbours."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def _same(left: DataFrame, right: DataFrame) -> bool:
    mark = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return mark(left) == mark(right)
