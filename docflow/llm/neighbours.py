"""Nearest vectors by cosine, with multiprobe p-stable hashing.

Vectors are scaled to unit length, where the largest cosine is the smallest
distance. A table projects them on a few random directions and cuts each
projection into steps of one width; the steps name a bucket. Near vectors
share a bucket or sit just across a border, so a query visits its own bucket
and then the perturbed ones in order of the squared distance to the borders
crossed. Candidates of all tables are merged and ranked by their exact cosine.

Bucket contents are cut into cells of bounded size. A task holds one cell and
streams the queries that visit it past it, so neither a crowded bucket nor a
popular one has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflow.session import stage

_CELL = 2000  # vectors in a cell, about


class Tables:
    """Random projections of ``tables`` hash tables for vectors of ``size`` numbers."""

    def __init__(self, size: int, tables: int, hashes: int, width: float, seed: int):
        random = np.random.RandomState(seed)
        self.directions = random.standard_normal((tables, size, hashes)) / width
        self.shifts = random.uniform(size=(tables, hashes))
        self.mixers = random.randint(1, 1 << 62, (tables, hashes)) * 2 + 1

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Projections in steps: whole parts name the bucket. Tables first, then vectors."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return unit @ self.directions + self.shifts[:, None]

    def buckets(self, table: int, steps: np.ndarray) -> np.ndarray:
        """One number for each row of whole steps."""
        return (steps.astype(np.int64) * self.mixers[table]).sum(-1)


def probes(place: np.ndarray, most: int) -> np.ndarray:
    """Steps of the ``most`` buckets likeliest to hold near vectors, likeliest first.

    Crossing a border costs the squared distance to it; sets of crossings are
    made in order of their total cost, each from a cheaper one.
    """
    home = np.floor(place)
    below = place - home
    costs = np.concatenate((below, 1 - below)) ** 2
    order = np.argsort(costs, kind="stable")
    costs, found, waiting = costs[order].tolist(), [home], [(costs[order[0]], (0,))]
    while waiting and len(found) < most:
        cost, crossed = heappop(waiting)
        last = crossed[-1]
        if last + 1 < len(costs):
            heappush(waiting, (cost - costs[last] + costs[last + 1], (*crossed[:-1], last + 1)))
            heappush(waiting, (cost + costs[last + 1], (*crossed, last + 1)))
        sides, directions = np.divmod(order[list(crossed)], len(place))
        if len(set(directions.tolist())) == len(crossed):  # a border on both sides can't be crossed
            steps = home.copy()
            steps[directions] += 2 * sides - 1
            found.append(steps)
    return np.array(found)


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite numbers, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, tables: int = 2, hashes: int = 5, width: float = 2.0,
    most_probes: int = 50, seed: int = 11,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest ``vectors`` found for each query.

    Both tables have ``vec_id, embedding``; a query doesn't find its own id.
    ``score`` is the cosine in double precision; ties go to the smaller id.
    Vectors that are null, zero, of unusual length or with null or non-finite
    numbers take no part. More probes or wider steps find more of the true
    neighbours and compare more vectors. A query whose buckets hold fewer than
    ``k`` others is compared with all vectors, so it gets as many as there are.

    Equal vectors are searched as one, with their ``k + 1`` smallest ids, so
    a vector that occurs very often costs no more than a rare one.
    """
    sizes = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count()
    size = (sizes.orderBy(F.desc("count"), "size").first() or [0])[0]
    hashing = Tables(size, tables, hashes, width, seed)
    taking_part = usable(F.col("embedding"), size) & F.col("vec_id").isNotNull()
    vectors = vectors.where(taking_part).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    queries = queries.where(taking_part).select(F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("vector"))

    alike = Window.partitionBy("vector").orderBy("vec_id")
    base = vectors.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1)
    base = base.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    asked = stage(queries.groupBy("vector").agg(F.min("query_id").alias("asked")), "nearest_queries")

    @F.pandas_udf("array<struct<table:int,bucket:long>>")
    def home(rows: pd.Series) -> pd.Series:
        steps = np.floor(hashing.places(np.stack(rows)))
        named = [hashing.buckets(table, steps[table]) for table in range(tables)]
        return pd.Series([[{"table": t, "bucket": int(named[t][i])} for t in range(tables)] for i in range(len(rows))])

    @F.pandas_udf("array<struct<table:int,bucket:long>>")
    def visited(rows: pd.Series) -> pd.Series:
        places = hashing.places(np.stack(rows))
        return pd.Series([
            [{"table": t, "bucket": b} for t in range(tables) for b in hashing.buckets(t, probes(places[t][i], most_probes)).tolist()]
            for i in range(len(rows))
        ])

    base = stage(base.withColumn("at", F.explode(home("vector"))).select("at.*", "ids", "vector"), "nearest_buckets")
    cells = stage(base.groupBy("table", "bucket").agg(F.ceil(F.count(F.lit(1)) / _CELL).cast("int").alias("cells")), "nearest_cells")
    dealt = base.join(cells, ["table", "bucket"]).withColumn("cell", F.pmod(F.xxhash64("ids"), "cells").cast("int"))
    asking = asked.withColumn("at", F.explode(visited("vector"))).select("at.*", "asked", "vector").join(cells, ["table", "bucket"])
    asking = asking.withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each cell comes as its vectors, then the queries that visit it."""
        here, held, ids, unit, firsts = None, [], [], None, None
        for frame in frames:
            keys = list(zip(frame["table"], frame["bucket"], frame["cell"], frame["asked"].isna(), strict=True))
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            found = []
            for start, end in zip(cuts, cuts[1:]):
                rows, stored = np.stack(frame["vector"].iloc[start:end]), keys[start][3]
                if keys[start][:3] != here:
                    here, held, ids, unit = keys[start][:3], [], [], None
                if stored:
                    held.append(rows)
                    ids += frame["ids"].iloc[start:end].tolist()
                elif ids:
                    if unit is None:
                        unit = np.concatenate(held)
                        norms, firsts = np.sqrt((unit * unit).sum(1)), np.array([one[0] for one in ids])
                    near = (rows / np.linalg.norm(rows, axis=1, keepdims=True)) @ (unit / norms[:, None]).T
                    # All that may tie with the last one are scored exactly; then the smaller ids win.
                    least = min(k + 1, len(ids))
                    cut = np.partition(near, len(ids) - least, axis=1)[:, -least] - 1e-9
                    by, at = np.nonzero(near >= cut[:, None])
                    products = [(rows[by[i:i + 10_000]] * unit[at[i:i + 10_000]]).sum(-1) for i in range(0, len(by), 10_000)]
                    exact = np.concatenate(products) / (np.sqrt((rows * rows).sum(1))[by] * norms[at])
                    order = np.lexsort((firsts[at], -exact, by))
                    by, at, exact = by[order], at[order], exact[order]
                    kept = np.arange(len(by)) - np.searchsorted(by, by) < k + 1
                    asked_by = frame["asked"].iloc[start:end].to_numpy()
                    found += [(asked_by[i], ids[j], score) for i, j, score in zip(by[kept], at[kept], exact[kept].tolist(), strict=True)]
            if found:
                yield pd.DataFrame(found, columns=["asked", "ids", "score"]).astype({"asked": "int64"})

    def candidates(asking: DataFrame) -> DataFrame:
        both = dealt.drop("cells").unionByName(asking.drop("cells"), allowMissingColumns=True)
        both = both.repartition("table", "bucket", "cell").sortWithinPartitions("table", "bucket", "cell", F.col("asked").asc_nulls_first())
        found = both.mapInPandas(search, "asked long, ids array<long>, score double")
        return found.groupBy("asked", F.col("ids")[0].alias("first")).agg(F.max("score").alias("score"), F.first("ids").alias("ids"))

    found = stage(candidates(asking), "nearest_candidates")
    # Queries that found too few in their buckets visit all of them, in one table.
    enough = found.groupBy("asked").agg(F.sum(F.size("ids")).alias("n")).where(F.col("n") > k)
    lacking = stage(asked.join(enough, "asked", "left_anti"), "nearest_lacking")
    if not lacking.isEmpty():
        everywhere = lacking.withColumn("table", F.lit(0)).join(cells, "table").withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        found = found.join(lacking, "asked", "left_anti").unionByName(candidates(everywhere))
    ranked = Window.partitionBy("asked").orderBy(F.desc("score"), "first")
    found = found.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k + 1).groupBy("asked").agg(F.collect_list(F.struct("score", "ids")).alias("found"))
    answers = queries.join(asked, "vector").select("query_id", "asked").join(found, "asked")
    answers = answers.select("query_id", F.explode("found").alias("one")).select("query_id", "one.score", F.explode("one.ids").alias("vec_id")).where("vec_id <> query_id")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return answers.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
