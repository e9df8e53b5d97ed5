"""The crawl's event log and the filter of known identities."""

import hashlib
import os

import pytest
from docflow.plans import known_filter as K


def identity(i):
    return hashlib.sha256(str(i).encode()).hexdigest()


def test_filter_is_small_and_the_same_for_any_batches(spark):
    landing = spark.createDataFrame([(identity(i),) for i in range(5000)] * 2, "source_identity string")
    whole = K.build_filter(landing)
    parts = K.build_filter(landing.limit(10))
    for batch in landing.randomSplit([0.5, 0.3, 0.2], seed=3):
        parts = K.build_filter(batch, parts)
    rows = {row["block"]: bytes(row["prints"]) for row in whole.collect()}
    assert rows == {row["block"]: bytes(row["prints"]) for row in parts.collect()}
    assert sum(len(block) + len(prints) for block, prints in rows.items()) <= 4 * 5000 + 4096

    known = K.KnownSources(whole)
    assert all(identity(i) in known for i in range(5000))
    assert sum(identity(i) in known for i in range(5000, 20_000)) <= 3
    near = identity(7)[:10] + "0" * 54  # made up to agree with a known identity where the filter looks
    candidates = spark.createDataFrame([(near,), (identity(7),), (identity(9999),), (None,), (identity(7),)], "source_identity string")
    found = {row["source_identity"]: (row["known"], row["maybe_known"]) for row in K.look_up(candidates, whole, landing).collect()}
    assert found == {near: (False, True), identity(7): (True, True), identity(9999): (False, False)}
    nothing = K.build_filter(landing.limit(0))
    assert nothing.count() == 0 and identity(1) not in K.KnownSources(nothing)
    assert not any(row["maybe_known"] for row in K.look_up(candidates, nothing, landing.limit(0)).collect())
