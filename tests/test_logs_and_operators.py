"""Event logs, JSON lines and the reusable operators against brute force."""

import json
import random

from pyspark.sql import functions as F
from docflow.operators.joins import heavy_keys, salted_join
from docflow.operators.jsonlines import ascii_json
from docflow.operators.scans import global_row_number, running_max_before


def test_ascii_json(spark):
    # Made-up event text with non-ASCII letters.
    df = spark.createDataFrame([('{"identifier":"Decision – résumé"}',), ('{"a":"plain"}',), ('{"e":"😀"}',)], "s string")
    got = [r[0] for r in df.select(ascii_json(F.col("s"))).collect()]
    assert all(s.isascii() for s in got)
    assert json.loads(got[0]) == {"identifier": "Decision – résumé"}
    assert got[1] == '{"a":"plain"}' and json.loads(got[2]) == {"e": "😀"}


def test_running_max_matches_loop(spark):
    rnd = random.Random(5)
    dense = [(i, rnd.randint(0, 1000)) for i in range(1, 400) if rnd.random() < 0.8]
    sparse = [(i * 10**9 + rnd.randint(0, 10**6), rnd.randint(0, 1000)) for i in range(300)]
    for rows in (dense, sparse):
        df = spark.createDataFrame(rows, "seq long, v long")
        got = {r.seq: r.m for r in running_max_before(df, "seq", "v", "m", partitions=7).collect()}
        best = None
        for seq, v in rows:
            assert got[seq] == best
            best = v if best is None else max(best, v)


def test_global_row_number(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice(["a", "b", None, "c"]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, i long")
    got = sorted((r.n, r.k, r.i) for r in global_row_number(df, ["k", "i"], "n", partitions=5).collect())
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert [(n, k, i) for n, (k, i) in zip(range(1, 301), want)] == got


def test_salted_join_equals_plain_join(spark):
    rnd = random.Random(1)
    big = spark.createDataFrame([(i, rnd.choice(["hot"] * 8 + ["a", "b", "c", "z"])) for i in range(500)], "seq long, k string")
    small = spark.createDataFrame([("hot", 1), ("a", 2), ("b", 3), ("c", 4)], "k string, v long")
    counts = big.groupBy("k").count()
    salted = salted_join(big, small, ["k"], heavy_keys(counts, ["k"], "count", share=0.1), F.col("seq"), "left", salts=7)
    plain = big.join(small, "k", "left")
    assert sorted(map(tuple, salted.select("seq", "k", "v").collect())) == sorted(map(tuple, plain.select("seq", "k", "v").collect()))


def test_every_key_with_a_large_share_is_heavy(spark):
    rows = spark.range(4000).selectExpr("id % 40 as k").union(spark.range(10_000, 10_100).toDF("k"))
    assert {r.k for r in heavy_keys(rows.groupBy("k").count(), ["k"], "count").collect()} == set(range(40))


def test_range_join_against_brute_force(spark):
    from docflow.operators.ranges import range_join

    # Made-up published texts: valid dates, an impossible month, a bare year, short and non-digit texts.
    texts = ["2015-06-15", "2015-13-01", "2015", "2", "1:ab", "n/a", None, "1999-12-31", "2000-01-01",
             "2016-06-30", "2016-06-30x", "2015-05-31", "0999-01-01", ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, published_date string")
    ranges_list = [(1, "1999-06-01", "2001-02-28"), (2, "2015-06-01", "2016-06-30"), (3, "2015-01-01", "2015-01-31")]
    ranges = spark.createDataFrame(ranges_list, "run_id int, lo string, hi string")
    pairs = sorted((i, r) for i, t in enumerate(texts) for r, lo, hi in ranges_list if t is not None and lo <= t <= hi)
    for limit in (10_000, 0):
        got = sorted((r.id, r.run_id) for r in range_join(rows, "published_date", ranges, max_bytes=limit).collect())
        assert got == pairs
        semi = range_join(rows, "published_date", ranges, how="left_semi", max_bytes=limit)
        assert sorted(r.id for r in semi.collect()) == sorted({i for i, _ in pairs})
        assert semi.columns == ["id", "published_date"]


def test_keep_keys_same_rows_broadcast_or_shuffled(spark):
    from docflow.operators.joins import keep_keys

    # Made-up documents keyed by (bucket, path); the key list repeats a key and names a missing one.
    big = spark.createDataFrame(
        [("landing", f"p{i}", bytearray(b"x" * i)) for i in range(50)], "bucket string, path string, content binary"
    )
    keys = spark.createDataFrame([("landing", "p3"), ("landing", "p3"), ("landing", "p7"), ("processed", "p9"),
                                  ("landing", "nope")], "bucket string, path string")
    for limit in (1000, 0):
        got = sorted((r.path, len(r.content)) for r in keep_keys(big, keys, ["bucket", "path"], limit).collect())
        assert got == [("p3", 3), ("p7", 7)]
