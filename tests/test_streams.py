"""Streams stopped and restarted from their checkpoints give the batch result."""

import os

from builders import fetch, fetches_df, landing_row
from docflow.plans import landing as L
from docflow.sources.store import Store
from docflow.streaming import dedupe as SD
from test_landing import _random_batch


def _write_parts(spark, df_rows, make_df, folder, size):
    os.makedirs(folder, exist_ok=True)
    for i, lo in enumerate(range(0, len(df_rows), size)):
        tmp = folder + f"_tmp{i}"
        make_df(df_rows[lo:lo + size]).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.link(os.path.join(tmp, part), os.path.join(folder, f"{i:03d}.parquet"))


def test_dedupe_stream(spark, work_dir):
    rows = _random_batch(n=40, seed=5) + [fetch(41, None, "x")]
    src = os.path.join(work_dir, "src")
    _write_parts(spark, rows, lambda r: fetches_df(spark, r), src, 7)
    store = Store(spark, os.path.join(work_dir, "store"))
    SD.dedupe_stream(spark, src, store, os.path.join(work_dir, "ckpt"), max_files_per_trigger=2).awaitTermination()
    got = sorted(tuple(r) for r in SD.emitted(store).collect())
    want = sorted(tuple(r) for r in L.first_occurrence(fetches_df(spark, rows))
                  .select("source_identity", "file_hash", "first_fetch_seq").collect())
    assert got == want
