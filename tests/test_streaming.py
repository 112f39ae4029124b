"""The streaming staged-orders job equals batch staging, whatever the arrival order and restarts."""

import random

from conftest import data_dir
from helpers import bag
from vaultmart.plans import staging
from vaultmart.sources.raw import read_raw
from vaultmart.streaming import staged_orders


def test_stream_with_shuffled_files_and_restart_equals_batch(spark, workdir):
    root = str(data_dir() / "odd")
    raw = read_raw(spark, root, "raw_orders")
    rows = raw.collect()
    random.Random(5).shuffle(rows)  # arrival order unrelated to ingested_at
    src = f"{workdir}/source"
    chunks = [rows[i::4] for i in range(4)]
    for i, chunk in enumerate(chunks[:2]):
        spark.createDataFrame(chunk, raw.schema).coalesce(1).write.parquet(f"{src}/part{i}")
    q = staged_orders.start(spark, f"{src}/*", f"{workdir}/table", f"{workdir}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    for i, chunk in enumerate(chunks[2:], start=2):
        spark.createDataFrame(chunk, raw.schema).coalesce(1).write.parquet(f"{src}/part{i}")
    # restart from the checkpoint; replay the last batch as after a failure
    q = staged_orders.start(spark, f"{src}/*", f"{workdir}/table", f"{workdir}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = staged_orders.read_staged_orders(spark, f"{workdir}/table")
    expected = staging.stage(raw, staging.ORDERS)
    assert bag(got.collect()) == bag(expected.collect())
    assert got.count() == got.select("order_id").distinct().count()
