"""Keep the latest staged version of every order while raw order rows stream in.

Each micro-batch keeps, per payload order id, its newest raw row: greatest
``ingested_at``, then greatest JSON text.  The batch's rows go to their own
folder ``batch=<id>`` (overwritten if the batch is replayed after a failure),
and readers keep the newest row per order across folders.  That maximum does
not depend on arrival order, so late rows are never dropped, an older row
never replaces a newer one and exact repeats change nothing.  The stream keeps
no state besides its place in the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vaultmart.functions.json_fields import extract_fields
from vaultmart.operators.dedup import latest_per_key
from vaultmart.plans import staging

RAW_ORDERS_SCHEMA = "order_id string, raw_data string, ingested_at timestamp_ntz"


def _order_key(raw: DataFrame) -> DataFrame:
    key_spec = [f for f in staging.ORDERS.fields if f.column == "order_id"]
    return extract_fields(raw, "raw_data", key_spec, keep=["raw_data", "ingested_at"])


def start(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from Parquet files of raw orders at ``source``."""
    reader = spark.readStream.schema(RAW_ORDERS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    orders = _order_key(reader.parquet(source)).select("order_id", "ingested_at", "raw_data")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest_per_key(batch, ["order_id"], staging.newest_first()).write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}")

    writer = orders.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_staged_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The staged-orders table: newest row per order across all batch folders, typed as stg_orders."""
    deltas = spark.read.schema("order_id string, ingested_at timestamp_ntz, raw_data string").parquet(table_dir)
    newest = latest_per_key(deltas, ["order_id"], staging.newest_first())
    return staging.typed(newest.select("raw_data", "ingested_at"), staging.ORDERS).select(*staging.ORDERS.columns)
