"""Saved catalogue API pages to raw feed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# endpoint -> (array key in the response body, raw feed it lands in)
ENDPOINTS = {"products": ("products", "products"), "users": ("users", "customers")}


def explode_envelope(responses: DataFrame) -> DataFrame:
    """One row per record of every successful page: endpoint, feed and record.

    Only status 200 pages carry records; the records are the elements of the
    array under the endpoint's key.  Missing or empty arrays give no rows and a
    page stored twice gives its records twice.  Pages are parsed where they lie,
    so the work spreads over the pages.
    """
    ok = responses.where(F.col("status_code") == 200)
    doc = F.try_parse_json(F.col("body"))
    records = F.lit(None).cast("array<variant>")
    feed = F.lit(None).cast("string")
    for endpoint, (array_key, feed_name) in ENDPOINTS.items():
        is_ep = F.col("endpoint") == endpoint
        records = F.when(is_ep, F.try_variant_get(doc, f"$.{array_key}", "array<variant>")).otherwise(records)
        feed = F.when(is_ep, F.lit(feed_name)).otherwise(feed)
    return ok.select("endpoint", feed.alias("feed"), F.explode(records).alias("record"))


def land_raw(records: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Raw feed rows: feed, entity_id (the record's id), raw_data (record as JSON text), ingested_at."""
    return records.select(
        "feed",
        F.try_variant_get(F.col("record"), "$.id", "bigint").alias("entity_id"),
        F.to_json(F.col("record")).alias("raw_data"),
        F.lit(load_ts).cast("timestamp_ntz").alias("ingested_at"),
    )


def append_raw(landed: DataFrame, raw_root: str) -> None:
    """Append landed rows to ``<raw_root>/raw_products`` and ``<raw_root>/raw_customers``.

    Append creates a table that is absent, and earlier rows stay.  Rows lie in
    one folder per day of arrival, so that readers of some days skip the rest.
    Landing never deduplicates; the staging layer keeps the newest copy of each key.
    """
    for feed, table, id_col in (("products", "raw_products", "product_id"), ("customers", "raw_customers", "customer_id")):
        rows = landed.where(F.col("feed") == feed).select(
            F.col("entity_id").alias(id_col), "raw_data", "ingested_at", F.to_date("ingested_at").alias("arrived")
        )
        rows.write.mode("append").partitionBy("arrived").parquet(f"{raw_root.rstrip('/')}/{table}")
