"""Shared helpers: raw tables built from small Python rows, result normalisation."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json

RAW_SCHEMAS = {
    "raw_customers": "customer_id bigint, raw_data string, ingested_at timestamp_ntz",
    "raw_products": "product_id bigint, raw_data string, ingested_at timestamp_ntz",
    "raw_orders": "order_id string, raw_data string, ingested_at timestamp_ntz",
    "raw_returns": "return_id string, raw_data string, ingested_at timestamp_ntz",
    "raw_inventory": "snapshot_id string, raw_data string, ingested_at timestamp_ntz",
}
ID_FIELD = {"raw_customers": "id", "raw_products": "id", "raw_orders": "order_id", "raw_returns": "return_id",
            "raw_inventory": "snapshot_id"}


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def write_raw(spark, root: str, tables: dict[str, list[tuple[dict, str]]]) -> None:
    """Write raw tables: each row is (payload dict, ingested_at text); the id column comes from the payload."""
    for name, schema in RAW_SCHEMAS.items():
        rows = [(doc.get(ID_FIELD[name]), json.dumps(doc), ts(at)) for doc, at in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)
