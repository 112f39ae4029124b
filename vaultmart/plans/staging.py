"""Staging: type the raw JSON logs and keep the newest record of each key.

The newest record has the greatest ``ingested_at``; among records of one key
that arrived at the same time, the one whose JSON text is greatest in binary
order wins, so the pick is the same under any partitioning.  Identical copies
are interchangeable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.functions.calendar import BatchCalendar
from vaultmart.functions.json_fields import FieldSpec, extract_fields
from vaultmart.operators.dedup import latest_per_key


@dataclass(frozen=True)
class Feed:
    """How one raw log is staged."""

    name: str
    raw_table: str
    key: str                      # staged key column
    key_from_payload: bool        # key read from the JSON (True) or the raw id column
    raw_id: str                   # raw id column
    fields: tuple[FieldSpec, ...]

    @property
    def columns(self) -> list[str]:
        return [self.key] + [f.column for f in self.fields if f.column != self.key] + ["ingested_at"]


CUSTOMERS = Feed(
    "stg_customers", "raw_customers", "customer_id", False, "customer_id",
    (
        FieldSpec("first_name", ("firstName",)),
        FieldSpec("last_name", ("lastName",)),
        FieldSpec("email", ("email",)),
        FieldSpec("phone", ("phone",)),
        FieldSpec("shipping_address", ("address", "address")),
        FieldSpec("city", ("address", "city")),
        FieldSpec("state", ("address", "state")),
        FieldSpec("country", ("address", "country")),
    ),
)
PRODUCTS = Feed(
    "stg_products", "raw_products", "product_id", False, "product_id",
    (
        FieldSpec("product_name", ("title",)),
        FieldSpec("brand", ("brand",)),
        FieldSpec("category", ("category",)),
        FieldSpec("price", ("price",), "money"),
        FieldSpec("stock_quantity", ("stock",), "rounded_integer"),
        FieldSpec("description", ("description",)),
        FieldSpec("rating", ("rating",), "rating"),
    ),
)
ORDERS = Feed(
    "stg_orders", "raw_orders", "order_id", True, "order_id",
    (
        FieldSpec("order_id", ("order_id",)),
        FieldSpec("customer_id", ("customer_id",), "integer"),
        FieldSpec("product_id", ("product_id",), "integer"),
        FieldSpec("status", ("status",)),
        FieldSpec("shipping_address", ("shipping_address",)),
        FieldSpec("order_date", ("order_date",), "date"),
        FieldSpec("total_amount", ("total_amount",), "money"),
    ),
)
RETURNS = Feed(
    "stg_returns", "raw_returns", "return_id", True, "return_id",
    (
        FieldSpec("return_id", ("return_id",)),
        FieldSpec("order_id", ("order_id",)),
        FieldSpec("customer_id", ("customer_id",), "integer"),
        FieldSpec("return_reason", ("reason",)),
        FieldSpec("return_date", ("return_date",), "date"),
        FieldSpec("refund_amount", ("refund_amount",), "money"),
    ),
)
INVENTORY = Feed(
    "stg_inventory", "raw_inventory", "snapshot_id", False, "snapshot_id",
    (
        FieldSpec("product_id", ("product_id",), "integer"),
        FieldSpec("stock_level", ("stock_level",), "integer"),
        FieldSpec("snapshot_date", ("snapshot_date",), "date"),
        FieldSpec("warehouse_location", ("warehouse_location",)),
    ),
)

FEEDS = {f.name: f for f in (CUSTOMERS, PRODUCTS, ORDERS, RETURNS, INVENTORY)}

def newest_first() -> list:
    """Newest arrival first; among equal arrivals the greatest JSON text (binary order)."""
    return [F.col("ingested_at").desc_nulls_last(), F.col("raw_data").desc_nulls_last()]


def typed(raw: DataFrame, feed: Feed, strict: bool = False) -> DataFrame:
    """Every raw row typed: the staged columns plus its raw_data text (for tie-breaks)."""
    keep = ["raw_data", "ingested_at"] + ([] if feed.key_from_payload else [feed.raw_id])
    df = extract_fields(raw, "raw_data", list(feed.fields), keep=keep, strict=strict)
    if not feed.key_from_payload and feed.raw_id != feed.key:
        df = df.withColumnRenamed(feed.raw_id, feed.key)
    return df


def _keyed(raw: DataFrame, feed: Feed, strict: bool) -> DataFrame:
    """Raw rows with their staged key.  Only strict staging types all fields here, as rows that are not kept may raise too."""
    if strict:
        return typed(raw, feed, strict)
    if feed.key_from_payload:
        return extract_fields(raw, "raw_data", [f for f in feed.fields if f.column == feed.key], keep=["raw_data", "ingested_at"])
    return raw.select(F.col(feed.raw_id).alias(feed.key), "raw_data", "ingested_at")


def _newest(keyed: DataFrame, feed: Feed, strict: bool, *by: str) -> DataFrame:
    """The newest record per key and ``by``, typed after the others are gone, so that a record moves only as its text."""
    latest = latest_per_key(keyed, [feed.key, *by], newest_first())
    if not strict:
        rest = [f for f in feed.fields if f.column != feed.key]
        latest = extract_fields(latest, "raw_data", rest, keep=[feed.key, "ingested_at", *by])
    return latest.select(*feed.columns, *by)


def stage(raw: DataFrame, feed: Feed, strict: bool = False) -> DataFrame:
    """The staged table: newest typed record per key, with the staged columns in order."""
    return _newest(_keyed(raw, feed, strict), feed, strict)


def stage_all(raws: dict[str, DataFrame], strict: bool = False) -> dict[str, DataFrame]:
    """All five staging tables from the raw feeds (keyed by raw table name)."""
    return {f.name: stage(raws[f.raw_table], f, strict) for f in FEEDS.values()}


def run_versions(raw: DataFrame, feed: Feed, calendar: BatchCalendar, strict: bool = False) -> DataFrame:
    """The staged record of each key as each daily run first saw it.

    One row per (key, run_day) where the key's newest record changed: the
    newest of the rows that became visible at that run.  The record staged at
    run d is the key's version with the greatest run_day <= d, so these rows
    describe staging after every run of the calendar at once.  Rows arriving
    after the last run are left out.
    """
    t = _keyed(raw, feed, strict).withColumn("run_day", calendar.run_day(F.col("ingested_at")))
    t = t.where(F.col("run_day") <= F.lit(calendar.last_day))
    return _newest(t, feed, strict, "run_day")


# Reference SQL (DuckDB) of staging, as CTEs over the raw tables: typed rows
# with their run day, the staged tables after the last run ({cutoff}) and the
# staged versions per run ({first_day}..{last_day}).  Used to test this module.
RUN_DAY_SQL = (
    "greatest(CASE WHEN ingested_at <= CAST(ingested_at AS DATE) + INTERVAL 23 HOUR "
    "THEN CAST(ingested_at AS DATE) ELSE CAST(ingested_at AS DATE) + 1 END, DATE '{first_day}')"
)
STAGING_CTES_SQL = """
typed_customers AS (
  SELECT customer_id,
    json_extract_string(raw_data, '$.firstName') AS first_name,
    json_extract_string(raw_data, '$.lastName') AS last_name,
    json_extract_string(raw_data, '$.email') AS email,
    json_extract_string(raw_data, '$.phone') AS phone,
    json_extract_string(raw_data, '$.address.address') AS shipping_address,
    json_extract_string(raw_data, '$.address.city') AS city,
    json_extract_string(raw_data, '$.address.state') AS state,
    json_extract_string(raw_data, '$.address.country') AS country,
    ingested_at, raw_data, RUN_DAY AS run_day
  FROM raw_customers),
typed_products AS (
  SELECT product_id,
    json_extract_string(raw_data, '$.title') AS product_name,
    json_extract_string(raw_data, '$.brand') AS brand,
    json_extract_string(raw_data, '$.category') AS category,
    TRY_CAST(ROUND(TRY_CAST(json_extract_string(raw_data, '$.price') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS price,
    TRY_CAST(ROUND(TRY_CAST(json_extract_string(raw_data, '$.stock') AS DECIMAL(38,6)), 0) AS BIGINT) AS stock_quantity,
    json_extract_string(raw_data, '$.description') AS description,
    TRY_CAST(ROUND(TRY_CAST(json_extract_string(raw_data, '$.rating') AS DECIMAL(38,10)), 2) AS DECIMAL(3,2)) AS rating,
    ingested_at, raw_data, RUN_DAY AS run_day
  FROM raw_products),
typed_orders AS (
  SELECT json_extract_string(raw_data, '$.order_id') AS order_id,
    TRY_CAST(ROUND(TRY_CAST(json_extract_string(raw_data, '$.customer_id') AS DECIMAL(38,6)), 0) AS BIGINT) AS customer_id,
    TRY_CAST(ROUND(TRY_CAST(json_extract_string(raw_data, '$.product_id') AS DECIMAL(38,6)), 0) AS BIGINT) AS product_id,
    json_extract_string(raw_data, '$.status') AS status,
    json_extract_string(raw_data, '$.shipping_address') AS shipping_address,
    TRY_CAST(json_extract_string(raw_data, '$.order_date') AS DATE) AS order_date,
    TRY_CAST(ROUND(TRY_CAST(json_extract_string(raw_data, '$.total_amount') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS total_amount,
    ingested_at, raw_data, RUN_DAY AS run_day
  FROM raw_orders),
typed_returns AS (
  SELECT json_extract_string(raw_data, '$.return_id') AS return_id,
    json_extract_string(raw_data, '$.order_id') AS order_id,
    TRY_CAST(ROUND(TRY_CAST(json_extract_string(raw_data, '$.customer_id') AS DECIMAL(38,6)), 0) AS BIGINT) AS customer_id,
    json_extract_string(raw_data, '$.reason') AS return_reason,
    TRY_CAST(json_extract_string(raw_data, '$.return_date') AS DATE) AS return_date,
    TRY_CAST(ROUND(TRY_CAST(json_extract_string(raw_data, '$.refund_amount') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS refund_amount,
    ingested_at, raw_data, RUN_DAY AS run_day
  FROM raw_returns),
typed_inventory AS (
  SELECT snapshot_id,
    TRY_CAST(ROUND(TRY_CAST(json_extract_string(raw_data, '$.product_id') AS DECIMAL(38,6)), 0) AS BIGINT) AS product_id,
    TRY_CAST(ROUND(TRY_CAST(json_extract_string(raw_data, '$.stock_level') AS DECIMAL(38,6)), 0) AS BIGINT) AS stock_level,
    TRY_CAST(json_extract_string(raw_data, '$.snapshot_date') AS DATE) AS snapshot_date,
    json_extract_string(raw_data, '$.warehouse_location') AS warehouse_location,
    ingested_at, raw_data, RUN_DAY AS run_day
  FROM raw_inventory),
stg_customers AS (
  SELECT customer_id, first_name, last_name, email, phone, shipping_address, city, state, country, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ingested_at DESC, raw_data DESC) AS rn
        FROM typed_customers WHERE ingested_at <= TIMESTAMP '{cutoff}') WHERE rn = 1),
stg_products AS (
  SELECT product_id, product_name, brand, category, price, stock_quantity, description, rating, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingested_at DESC, raw_data DESC) AS rn
        FROM typed_products WHERE ingested_at <= TIMESTAMP '{cutoff}') WHERE rn = 1),
stg_orders AS (
  SELECT order_id, customer_id, product_id, status, shipping_address, order_date, total_amount, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, raw_data DESC) AS rn
        FROM typed_orders WHERE ingested_at <= TIMESTAMP '{cutoff}') WHERE rn = 1),
stg_returns AS (
  SELECT return_id, order_id, customer_id, return_reason, return_date, refund_amount, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY ingested_at DESC, raw_data DESC) AS rn
        FROM typed_returns WHERE ingested_at <= TIMESTAMP '{cutoff}') WHERE rn = 1),
stg_inventory AS (
  SELECT snapshot_id, product_id, stock_level, snapshot_date, warehouse_location, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY ingested_at DESC, raw_data DESC) AS rn
        FROM typed_inventory WHERE ingested_at <= TIMESTAMP '{cutoff}') WHERE rn = 1),
ver_customers AS (
  SELECT * EXCLUDE (rn, raw_data)
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, run_day ORDER BY ingested_at DESC, raw_data DESC) AS rn
        FROM typed_customers WHERE run_day <= DATE '{last_day}') WHERE rn = 1),
ver_products AS (
  SELECT * EXCLUDE (rn, raw_data)
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, run_day ORDER BY ingested_at DESC, raw_data DESC) AS rn
        FROM typed_products WHERE run_day <= DATE '{last_day}') WHERE rn = 1),
ver_orders AS (
  SELECT * EXCLUDE (rn, raw_data)
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, run_day ORDER BY ingested_at DESC, raw_data DESC) AS rn
        FROM typed_orders WHERE run_day <= DATE '{last_day}') WHERE rn = 1)
""".replace("RUN_DAY", RUN_DAY_SQL)
