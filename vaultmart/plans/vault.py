"""Data Vault layer: hubs, the order-product link and satellites.

Two ways to build each table:

* ``*_step`` functions perform one daily load from the current staging and
  the previous table, as the daily job does.
* ``*_after_runs`` functions give the table after every run of a calendar in
  one set-based pass over the staged versions (``staging.run_versions``),
  equal to replaying the runs one by one.  A backfill of a year of runs is one
  Spark job instead of hundreds.

Hash keys are MD5 of the business key's text.  Satellites compare the change
fingerprint with the same key's row only, and rows with a NULL business key
are not loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.functions.calendar import BatchCalendar
from vaultmart.functions.hashing import hash_diff, hash_key, link_hash_key
from vaultmart.operators.history import change_points, new_rows, upsert

CATALOGUE_SOURCE = "DUMMYJSON_API"
ORDERS_SOURCE = "ORDERS_API"

# hub name -> (staged key, hash key column, business key column, record source)
HUBS = {
    "hub_customer": ("customer_id", "customer_hk", "customer_bk", CATALOGUE_SOURCE),
    "hub_product": ("product_id", "product_hk", "product_bk", CATALOGUE_SOURCE),
    "hub_order": ("order_id", "order_hk", "order_bk", ORDERS_SOURCE),
}

CUSTOMER_ATTRS = ["first_name", "last_name", "email", "phone", "shipping_address", "city", "state", "country"]
CUSTOMER_TRACKED = ["email", "phone", "shipping_address", "city", "state"]
PRODUCT_ATTRS = ["product_name", "brand", "category", "price", "stock_quantity", "rating"]
PRODUCT_TRACKED = ["product_name", "price", "stock_quantity"]

SAT_CUSTOMER_COLUMNS = ["customer_hk", *CUSTOMER_ATTRS, "load_date", "end_date", "record_source", "hash_diff"]
SAT_PRODUCT_COLUMNS = ["product_hk", *PRODUCT_ATTRS, "load_date", "end_date", "record_source", "hash_diff"]
LINK_COLUMNS = ["order_product_hk", "order_hk", "product_hk", "load_date", "record_source"]


def customer_fingerprint() -> Column:
    """MD5 of email, phone, address, city and state with no separator, NULL taken as ''."""
    return hash_diff(CUSTOMER_TRACKED, null_as_empty=True)


def product_fingerprint() -> Column:
    """MD5 of name, price with two decimals and stock; NULL if any of them is NULL."""
    return hash_diff(
        [F.col("product_name"), F.col("price").cast("decimal(10,2)").cast("string"), F.col("stock_quantity").cast("string")],
        null_as_empty=False,
    )


SATELLITES = {
    "sat_customer_details": ("customer_id", "customer_hk", CUSTOMER_ATTRS, customer_fingerprint, SAT_CUSTOMER_COLUMNS),
    "sat_product_details": ("product_id", "product_hk", PRODUCT_ATTRS, product_fingerprint, SAT_PRODUCT_COLUMNS),
}


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp_ntz")


# ---------------------------------------------------------------- one load


def hub_rows(staged: DataFrame, hub: str, load_ts) -> DataFrame:
    key, hk, bk, source = HUBS[hub]
    keys = staged.where(F.col(key).isNotNull()).select(key).distinct()
    return keys.select(hash_key(key).alias(hk), F.col(key).alias(bk), _ts(load_ts).alias("load_date"), F.lit(source).alias("record_source"))


def hub_step(staged: DataFrame, prior: DataFrame | None, hub: str, load_ts) -> DataFrame:
    """Rows to append: staged keys the hub has not seen, stamped with this load's time."""
    rows = hub_rows(staged, hub, load_ts)
    _, _, bk, _ = HUBS[hub]
    return rows if prior is None else new_rows(rows, prior, [bk])


def link_rows(stg_orders: DataFrame, stg_products: DataFrame, load_ts) -> DataFrame:
    """Distinct order-product pairs of orders whose product is staged."""
    pairs = stg_orders.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id")
    known = pairs.join(stg_products.select("product_id").where(F.col("product_id").isNotNull()), "product_id", "left_semi")
    return _link_columns(known.distinct(), _ts(load_ts))


def _link_columns(pairs: DataFrame, load_date: Column) -> DataFrame:
    order_hk, product_hk = hash_key("order_id"), hash_key("product_id")
    return pairs.select(
        link_hash_key(order_hk, product_hk).alias("order_product_hk"),
        order_hk.alias("order_hk"),
        product_hk.alias("product_hk"),
        load_date.alias("load_date"),
        F.lit(ORDERS_SOURCE).alias("record_source"),
    )


def link_step(stg_orders: DataFrame, stg_products: DataFrame, prior: DataFrame | None, load_ts) -> DataFrame:
    """Rows to append: pairs the link has not recorded."""
    rows = link_rows(stg_orders, stg_products, load_ts)
    return rows if prior is None else new_rows(rows, prior, ["order_product_hk"])


def _sat_rows(staged: DataFrame, sat: str, load_date: Column, end_date: Column) -> DataFrame:
    key, hk, attrs, fingerprint, columns = SATELLITES[sat]
    return staged.where(F.col(key).isNotNull()).select(
        hash_key(key).alias(hk),
        *attrs,
        load_date.alias("load_date"),
        end_date.alias("end_date"),
        F.lit(CATALOGUE_SOURCE).alias("record_source"),
        fingerprint().alias("hash_diff"),
    ).select(*columns)


def _changed(rows: DataFrame, current: DataFrame, hk: str) -> DataFrame:
    """Rows whose key has no current row with the same fingerprint (NULL equals NULL)."""
    cur = current.select(F.col(hk).alias("__chk"), F.col("hash_diff").alias("__chd"))
    same = (F.col(hk) == F.col("__chk")) & F.col("hash_diff").eqNullSafe(F.col("__chd"))
    return rows.join(cur, same, "left_anti")


def sat_step(staged: DataFrame, prior: DataFrame | None, sat: str, load_ts) -> DataFrame:
    """The satellite after one load: keys whose fingerprint is new for that key are rewritten."""
    _, hk, _, _, _ = SATELLITES[sat]
    rows = _sat_rows(staged, sat, _ts(load_ts), F.lit(None).cast("timestamp_ntz"))
    if prior is None:
        return rows
    return upsert(prior, _changed(rows, prior, hk), [hk])


def sat_history_step(staged: DataFrame, prior: DataFrame | None, sat: str, load_ts) -> DataFrame:
    """The full-history satellite after one load: a changed key gets a new open
    version and its previous open version is end-dated at the load time."""
    _, hk, _, _, columns = SATELLITES[sat]
    ts = _ts(load_ts)
    rows = _sat_rows(staged, sat, ts, F.lit(None).cast("timestamp_ntz"))
    if prior is None:
        return rows
    open_ = prior.where(F.col("end_date").isNull())
    changed = _changed(rows, open_, hk)
    closing = open_.join(changed.select(hk), hk, "left_semi")
    kept = prior.join(closing.select(hk, "load_date"), [hk, "load_date"], "left_anti")
    closed = closing.withColumn("end_date", ts).select(*columns)
    return kept.unionByName(closed).unionByName(changed)


# ------------------------------------------------------- after many runs


def hub_after_runs(versions: DataFrame, hub: str, calendar: BatchCalendar) -> DataFrame:
    """The hub after every run: each key once, loaded at the first run that staged it."""
    key, hk, bk, source = HUBS[hub]
    first = versions.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("run_day").alias("first_run"))
    return first.select(
        hash_key(key).alias(hk), F.col(key).alias(bk), calendar.run_ts(F.col("first_run")).alias("load_date"),
        F.lit(source).alias("record_source"),
    )


def link_after_runs(order_versions: DataFrame, product_versions: DataFrame, calendar: BatchCalendar) -> DataFrame:
    """The link after every run.

    An order version staged from run r until the order's next version at run
    r' pairs with its product from run max(r, first run of the product), if
    that comes before r'.  A pair is loaded at the first run that pairs it.
    """
    w = Window.partitionBy("order_id").orderBy("run_day")
    ov = order_versions.where(F.col("order_id").isNotNull()).select(
        "order_id", "product_id", "run_day", F.lead("run_day").over(w).alias("next_run")
    ).where(F.col("product_id").isNotNull())
    pf = product_versions.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("run_day").alias("product_run")
    )
    start = F.greatest(F.col("run_day"), F.col("product_run"))
    paired = ov.join(pf, "product_id").select("order_id", "product_id", start.alias("start"), "next_run")
    paired = paired.where(F.col("next_run").isNull() | (F.col("start") < F.col("next_run")))
    first = paired.groupBy("order_id", "product_id").agg(F.min("start").alias("first_run"))
    return _link_columns(first, calendar.run_ts(F.col("first_run")))


def sat_history_after_runs(versions: DataFrame, sat: str, calendar: BatchCalendar) -> DataFrame:
    """Every satellite version written over the runs: a key is written at its
    first run and at each run where its fingerprint differs from the previous
    run's; end_date is the next write's time."""
    key, hk, attrs, fingerprint, columns = SATELLITES[sat]
    v = versions.where(F.col(key).isNotNull()).select("*", fingerprint().alias("hash_diff"))
    cp = change_points(v, [key], "run_day", [F.col("hash_diff")], valid_to="next_run")
    return cp.select(
        hash_key(key).alias(hk),
        *attrs,
        calendar.run_ts(F.col("run_day")).alias("load_date"),
        calendar.run_ts(F.col("next_run")).alias("end_date"),
        F.lit(CATALOGUE_SOURCE).alias("record_source"),
        "hash_diff",
    ).select(*columns)


def sat_after_runs(versions: DataFrame, sat: str, calendar: BatchCalendar) -> DataFrame:
    """The overwrite-style satellite after every run: each key's last written row."""
    hist = sat_history_after_runs(versions, sat, calendar)
    return hist.where(F.col("end_date").isNull())


def writes_per_run(history: DataFrame) -> DataFrame:
    """Satellite rows written per run (new keys included): run time -> count."""
    return history.groupBy(F.col("load_date").alias("run_ts")).agg(F.count(F.lit(1)).alias("n"))


# Reference SQL (DuckDB) of the vault after every run, as CTEs over the staged
# versions of ``staging.STAGING_CTES_SQL``.  Used to test this module.
VAULT_CTES_SQL = """
hub_customer AS (
  SELECT md5(CAST(customer_id AS VARCHAR)) AS customer_hk, customer_id AS customer_bk,
    min(run_day) + INTERVAL 23 HOUR AS load_date, 'DUMMYJSON_API' AS record_source
  FROM ver_customers WHERE customer_id IS NOT NULL GROUP BY customer_id),
hub_product AS (
  SELECT md5(CAST(product_id AS VARCHAR)) AS product_hk, product_id AS product_bk,
    min(run_day) + INTERVAL 23 HOUR AS load_date, 'DUMMYJSON_API' AS record_source
  FROM ver_products WHERE product_id IS NOT NULL GROUP BY product_id),
hub_order AS (
  SELECT md5(order_id) AS order_hk, order_id AS order_bk,
    min(run_day) + INTERVAL 23 HOUR AS load_date, 'ORDERS_API' AS record_source
  FROM ver_orders WHERE order_id IS NOT NULL GROUP BY order_id),
link_orders AS (
  SELECT order_id, product_id, run_day, lead(run_day) OVER (PARTITION BY order_id ORDER BY run_day) AS next_run
  FROM ver_orders WHERE order_id IS NOT NULL),
link_pairs AS (
  SELECT o.order_id, o.product_id, min(greatest(o.run_day, p.first_run)) AS first_run
  FROM link_orders o
  JOIN (SELECT product_id, min(run_day) AS first_run FROM ver_products WHERE product_id IS NOT NULL GROUP BY product_id) p
    ON o.product_id = p.product_id
  WHERE o.next_run IS NULL OR greatest(o.run_day, p.first_run) < o.next_run
  GROUP BY o.order_id, o.product_id),
lnk_order_product AS (
  SELECT md5(md5(order_id) || md5(CAST(product_id AS VARCHAR))) AS order_product_hk, md5(order_id) AS order_hk,
    md5(CAST(product_id AS VARCHAR)) AS product_hk, first_run + INTERVAL 23 HOUR AS load_date,
    'ORDERS_API' AS record_source
  FROM link_pairs),
sat_customer_changes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w AS n, lag(hash_diff) OVER w AS prev FROM (
      SELECT *, md5(coalesce(email, '') || coalesce(phone, '') || coalesce(shipping_address, '') || coalesce(city, '')
                    || coalesce(state, '')) AS hash_diff
      FROM ver_customers WHERE customer_id IS NOT NULL)
    WINDOW w AS (PARTITION BY customer_id ORDER BY run_day))
  WHERE n = 1 OR hash_diff IS DISTINCT FROM prev),
sat_customer_history AS (
  SELECT md5(CAST(customer_id AS VARCHAR)) AS customer_hk, first_name, last_name, email, phone, shipping_address, city,
    state, country, run_day + INTERVAL 23 HOUR AS load_date,
    lead(run_day) OVER (PARTITION BY customer_id ORDER BY run_day) + INTERVAL 23 HOUR AS end_date,
    'DUMMYJSON_API' AS record_source, hash_diff
  FROM sat_customer_changes),
sat_customer_details AS (SELECT * FROM sat_customer_history WHERE end_date IS NULL),
sat_product_changes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w AS n, lag(hash_diff) OVER w AS prev FROM (
      SELECT *, md5(product_name || CAST(price AS VARCHAR) || CAST(stock_quantity AS VARCHAR)) AS hash_diff
      FROM ver_products WHERE product_id IS NOT NULL)
    WINDOW w AS (PARTITION BY product_id ORDER BY run_day))
  WHERE n = 1 OR hash_diff IS DISTINCT FROM prev),
sat_product_history AS (
  SELECT md5(CAST(product_id AS VARCHAR)) AS product_hk, product_name, brand, category, price, stock_quantity, rating,
    run_day + INTERVAL 23 HOUR AS load_date,
    lead(run_day) OVER (PARTITION BY product_id ORDER BY run_day) + INTERVAL 23 HOUR AS end_date,
    'DUMMYJSON_API' AS record_source, hash_diff
  FROM sat_product_changes),
sat_product_details AS (SELECT * FROM sat_product_history WHERE end_date IS NULL)
"""
