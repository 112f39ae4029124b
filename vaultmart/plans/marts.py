"""Star schema: current dimensions, a calendar, three facts and the flattened order base.

Facts look dimension keys up with left joins, so a miss keeps a NULL key.
Only the calendar is broadcast: its size is fixed by its day count.  The
other dimensions grow with the business and are joined the way Spark's
adaptive execution chooses from their measured size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.functions.calendar import calendar_parts
from vaultmart.functions.hashing import compact_text, full_text, hash_key
from vaultmart.session import stored

DIM_DATE_START = dt.date(2020, 1, 1)
DIM_DATE_DAYS = 4000
RETURN_REASONS = ["WRONG_SIZE", "DAMAGED", "NOT_AS_DESCRIBED", "CHANGED_MIND"]
ORDER_STATUSES = ["PENDING", "SHIPPED", "DELIVERED", "CANCELLED"]
WAREHOUSES = ["US-WEST", "US-EAST", "EU-CENTRAL", "APAC"]


def dim_customer(hub_customer: DataFrame, sat_customer: DataFrame) -> DataFrame:
    """Hub rows with their open satellite row; the hash key doubles as surrogate key."""
    sat = sat_customer.where(F.col("end_date").isNull())
    j = hub_customer.select("customer_hk", "customer_bk").join(sat, "customer_hk")
    return j.select(
        "customer_hk",
        F.col("customer_hk").alias("customer_sk"),
        F.col("customer_bk").alias("customer_id"),
        "first_name", "last_name", "email", "phone", "shipping_address", "city", "state", "country",
        F.col("load_date").alias("effective_from"),
    )


def dim_product(hub_product: DataFrame, sat_product: DataFrame) -> DataFrame:
    sat = sat_product.where(F.col("end_date").isNull())
    j = hub_product.select("product_hk", "product_bk").join(sat, "product_hk")
    return j.select(
        "product_hk",
        F.col("product_bk").alias("product_id"),
        "product_name", "brand", "category", "price", "stock_quantity", "rating",
        F.col("load_date").alias("effective_from"),
    )


def dim_date(spark: SparkSession, start: dt.date = DIM_DATE_START, days: int = DIM_DATE_DAYS,
             weekend_days: tuple[int, ...] = (0, 6)) -> DataFrame:
    """``days`` consecutive days from ``start`` with calendar attributes.

    Weekdays are numbered 0 (Sunday) to 6; the weekend is Saturday and Sunday
    unless ``weekend_days`` says otherwise.
    """
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("date_key")).select(
        "date_key", *calendar_parts(F.col("date_key"), weekend_days)
    )


def _flag(cond) -> F.Column:
    return F.when(cond, 1).otherwise(0)


def _date_key(df: DataFrame, col: str, dates: DataFrame) -> DataFrame:
    """Adds date_key: ``col`` when the calendar has that day, else NULL (broadcast: fixed size)."""
    cal = F.broadcast(dates.select(F.col("date_key").alias("__day")))
    return df.join(cal, F.col(col) == F.col("__day"), "left").withColumn("date_key", F.col("__day")).drop("__day")


def _with_key(rows: DataFrame, staged: DataFrame, key: str, dim: DataFrame, out: str) -> DataFrame:
    """Adds the hash key of ``key`` where ``dim`` has that key, else NULL; ``rows`` are joined from ``staged``.

    The keys that ``dim`` lacks are found among the distinct ones and written.
    They are few as a rule, so that rows need not be moved to be looked up.
    """
    known = dim.select(F.col(key).alias("__known")).where(F.col("__known").isNotNull())
    unknown = staged.where(F.col(key).isNotNull()).select(F.col(key).alias("__unknown")).distinct()
    unknown = stored(unknown.join(known, F.col("__unknown") == F.col("__known"), "left_anti"), "unknown")
    found = rows.join(unknown, F.col(key) == F.col("__unknown"), "left")
    return found.withColumn(out, F.when(F.col("__unknown").isNull(), hash_key(key))).drop("__unknown")


def fact_orders(stg_orders: DataFrame, stg_returns: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame,
                dates: DataFrame) -> DataFrame:
    """One row per staged order with customer, product and date keys and a returned flag."""
    returned = stg_returns.where(F.col("order_id").isNotNull()).select(compact_text("order_id").alias("__rid")).distinct()
    o = stg_orders.select(compact_text("order_id").alias("order_id"), "customer_id", "product_id", "order_date", "total_amount", "status")
    o = o.join(returned, F.col("order_id") == F.col("__rid"), "left")
    o = _with_key(o, stg_orders, "product_id", dim_prod, "product_sk")
    o = _with_key(o, stg_orders, "customer_id", dim_cust, "customer_sk")
    o = _date_key(o, "order_date", dates)
    return o.select(
        full_text("order_id").alias("order_id"), "order_date", "total_amount", "status", "customer_sk", "product_sk", "date_key",
        F.col("total_amount").alias("revenue"),
        _flag(F.col("__rid").isNotNull()).alias("is_returned"),
    )


def fact_returns(stg_returns: DataFrame, stg_orders: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame,
                 dates: DataFrame) -> DataFrame:
    """One row per staged return; the customer is the return's own, the product its order's."""
    order_product = stg_orders.select(compact_text("order_id").alias("__oid"), F.col("product_id").alias("__opid"))
    prod = dim_prod.select(F.col("product_id").alias("__pid"), F.col("product_hk").alias("product_sk"))
    r = stg_returns.withColumn("order_id", compact_text("order_id")).join(order_product, F.col("order_id") == F.col("__oid"), "left")
    r = _with_key(r, stg_returns, "customer_id", dim_cust, "customer_sk")
    r = r.join(prod, F.col("__opid") == F.col("__pid"), "left")
    r = _date_key(r, "return_date", dates)
    reason = F.col("return_reason")
    return r.select(
        "return_id", full_text("order_id").alias("order_id"), "return_date", "return_reason", "refund_amount", "customer_sk", "product_sk",
        "date_key",
        _flag(reason == "DAMAGED").alias("is_damaged_return"),
        _flag(reason == "WRONG_SIZE").alias("is_wrong_size"),
        _flag(reason == "NOT_AS_DESCRIBED").alias("is_not_as_described"),
        _flag(reason == "CHANGED_MIND").alias("is_changed_mind"),
    )


def fact_inventory(stg_inventory: DataFrame, dim_prod: DataFrame, dates: DataFrame) -> DataFrame:
    """Stock snapshots flagged out of stock (= 0), low (< 20) and healthy (>= 20)."""
    prod = dim_prod.select(F.col("product_id").alias("__pid"), F.col("product_hk").alias("product_sk"))
    i = stg_inventory.join(prod, F.col("product_id") == F.col("__pid"), "left")
    i = _date_key(i, "snapshot_date", dates)
    s = F.col("stock_level")
    return i.select(
        "snapshot_id", "snapshot_date", "warehouse_location", "stock_level",
        _flag(s == 0).alias("is_out_of_stock"),
        _flag(s < 20).alias("is_low_stock"),
        _flag(s >= 20).alias("is_healthy_stock"),
        "product_sk", "date_key",
    )


ORDERS_BASE_COLUMNS = [
    "order_id", "order_date", "status", "total_amount", "is_returned", "customer_id", "first_name", "last_name",
    "email", "city", "state", "country", "product_id", "product_sk", "product_name", "brand", "category",
    "unit_price", "product_rating", "order_year", "order_month", "order_month_name", "order_quarter",
    "order_day_name", "is_weekend_order",
]


def orders_base(fact: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame, dates: DataFrame) -> DataFrame:
    """Each order fact with its customer, product and calendar attributes (NULL without a match)."""
    cust = dim_cust.select(
        F.col("customer_hk").alias("__chk"), "customer_id", "first_name", "last_name", "email", "city", "state",
        "country",
    )
    prod = dim_prod.select(
        F.col("product_hk").alias("__phk"), "product_id", "product_name", "brand", "category",
        F.col("price").alias("unit_price"), F.col("rating").alias("product_rating"),
    )
    cal = F.broadcast(dates.select(
        F.col("date_key").alias("__dk"), F.col("year").alias("order_year"), F.col("month").alias("order_month"),
        F.col("month_name").alias("order_month_name"), F.col("quarter").alias("order_quarter"),
        F.col("day_name").alias("order_day_name"), F.col("is_weekend").alias("is_weekend_order"),
    ))
    # the widest attributes join last, so that they are not moved again
    b = fact.join(prod, F.col("product_sk") == F.col("__phk"), "left")
    b = b.join(cust, F.col("customer_sk") == F.col("__chk"), "left")
    b = b.join(cal, F.col("date_key") == F.col("__dk"), "left")
    return b.select(*ORDERS_BASE_COLUMNS)


def latest_return_per_order(stg_returns: DataFrame) -> DataFrame:
    """Each order's latest return (by return date, then return id): one row per order id."""
    from vaultmart.operators.dedup import latest_per_key

    r = stg_returns.where(F.col("order_id").isNotNull())
    return latest_per_key(r, ["order_id"], [F.col("return_date").desc_nulls_last(), F.col("return_id").desc_nulls_last()])


# Reference SQL (DuckDB) of the marts after the last run, as CTEs over the
# staging and vault CTEs.  Used to test this module.
MARTS_CTES_SQL = """
dim_customer AS (
  SELECT h.customer_hk, h.customer_hk AS customer_sk, h.customer_bk AS customer_id, s.first_name, s.last_name,
    s.email, s.phone, s.shipping_address, s.city, s.state, s.country, s.load_date AS effective_from
  FROM hub_customer h JOIN sat_customer_details s ON h.customer_hk = s.customer_hk),
dim_product AS (
  SELECT h.product_hk, h.product_bk AS product_id, s.product_name, s.brand, s.category, s.price, s.stock_quantity,
    s.rating, s.load_date AS effective_from
  FROM hub_product h JOIN sat_product_details s ON h.product_hk = s.product_hk),
dim_date AS (
  SELECT d AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
    CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS day_of_week, strftime(d, '%a') AS day_name,
    strftime(d, '%b') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(weekofyear(d) AS INTEGER) AS week_of_year, dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(DATE '2020-01-01' + CAST(range AS INTEGER) AS DATE) AS d FROM range(4000))),
fact_orders AS (
  SELECT o.order_id, o.order_date, o.total_amount, o.status, c.customer_sk, p.product_hk AS product_sk,
    dd.date_key, o.total_amount AS revenue, CASE WHEN r.order_id IS NOT NULL THEN 1 ELSE 0 END AS is_returned
  FROM stg_orders o
  LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
  LEFT JOIN dim_product p ON o.product_id = p.product_id
  LEFT JOIN dim_date dd ON o.order_date = dd.date_key
  LEFT JOIN (SELECT DISTINCT order_id FROM stg_returns WHERE order_id IS NOT NULL) r ON o.order_id = r.order_id),
fact_returns AS (
  SELECT r.return_id, r.order_id, r.return_date, r.return_reason, r.refund_amount, c.customer_sk,
    p.product_hk AS product_sk, dd.date_key,
    CASE WHEN r.return_reason = 'DAMAGED' THEN 1 ELSE 0 END AS is_damaged_return,
    CASE WHEN r.return_reason = 'WRONG_SIZE' THEN 1 ELSE 0 END AS is_wrong_size,
    CASE WHEN r.return_reason = 'NOT_AS_DESCRIBED' THEN 1 ELSE 0 END AS is_not_as_described,
    CASE WHEN r.return_reason = 'CHANGED_MIND' THEN 1 ELSE 0 END AS is_changed_mind
  FROM stg_returns r
  LEFT JOIN stg_orders o ON r.order_id = o.order_id
  LEFT JOIN dim_customer c ON r.customer_id = c.customer_id
  LEFT JOIN dim_product p ON o.product_id = p.product_id
  LEFT JOIN dim_date dd ON r.return_date = dd.date_key),
fact_inventory AS (
  SELECT i.snapshot_id, i.snapshot_date, i.warehouse_location, i.stock_level,
    CASE WHEN i.stock_level = 0 THEN 1 ELSE 0 END AS is_out_of_stock,
    CASE WHEN i.stock_level < 20 THEN 1 ELSE 0 END AS is_low_stock,
    CASE WHEN i.stock_level >= 20 THEN 1 ELSE 0 END AS is_healthy_stock,
    p.product_hk AS product_sk, dd.date_key
  FROM stg_inventory i
  LEFT JOIN dim_product p ON i.product_id = p.product_id
  LEFT JOIN dim_date dd ON i.snapshot_date = dd.date_key),
orders_base AS (
  SELECT f.order_id, f.order_date, f.status, f.total_amount, f.is_returned, c.customer_id, c.first_name,
    c.last_name, c.email, c.city, c.state, c.country, p.product_id, f.product_sk, p.product_name, p.brand,
    p.category, p.price AS unit_price, p.rating AS product_rating, dd.year AS order_year, dd.month AS order_month,
    dd.month_name AS order_month_name, dd.quarter AS order_quarter, dd.day_name AS order_day_name,
    dd.is_weekend AS is_weekend_order
  FROM fact_orders f
  LEFT JOIN dim_customer c ON f.customer_sk = c.customer_hk
  LEFT JOIN dim_product p ON f.product_sk = p.product_hk
  LEFT JOIN dim_date dd ON f.date_key = dd.date_key)
"""
