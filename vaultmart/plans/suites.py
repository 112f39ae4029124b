"""The shop's default quality rules: model tests per layer and expectation suites."""

from __future__ import annotations

import datetime as dt

from vaultmart.operators.quality import Expectation, ModelTest
from vaultmart.plans.marts import ORDER_STATUSES, RETURN_REASONS, WAREHOUSES

# key column of each staging table, used to identify offending rows
STAGING_KEYS = {
    "stg_products": "product_id",
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_returns": "return_id",
}

# columns that must be filled, per staging table
STAGING_NOT_NULL = {
    "stg_products": ["product_id", "product_name", "price", "category", "brand"],
    "stg_customers": ["customer_id", "email", "first_name", "last_name"],
    "stg_orders": ["order_id", "customer_id", "product_id", "status", "total_amount", "order_date"],
    "stg_returns": ["return_id", "order_id", "customer_id", "return_reason", "refund_amount", "return_date"],
}
STAGING_UNIQUE = [
    ("stg_products", "product_id"), ("stg_customers", "customer_id"), ("stg_customers", "email"),
    ("stg_orders", "order_id"), ("stg_returns", "return_id"),
]
STAGING_ACCEPTED = [("stg_orders", "status", tuple(ORDER_STATUSES)), ("stg_returns", "return_reason", tuple(RETURN_REASONS))]
STAGING_POSITIVE = [("stg_products", "price"), ("stg_orders", "total_amount"), ("stg_returns", "refund_amount")]
STAGING_RELATIONSHIPS = [
    ("stg_orders", "customer_id", ("stg_customers", "customer_id"), "error"),
    ("stg_orders", "product_id", ("stg_products", "product_id"), "warn"),
]
# warn instead of blocking
STAGING_WARN_NOT_NULL = {("stg_products", "brand"), ("stg_orders", "product_id")}


def staging_model_tests() -> list[ModelTest]:
    tests = []
    for table, cols in STAGING_NOT_NULL.items():
        for c in cols:
            sev = "warn" if (table, c) in STAGING_WARN_NOT_NULL else "error"
            tests.append(ModelTest(table, "not_null", c, sev))
    tests += [ModelTest(t, "unique", c) for t, c in STAGING_UNIQUE]
    tests += [ModelTest(t, "accepted_values", c, values=v) for t, c, v in STAGING_ACCEPTED]
    tests += [ModelTest(t, "accepted_range", c, min_value=0, inclusive=False) for t, c in STAGING_POSITIVE]
    tests += [ModelTest(t, "relationships", c, sev, parent=p) for t, c, p, sev in STAGING_RELATIONSHIPS]
    return tests


def vault_model_tests() -> list[ModelTest]:
    tests = []
    for hub, hk, bk in (("hub_customer", "customer_hk", "customer_bk"), ("hub_product", "product_hk", "product_bk"),
                        ("hub_order", "order_hk", "order_bk")):
        for key in (hk, bk):
            tests += [ModelTest(hub, "not_null", key), ModelTest(hub, "unique", key)]
        tests += [ModelTest(hub, "not_null", "load_date"), ModelTest(hub, "not_null", "record_source")]
    tests += [ModelTest("sat_product_details", "not_null", c) for c in ("product_hk", "hash_diff", "load_date")]
    tests += [
        ModelTest("sat_product_details", "relationships", "product_hk", parent=("hub_product", "product_hk")),
        ModelTest("sat_product_details", "accepted_range", "price", min_value=0, inclusive=False),
    ]
    tests += [ModelTest("sat_customer_details", "not_null", c) for c in ("customer_hk", "hash_diff", "load_date", "email")]
    tests.append(ModelTest("sat_customer_details", "relationships", "customer_hk", parent=("hub_customer", "customer_hk")))
    tests += [ModelTest("lnk_order_product", "not_null", "order_product_hk"),
              ModelTest("lnk_order_product", "unique", "order_product_hk")]
    tests += [ModelTest("lnk_order_product", "not_null", c) for c in ("order_hk", "product_hk", "load_date")]
    tests += [
        ModelTest("lnk_order_product", "relationships", "order_hk", parent=("hub_order", "order_hk")),
        ModelTest("lnk_order_product", "relationships", "product_hk", parent=("hub_product", "product_hk")),
    ]
    return tests


def marts_model_tests() -> list[ModelTest]:
    W = "warn"
    t = []
    t += [ModelTest("dim_product", x, c) for c in ("product_hk", "product_id") for x in ("not_null", "unique")]
    t += [ModelTest("dim_product", "not_null", c) for c in ("product_name", "price", "category")]
    t.append(ModelTest("dim_product", "accepted_range", "price", min_value=0, inclusive=False))
    t += [ModelTest("dim_customer", x, c) for c in ("customer_hk", "customer_id", "email") for x in ("not_null", "unique")]
    t += [ModelTest("dim_customer", "not_null", c) for c in ("first_name", "last_name")]
    t += [ModelTest("dim_date", "not_null", "date_key"), ModelTest("dim_date", "unique", "date_key")]
    t += [ModelTest("dim_date", "not_null", c) for c in ("year", "month", "day")]
    t += [
        ModelTest("dim_date", "accepted_range", "month", min_value=1, max_value=12),
        ModelTest("dim_date", "accepted_range", "day", min_value=1, max_value=31),
        ModelTest("dim_date", "accepted_values", "quarter", values=(1, 2, 3, 4)),
    ]
    t += [ModelTest("fact_orders", "not_null", "order_id"), ModelTest("fact_orders", "unique", "order_id"),
          ModelTest("fact_orders", "not_null", "customer_sk"), ModelTest("fact_orders", "not_null", "product_sk", W),
          ModelTest("fact_orders", "relationships", "product_sk", W, parent=("dim_product", "product_hk")),
          ModelTest("fact_orders", "not_null", "date_key"),
          ModelTest("fact_orders", "relationships", "date_key", parent=("dim_date", "date_key")),
          ModelTest("fact_orders", "not_null", "total_amount"),
          ModelTest("fact_orders", "accepted_range", "total_amount", min_value=0, inclusive=False),
          ModelTest("fact_orders", "not_null", "status"),
          ModelTest("fact_orders", "accepted_values", "status", values=tuple(ORDER_STATUSES)),
          ModelTest("fact_orders", "not_null", "is_returned"),
          ModelTest("fact_orders", "accepted_values", "is_returned", values=(0, 1))]
    t += [ModelTest("fact_returns", "not_null", "return_id"), ModelTest("fact_returns", "unique", "return_id"),
          ModelTest("fact_returns", "not_null", "order_id"), ModelTest("fact_returns", "not_null", "customer_sk"),
          ModelTest("fact_returns", "not_null", "product_sk", W),
          ModelTest("fact_returns", "relationships", "product_sk", W, parent=("dim_product", "product_hk")),
          ModelTest("fact_returns", "not_null", "return_date"), ModelTest("fact_returns", "not_null", "return_reason"),
          ModelTest("fact_returns", "accepted_values", "return_reason", values=tuple(RETURN_REASONS)),
          ModelTest("fact_returns", "not_null", "refund_amount"),
          ModelTest("fact_returns", "accepted_range", "refund_amount", min_value=0, inclusive=False),
          ModelTest("fact_returns", "relationships", "date_key", W, parent=("dim_date", "date_key"))]
    t += [ModelTest("fact_inventory", "not_null", "snapshot_id"), ModelTest("fact_inventory", "unique", "snapshot_id"),
          ModelTest("fact_inventory", "not_null", "snapshot_date"),
          ModelTest("fact_inventory", "not_null", "warehouse_location"),
          ModelTest("fact_inventory", "accepted_values", "warehouse_location", values=tuple(WAREHOUSES)),
          ModelTest("fact_inventory", "not_null", "stock_level"),
          ModelTest("fact_inventory", "accepted_range", "stock_level", min_value=0),
          ModelTest("fact_inventory", "not_null", "product_sk", W),
          ModelTest("fact_inventory", "relationships", "product_sk", W, parent=("dim_product", "product_hk")),
          ModelTest("fact_inventory", "relationships", "date_key", W, parent=("dim_date", "date_key")),
          ModelTest("fact_inventory", "accepted_values", "is_out_of_stock", values=(0, 1)),
          ModelTest("fact_inventory", "accepted_values", "is_low_stock", values=(0, 1))]
    return t


EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"
HISTORY_START = dt.date(2020, 1, 1)


def _add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month shift, clamping to the month's last day."""
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    import calendar

    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def staging_suite(as_of: dt.date) -> list[Expectation]:
    """The 28 staging expectations; ``as_of`` is the run's date."""
    P, O, C, R = "stg_products", "stg_orders", "stg_customers", "stg_returns"
    return [
        Expectation(P, 1, "column_exists", "product_id"),
        Expectation(P, 2, "not_null", "product_id"),
        Expectation(P, 3, "unique", "product_id"),
        Expectation(P, 4, "not_null", "product_name"),
        Expectation(P, 5, "between", "price", 0, 100000),
        Expectation(P, 6, "row_count", None, 1, 100000),
        Expectation(P, 7, "mean", "price", 5, 2000),
        Expectation(P, 8, "between", "rating", 0, 5),
        Expectation(P, 9, "between", "stock_quantity", 0, 100000),
        Expectation(O, 1, "column_exists", "order_id"),
        Expectation(O, 2, "not_null", "order_id"),
        Expectation(O, 3, "unique", "order_id"),
        Expectation(O, 4, "in_set", "status", values=tuple(ORDER_STATUSES)),
        Expectation(O, 5, "between", "order_date", HISTORY_START, as_of),
        Expectation(O, 6, "max", "order_date", as_of, None),
        Expectation(O, 7, "between", "total_amount", 0.01, 100000),
        Expectation(O, 8, "mean", "total_amount", 50, 400),
        Expectation(O, 9, "row_count", None, 100, 100000),
        Expectation(C, 1, "not_null", "customer_id"),
        Expectation(C, 2, "unique", "customer_id"),
        Expectation(C, 3, "regex", "email", regex=EMAIL_PATTERN),
        Expectation(C, 4, "row_count", None, 100, 100),
        Expectation(C, 5, "unique", "email"),
        Expectation(R, 1, "not_null", "return_id"),
        Expectation(R, 2, "in_set", "return_reason", values=tuple(RETURN_REASONS)),
        Expectation(R, 3, "between", "return_date", HISTORY_START, as_of),
        Expectation(R, 4, "between", "refund_amount", 0.01, 100000),
        Expectation(R, 5, "max", "return_date", as_of, None),
    ]


SEGMENT_VALUES = ("Champions", "Loyal Customers", "Recent Customers", "Big Spenders", "At Risk", "Occasional Buyers")
VALUE_TIER_VALUES = ("High Value", "Mid Value", "Low Value")
PERFORMANCE_TIER_VALUES = ("Category Leader", "Top 3", "Top 10", "Standard")


def marts_suite(as_of: dt.date) -> list[Expectation]:
    """The 40 mart expectations on the order fact, the return fact and the wide table."""
    FO, FR, OBT = "fact_orders", "fact_returns", "obt_orders"
    six_months_ago = _add_months(as_of, -6)
    suite = [
        Expectation(FO, 1, "not_null", "order_id"),
        Expectation(FO, 2, "unique", "order_id"),
        Expectation(FO, 3, "not_null", "customer_sk"),
        Expectation(FO, 4, "not_null", "product_sk"),
        Expectation(FO, 5, "contains_set", "status", values=tuple(ORDER_STATUSES)),
        Expectation(FO, 6, "mean", "total_amount", 50, 400),
        Expectation(FO, 7, "stdev", "total_amount", 10, 300),
        Expectation(FO, 8, "between", "total_amount", 0.01, 100000),
        Expectation(FO, 9, "max", "order_date", as_of, None),
        Expectation(FO, 10, "min", "order_date", HISTORY_START, six_months_ago),
        Expectation(FO, 11, "between", "is_returned", 0, 1),
        Expectation(FO, 12, "row_count", None, 100, 10000000),
        Expectation(FR, 1, "not_null", "return_id"),
        Expectation(FR, 2, "unique", "return_id"),
        Expectation(FR, 3, "not_null", "customer_sk"),
        Expectation(FR, 4, "in_set", "return_reason", values=tuple(RETURN_REASONS)),
        Expectation(FR, 5, "between", "refund_amount", 0.01, 100000),
        Expectation(FR, 6, "between", "refund_amount", 0.01, 500),
        Expectation(FR, 7, "max", "return_date", as_of, None),
        Expectation(FR, 8, "contains_set", "return_reason", values=tuple(RETURN_REASONS)),
        Expectation(OBT, 1, "not_null", "order_id"),
        Expectation(OBT, 2, "unique", "order_id"),
    ]
    for i, c in enumerate(["customer_id", "product_id", "first_name", "product_name", "customer_lifetime_value",
                           "customer_total_orders", "product_revenue_rank", "customer_segment"], start=3):
        suite.append(Expectation(OBT, i, "not_null", c))
    suite += [
        Expectation(OBT, 11, "in_set", "customer_segment", values=SEGMENT_VALUES),
        Expectation(OBT, 12, "in_set", "order_value_tier", values=VALUE_TIER_VALUES),
        Expectation(OBT, 13, "in_set", "product_performance_tier", values=PERFORMANCE_TIER_VALUES),
        Expectation(OBT, 14, "between", "customer_frequency_quartile", 1, 4),
        Expectation(OBT, 15, "between", "customer_monetary_quartile", 1, 4),
        Expectation(OBT, 16, "between", "customer_lifetime_value", 0.01, 10000000),
        Expectation(OBT, 17, "between", "product_category_revenue_share_pct", 0, 100),
        Expectation(OBT, 18, "between", "product_return_rate_pct", 0, 100),
        Expectation(OBT, 19, "max", "order_date", as_of, None),
        Expectation(OBT, 20, "contains_set", "order_value_tier", values=VALUE_TIER_VALUES),
    ]
    return suite


# Reference SQL (DuckDB) of the staging test queries, over the staging CTEs.  Used to test the jobs.
def not_null_rows_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({STAGING_KEYS[t]} AS VARCHAR) AS row_key "
             f"FROM {t} WHERE {c} IS NULL" for t, cols in STAGING_NOT_NULL.items() for c in cols]
    return "\nUNION ALL\n".join(parts)


def unique_violations_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n_rows "
             f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for t, c in STAGING_UNIQUE]
    return "\nUNION ALL\n".join(parts)


def accepted_values_violations_sql() -> str:
    parts = []
    for t, c, values in STAGING_ACCEPTED:
        listed = ", ".join(f"'{v}'" for v in values)
        parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS n_rows "
                     f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({listed}) GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


def accepted_range_rows_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({STAGING_KEYS[t]} AS VARCHAR) AS row_key, "
             f"CAST({c} AS DECIMAL(10,2)) AS value FROM {t} WHERE {c} IS NOT NULL AND {c} <= 0"
             for t, c in STAGING_POSITIVE]
    return "\nUNION ALL\n".join(parts)


def relationship_orphans_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, order_id AS row_key, {c} AS value FROM {t} "
             f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)"
             for t, c, (pt, pc), _ in STAGING_RELATIONSHIPS]
    return "\nUNION ALL\n".join(parts)
