"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each layer's SQL lives beside its code (``*_SQL`` constants in the plans
modules); this module composes the CTE chain (staging, vault, snapshot,
marts) for the shop calendar and gathers one statement per query name.  The
raw tables are expected as views named after them.
"""

from __future__ import annotations

from vaultmart.functions.calendar import BatchCalendar
from vaultmart.plans import analytics as A
from vaultmart.plans import late, marts, reports, snapshot, staging, suites, vault
from vaultmart.sources import delimited
from vaultmart.plans.warehouse import SHOP_CALENDAR


def with_ctes(select: str, calendar: BatchCalendar = SHOP_CALENDAR) -> str:
    """``select`` preceded by every layer's CTEs for ``calendar``."""
    ctes = ",\n".join([staging.STAGING_CTES_SQL, vault.VAULT_CTES_SQL, snapshot.SNAPSHOT_CTES_SQL, marts.MARTS_CTES_SQL])
    ctes = ctes.format(
        cutoff=calendar.last_run_time.strftime("%Y-%m-%d %H:%M:%S"),
        first_day=calendar.first_day.isoformat(),
        last_day=calendar.last_day.isoformat(),
    )
    return f"WITH {ctes}\n{select}"


def _table(name: str, columns: str = "*") -> str:
    return f"SELECT {columns} FROM {name}"


SAT_CUSTOMER_COLS = ("customer_hk, first_name, last_name, email, phone, shipping_address, city, state, country, "
                     "load_date, end_date, record_source, hash_diff")
SAT_PRODUCT_COLS = ("product_hk, product_name, brand, category, price, stock_quantity, rating, load_date, end_date, "
                    "record_source, hash_diff")

POINT_IN_TIME_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, s.scd_id, s.email, s.shipping_address, s.phone, s.valid_from
FROM stg_orders o LEFT JOIN customer_snapshot s
  ON o.customer_id = s.customer_id AND s.valid_from <= CAST(o.order_date AS TIMESTAMP)
 AND (s.valid_to IS NULL OR CAST(o.order_date AS TIMESTAMP) < s.valid_to)"""


def oracle_queries(calendar: BatchCalendar = SHOP_CALENDAR) -> dict[str, str]:
    plain = {
        "stg_customers": _table("stg_customers"),
        "stg_products": _table("stg_products"),
        "stg_orders": _table("stg_orders"),
        "stg_returns": _table("stg_returns"),
        "stg_inventory": _table("stg_inventory"),
        "hub_customer": _table("hub_customer"),
        "hub_product": _table("hub_product"),
        "hub_order": _table("hub_order"),
        "lnk_order_product": _table("lnk_order_product"),
        "sat_customer_details": _table("sat_customer_details", SAT_CUSTOMER_COLS),
        "sat_product_details": _table("sat_product_details", SAT_PRODUCT_COLS),
        "sat_customer_history": _table("sat_customer_history", SAT_CUSTOMER_COLS),
        "sat_product_history": _table("sat_product_history", SAT_PRODUCT_COLS),
        "customer_snapshot": _table("customer_snapshot"),
        "point_in_time_orders": POINT_IN_TIME_ORDERS_SQL,
        "dim_customer": _table("dim_customer"),
        "dim_product": _table("dim_product"),
        "fact_orders": _table("fact_orders"),
        "fact_returns": _table("fact_returns"),
        "fact_inventory": _table("fact_inventory"),
        "orders_base": _table("orders_base"),
        "inventory_latest": A.INVENTORY_LATEST_SQL,
        "customer_lifetime_value": A.CUSTOMER_LIFETIME_VALUE_SQL,
        "product_revenue": A.PRODUCT_REVENUE_SQL,
        "category_monthly_revenue": A.CATEGORY_MONTHLY_REVENUE_SQL,
        "category_mom_growth": A.CATEGORY_MOM_GROWTH_SQL,
        "customer_avg_order_value": A.CUSTOMER_AVG_ORDER_VALUE_SQL,
        "customer_first_last_order": A.CUSTOMER_FIRST_LAST_ORDER_SQL,
        "customer_recency": A.CUSTOMER_RECENCY_SQL,
        "customer_revenue_rank": A.CUSTOMER_REVENUE_RANK_SQL,
        "customer_order_sequence": A.CUSTOMER_ORDER_SEQUENCE_SQL,
        "days_since_last_order": A.DAYS_SINCE_LAST_ORDER_SQL,
        "next_order_date": A.NEXT_ORDER_DATE_SQL,
        "customer_running_revenue": A.CUSTOMER_RUNNING_REVENUE_SQL,
        "customer_running_returns": A.CUSTOMER_RUNNING_RETURNS_SQL,
        "rfm_quartiles": A.RFM_QUARTILES_SQL,
        "rfm_segment": A.RFM_SEGMENT_SQL,
        "order_value_tier": A.ORDER_VALUE_TIER_SQL,
        "product_revenue_rank": A.PRODUCT_REVENUE_RANK_SQL,
        "product_rank_in_category": A.PRODUCT_RANK_IN_CATEGORY_SQL,
        "product_category_share": A.PRODUCT_CATEGORY_SHARE_SQL,
        "product_return_rate": A.PRODUCT_RETURN_RATE_SQL,
        "product_30d_rolling_revenue": A.PRODUCT_30D_ROLLING_REVENUE_SQL,
        "product_performance_tier": A.PRODUCT_PERFORMANCE_TIER_SQL,
        "customer_segments_entity": A.CUSTOMER_SEGMENTS_ENTITY_SQL,
        "product_leaderboard_entity": A.PRODUCT_LEADERBOARD_ENTITY_SQL,
        "reconcile_returns": reports.RECONCILE_RETURNS_SQL,
    }
    plain.update({
        "test_not_null": suites.not_null_rows_sql(),
        "test_unique": suites.unique_violations_sql(),
        "test_accepted_values": suites.accepted_values_violations_sql(),
        "test_accepted_range": suites.accepted_range_rows_sql(),
        "test_relationships": suites.relationship_orphans_sql(),
    })
    out = {name: with_ctes(sql, calendar) for name, sql in plain.items()}
    # these state their own CTEs
    out.update({
        "load_store_sales": delimited.load_sql("store_sales"),
        "load_tpcds_customer": delimited.load_sql("customer"),
        "load_item": delimited.load_sql("item"),
        "load_store_returns": delimited.load_sql("store_returns"),
        "load_date_dim": delimited.load_sql("date_dim"),
        "delimited_rejects": delimited.rejected_lines_sql(),
        "store_channel_report": reports.STORE_CHANNEL_REPORT_SQL,
        "merge_late_deliveries": late.delivery_report_sql(),
        "revenue_restatements": late.REVENUE_RESTATEMENTS_SQL,
    })
    return out
