"""Every query with reference SQL equals that SQL run by DuckDB over the same raw tables.

The SQL states each metric the plain way (global windows, windows per key);
the Spark jobs compute them with distributed rewrites, so this compares the
two on the small scale and on the table copy with NULLs and repeated keys.
"""

import duckdb
import pytest

from conftest import data_dir
from helpers import bag
from vaultmart import jobs
from vaultmart.oracle import oracle_queries

RAW = ["raw_customers", "raw_products", "raw_orders", "raw_returns", "raw_inventory", "bulk_lines", "late_deliveries"]
QUERIES = sorted(oracle_queries())
# a cross-section over every layer, also run on the table copy with odd rows
ODD_SUBSET = ["stg_customers", "stg_orders", "stg_products", "lnk_order_product", "sat_product_details",
              "customer_snapshot", "orders_base", "customer_running_revenue", "rfm_quartiles",
              "product_category_share", "product_30d_rolling_revenue", "customer_revenue_rank",
              "product_rank_in_category", "category_mom_growth", "test_not_null",
              "test_relationships", "delimited_rejects", "load_item", "reconcile_returns", "store_channel_report",
              "merge_late_deliveries", "revenue_restatements"]


def _duck(root):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def small():
    return str(data_dir() / "sf0.001")


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, small, name):
    expected = bag(_duck(small).sql(oracle_queries()[name]).fetchall())
    got = bag(getattr(jobs, name)(spark, small).collect())
    assert got == expected


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_query_matches_reference_sql_on_odd_rows(spark, name):
    root = str(data_dir() / "odd")
    expected = bag(_duck(root).sql(oracle_queries()[name]).fetchall())
    got = bag(getattr(jobs, name)(spark, root).collect())
    assert got == expected
