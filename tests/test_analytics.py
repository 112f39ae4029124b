"""Hand-computed cases of the order analytics over a small order base."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vaultmart.plans import analytics

OB_SCHEMA = ("order_id string, customer_id bigint, product_id bigint, product_sk string, category string, "
             "order_date date, total_amount decimal(10,2), is_returned int, order_year int, order_month int")


def ob(spark, rows):
    full = []
    for r in rows:
        oid, cust, prod, cat, d, amt = r[:6]
        ret = r[6] if len(r) > 6 else 0
        day = dt.date.fromisoformat(d) if d else None
        full.append((oid, cust, prod, None if prod is None else f"p{prod}", cat, day,
                     None if amt is None else Decimal(str(amt)), ret,
                     day.year if day else None, day.month if day else None))
    return spark.createDataFrame(full, OB_SCHEMA)


def test_rank_and_share_over_order_rows_and_products(spark):
    # product A: 3 orders of 100; product B: 1 order of 100, one category
    df = ob(spark, [("a1", 1, 1, "c", "2024-01-01", 100), ("a2", 1, 1, "c", "2024-01-02", 100),
                    ("a3", 2, 1, "c", "2024-01-03", 100), ("b1", 2, 2, "c", "2024-01-04", 100)])
    rows = analytics.with_product_metrics(df.select("order_id", "product_id", "order_date"), df, include_category_month=False)
    got = {r.order_id: (r.product_rank_in_category, r.product_category_revenue_share_pct) for r in rows.collect()}
    assert got == {"a1": (1, 30.0), "a2": (1, 30.0), "a3": (1, 30.0), "b1": (4, 10.0)}
    board = {r.product_id: (r.rank_in_category, r.category_share_pct, r.performance_tier)
             for r in analytics.product_leaderboard_entity(df).collect()}
    assert board == {1: (1, 75.0, "Category Leader"), 2: (2, 25.0, "Top 3")}


def test_quartiles_fill_three_three_two_two(spark):
    df = ob(spark, [(f"o{i:02d}", i, 1, "c", "2024-01-01", 10 * i) for i in range(10)])
    rows = analytics.with_customer_metrics(df).collect()
    sizes = {}
    for r in rows:
        sizes[r.customer_frequency_quartile] = sizes.get(r.customer_frequency_quartile, 0) + 1
    assert sizes == {1: 3, 2: 3, 3: 2, 4: 2}
    money = {r.customer_id: r.customer_monetary_quartile for r in rows}
    assert [money[i] for i in range(10)] == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


def test_growth_compares_with_previous_month_that_had_sales(spark):
    df = ob(spark, [("j", 1, 1, "c", "2024-01-10", 100), ("m", 1, 1, "c", "2024-03-10", 150),
                    ("z", 1, 1, "c", "2024-04-10", 0), ("y", 1, 1, "c", "2024-05-10", 10)])
    g = {r.order_month: (r.prev_month_revenue, r.mom_growth_pct)
         for r in analytics.category_mom_growth(analytics.category_monthly_revenue(df)).collect()}
    assert g[1] == (None, None) and g[3] == (Decimal("100.00"), 50.0) and g[4] == (Decimal("150.00"), -100.0)
    assert g[5] == (Decimal("0.00"), None)


def test_rolling_revenue_covers_31_days_with_same_day_orders(spark):
    df = ob(spark, [("a", 1, 1, "c", "2024-01-01", 1), ("b", 1, 1, "c", "2024-01-31", 10),
                    ("c", 1, 1, "c", "2024-01-31", 100), ("d", 1, 1, "c", "2024-02-01", 1000),
                    ("e", 1, 1, "c", None, 7), ("f", 1, 1, "c", None, 8)])
    rows = analytics.with_product_metrics(df.select("order_id", "product_id", "order_date"), df, include_category_month=False)
    got = {r.order_id: r.product_30d_rolling_revenue for r in rows.collect()}
    assert got == {"a": 1, "b": 111, "c": 111, "d": 1110, "e": 15, "f": 15}


def test_unknown_customer_ranks_first(spark):
    df = ob(spark, [("u", None, 1, "c", "2024-01-01", 5), ("t", 1, 1, "c", "2024-01-02", 900),
                    ("s", 2, 1, "c", "2024-01-03", 100)])
    rows = {r.order_id: r for r in analytics.with_customer_metrics(df).collect()}
    assert rows["u"].customer_revenue_rank == 1 and rows["u"].customer_lifetime_value is None
    assert rows["t"].customer_revenue_rank == 2 and rows["s"].customer_revenue_rank == 3
    assert rows["u"].customer_order_sequence == 1 and rows["u"].customer_avg_order_value == Decimal("5")


def test_sequences_per_customer(spark):
    df = ob(spark, [("o1", 1, 1, "c", "2024-01-05", 10, 1), ("o2", 1, 1, "c", "2024-01-05", None, 0),
                    ("o3", 1, 1, "c", "2024-01-09", 30, 1), ("o4", 1, 1, "c", None, 40, 0)])
    rows = {r.order_id: r for r in analytics.customer_sequences(df, with_customer_table=False).collect()}
    assert [rows[o].customer_order_sequence for o in ("o1", "o2", "o3", "o4")] == [1, 2, 3, 4]
    assert [rows[o].days_since_last_order for o in ("o1", "o2", "o3", "o4")] == [None, 0, 4, None]
    assert [rows[o].next_order_date for o in ("o1", "o2", "o3", "o4")] == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 9), None, None]
    assert [rows[o].customer_running_revenue for o in ("o1", "o2", "o3", "o4")] == [10, 10, 40, 80]
    assert [rows[o].customer_running_return_count for o in ("o1", "o2", "o3", "o4")] == [1, 1, 2, 2]


def test_segments_per_customer_give_one_segment_each(spark):
    df = ob(spark, [(f"o{i}", i % 5, 1, "c", f"2024-01-{1 + i:02d}", 10 + i) for i in range(20)])
    seg = analytics.customer_segments_entity(df)
    assert seg.count() == 5 and seg.select("customer_id").distinct().count() == 5
    assert seg.where(F.col("customer_segment").isNull()).count() == 0
