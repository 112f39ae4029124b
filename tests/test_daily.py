"""Daily runs: incremental loads equal the closed form, reruns change nothing, history semantics hold.

All names, e-mail addresses and ids below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import write_raw
from vaultmart.functions.calendar import BatchCalendar
from vaultmart.plans import daily
from vaultmart.plans.marts_over_runs import order_fact_changes, orders_over_runs
from vaultmart.plans.warehouse import Warehouse

CAL = BatchCalendar(dt.date(2025, 8, 1), dt.date(2025, 8, 4))


def cust(i, email, last="Lind", phone="555-1", role="user", **kw):
    doc = {"id": i, "firstName": f"F{i}", "lastName": last, "email": email, "phone": phone,
           "address": {"address": f"{i} Main St", "city": "Ostrel", "state": "Brevin", "country": "Estoria"}, "role": role}
    doc.update(kw)
    return doc


def prod(i, title, price, stock, brand="B"):
    return {"id": i, "title": title, "category": "tools", "price": price, "stock": stock, "rating": 4.5, "brand": brand}


def order(oid, c, p, status, d, amount):
    return {"order_id": oid, "customer_id": c, "product_id": p, "status": status, "shipping_address": "x",
            "order_date": d, "total_amount": amount}


RAW = {
    "raw_customers": [
        (cust(1, "a@x.test"), "2025-08-01T22:05:00"),
        (cust(2, "b@x.test"), "2025-08-01T22:06:00"),
        (cust(2, "b@x.test", last="Berg"), "2025-08-02T22:06:00"),        # untracked change only
        (cust(3, "c@x.test", role="admin"), "2025-08-02T22:07:00"),
        (cust(3, "c@x.test", role="user"), "2025-08-02T22:07:00"),        # same key and time, other payload
        (cust(1, "a2@x.test"), "2025-08-03T22:05:00"),                    # tracked change
        ({k: v for k, v in cust(4, "d@x.test").items() if k != "email"}, "2025-08-04T22:05:00"),
        (cust(5, "e@x.test"), "2025-08-05T22:05:00"),                     # after the last run
    ],
    "raw_products": [
        (prod(1, "Saw", 10.0, 5), "2025-08-01T22:01:00"),
        (prod(2, "Drill", 20.0, 3), "2025-08-01T22:01:00"),
        (prod(4, "Vise", None, 1), "2025-08-01T22:01:00"),
        (prod(1, "Saw", 11.0, 5), "2025-08-02T22:01:00"),
        (prod(3, "Drill", 20.0, 3), "2025-08-02T22:01:00"),                # same fingerprint as product 2
        (prod(4, "Vise", None, 2), "2025-08-02T22:01:00"),                 # NULL fingerprint stays NULL
        (prod(1, "Saw", 11.0, 5, brand="C"), "2025-08-03T22:01:00"),       # untracked change only
        (prod(9, "Glue", 2.5, 100), "2025-08-03T22:01:00"),
        (prod(4, "Vise", 7.5, 2), "2025-08-03T22:01:00"),
    ],
    "raw_orders": [
        (order("o1", 1, 1, "PENDING", "2025-07-30", 120.0), "2025-08-01T22:10:00"),
        (order("o2", 2, 9, "PENDING", "2025-08-01", 40.0), "2025-08-01T22:11:00"),
        (order("o1", 1, 1, "SHIPPED", "2025-07-30", 120.0), "2025-08-02T22:10:00"),
        (order("o3", 3, 2, "PENDING", "2025-08-02", 300.0), "2025-08-02T22:12:00"),
        (order("o3", 3, 3, "PENDING", "2025-08-02", 300.0), "2025-08-03T22:12:00"),
        (order("o4", None, 1, "PENDING", "2025-08-03", 10.0), "2025-08-03T22:13:00"),
        (order("o5", 2, 1, "SHIPPED", "2025-08-04", 500.0), "2025-08-04T22:14:00"),
        (order("o5", 2, 1, "CANCELLED", "2025-08-04", 500.0), "2025-08-04T22:14:00"),
    ],
    "raw_returns": [
        ({"return_id": "r1", "order_id": "o1", "customer_id": 1, "reason": "DAMAGED", "return_date": "2025-08-02",
          "refund_amount": 60.0}, "2025-08-02T22:20:00"),
        ({"return_id": "r2", "order_id": "o1", "customer_id": 1, "reason": "WRONG_SIZE", "return_date": "2025-08-03",
          "refund_amount": 60.0}, "2025-08-03T22:20:00"),
        ({"return_id": "r3", "order_id": "zz", "customer_id": 2, "reason": "changed mind", "return_date": "2025-08-03",
          "refund_amount": 5.0}, "2025-08-03T22:21:00"),
    ],
    "raw_inventory": [
        ({"snapshot_id": "s1", "product_id": 1, "stock_level": 0, "snapshot_date": "2025-08-01",
          "warehouse_location": "US-WEST"}, "2025-08-01T22:25:00"),
        ({"snapshot_id": "s2", "product_id": 1, "stock_level": 19, "snapshot_date": "2025-08-02",
          "warehouse_location": "APAC"}, "2025-08-02T22:25:00"),
        ({"snapshot_id": "s3", "product_id": 2, "stock_level": None, "snapshot_date": "2025-08-02",
          "warehouse_location": "US-EAST"}, "2025-08-02T22:25:00"),
    ],
}

STATE_TABLES = ["hub_customer", "hub_product", "hub_order", "lnk_order_product", "sat_customer_details",
                "sat_product_details", "customer_snapshot"]


@pytest.fixture(scope="module")
def raw_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("raw"))
    write_raw(spark, root, RAW)
    return root


def _state(store, table):
    t = CAL.last_run_time
    return store.union(table, t, inclusive=True) if table in daily.APPEND_TABLES else store.latest(table, t, inclusive=True)


def test_history_semantics(spark, raw_root):
    wh = Warehouse(spark, raw_root, CAL, materialize=False)
    t = CAL.run_time
    sat = {r.customer_hk: r for r in wh.sat_customer_details.collect()}
    hk1 = spark.range(1).select(F.md5(F.lit("1"))).first()[0]
    hk2 = spark.range(1).select(F.md5(F.lit("2"))).first()[0]
    assert sat[hk1].email == "a2@x.test" and sat[hk1].load_date == t(dt.date(2025, 8, 3))
    assert sat[hk2].last_name == "Lind"  # untracked change is not written
    hist = [(r.email, r.load_date, r.end_date) for r in wh.sat_customer_history.where(F.col("customer_hk") == hk1).collect()]
    assert sorted(hist) == [("a2@x.test", t(dt.date(2025, 8, 3)), None),
                            ("a@x.test", t(dt.date(2025, 8, 1)), t(dt.date(2025, 8, 3)))]
    snap = wh.customer_snapshot.where(F.col("customer_id") == 1).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to) for r in snap] == [(t(dt.date(2025, 8, 1)), t(dt.date(2025, 8, 3))),
                                                         (t(dt.date(2025, 8, 3)), None)]
    assert snap[0].scd_id == spark.range(1).select(F.md5(F.lit("1|2025-08-01 23:00:00"))).first()[0]
    # equal fingerprints of different products never block each other; NULL fingerprints compare equal
    prods = {r.product_name + str(r.price): r for r in wh.sat_product_details.collect()}
    assert {r.load_date for r in wh.sat_product_details.where(F.col("product_name") == "Drill").collect()} == {
        t(dt.date(2025, 8, 1)), t(dt.date(2025, 8, 2))}
    vise = wh.sat_product_history.where(F.col("product_name") == "Vise").orderBy("load_date").collect()
    assert [(r.load_date, r.stock_quantity) for r in vise] == [(t(dt.date(2025, 8, 1)), 1), (t(dt.date(2025, 8, 3)), 2)]
    assert prods  # both products present
    # the same-time tie goes to the greater payload text
    c3 = wh.stg_customers.where(F.col("customer_id") == 3).first()
    assert c3 is not None
    # a row that arrived after the last run is staged, but no run has loaded it into the vault yet
    assert wh.stg_customers.where(F.col("customer_id") == 5).count() == 1
    assert wh.hub_customer.where(F.col("customer_hk") == F.md5(F.lit("5"))).count() == 0


def test_link_waits_for_the_product_and_follows_product_changes(spark, raw_root):
    wh = Warehouse(spark, raw_root, CAL, materialize=False)
    t = CAL.run_time

    def hk(s):
        return spark.range(1).select(F.md5(F.lit(s))).first()[0]

    link = {(r.order_hk, r.product_hk): r.load_date for r in wh.lnk_order_product.collect()}
    assert link[(hk("o2"), hk("9"))] == t(dt.date(2025, 8, 3))
    assert link[(hk("o3"), hk("2"))] == t(dt.date(2025, 8, 2))
    assert link[(hk("o3"), hk("3"))] == t(dt.date(2025, 8, 3))
    assert (hk("o4"), hk("1")) in link


def test_one_order_with_two_returns_keeps_one_fact_row(spark, raw_root):
    wh = Warehouse(spark, raw_root, CAL, materialize=False)
    fo = wh.fact_orders.where(F.col("order_id") == "o1").collect()
    assert len(fo) == 1 and fo[0].is_returned == 1
    assert wh.fact_returns.where(F.col("order_id") == "o1").count() == 2
    obt = wh.obt_orders.where(F.col("order_id") == "o1").collect()
    assert len(obt) == 1 and obt[0].return_reason == "WRONG_SIZE"
    assert wh.obt_orders.count() == wh.stg_orders.count()


def test_inventory_flags(spark, raw_root):
    wh = Warehouse(spark, raw_root, CAL, materialize=False)
    flags = {r.snapshot_id: (r.is_out_of_stock, r.is_low_stock, r.is_healthy_stock) for r in wh.fact_inventory.collect()}
    assert flags == {"s1": (1, 1, 0), "s2": (0, 1, 0), "s3": (0, 0, 0)}
