"""Plan shape: no Python in the hot path, map-side per-key limits, pushed filters, no nested-loop joins."""

import re

from conftest import data_dir
from helpers import write_raw
from vaultmart.operators.ranking import grouped_rank
from vaultmart.plans import analytics
from vaultmart.plans.marts_over_runs import wide_rows_over_runs
from vaultmart.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _moved(spark, df) -> list[list[str]]:
    """The columns that each exchange of the plan moves."""
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    found = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", df._jdf.queryExecution().explainString(mode))
    return [re.sub(r"#\d+L?", "", columns).split(", ") for columns in found]


def test_staging_reads_two_columns_and_limits_per_key_before_the_shuffle(spark):
    wh = Warehouse(spark, str(data_dir() / "sf0.001"), materialize=False)
    plan = _plan(wh.stg_orders)
    assert plan.count("WindowGroupLimit") >= 2  # partial before the exchange, final after it
    assert "LessThanOrEqual(ingested_at" not in plan  # every row that has arrived is staged
    assert "LessThanOrEqual(ingested_at" in _plan(wh.versions("stg_orders"))  # the runs' cut-off reaches the Parquet scan
    assert re.search(r"ReadSchema: struct<raw_data:string,ingested_at:timestamp_ntz>", wh.stg_orders._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))


def test_wide_table_has_no_python_and_no_nested_loop_join(spark):
    wh = Warehouse(spark, str(data_dir() / "sf0.001"), materialize=False)
    plan = _plan(analytics.obt_orders(wh.orders_base, wh.stg_returns, wh.fact_inventory))
    for op in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert op not in plan


def test_global_ranks_are_summed_in_several_ranges(spark):
    ranked = grouped_rank(spark.range(1000).withColumnRenamed("id", "v"), [], "v", partitions=4)
    assert len([path for path in ranked.inputFiles() if "/ranges-" in path]) == 4
    assert [(r.v, r["rank"]) for r in ranked.orderBy("rank").collect()] == [(999 - i, i + 1) for i in range(1000)]


def test_records_and_wide_rows_are_moved_once(spark, workdir):
    order = {"order_id": "o1", "customer_id": 1, "product_id": 1, "order_date": "2026-01-02", "total_amount": 5, "status": "SHIPPED"}
    write_raw(spark, workdir, {"raw_orders": [(order, "2026-01-02 22:00:00")]})
    wh = Warehouse(spark, workdir)
    assert [sorted(c) for c in _moved(spark, wh.stg_orders)] == [["ingested_at", "order_id", "raw_data"]]

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        moved = _moved(spark, analytics.obt_orders(wh.orders_base, wh.stg_returns, wh.fact_inventory))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum("first_name" in columns for columns in moved) == 1


def test_names_of_customers_do_not_move_with_orders(spark, workdir):
    order = {"order_id": "o1", "customer_id": 1, "product_id": 1, "order_date": "2026-01-02", "total_amount": 5, "status": "SHIPPED"}
    write_raw(spark, workdir, {"raw_orders": [(order, "2026-01-02 22:00:00")]})
    wh = Warehouse(spark, workdir)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        for rows in (wh.wide_orders(), analytics.obt_orders(wh.orders_base, wh.stg_returns, wh.fact_inventory)):
            moved = _moved(spark, rows)
            assert any("order_id" in columns for columns in moved)
            assert not any({"order_id", "first_name"} <= set(columns) for columns in moved)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_busy_customers_are_sequenced_in_parts_with_the_same_result(spark, workdir, monkeypatch):
    order = lambda i, customer: {"order_id": f"o{i}", "customer_id": customer, "product_id": i % 3, "order_date": f"2026-01-{i + 1:02}", "total_amount": i, "status": "SHIPPED"}
    people = [({"id": i, "firstName": f"n{i}", "email": f"{i}@example.net"}, "2026-01-01 22:00:00") for i in (1, 2)]
    write_raw(spark, workdir, {"raw_customers": people, "raw_orders": [(order(i, [1, 1, 2, None][i % 4]), "2026-01-31 22:00:00") for i in range(24)]})
    wh = Warehouse(spark, workdir)
    whole = sorted(wh.wide_orders().collect(), key=lambda r: r.order_id)
    monkeypatch.setattr(analytics, "BUSY_CUSTOMER_ORDERS", 6)
    assert sorted(wh.wide_orders().collect(), key=lambda r: r.order_id) == whole
    assert max(r.customer_order_sequence for r in whole) == 12


def test_orders_of_a_busy_customer_are_joined_in_several_tasks(spark):
    time = "date'2026-01-01' as since, cast(null as date) as until"
    tables = {
        "fact_orders": spark.range(0, 40000, 1, 8).selectExpr(
            "uuid() as order_id", "date'2026-01-01' as order_date", "cast(1 as decimal(10,2)) as total_amount",
            "if(id % 4 > 0, 'busy', cast(id as string)) as customer_sk", "cast(id % 1000 as string) as product_sk", *time.split(", ")),
        "dim_customer": spark.range(100).selectExpr("if(id = 1, 'busy', cast(id as string)) as customer_hk", "'n' as first_name", *time.split(", ")),
        "dim_product": spark.range(1000).selectExpr("cast(id as string) as product_hk", "'p' as product_name", *time.split(", ")),
    }
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        rows = wide_rows_over_runs(tables)
        assert len(rows.collect()) == 40000
        assert "skew=true" in _plan(rows)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
