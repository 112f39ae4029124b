"""Ready-made jobs over a folder of shop tables: each takes (spark, root) and returns a DataFrame.

``root`` holds the raw feeds (``raw_*.parquet``), the saved API pages
(``api_responses.parquet``) and the bulk file lines (``bulk_lines.parquet``).
Tables "after the last daily run" use the shop calendar of
``plans.warehouse.SHOP_CALENDAR``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.operators import quality
from vaultmart.plans import analytics, late, reports, suites
from vaultmart.plans.warehouse import SHOP_CALENDAR, Warehouse
from vaultmart.sources import api, delimited
from vaultmart.sources.raw import raw_feeds, read_raw, read_table

# load time of the catalogue landing job
INGEST_LOAD_TS = dt.datetime(2026, 8, 2, 22, 0, 0)
# run id recorded with quarantine rows of the last run
LAST_RUN_ID = "manual__2026-08-01"


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, SHOP_CALENDAR)


# ------------------------------------------------------------------- staging

def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_customers


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_products


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_orders


def stg_returns(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_returns


def stg_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_inventory


# --------------------------------------------------------------------- vault

def hub_customer(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).hub_customer


def hub_product(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).hub_product


def hub_order(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).hub_order


def lnk_order_product(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).lnk_order_product


def sat_customer_details(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).sat_customer_details


def sat_product_details(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).sat_product_details


def sat_customer_history(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).sat_customer_history


def sat_product_history(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).sat_product_history


def customer_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).customer_snapshot


def point_in_time_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each staged order with the customer version valid at the start of its order date."""
    from vaultmart.operators.history import point_in_time_join

    wh = _wh(spark, root)
    orders = wh.stg_orders.select("order_id", "customer_id", "order_date")
    at = F.col("order_date").cast("timestamp_ntz")
    return point_in_time_join(
        orders, wh.customer_snapshot, "customer_id", at, take=["scd_id", "email", "shipping_address", "phone", "valid_from"]
    )


# --------------------------------------------------------------------- marts

def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_customer


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_product


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_date


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact_orders


def fact_returns(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact_returns


def fact_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fact_inventory


def orders_base(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).orders_base


def obt_orders(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).wide_orders()


def inventory_latest(spark: SparkSession, root: str) -> DataFrame:
    return analytics.inventory_latest(_wh(spark, root).fact_inventory)


# ----------------------------------------------------------------- analytics

def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_lifetime_value(_wh(spark, root).orders_base)


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.product_revenue(_wh(spark, root).orders_base)


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_monthly_revenue(_wh(spark, root).orders_base)


def category_mom_growth(spark: SparkSession, root: str) -> DataFrame:
    return analytics.category_mom_growth(analytics.category_monthly_revenue(_wh(spark, root).orders_base))


def _per_customer(ob: DataFrame, *aggs) -> DataFrame:
    """Order rows joined once with one per-customer aggregate (NULL customers form one group)."""
    agg = ob.groupBy("customer_id").agg(*aggs)
    cols = [c for c in agg.columns if c != "customer_id"]
    return ob.join(agg.select(F.struct("customer_id").alias("__g"), *cols), F.struct("customer_id") == F.col("__g"), "left")


def customer_avg_order_value(spark: SparkSession, root: str) -> DataFrame:
    rows = _per_customer(_wh(spark, root).orders_base, F.avg("total_amount").alias("customer_avg_order_value"))
    return rows.select("order_id", "customer_id", "customer_avg_order_value")


def customer_first_last_order(spark: SparkSession, root: str) -> DataFrame:
    rows = _per_customer(_wh(spark, root).orders_base, F.min("order_date").alias("customer_first_order_date"),
                         F.max("order_date").alias("customer_last_order_date"))
    return rows.select("order_id", "customer_id", "customer_first_order_date", "customer_last_order_date")


def customer_recency(spark: SparkSession, root: str) -> DataFrame:
    ob = _wh(spark, root).orders_base
    newest = ob.agg(F.max("order_date")).scalar()
    rows = _per_customer(ob, F.max("order_date").alias("__last"))
    return rows.select("order_id", "customer_id", F.datediff(newest, F.col("__last")).alias("customer_recency_days"))


def customer_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of each row's customer lifetime value (NULL for unknown customers, ranked first)."""
    from vaultmart.operators.ranking import grouped_rank

    ob = _wh(spark, root).orders_base
    clv = ob.groupBy("customer_id").agg(F.sum("total_amount").alias("__clv"))
    clv = clv.select("customer_id", F.when(F.col("customer_id").isNull(), F.lit(None)).otherwise(F.col("__clv")).alias("v"))
    ranked = grouped_rank(clv.select("v").distinct(), [], "v", None, descending=True, nulls_first=True,
                          out="customer_revenue_rank")
    per_customer = clv.join(ranked.select(F.struct("v").alias("__gv"), "customer_revenue_rank"),
                            F.struct("v") == F.col("__gv"), "left")
    keyed = per_customer.select(F.struct("customer_id").alias("__g"), "customer_revenue_rank")
    return ob.join(keyed, F.struct("customer_id") == F.col("__g"), "left").select(
        "order_id", "customer_id", "customer_revenue_rank")


def _sequences(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_sequences(_wh(spark, root).orders_base, with_customer_table=False)


def customer_order_sequence(spark: SparkSession, root: str) -> DataFrame:
    return _sequences(spark, root).select("order_id", "customer_id", "customer_order_sequence")


def days_since_last_order(spark: SparkSession, root: str) -> DataFrame:
    return _sequences(spark, root).select("order_id", "customer_id", "days_since_last_order")


def next_order_date(spark: SparkSession, root: str) -> DataFrame:
    return _sequences(spark, root).select("order_id", "customer_id", "next_order_date")


def customer_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _sequences(spark, root).select("order_id", "customer_id", "customer_running_revenue")


def customer_running_returns(spark: SparkSession, root: str) -> DataFrame:
    return _sequences(spark, root).select("order_id", "customer_id", "customer_running_return_count")


def _with_customers(spark: SparkSession, root: str) -> DataFrame:
    return analytics.with_customer_metrics(_wh(spark, root).orders_base)


def rfm_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return _with_customers(spark, root).select(
        "order_id", "customer_id", "customer_frequency_quartile", "customer_monetary_quartile"
    )


def rfm_segment(spark: SparkSession, root: str) -> DataFrame:
    return _with_customers(spark, root).select("order_id", "customer_id", "customer_segment")


def order_value_tier(spark: SparkSession, root: str) -> DataFrame:
    from vaultmart.functions.labels import order_value_tier as tier

    return _wh(spark, root).orders_base.select("order_id", "customer_id", tier(F.col("total_amount")).alias("order_value_tier"))


def _product_metric_rows(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    ob = _wh(spark, root).orders_base
    rows = analytics.with_product_metrics(ob.select("order_id", "product_id", "order_date"), ob, include_category_month=False)
    return rows.select("order_id", "product_id", *cols)


def product_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    return _product_metric_rows(spark, root, ["product_revenue_rank"])


def product_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    return _product_metric_rows(spark, root, ["product_rank_in_category"])


def product_category_share(spark: SparkSession, root: str) -> DataFrame:
    return _product_metric_rows(spark, root, ["product_category_revenue_share_pct"]).withColumnRenamed(
        "product_category_revenue_share_pct", "product_category_share_pct"
    )


def product_return_rate(spark: SparkSession, root: str) -> DataFrame:
    from vaultmart.functions.numeric import exact_ratio_pct

    ob = _wh(spark, root).orders_base
    agg = ob.groupBy("product_id").agg(F.sum("is_returned").alias("__r"), F.count(F.lit(1)).alias("__n"))
    rate = agg.select(F.struct("product_id").alias("__g"),
                      exact_ratio_pct(F.col("__r"), F.col("__n")).alias("product_return_rate_pct"))
    return ob.join(rate, F.struct("product_id") == F.col("__g"), "left").select(
        "order_id", "product_id", "product_return_rate_pct")


def product_30d_rolling_revenue(spark: SparkSession, root: str) -> DataFrame:
    ob = _wh(spark, root).orders_base
    day = analytics.product_day_table(ob).select(
        F.struct("product_id", "order_date").alias("__g"), "product_30d_rolling_revenue")
    return ob.join(day, F.struct("product_id", "order_date") == F.col("__g"), "left").select(
        "order_id", "product_id", "product_30d_rolling_revenue")


def product_performance_tier(spark: SparkSession, root: str) -> DataFrame:
    return _product_metric_rows(spark, root, ["product_performance_tier"])


def customer_segments_entity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_segments_entity(_wh(spark, root).orders_base)


def product_leaderboard_entity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.product_leaderboard_entity(_wh(spark, root).orders_base)


# ------------------------------------------------------------------- reports

def reconcile_returns(spark: SparkSession, root: str) -> DataFrame:
    """Every return that does not fit its order, with the reason and the amount refunded too much."""
    from vaultmart.session import stored

    wh = _wh(spark, root)
    returns = stored(wh.stg_returns.select("return_id", "order_id", "customer_id", "return_date", "refund_amount"), "returns")
    return reports.reconcile_returns(returns, wh.stg_orders)


def store_channel_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly store sales, returns and profit by item category, from the bulk files."""
    return reports.store_channel_report(*[
        delimited.load_tolerant(_bulk(spark, root), table) for table in ("store_sales", "store_returns", "item", "date_dim")])


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each month's published revenue changed from run to run, late orders included."""
    orders = read_raw(spark, root, "raw_orders").unionByName(late.late_rows(read_raw(spark, root, "late_deliveries"), "orders"))
    return late.revenue_restatements(orders, SHOP_CALENDAR)


def merge_late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Append late records to their raw logs and report what the next run picks up from them.

    The records land below the session's shared checkpoint folder, beside the
    logs that the nightly loader writes, which stay as they are.
    """
    from vaultmart.session import fresh_work_dir

    delivered = read_raw(spark, root, "late_deliveries")
    arrived = late.append_late(delivered, fresh_work_dir(spark, "late"))
    return late.delivery_report(raw_feeds(spark, root), arrived, delivered, SHOP_CALENDAR)


# ------------------------------------------------------------------- quality

def _keyed(df: DataFrame, table: str) -> DataFrame:
    return df.withColumn("__row_key", F.col(suites.STAGING_KEYS[table]).cast("string"))


def test_not_null(spark: SparkSession, root: str) -> DataFrame:
    """One row per (tested column, staged row) holding NULL."""
    st = _wh(spark, root).staging_tables(materialized=True)
    out = None
    for table, cols in suites.STAGING_NOT_NULL.items():
        df = _keyed(st[table], table)
        for c in cols:
            rows = quality.not_null_rows(df, c).select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col("__row_key").alias("row_key")
            )
            out = rows if out is None else out.unionByName(rows)
    return out


def test_unique(spark: SparkSession, root: str) -> DataFrame:
    st = _wh(spark, root).staging_tables(materialized=True)
    out = None
    for table, c in suites.STAGING_UNIQUE:
        rows = quality.unique_violations(st[table], c).select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), "n_rows"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def test_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    st = _wh(spark, root).staging_tables(materialized=True)
    out = None
    for table, c, values in suites.STAGING_ACCEPTED:
        rows = quality.accepted_values_violations(st[table], c, values).select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value"), "n_rows"
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def test_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    st = _wh(spark, root).staging_tables(materialized=True)
    out = None
    for table, c in suites.STAGING_POSITIVE:
        t = quality.ModelTest(table, "accepted_range", c, min_value=0, inclusive=False)
        rows = quality.accepted_range_rows(_keyed(st[table], table), t).select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col("__row_key").alias("row_key"),
            F.col(c).cast("decimal(10,2)").alias("value"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def test_relationships(spark: SparkSession, root: str) -> DataFrame:
    st = _wh(spark, root).staging_tables(materialized=True)
    out = None
    for table, c, (ptable, pcol), _ in suites.STAGING_RELATIONSHIPS:
        rows = quality.relationship_orphans(st[table], c, st[ptable], pcol).select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col("order_id").alias("row_key"),
            F.col(c).cast("bigint").alias("value"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def model_test_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_model_tests(_wh(spark, root).staging_tables(materialized=True), suites.staging_model_tests())


def vault_model_tests(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_model_tests(_wh(spark, root).vault_tables(), suites.vault_model_tests())


def marts_model_tests(spark: SparkSession, root: str) -> DataFrame:
    return quality.run_model_tests(_wh(spark, root).mart_tables(), suites.marts_model_tests())


def staging_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    res = quality.evaluate_expectations(wh.staging_tables(materialized=True), suites.staging_suite(wh.as_of))
    return res.select("table_name", "rule_no", "column_name", "success", "unexpected_count")


def _marts_checkpoint_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {"fact_orders": wh.fact_orders, "fact_returns": wh.fact_returns, "obt_orders": wh.obt_orders}


def marts_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    res = quality.evaluate_expectations(_marts_checkpoint_tables(wh), suites.marts_suite(wh.as_of))
    return res.select("table_name", "rule_no", "column_name", "expectation_type", "success", "unexpected_count",
                      "observed_value")


def quarantine_failures(spark: SparkSession, root: str) -> DataFrame:
    """Append the failures of the last run's staging and marts checkpoints to the quarantine table; return them.

    The table stands below the session's shared checkpoint folder and is
    created by the first append.  Each call adds its own rows.
    """
    from vaultmart.session import checkpoint_base

    wh = _wh(spark, root)
    out = None
    for tables, suite in (
        (wh.staging_tables(materialized=True), suites.staging_suite(wh.as_of)),
        (_marts_checkpoint_tables(wh), suites.marts_suite(wh.as_of)),
    ):
        results = quality.evaluate_expectations(tables, suite)
        q = quality.quarantine_records(tables, suite, results, LAST_RUN_ID)
        out = q if out is None else out.unionByName(q)
    path = f"{checkpoint_base(spark)}/vaultmart/quarantine/call={uuid.uuid4().hex}"
    out.write.parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def approx_key_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++, 1% target error) next to exact row counts."""
    st = _wh(spark, root).staging_tables(materialized=True)
    cols = [("stg_products", "product_id"), ("stg_customers", "customer_id"), ("stg_customers", "email"),
            ("stg_orders", "order_id"), ("stg_returns", "return_id")]
    out = None
    by_table: dict[str, list[str]] = {}
    for t, c in cols:
        by_table.setdefault(t, []).append(c)
    for t, cs in by_table.items():
        structs = [
            F.struct(F.lit(c).alias("column_name"), F.approx_count_distinct(c, 0.01).cast("double").alias("approx_distinct"))
            for c in cs
        ]
        rows = st[t].agg(F.count(F.lit(1)).alias("n_rows"), F.array(*structs).alias("r")).select(
            F.lit(t).alias("table_name"), "n_rows", F.inline("r")
        ).select("table_name", "column_name", "n_rows", "approx_distinct")
        out = rows if out is None else out.unionByName(rows)
    return out


# ------------------------------------------------------------ bulk and ingest

def _bulk(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bulk_lines")


def preview_delimited(spark: SparkSession, root: str) -> DataFrame:
    return delimited.preview(_bulk(spark, root), "store_sales", 5, 5)


def delimited_rejects(spark: SparkSession, root: str) -> DataFrame:
    return delimited.rejected_lines(_bulk(spark, root))


def _bulk_store(spark: SparkSession):
    from vaultmart.session import checkpoint_base
    from vaultmart.sources.store import TableStore

    return TableStore(spark, f"{checkpoint_base(spark)}/vaultmart/tpcds")


def _replaced(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The typed rows of ``table`` after this load took the place of the one before."""
    store = _bulk_store(spark)
    delimited.replace_tables(_bulk(spark, root), store, dt.datetime.now(), [table])
    return delimited.loaded_table(store, table)


def load_store_sales(spark: SparkSession, root: str) -> DataFrame:
    return _replaced(spark, root, "store_sales")


def load_tpcds_customer(spark: SparkSession, root: str) -> DataFrame:
    return _replaced(spark, root, "customer")


def load_item(spark: SparkSession, root: str) -> DataFrame:
    return _replaced(spark, root, "item")


def load_store_returns(spark: SparkSession, root: str) -> DataFrame:
    return _replaced(spark, root, "store_returns")


def load_date_dim(spark: SparkSession, root: str) -> DataFrame:
    return _replaced(spark, root, "date_dim")


def ingest_daily_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Append the saved API pages to the raw product and customer tables and return the rows of this landing.

    The raw tables stand below the session's shared checkpoint folder; they are
    created by the first landing and keep the rows of all.
    """
    from vaultmart.session import checkpoint_base

    return ingest_and_append(spark, root, f"{checkpoint_base(spark)}/vaultmart/raw", INGEST_LOAD_TS)


# --------------------------------------------------- jobs that write tables

def _glob_file(root: str, name: str) -> str:
    """A glob naming exactly ``<root>/<name>.parquet`` (file stream sources read globs, not single files)."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def tpcds_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the five typed warehouse tables anew, with their rejected lines; report lines per table.

    The tables stand below the session's shared checkpoint folder, and each
    load takes the place of the one before.
    """
    return delimited.replace_tables(_bulk(spark, root), _bulk_store(spark), dt.datetime.now())


def ingest_and_append(spark: SparkSession, root: str, raw_root: str, load_ts: dt.datetime = INGEST_LOAD_TS) -> DataFrame:
    """Land the saved API pages and append them to the raw product and customer tables at ``raw_root``."""
    from vaultmart.session import stored

    landed = stored(api.land_raw(api.explode_envelope(read_table(spark, root, "api_responses")), load_ts), "landed")  # pages are parsed once
    api.append_raw(landed, raw_root)
    return landed


def _store(spark: SparkSession, name: str):
    from vaultmart.session import fresh_work_dir
    from vaultmart.sources.store import TableStore

    return TableStore(spark, fresh_work_dir(spark, name))


def transform_daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Bring a fresh warehouse up to the last batch day and report every table's rows."""
    from vaultmart.plans import daily

    return daily.transform_daily_run(spark, root, _store(spark, "transform"), SHOP_CALENDAR)


def rerun_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Stop the last day's run after the hubs, restart it, run it again; report every table's rows."""
    from vaultmart.plans import daily

    return daily.rerun_after_stop(spark, root, _store(spark, "rerun"), SHOP_CALENDAR, stop_after="hubs")


def replay_daily_batches(spark: SparkSession, raw_root: str) -> DataFrame:
    from vaultmart.plans import daily

    return daily.replay_daily_batches(spark, raw_root, _store(spark, "replay"), SHOP_CALENDAR)


def daily_model_tests(spark: SparkSession, root: str) -> DataFrame:
    """Result of every staging and vault model test after each daily run of the year; those of the marts are kept too."""
    from vaultmart.plans import daily

    return daily.backfill_model_tests(_wh(spark, root), _store(spark, "model-tests")).where("layer <> 'marts'").drop("layer")


def daily_mart_tests(spark: SparkSession, root: str) -> DataFrame:
    """Result of every model test of the dimensions and facts after each daily run of the year."""
    from vaultmart.plans import daily

    return daily.backfill_model_tests(_wh(spark, root), _store(spark, "mart-tests")).where("layer = 'marts'").drop("layer")


def quarantine_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The failed expectations of each daily run of the year, as appended to the quarantine table."""
    from vaultmart.plans import daily

    return daily.backfill_quarantine(_wh(spark, root), _store(spark, "quarantine")).select(
        "run_date", F.col("source_table").alias("table_name"), "rule_no", F.col("failed_column").alias("column_name"), "unexpected_count")


def order_fact_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each daily run inserted into the order fact or changed there, from the table that keeps these changes."""
    from vaultmart.plans import marts_over_runs

    wh, store = _wh(spark, root), _store(spark, "changes")
    orders = wh.keep(marts_over_runs.orders_over_runs(wh.staging_over_runs()))
    store.write("order_fact_changes", wh.calendar.last_run_time, marts_over_runs.order_fact_changes(orders))
    return store.latest("order_fact_changes")


def stream_stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stage raw orders through the streaming job until all available rows are consumed."""
    from vaultmart.session import fresh_work_dir
    from vaultmart.streaming import staged_orders

    work = fresh_work_dir(spark, "stream")
    q = staged_orders.start(spark, _glob_file(root, "raw_orders"), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return staged_orders.read_staged_orders(spark, f"{work}/table")
