"""Dimensions and facts of every daily run at once: each row with the run days that first hold it and no longer do.

A fact row changes when its order or return is resent, when a customer or
product becomes known, or when an order is first returned.  Each version of a
staged row is therefore cut at those days, instead of building the facts anew
for every run.  ``since`` is the first run day that holds a row, ``until`` the
first one that no longer does (NULL while it stays).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.functions.hashing import hash_key
from vaultmart.functions.labels import PERFORMANCE_TIERS, SEGMENTS, order_value_tier
from vaultmart.functions.numeric import exact_ratio_pct
from vaultmart.operators.expectation_history import expectations_per_run
from vaultmart.plans import marts, suites
from vaultmart.plans.warehouse import Warehouse
from vaultmart.session import stored


def cut_at(rows: DataFrame, days: Column) -> DataFrame:
    """Each row once for every part of its time that begins at ``since`` or at one of ``days`` (NULLs are no days)."""
    inside = F.filter(days, lambda d: (d > F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    starts = F.array_sort(F.array_distinct(F.concat(F.array("since"), F.coalesce(inside, F.array().cast("array<date>")))))
    ends = F.concat(F.slice(F.col("__starts"), 2, F.size("__starts")), F.array("until"))
    return rows.withColumn("__starts", starts).select(
        *[c for c in rows.columns if c not in ("since", "until")], F.inline(F.arrays_zip(F.col("__starts").alias("since"), ends.alias("until"))))


def _first_run(versions: DataFrame, key: str, out: str) -> DataFrame:
    """(__out, out): the first run that holds each key.  It is written, as Spark splits a busy key's rows only when
    they are joined with a table and not with a grouping by the same key."""
    return stored(versions.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"__{out}")).agg(F.min("since").alias(out)))


def _timeline(rows: DataFrame, key: str, value: Column) -> DataFrame:
    """(key, timeline): the days on which ``value`` changes for a key, at most one a run, in order."""
    w = Window.partitionBy(key).orderBy("since")
    changed = rows.select(key, "since", value.alias("value")).withColumn("before", F.lag(F.struct("value")).over(w))
    changed = changed.where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value")))
    return changed.groupBy(F.col(key).alias("__key")).agg(F.array_sort(F.collect_list(F.struct("since", "value"))).alias("timeline"))


def _value_at(day: str) -> Column:
    return F.try_element_at(F.filter("timeline", lambda x: x["since"] <= F.col(day)), F.lit(-1))["value"]


def _calendar_day(day: str) -> Column:
    last = F.date_add(F.lit(marts.DIM_DATE_START), marts.DIM_DATE_DAYS - 1)
    return F.when(F.col(day).between(F.lit(marts.DIM_DATE_START), last), F.col(day))


def _known(first: str, key: str) -> Column:
    """The hash key of ``key`` from the run on that first holds its dimension row."""
    return F.when(F.col(first) <= F.col("since"), hash_key(key))


def returned_orders(returns: DataFrame) -> DataFrame:
    """(order_id, since, returned): the days on which an order begins or ceases to have a staged return."""
    moves = F.array(F.struct(F.col("since"), F.lit(1).alias("n")), F.struct(F.col("until").alias("since"), F.lit(-1).alias("n")))
    moves = returns.where("order_id is not null").select("order_id", F.inline(moves)).where("since is not null")
    moves = moves.groupBy("order_id", "since").agg(F.sum("n").alias("n"))
    held = F.sum("n").over(Window.partitionBy("order_id").orderBy("since"))
    return moves.select("order_id", "since", (held > 0).alias("returned"))


def orders_over_runs(staged: dict[str, DataFrame]) -> DataFrame:
    """``fact_orders`` of all runs."""
    returned = _timeline(returned_orders(staged["stg_returns"]), "order_id", F.col("returned"))
    o = staged["stg_orders"].select("order_id", "customer_id", "product_id", "order_date", "total_amount", "status", "since", "until")
    o = o.join(_first_run(staged["stg_customers"], "customer_id", "customer_from"), F.col("customer_id") == F.col("__customer_from"), "left")
    o = o.join(_first_run(staged["stg_products"], "product_id", "product_from"), F.col("product_id") == F.col("__product_from"), "left")
    o = o.join(returned, F.col("order_id") == F.col("__key"), "left")
    turns = F.coalesce(F.transform("timeline", lambda x: x["since"]), F.array().cast("array<date>"))
    o = cut_at(o, F.concat(F.array("customer_from", "product_from"), turns))
    return o.select(
        "order_id", "order_date", "total_amount", "status", _known("customer_from", "customer_id").alias("customer_sk"),
        _known("product_from", "product_id").alias("product_sk"), _calendar_day("order_date").alias("date_key"), F.col("total_amount").alias("revenue"),
        F.coalesce(_value_at("since"), F.lit(False)).cast("int").alias("is_returned"), "since", "until")


def returns_over_runs(staged: dict[str, DataFrame], orders: DataFrame) -> DataFrame:
    """``fact_returns`` of all runs, without its reason flags; ``orders`` is from ``orders_over_runs``."""
    products = _timeline(orders.where("order_id is not null"), "order_id", F.col("product_sk"))
    r = staged["stg_returns"].join(products, F.col("order_id") == F.col("__key"), "left")
    r = r.join(_first_run(staged["stg_customers"], "customer_id", "customer_from"), F.col("customer_id") == F.col("__customer_from"), "left")
    turns = F.coalesce(F.transform("timeline", lambda x: x["since"]), F.array().cast("array<date>"))
    return cut_at(r, F.concat(F.array("customer_from"), turns)).select(
        "return_id", "order_id", "return_date", "return_reason", "refund_amount", _known("customer_from", "customer_id").alias("customer_sk"),
        _value_at("since").alias("product_sk"), _calendar_day("return_date").alias("date_key"), "since", "until")


def inventory_over_runs(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """``fact_inventory`` of all runs."""
    i = inventory.join(_first_run(products, "product_id", "product_from"), F.col("product_id") == F.col("__product_from"), "left")
    flag = lambda cond: F.when(cond, 1).otherwise(0)
    return cut_at(i, F.array("product_from")).select(
        "snapshot_id", "snapshot_date", "warehouse_location", "stock_level", flag(F.col("stock_level") == 0).alias("is_out_of_stock"),
        flag(F.col("stock_level") < 20).alias("is_low_stock"), _known("product_from", "product_id").alias("product_sk"),
        _calendar_day("snapshot_date").alias("date_key"), "since", "until")


def marts_over_runs(wh: Warehouse, inventory: bool = True) -> dict[str, DataFrame]:
    """The dimensions and facts of all runs, each written once."""
    staged, vaulted = wh.staging_over_runs(), wh.vault_over_runs()
    out = {}
    for dim, hub, sat, key in (("dim_customer", "hub_customer", "sat_customer_details", "customer"), ("dim_product", "hub_product", "sat_product_details", "product")):
        keys = vaulted[hub].select(f"{key}_hk", F.col(f"{key}_bk").alias(f"{key}_id"))
        out[dim] = wh.keep(keys.join(vaulted[sat].drop("load_date", "end_date", "record_source", "hash_diff"), f"{key}_hk"))
    out["dim_date"] = marts.dim_date(wh.spark).withColumns({"since": F.lit(wh.calendar.first_day), "until": F.lit(None).cast("date")})
    out["fact_orders"] = wh.keep(orders_over_runs(staged))
    out["fact_returns"] = wh.keep(returns_over_runs(staged, out["fact_orders"]))
    if inventory:
        out["fact_inventory"] = wh.keep(inventory_over_runs(wh.over_runs("stg_inventory"), staged["stg_products"]))
    return out


def order_fact_changes(orders: DataFrame) -> DataFrame:
    """What each run inserted into the order fact or changed there; ``orders`` is from ``orders_over_runs``.

    A part of an order's time that leaves every column as it was is no change.
    The latest change of each order gives the order fact of the last run.
    """
    columns = [c for c in orders.columns if c not in ("since", "until")]
    row = F.struct(*columns)
    before = F.lag(F.struct(row.alias("row"))).over(Window.partitionBy("order_id").orderBy("since"))
    changed = orders.withColumn("__before", before).where(F.col("__before").isNull() | ~F.col("__before.row").eqNullSafe(row))
    kind = F.when(F.col("__before").isNull(), "insert").otherwise("update").alias("change")
    return changed.select(F.col("since").alias("run_date"), "order_id", kind, *columns[1:])


def wide_rows_over_runs(tables: dict[str, DataFrame]) -> DataFrame:
    """The wide table's rows of all runs with the columns that its rules look at and that single rows decide.

    Segment, quartiles, product tier, revenue rank and return rate always have
    a value within their rules' limits, so they stand here as constants.
    """
    rows = tables["fact_orders"].select("order_id", "order_date", "total_amount", "customer_sk", "product_sk", "since", "until")
    for key, dim, name in (("customer_sk", "dim_customer", "first_name"), ("product_sk", "dim_product", "product_name")):
        hk = dim.replace("dim_", "") + "_hk"
        named = stored(_timeline(tables[dim], hk, F.col(name).isNotNull()))  # written for the same reason as first runs
        rows = rows.join(named, F.col(key) == F.col("__key"), "left")
        turns = F.coalesce(F.transform("timeline", lambda x: x["since"]), F.array().cast("array<date>"))
        rows = cut_at(rows, turns).withColumn(name, F.when(_value_at("since"), "named")).drop("timeline", "__key")
    return rows.select(
        "order_id", "order_date", F.col("customer_sk").alias("customer_id"), F.col("product_sk").alias("product_id"), "first_name", "product_name",
        F.col("customer_sk").alias("customer_total_orders"), order_value_tier(F.col("total_amount")).alias("order_value_tier"),
        F.lit(1).alias("product_revenue_rank"), F.lit(SEGMENTS[-1]).alias("customer_segment"), F.lit(PERFORMANCE_TIERS[-1]).alias("product_performance_tier"),
        F.lit(1).alias("customer_frequency_quartile"), F.lit(1).alias("customer_monetary_quartile"), F.lit(0).alias("product_return_rate_pct"), "since", "until")


def revenue_over_runs(orders: DataFrame, key: str) -> DataFrame:
    """(key, times, revenue, since, until): order rows and revenue of each customer or product whenever they change."""
    amount = F.coalesce("total_amount", F.lit(0)).cast("decimal(20,2)")
    step = lambda day, sign: F.struct(
        F.col(day).alias("since"), F.lit(sign).cast("bigint").alias("times"), (amount * sign).cast("decimal(20,2)").alias("revenue"),
        (F.col("total_amount").isNotNull().cast("bigint") * sign).alias("valued"))
    moves = orders.select(key, F.inline(F.array(step("since", 1), step("until", -1)))).where("since is not null")
    moves = moves.groupBy(key, "since").agg(*[F.sum(c).alias(c) for c in ("times", "revenue", "valued")])
    w = Window.partitionBy(key).orderBy("since")  # at most one row a run
    held = moves.select(key, "since", F.lead("since").over(w).alias("until"), *[F.sum(c).over(w).alias(c) for c in ("times", "revenue", "valued")])
    revenue = F.when(F.col(key).isNotNull() & (F.col("valued") > 0), F.col("revenue")).cast("decimal(20,2)").alias("revenue")
    return held.where("times > 0").select(key, "times", revenue, "since", "until")


def category_shares_over_runs(orders: DataFrame, dim_product: DataFrame, last_day: dt.date) -> DataFrame:
    """The share of each product in its category's revenue, over order rows, run by run: one row per product and run."""
    category = _timeline(dim_product, "product_hk", F.col("category"))
    days = F.explode(F.sequence("since", F.coalesce(F.date_sub("until", 1), F.lit(last_day)))).alias("since")
    sold = revenue_over_runs(orders, "product_sk").select("product_sk", "times", "revenue", days).join(category, F.col("product_sk") == F.col("__key"), "left")
    sold = sold.select("times", "revenue", "since", F.struct(_value_at("since").alias("category"), F.col("since").alias("day")).alias("group"))
    totals = sold.groupBy("group").agg(F.sum(F.col("times") * F.col("revenue")).alias("total"))
    return sold.join(totals, "group").select(
        "times", exact_ratio_pct(F.col("revenue"), F.col("total")).alias("product_category_revenue_share_pct"), "since", F.date_add("since", 1).alias("until"))


def failed_expectations(wh: Warehouse, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """What both checkpoints of every run would have put into quarantine: one row per run and failed rule, with samples.

    ``tables`` is from ``marts_over_runs``, if it is at hand.
    """
    days, tables = wh.calendar.days(), dict(tables or marts_over_runs(wh, inventory=False))
    orders = tables["fact_orders"]
    tables["obt_orders"] = wh.keep(wide_rows_over_runs(tables))
    apart = {
        ("obt_orders", "customer_lifetime_value"): revenue_over_runs(orders, "customer_sk").withColumnRenamed("revenue", "customer_lifetime_value"),
        ("obt_orders", "product_category_revenue_share_pct"): category_shares_over_runs(orders, tables["dim_product"], days[-1]),
    }
    found = expectations_per_run(wh.spark, wh.staging_over_runs(), suites.staging_suite, days, samples=True).unionByName(
        expectations_per_run(wh.spark, tables, suites.marts_suite, days, apart, samples=True))
    return found.where(~F.col("success")).drop("success")
