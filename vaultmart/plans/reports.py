"""Reports that check or join tables across layers: returns against orders, store sales against store returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.functions.numeric import exact_ratio_pct
from vaultmart.sources.delimited import load_sql


def reconcile_returns(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per return and problem: unknown order, other customer, dated before the order, refunded too much.

    Refunds are summed per order before they meet the orders, so an order with
    very many returns is reduced inside each task first.  Comparisons with NULL
    raise no problem.
    """
    refunds = returns.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("refunded_order")).agg(
        F.coalesce(F.sum("refund_amount"), F.lit(0)).alias("refunded"))
    known = orders.select(
        F.col("order_id").alias("known_order"), F.col("customer_id").alias("buyer"), "order_date", "total_amount")
    known = known.join(refunds, F.col("known_order") == F.col("refunded_order"))
    rows = returns.join(known, F.col("order_id") == F.col("known_order"), "left")

    excess = (F.col("refunded") - F.col("total_amount")).cast("decimal(20,2)")
    nothing = F.lit(None).cast("decimal(20,2)")

    def issue(name: str, holds, amount=nothing):
        return F.when(holds, F.struct(F.lit(name).alias("issue"), amount.alias("excess")))

    issues = F.array_compact(F.array(
        issue("unknown_order", F.col("known_order").isNull()),
        issue("customer_mismatch", F.col("customer_id") != F.col("buyer")),
        issue("before_order", F.col("return_date") < F.col("order_date")),
        issue("over_refunded", excess > 0, excess),
    ))
    return rows.select("return_id", "order_id", F.inline(issues)).select("return_id", "issue", "order_id", "excess")


SALES_AMOUNTS = ("units_sold", "net_paid", "units_returned", "return_amount", "net_profit")


def store_channel_report(sales: DataFrame, returns: DataFrame, items: DataFrame, dates: DataFrame) -> DataFrame:
    """Store sales, returns and profit per month and item category.

    Sales and returns are summed per day and item first; only those sums are
    joined with the calendar and the items.  A key that an item or day table
    repeats gives its smallest value, so no line counts twice.
    """
    nothing = F.lit(0)
    sold = sales.select(
        F.col("ss_sold_date_sk").alias("day"), F.col("ss_item_sk").alias("item"), F.col("ss_quantity").alias("units_sold"),
        F.col("ss_net_paid").alias("net_paid"), nothing.cast("bigint").alias("units_returned"),
        nothing.cast("decimal(7,2)").alias("return_amount"), F.col("ss_net_profit").alias("net_profit"))
    returned = returns.select(
        F.col("sr_returned_date_sk").alias("day"), F.col("sr_item_sk").alias("item"), nothing.cast("bigint").alias("units_sold"),
        nothing.cast("decimal(7,2)").alias("net_paid"), F.col("sr_return_quantity").alias("units_returned"),
        F.col("sr_return_amt").alias("return_amount"), (-F.col("sr_net_loss")).cast("decimal(7,2)").alias("net_profit"))
    sums = [F.sum(c).alias(c) for c in SALES_AMOUNTS]
    lines = sold.unionByName(returned).groupBy("day", "item").agg(*sums)

    months = dates.groupBy("d_date_sk").agg(F.min("d_year").alias("d_year"), F.min("d_moy").alias("d_moy"))
    categories = items.groupBy("i_item_sk").agg(F.min("i_category").alias("i_category"))
    lines = lines.join(months, F.col("day") == F.col("d_date_sk"), "left")
    lines = lines.join(categories, F.col("item") == F.col("i_item_sk"), "left")
    total = lines.groupBy("d_year", "d_moy", "i_category").agg(*sums)

    def money(name: str):
        return F.coalesce(F.col(name), nothing).cast("decimal(20,2)").alias(name)

    total = total.select(
        "d_year", "d_moy", "i_category", F.coalesce("units_sold", nothing).alias("units_sold"), money("net_paid"),
        F.coalesce("units_returned", nothing).alias("units_returned"), money("return_amount"), money("net_profit"))
    return total.withColumn("return_pct", exact_ratio_pct(F.col("return_amount"), F.col("net_paid")))


# Reference SQL (DuckDB): over the staging CTEs, and over a bulk_lines view.  Used to test this module.
RECONCILE_RETURNS_SQL = """
SELECT return_id, issue, order_id, CASE WHEN issue = 'over_refunded' THEN refunded - total_amount END AS excess
FROM (
  SELECT r.return_id, r.order_id, o.total_amount, f.refunded, unnest([
    CASE WHEN o.order_id IS NULL THEN 'unknown_order' END,
    CASE WHEN r.customer_id <> o.customer_id THEN 'customer_mismatch' END,
    CASE WHEN r.return_date < o.order_date THEN 'before_order' END,
    CASE WHEN f.refunded > o.total_amount THEN 'over_refunded' END]) AS issue
  FROM stg_returns r LEFT JOIN stg_orders o ON r.order_id = o.order_id
  LEFT JOIN (SELECT order_id, coalesce(sum(refund_amount), 0) AS refunded FROM stg_returns GROUP BY order_id) f
    ON f.order_id = o.order_id)
WHERE issue IS NOT NULL"""

STORE_CHANNEL_REPORT_SQL = f"""
WITH months AS (SELECT d_date_sk, min(d_year) AS d_year, min(d_moy) AS d_moy FROM ({load_sql("date_dim")}) GROUP BY 1),
categories AS (SELECT i_item_sk, min(i_category) AS i_category FROM ({load_sql("item")}) GROUP BY 1),
lines AS (
  SELECT d_year, d_moy, i_category, ss_quantity AS sold, ss_net_paid AS paid, 0 AS returned, 0 AS refund, ss_net_profit AS profit
  FROM ({load_sql("store_sales")}) LEFT JOIN months ON d_date_sk = ss_sold_date_sk LEFT JOIN categories ON i_item_sk = ss_item_sk
  UNION ALL
  SELECT d_year, d_moy, i_category, 0, 0, sr_return_quantity, sr_return_amt, -sr_net_loss
  FROM ({load_sql("store_returns")}) LEFT JOIN months ON d_date_sk = sr_returned_date_sk LEFT JOIN categories ON i_item_sk = sr_item_sk)
SELECT d_year, d_moy, i_category, coalesce(sum(sold), 0), coalesce(sum(paid), 0), coalesce(sum(returned), 0),
  coalesce(sum(refund), 0), coalesce(sum(profit), 0),
  round(CAST(100 * sum(refund) AS DOUBLE) / nullif(CAST(sum(paid) AS DOUBLE), 0), 2)
FROM lines GROUP BY ALL"""
