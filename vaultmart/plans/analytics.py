"""Order analytics and the 56-column wide order table.

Every metric is computed on aggregated tables (per customer, per product,
per product and day, per category and month) and attached back to the order
rows with one join per key, instead of a window per metric over the order
rows.  Windows with no PARTITION BY (global ranks and quartiles) are replaced
by distributed prefix sums over the aggregated tables, and the per-customer
sequence metrics (order number, previous and next dates, running sums) use a
range-partitioned sequence window so a very busy customer is split over
several tasks.

Conventions, per metric family:
* "join" metrics (lifetime value and order count per row, product revenue
  per row, category monthly revenue per row) are NULL for rows whose key is
  NULL, as a lookup by key never matches NULL;
* "window" metrics (averages, first and last dates, sequences, recency,
  return rate, rolling revenue) treat NULL as one customer or product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.functions.hashing import compact_text, full_text, hash_key
from vaultmart.functions.labels import order_value_tier, product_performance_tier, rfm_segment
from vaultmart.functions.numeric import exact_ratio_pct
from vaultmart.operators.dedup import latest_per_key
from vaultmart.operators.ranking import grouped_rank, ntile_from_position, prefix_sums
from vaultmart.operators.sequence import sequence_metrics, sequence_metrics_in_place
from vaultmart.session import stored

def order_sequence() -> list[Column]:
    """A customer's orders in date order (NULL dates last), then by order id."""
    return [F.col("order_date").asc_nulls_last(), F.col("order_id").asc_nulls_last()]


def _null_if_key_null(key: str, value: Column) -> Column:
    return F.when(F.col(key).isNull(), F.lit(None)).otherwise(value)


def _gk(*cols: str) -> Column:
    """Join key in which NULL equals NULL (struct equality)."""
    return F.struct(*[F.col(c) for c in cols])


# ------------------------------------------------------------ aggregates


def customer_lifetime_value(ob: DataFrame) -> DataFrame:
    """Revenue and order count per customer; NULL customers form one row; every status counts."""
    return ob.groupBy("customer_id").agg(
        F.sum("total_amount").alias("customer_lifetime_value"),
        F.count(F.lit(1)).alias("customer_total_orders"),
    )


def product_revenue(ob: DataFrame) -> DataFrame:
    return ob.groupBy("product_id").agg(F.sum("total_amount").alias("product_revenue"))


def category_monthly_revenue(ob: DataFrame) -> DataFrame:
    return ob.groupBy("category", "order_year", "order_month").agg(
        F.sum("total_amount").alias("category_monthly_revenue")
    )


def category_mom_growth(cmr: DataFrame) -> DataFrame:
    """Revenue of the category's previous month with sales, and the change in percent.

    The table has one row per category and month, so the window per category
    is small whatever the order volume.
    """
    w = Window.partitionBy("category").orderBy(F.col("order_year").asc_nulls_last(), F.col("order_month").asc_nulls_last())
    prev = F.lag("category_monthly_revenue").over(w)
    out = cmr.select("category", "order_year", "order_month", "category_monthly_revenue", prev.alias("prev_month_revenue"))
    growth = exact_ratio_pct(F.col("category_monthly_revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue"))
    return out.withColumn("mom_growth_pct", growth)


# ----------------------------------------------------------- per customer


def customer_table(ob: DataFrame) -> DataFrame:
    """One row per customer (NULL included) with every customer-level metric.

    customer_lifetime_value and customer_total_orders are NULL for the NULL
    customer (lookups never match NULL); average, first and last order date and
    recency treat NULL as one customer.  revenue rank is the dense rank of the
    lifetime value, highest first, NULL above all.  __f_start / __m_start are
    the number of order rows of customers that come before this one when rows
    are ordered by order count / lifetime value (ascending, NULL last), then
    customer id (NULL last); __n_rows is the total row count.
    """
    return _ranked_customers(_customer_sums(ob, "customer_id"), ob).drop("__n")


def _customer_sums(orders: DataFrame, key: str) -> DataFrame:
    return orders.groupBy(key).agg(
        F.sum("total_amount").alias("__clv"),
        F.count(F.lit(1)).alias("__n"),
        F.avg("total_amount").alias("customer_avg_order_value"),
        F.min("order_date").alias("customer_first_order_date"),
        F.max("order_date").alias("customer_last_order_date"),
    )


def _ranked_customers(agg: DataFrame, orders: DataFrame) -> DataFrame:
    """``_customer_sums`` with a customer_id, completed to the columns of ``customer_table`` and __n; further columns stay."""
    newest = orders.agg(F.max("order_date")).scalar()
    n_rows = orders.agg(F.count(F.lit(1))).scalar()
    cust = agg.select(
        "*",
        _null_if_key_null("customer_id", F.col("__clv")).alias("customer_lifetime_value"),
        _null_if_key_null("customer_id", F.col("__n")).alias("customer_total_orders"),
        F.datediff(newest, F.col("customer_last_order_date")).alias("customer_recency_days"),
        n_rows.alias("__n_rows"),
    )
    # one row per customer, read by the rank and both quartile passes: written once
    cust = stored(cust)
    # dense rank over the distinct lifetime values
    values = cust.select(F.col("customer_lifetime_value").alias("v")).distinct()
    ranked = grouped_rank(values, [], "v", None, descending=True, nulls_first=True, out="customer_revenue_rank")
    cust = cust.join(ranked.select(F.struct("v").alias("__gv"), "customer_revenue_rank"),
                     F.struct(F.col("customer_lifetime_value").alias("v")) == F.col("__gv"), "left").drop("__gv")
    # starting row offsets for the two quartile orders
    order_f = [F.col("customer_total_orders").asc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    order_m = [F.col("customer_lifetime_value").asc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    f_start = prefix_sums(cust.select("customer_id", "customer_total_orders", "__n"), order_f, {"__f_start": F.col("__n")})
    m_start = prefix_sums(cust.select("customer_id", "customer_lifetime_value", "__n"), order_m, {"__m_start": F.col("__n")})
    cust = cust.join(f_start.select(_gk("customer_id").alias("__g1"), "__f_start"), _gk("customer_id") == F.col("__g1"), "left")
    cust = cust.join(m_start.select(_gk("customer_id").alias("__g2"), "__m_start"), _gk("customer_id") == F.col("__g2"), "left")
    return stored(cust.drop("__g1", "__g2", "__clv"))


def customer_sequences(ob: DataFrame, with_customer_table: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """order_id, customer_id and the customer's sequence metrics per order (optionally, customer-level metrics too).

    Only the columns that these need and those named in ``keep`` are carried along.  Adds customer_order_sequence, days_since_last_order, next_order_date,
    customer_running_revenue and customer_running_return_count.
    """
    needed = ["order_date", "total_amount", "is_returned"]
    seq = sequence_metrics(
        ob.select("order_id", "customer_id", *needed, *[c for c in keep if c not in needed]),
        "customer_id",
        order_sequence(),
        running={
            "customer_running_revenue": F.col("total_amount"),
            "customer_running_return_count": F.col("is_returned").cast("bigint"),
        },
        previous={"__prev_date": F.col("order_date")},
        following={"next_order_date": F.col("order_date")},
        seq_col="customer_order_sequence",
        key_table=customer_table(ob) if with_customer_table else None,
    )
    return seq.withColumn("days_since_last_order", F.datediff(F.col("order_date"), F.col("__prev_date"))).drop(
        "__prev_date", *[c for c in needed if c not in keep])


def rfm_quartiles(rows: DataFrame) -> DataFrame:
    """Frequency and monetary quartiles from the customer offsets and the row's sequence number."""
    total = F.col("__n_rows")
    return rows.withColumns({
        "customer_frequency_quartile": ntile_from_position(F.col("__f_start") + F.col("customer_order_sequence"), total),
        "customer_monetary_quartile": ntile_from_position(F.col("__m_start") + F.col("customer_order_sequence"), total),
    })


def with_customer_metrics(ob: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """order_id, customer_id, every customer metric, quartiles and the RFM segment per order, and the columns of ``keep``."""
    rows = rfm_quartiles(customer_sequences(ob, with_customer_table=True, keep=keep))
    return rows.withColumn(
        "customer_segment",
        rfm_segment(F.col("customer_recency_days"), F.col("customer_frequency_quartile"), F.col("customer_monetary_quartile")),
    )


# ------------------------------------------------------------ per product


def product_table(ob: DataFrame, inventory_latest_df: DataFrame | None = None) -> DataFrame:
    """One row per product (NULL included) with every product-level metric.

    product_revenue is NULL for the NULL product (lookups never match NULL);
    the return rate treats NULL as one product.  Ranks run over order rows:
    product_rank_in_category is 1 + the order rows of the category with a
    strictly higher product revenue; the category share divides by the sum of
    product revenue over the category's order rows.
    """
    agg = ob.groupBy("product_id").agg(
        F.sum("total_amount").alias("__rev"),
        F.count(F.lit(1)).alias("__n"),
        F.sum("is_returned").alias("__ret"),
        F.max("category").alias("__cat"),
        F.max("product_sk").alias("__psk"),
    )
    return _ranked_products(agg, inventory_latest_df)


def _ranked_products(agg: DataFrame, inventory_latest_df: DataFrame | None) -> DataFrame:
    """Revenue, order rows and returned ones per product, completed to the columns of ``product_table``; further columns stay."""
    prod = agg.select(
        *[c for c in agg.columns if c not in ("__rev", "__ret")],
        _null_if_key_null("product_id", F.col("__rev")).alias("product_revenue"),
        exact_ratio_pct(F.col("__ret"), F.col("__n")).alias("product_return_rate_pct"),
    )
    # one row per product, read by both rank passes and the share: written once
    prod = stored(prod)
    values = prod.select(F.col("product_revenue").alias("v")).distinct()
    ranked = grouped_rank(values, [], "v", None, descending=True, nulls_first=True, out="product_revenue_rank")
    prod = prod.join(ranked.select(F.struct("v").alias("__gv"), "product_revenue_rank"),
                     F.struct(F.col("product_revenue").alias("v")) == F.col("__gv"), "left").drop("__gv")
    by_value = prod.groupBy("__cat", "product_revenue").agg(F.sum("__n").alias("__w"))
    in_cat = grouped_rank(by_value, ["__cat"], "product_revenue", "__w", descending=True, nulls_first=True,
                          out="product_rank_in_category")
    prod = prod.join(
        in_cat.select(_gk("__cat", "product_revenue").alias("__gcv"), "product_rank_in_category"),
        _gk("__cat", "product_revenue") == F.col("__gcv"), "left",
    ).drop("__gcv")
    denom = prod.groupBy("__cat").agg(F.sum(F.col("__n") * F.col("product_revenue")).alias("__cat_total"))
    prod = prod.join(denom.select(_gk("__cat").alias("__gc"), "__cat_total"), _gk("__cat") == F.col("__gc"), "left")
    prod = prod.withColumn("product_category_revenue_share_pct", exact_ratio_pct(F.col("product_revenue"), F.col("__cat_total")))
    prod = prod.withColumn("product_performance_tier", product_performance_tier(F.col("product_rank_in_category")))
    if inventory_latest_df is not None:
        inv = inventory_latest_df.select(
            F.col("product_sk").alias("__isk"), "latest_stock_level", "primary_warehouse",
            "is_out_of_stock", "is_low_stock",
        )
        prod = prod.join(inv, F.col("__psk") == F.col("__isk"), "left").drop("__isk")
    return stored(prod.drop("__gc", "__cat_total", "__n", "__cat", "__psk"))


def product_day_table(ob: DataFrame) -> DataFrame:
    """One row per (product, order date) with the product's revenue over the 31 days ending that day.

    Orders are summed per product and day first, so the rolling window runs
    over at most one row per day of a product however many orders it has.
    Rows with a NULL date sum over the product's NULL-dated orders.
    """
    daily = ob.groupBy("product_id", "order_date").agg(
        F.sum("total_amount").alias("__day_sum"),
        F.max("category").alias("__cat"),
        F.max("order_year").alias("__year"),
        F.max("order_month").alias("__month"),
    )
    w = Window.partitionBy(_gk("product_id")).orderBy(F.unix_date(F.col("order_date")).asc_nulls_last()).rangeBetween(-30, 0)
    rolling = F.when(F.col("order_date").isNull(), F.col("__day_sum")).otherwise(F.sum("__day_sum").over(w))
    return daily.withColumn("product_30d_rolling_revenue", rolling)


def with_product_metrics(rows: DataFrame, ob: DataFrame, inventory_latest_df: DataFrame | None = None,
                         include_category_month: bool = True) -> DataFrame:
    """Attach product, rolling and category-month metrics to order rows in a single join.

    The product table and the category-month table are joined to the (product,
    day) table first; all three are far smaller than the order rows.
    """
    day = product_day_table(ob)
    prod = product_table(ob, inventory_latest_df)
    pcols = [c for c in prod.columns if c != "product_id"]
    day = day.join(prod.select(_gk("product_id").alias("__gp"), *pcols), _gk("product_id") == F.col("__gp"), "left").drop("__gp")
    extra = ["product_30d_rolling_revenue", *pcols]
    if include_category_month:
        growth = category_mom_growth(category_monthly_revenue(ob)).select(
            F.col("category").alias("__c2"), F.col("order_year").alias("__y2"), F.col("order_month").alias("__m2"),
            "category_monthly_revenue",
            F.col("prev_month_revenue").alias("category_prev_month_revenue"),
            F.col("mom_growth_pct").alias("category_mom_revenue_growth_pct"),
        )
        cond = (F.col("__cat") == F.col("__c2")) & (F.col("__year") == F.col("__y2")) & (F.col("__month") == F.col("__m2"))
        day = day.join(growth, cond, "left")
        extra += ["category_monthly_revenue", "category_prev_month_revenue", "category_mom_revenue_growth_pct"]
    day = day.select(_gk("product_id", "order_date").alias("__gpd"), *extra)
    return rows.join(day, _gk("product_id", "order_date") == F.col("__gpd"), "left").drop("__gpd")


# --------------------------------------------------------------- inventory


def inventory_latest(fact_inv: DataFrame) -> DataFrame:
    """Each product's newest snapshot (NULL date counts as newest, ties to the greater snapshot id)."""
    latest = latest_per_key(
        fact_inv, ["product_sk"],
        [F.col("snapshot_date").isNull().desc(), F.col("snapshot_date").desc(), F.col("snapshot_id").desc_nulls_last()],
    )
    return latest.select(
        "product_sk", "snapshot_id",
        F.col("stock_level").alias("latest_stock_level"),
        F.col("warehouse_location").alias("primary_warehouse"),
        "is_out_of_stock", "is_low_stock",
    )


# ----------------------------------------------------------- entity grain


def customer_segments_entity(ob: DataFrame) -> DataFrame:
    """One segment per customer, with quartiles over customers rather than order rows."""
    agg = ob.groupBy("customer_id").agg(
        F.sum("total_amount").alias("customer_lifetime_value"),
        F.count(F.lit(1)).alias("customer_total_orders"),
        F.max("order_date").alias("__last"),
    )
    newest = ob.agg(F.max("order_date")).scalar()
    n_customers = agg.agg(F.count(F.lit(1))).scalar()
    cust = agg.select("*", F.datediff(newest, F.col("__last")).alias("customer_recency_days"))
    for metric, out in (("customer_total_orders", "customer_frequency_quartile"),
                        ("customer_lifetime_value", "customer_monetary_quartile")):
        order = [F.col(metric).asc_nulls_last(), F.col("customer_id").asc_nulls_last()]
        pos = prefix_sums(cust.select("customer_id", metric), order, {"__before": F.lit(1)})
        pos = pos.select(_gk("customer_id").alias("__g"), ntile_from_position(F.col("__before") + 1, n_customers).alias(out))
        cust = cust.join(pos, _gk("customer_id") == F.col("__g"), "left").drop("__g")
    seg = rfm_segment(F.col("customer_recency_days"), F.col("customer_frequency_quartile"), F.col("customer_monetary_quartile"))
    return cust.select(
        "customer_id", "customer_total_orders", "customer_lifetime_value", "customer_recency_days",
        "customer_frequency_quartile", "customer_monetary_quartile", seg.alias("customer_segment"),
    )


def product_leaderboard_entity(ob: DataFrame) -> DataFrame:
    """One row per product: revenue, rank among the category's products, true share and tier."""
    prod = ob.groupBy("product_id").agg(
        F.sum("total_amount").alias("product_revenue"), F.max("category").alias("category")
    )
    by_value = prod.groupBy("category", "product_revenue").agg(F.count(F.lit(1)).alias("__w"))
    ranked = grouped_rank(by_value, ["category"], "product_revenue", "__w", descending=True, nulls_first=True,
                          out="rank_in_category")
    prod = prod.join(ranked.select(_gk("category", "product_revenue").alias("__g"), "rank_in_category"),
                     _gk("category", "product_revenue") == F.col("__g"), "left").drop("__g")
    totals = prod.groupBy("category").agg(F.sum("product_revenue").alias("__total"))
    prod = prod.join(totals.select(_gk("category").alias("__gc"), "__total"), _gk("category") == F.col("__gc"), "left")
    return prod.select(
        "product_id", "category", "product_revenue", "rank_in_category",
        exact_ratio_pct(F.col("product_revenue"), F.col("__total")).alias("category_share_pct"),
        product_performance_tier(F.col("rank_in_category")).alias("performance_tier"),
    )


# -------------------------------------------------------------- wide table

OBT_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "status", "total_amount", "unit_price", "is_returned",
    "return_date", "return_reason", "refund_amount",
    "first_name", "last_name", "email", "city", "state", "country", "product_name", "brand", "category",
    "product_rating", "order_year", "order_month", "order_month_name", "order_quarter", "order_day_name",
    "is_weekend_order", "latest_stock_level", "primary_warehouse", "is_out_of_stock", "is_low_stock",
    "customer_lifetime_value", "customer_total_orders", "customer_avg_order_value", "customer_order_sequence",
    "days_since_last_order", "next_order_date", "customer_first_order_date", "customer_last_order_date",
    "customer_revenue_rank", "customer_running_revenue", "customer_running_return_count", "customer_recency_days",
    "customer_frequency_quartile", "customer_monetary_quartile",
    "product_revenue_rank", "product_rank_in_category", "product_category_revenue_share_pct",
    "product_30d_rolling_revenue", "product_return_rate_pct", "category_monthly_revenue",
    "category_prev_month_revenue", "category_mom_revenue_growth_pct", "customer_segment", "order_value_tier",
    "product_performance_tier",
]


#: Customers with more orders than this are sequenced in several tasks.
BUSY_CUSTOMER_ORDERS = 500_000
CUSTOMER_COLUMNS = ["first_name", "last_name", "email", "city", "state", "country"]
PRODUCT_COLUMNS = ["product_name", "brand", "category", "unit_price", "product_rating"]


def obt_orders(ob: DataFrame, stg_returns: DataFrame, fact_inv: DataFrame) -> DataFrame:
    """The wide order table from the flattened order base; see ``wide_orders``."""
    fact = ob.select(
        "order_id", "order_date", "status", "total_amount", "is_returned", hash_key("customer_id").alias("customer_sk"),
        hash_key("product_id").alias("product_sk"), F.when(F.col("order_year").isNotNull(), F.col("order_date")).alias("date_key"))
    first = lambda key, columns: ob.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.first(c).alias(c) for c in columns])
    customers = first("customer_id", CUSTOMER_COLUMNS).withColumn("customer_hk", hash_key("customer_id"))
    products = first("product_id", PRODUCT_COLUMNS).withColumn("product_hk", hash_key("product_id"))
    products = products.withColumnsRenamed({"unit_price": "price", "product_rating": "rating"})
    return wide_orders(fact, customers, products, stg_returns, fact_inv)


def _hash_bytes(sk: str) -> Column:
    """A hash key as its 16 bytes, half of its text; none for NULL, which makes rows without a key one group."""
    return F.unhex(F.coalesce(sk, F.lit("")))


def product_days(orders: DataFrame) -> DataFrame:
    """Per __pk: revenue, order rows, returned ones, revenue of undated orders, and the revenue of each sold day (days)
    and of the 31 days that end on it (rolling)."""
    daily = orders.groupBy("__pk", "order_date").agg(
        F.sum("total_amount").alias("sum"), F.count(F.lit(1)).alias("n"), F.sum("is_returned").alias("ret"))
    w = Window.partitionBy("__pk").orderBy(F.unix_date(F.col("order_date")).asc_nulls_last()).rangeBetween(-30, 0)
    dated = F.col("order_date").isNotNull()
    by_day = lambda c: F.map_from_entries(F.collect_list(F.when(dated, F.struct("order_date", c))))
    return daily.withColumn("last31", F.sum("sum").over(w)).groupBy("__pk").agg(
        F.sum("sum").cast("decimal(20,2)").alias("__rev"), F.sum("n").alias("__n"), F.sum("ret").alias("__ret"),
        F.max(F.when(~dated, F.col("sum"))).alias("undated"), by_day("sum").alias("days"), by_day("last31").alias("rolling"))


def wide_orders(fact: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame, stg_returns: DataFrame, fact_inv: DataFrame) -> DataFrame:
    """The wide order table: one row per order, 56 columns.

    Return details come from the order's latest return (by date, then id), so
    an order with several returns still gives one row.  ``fact`` holds keys of
    the two dimensions.  Its rows move twice: by product, then by customer, to
    be sequenced there.  What is known of a product or customer waits in one
    row for them, so the names of customers never move with orders.
    """
    from vaultmart.plans.marts import dim_date, latest_return_per_order

    orders = fact.select(compact_text("order_id").alias("order_id"), "order_date", "status", "total_amount", "is_returned", "date_key",
                         _hash_bytes("customer_sk").alias("__ck"), _hash_bytes("product_sk").alias("__pk"))
    # products: one row each, with a value for every day on which they were sold
    days = stored(product_days(orders))
    about = dim_prod.select(
        _hash_bytes("product_hk").alias("__pk"), "product_id", F.col("category").alias("__cat"), F.col("product_hk").alias("__psk"), "product_name",
        "brand", "category", F.col("price").alias("unit_price"), F.col("rating").alias("product_rating"))
    prod = _ranked_products(days.select("__pk", "__rev", "__n", "__ret").join(about, "__pk", "left"), inventory_latest(fact_inv))
    months = days.select("__pk", F.explode("days").alias("day", "total_amount")).join(prod.select("__pk", "category"), "__pk")
    in_calendar = F.broadcast(dim_date(fact.sparkSession).select("date_key", F.col("year").alias("order_year"), F.col("month").alias("order_month")))
    months = months.join(in_calendar, F.col("day") == F.col("date_key"), "left").select("category", "order_year", "order_month", "total_amount")
    monthly = category_monthly_revenue(months).withColumn("category_monthly_revenue", F.col("category_monthly_revenue").cast("decimal(20,2)"))
    growth = stored(category_mom_growth(monthly).select(
        F.col("category").alias("__c2"), F.col("order_year").alias("__y2"), F.col("order_month").alias("__m2"), "category_monthly_revenue",
        F.col("prev_month_revenue").alias("category_prev_month_revenue"), F.col("mom_growth_pct").alias("category_mom_revenue_growth_pct")))
    # customers: one row each
    names = dim_cust.select(_hash_bytes("customer_hk").alias("__ck"), "customer_id", *CUSTOMER_COLUMNS)
    cust = _ranked_customers(_customer_sums(orders, "__ck").join(names, "__ck", "left"), orders)

    # only orders with a return look for its details
    ret = latest_return_per_order(stg_returns.withColumn("order_id", compact_text("order_id"))).select("order_id", "return_date", "return_reason", "refund_amount")
    returned = F.coalesce(F.col("is_returned") == 1, F.lit(False))
    rows = orders.where(returned).join(ret, "order_id", "left").unionByName(orders.where(~returned), allowMissingColumns=True)

    # one written table, so that Spark may split the rows of a product that sells most
    sold = stored(prod.join(days.select("__pk", "undated", "rolling"), "__pk"))
    last31 = F.when(F.col("order_date").isNull(), F.col("undated")).otherwise(F.try_element_at("rolling", F.col("order_date")))
    rows = rows.join(sold, "__pk", "left").withColumn("product_30d_rolling_revenue", last31).drop("undated", "rolling", "__pk")
    month = (F.col("category") == F.col("__c2")) & (F.year("date_key") == F.col("__y2")) & (F.month("date_key") == F.col("__m2"))
    rows = rows.join(growth, month, "left").drop("__c2", "__y2", "__m2")

    metrics = {
        "running": {"customer_running_revenue": F.col("total_amount"), "customer_running_return_count": F.col("is_returned").cast("bigint")},
        "previous": {"__prev_date": F.col("order_date")}, "following": {"next_order_date": F.col("order_date")}, "seq_col": "customer_order_sequence",
    }
    # moved with compact ids, ordered by their text
    gathered = lambda rows: rows.repartition("__ck").withColumn("order_id", full_text("order_id"))
    busy = cust.where(F.col("__n") > BUSY_CUSTOMER_ORDERS).select("__ck")
    if busy.isEmpty():
        rows = sequence_metrics_in_place(gathered(rows), "__ck", order_sequence(), **metrics)
    else:  # few customers can have so many orders
        busy = F.broadcast(busy)
        rows = sequence_metrics_in_place(gathered(rows.join(busy, "__ck", "left_anti")), "__ck", order_sequence(), **metrics).unionByName(
            sequence_metrics(rows.join(busy, "__ck", "left_semi").withColumn("order_id", full_text("order_id")), "__ck", order_sequence(), **metrics))
    rows = rfm_quartiles(rows.join(cust, "__ck", "left"))
    calendar = F.broadcast(dim_date(fact.sparkSession).select(
        "date_key", F.col("year").alias("order_year"), F.col("month").alias("order_month"), F.col("month_name").alias("order_month_name"),
        F.col("quarter").alias("order_quarter"), F.col("day_name").alias("order_day_name"), F.col("is_weekend").alias("is_weekend_order")))
    return rows.join(calendar, "date_key", "left").withColumns({
        "customer_running_revenue": F.col("customer_running_revenue").cast("decimal(31,2)"),
        "days_since_last_order": F.datediff("order_date", "__prev_date"),
        "customer_segment": rfm_segment(F.col("customer_recency_days"), F.col("customer_frequency_quartile"), F.col("customer_monetary_quartile")),
        "order_value_tier": order_value_tier(F.col("total_amount")),
    }).select(*OBT_COLUMNS)


# ----------------------------------------------------- reference SQL (DuckDB)
# Naive-window statements of each metric over the ``orders_base`` CTE of
# ``marts.MARTS_CTES_SQL``: global windows, windows per customer, product and
# category, exactly as the metric is defined.  Used to test the distributed
# rewrites above.  PCT(a, b) is 100 * a / b rounded half up to 2 places from the
# exact quotient, computed in integer cents.


def pct_sql(a: str, b: str, places: int = 2, factor: int = 100) -> str:
    """DuckDB expression: factor * a / b rounded half away from zero to ``places`` decimals, NULL if b is 0/NULL."""
    ua, ub = f"CAST(ROUND(({a}) * 100) AS HUGEINT)", f"CAST(ROUND(({b}) * 100) AS HUGEINT)"
    m = 2 * factor * 10**places
    return (
        f"CASE WHEN ({a}) IS NULL OR ({b}) IS NULL OR ({b}) = 0 THEN NULL ELSE "
        f"sign({ua}) * sign({ub}) * (({m} * abs({ua}) + abs({ub})) // (2 * abs({ub}))) / {float(10**places)} END"
    )


CUSTOMER_ORDER = "PARTITION BY customer_id ORDER BY order_date ASC NULLS LAST, order_id ASC NULLS LAST"

CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT customer_id, sum(total_amount) AS customer_lifetime_value, count(*) AS customer_total_orders
FROM orders_base GROUP BY customer_id"""
PRODUCT_REVENUE_SQL = "SELECT product_id, sum(total_amount) AS product_revenue FROM orders_base GROUP BY product_id"
CATEGORY_MONTHLY_REVENUE_SQL = """
SELECT category, order_year, order_month, sum(total_amount) AS category_monthly_revenue
FROM orders_base GROUP BY category, order_year, order_month"""
CATEGORY_MOM_GROWTH_SQL = f"""
SELECT category, order_year, order_month, category_monthly_revenue, prev_month_revenue,
  {pct_sql('category_monthly_revenue - prev_month_revenue', 'prev_month_revenue')} AS mom_growth_pct
FROM (SELECT *, lag(category_monthly_revenue) OVER (PARTITION BY category ORDER BY order_year ASC NULLS LAST,
        order_month ASC NULLS LAST) AS prev_month_revenue
      FROM ({CATEGORY_MONTHLY_REVENUE_SQL}))"""
CUSTOMER_AVG_ORDER_VALUE_SQL = """
SELECT order_id, customer_id,
  CASE WHEN n = 0 THEN NULL ELSE CAST(sign(s) * ((20000 * abs(s) + n) // (2 * n)) / 1000000.0 AS DECIMAL(14,6)) END
    AS customer_avg_order_value
FROM (SELECT order_id, customer_id,
        CAST(ROUND(sum(total_amount) OVER (PARTITION BY customer_id) * 100) AS HUGEINT) AS s,
        count(total_amount) OVER (PARTITION BY customer_id) AS n
      FROM orders_base)"""
CUSTOMER_FIRST_LAST_ORDER_SQL = """
SELECT order_id, customer_id, min(order_date) OVER (PARTITION BY customer_id) AS customer_first_order_date,
  max(order_date) OVER (PARTITION BY customer_id) AS customer_last_order_date
FROM orders_base"""
CUSTOMER_RECENCY_SQL = """
SELECT order_id, customer_id,
  CAST((SELECT max(order_date) FROM orders_base) - max(order_date) OVER (PARTITION BY customer_id) AS INTEGER)
    AS customer_recency_days
FROM orders_base"""
CUSTOMER_ORDER_SEQUENCE_SQL = f"""
SELECT order_id, customer_id, CAST(row_number() OVER ({CUSTOMER_ORDER}) AS INTEGER) AS customer_order_sequence
FROM orders_base"""
DAYS_SINCE_LAST_ORDER_SQL = f"""
SELECT order_id, customer_id, CAST(order_date - lag(order_date) OVER ({CUSTOMER_ORDER}) AS INTEGER)
  AS days_since_last_order
FROM orders_base"""
NEXT_ORDER_DATE_SQL = f"""
SELECT order_id, customer_id, lead(order_date) OVER ({CUSTOMER_ORDER}) AS next_order_date FROM orders_base"""
CUSTOMER_RUNNING_REVENUE_SQL = f"""
SELECT order_id, customer_id,
  sum(total_amount) OVER ({CUSTOMER_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS customer_running_revenue
FROM orders_base"""
CUSTOMER_RUNNING_RETURNS_SQL = f"""
SELECT order_id, customer_id,
  CAST(sum(is_returned) OVER ({CUSTOMER_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS customer_running_return_count
FROM orders_base"""
CUSTOMER_REVENUE_RANK_SQL = """
SELECT o.order_id, o.customer_id,
  CAST(dense_rank() OVER (ORDER BY c.customer_lifetime_value DESC NULLS FIRST) AS INTEGER) AS customer_revenue_rank
FROM orders_base o LEFT JOIN (SELECT customer_id, sum(total_amount) AS customer_lifetime_value
                              FROM orders_base GROUP BY customer_id) c ON o.customer_id = c.customer_id"""
PRODUCT_REVENUE_RANK_SQL = """
SELECT o.order_id, o.product_id,
  CAST(dense_rank() OVER (ORDER BY p.product_revenue DESC NULLS FIRST) AS INTEGER) AS product_revenue_rank
FROM orders_base o LEFT JOIN (SELECT product_id, sum(total_amount) AS product_revenue
                              FROM orders_base GROUP BY product_id) p ON o.product_id = p.product_id"""
PRODUCT_RANK_IN_CATEGORY_SQL = """
SELECT o.order_id, o.product_id,
  CAST(rank() OVER (PARTITION BY o.category ORDER BY p.product_revenue DESC NULLS FIRST) AS INTEGER)
    AS product_rank_in_category
FROM orders_base o LEFT JOIN (SELECT product_id, sum(total_amount) AS product_revenue
                              FROM orders_base GROUP BY product_id) p ON o.product_id = p.product_id"""
PRODUCT_CATEGORY_SHARE_SQL = f"""
SELECT order_id, product_id, {pct_sql('v', 's')} AS product_category_share_pct
FROM (SELECT o.order_id, o.product_id, p.product_revenue AS v,
        sum(p.product_revenue) OVER (PARTITION BY o.category) AS s
      FROM orders_base o LEFT JOIN (SELECT product_id, sum(total_amount) AS product_revenue
                                    FROM orders_base GROUP BY product_id) p ON o.product_id = p.product_id)"""
PRODUCT_RETURN_RATE_SQL = f"""
SELECT order_id, product_id, {pct_sql('r', 'n')} AS product_return_rate_pct
FROM (SELECT order_id, product_id, sum(is_returned) OVER (PARTITION BY product_id) AS r,
        count(*) OVER (PARTITION BY product_id) AS n FROM orders_base)"""
PRODUCT_30D_ROLLING_REVENUE_SQL = """
SELECT order_id, product_id,
  sum(total_amount) OVER (PARTITION BY product_id ORDER BY order_date
                          RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS product_30d_rolling_revenue
FROM orders_base"""
RFM_QUARTILES_SQL = """
SELECT o.order_id, o.customer_id,
  CAST(ntile(4) OVER (ORDER BY c.n ASC NULLS LAST, o.customer_id ASC NULLS LAST, o.order_date ASC NULLS LAST,
                      o.order_id ASC) AS INTEGER) AS customer_frequency_quartile,
  CAST(ntile(4) OVER (ORDER BY c.v ASC NULLS LAST, o.customer_id ASC NULLS LAST, o.order_date ASC NULLS LAST,
                      o.order_id ASC) AS INTEGER) AS customer_monetary_quartile
FROM orders_base o LEFT JOIN (SELECT customer_id, count(*) AS n, sum(total_amount) AS v
                              FROM orders_base GROUP BY customer_id) c ON o.customer_id = c.customer_id"""
ORDER_VALUE_TIER_SQL = """
SELECT order_id, customer_id,
  CASE WHEN total_amount >= 400 THEN 'High Value' WHEN total_amount >= 150 THEN 'Mid Value' ELSE 'Low Value' END
    AS order_value_tier
FROM orders_base"""
RFM_SEGMENT_SQL = f"""
SELECT q.order_id, q.customer_id,
  CASE WHEN q.customer_monetary_quartile = 4 AND q.customer_frequency_quartile = 4 THEN 'Champions'
       WHEN q.customer_monetary_quartile >= 3 AND q.customer_frequency_quartile >= 3 THEN 'Loyal Customers'
       WHEN r.customer_recency_days <= 30 THEN 'Recent Customers'
       WHEN q.customer_monetary_quartile = 4 THEN 'Big Spenders'
       WHEN r.customer_recency_days > 180 THEN 'At Risk'
       ELSE 'Occasional Buyers' END AS customer_segment
FROM ({RFM_QUARTILES_SQL}) q JOIN ({CUSTOMER_RECENCY_SQL}) r ON q.order_id = r.order_id"""
PRODUCT_PERFORMANCE_TIER_SQL = f"""
SELECT order_id, product_id,
  CASE WHEN product_rank_in_category = 1 THEN 'Category Leader' WHEN product_rank_in_category <= 3 THEN 'Top 3'
       WHEN product_rank_in_category <= 10 THEN 'Top 10' ELSE 'Standard' END AS product_performance_tier
FROM ({PRODUCT_RANK_IN_CATEGORY_SQL})"""
INVENTORY_LATEST_SQL = """
SELECT product_sk, snapshot_id, stock_level AS latest_stock_level, warehouse_location AS primary_warehouse,
  is_out_of_stock, is_low_stock
FROM (SELECT *, row_number() OVER (PARTITION BY product_sk ORDER BY snapshot_date DESC NULLS FIRST,
                                   snapshot_id DESC) AS rn FROM fact_inventory) WHERE rn = 1"""
CUSTOMER_SEGMENTS_ENTITY_SQL = """
SELECT customer_id, customer_total_orders, customer_lifetime_value, customer_recency_days,
  CAST(fq AS INTEGER) AS customer_frequency_quartile, CAST(mq AS INTEGER) AS customer_monetary_quartile,
  CASE WHEN mq = 4 AND fq = 4 THEN 'Champions' WHEN mq >= 3 AND fq >= 3 THEN 'Loyal Customers'
       WHEN customer_recency_days <= 30 THEN 'Recent Customers' WHEN mq = 4 THEN 'Big Spenders'
       WHEN customer_recency_days > 180 THEN 'At Risk' ELSE 'Occasional Buyers' END AS customer_segment
FROM (SELECT *, ntile(4) OVER (ORDER BY customer_total_orders ASC NULLS LAST, customer_id ASC NULLS LAST) AS fq,
        ntile(4) OVER (ORDER BY customer_lifetime_value ASC NULLS LAST, customer_id ASC NULLS LAST) AS mq
      FROM (SELECT customer_id, count(*) AS customer_total_orders, sum(total_amount) AS customer_lifetime_value,
              CAST((SELECT max(order_date) FROM orders_base) - max(order_date) AS INTEGER) AS customer_recency_days
            FROM orders_base GROUP BY customer_id))"""
PRODUCT_LEADERBOARD_ENTITY_SQL = f"""
SELECT product_id, category, product_revenue,
  CAST(rank() OVER (PARTITION BY category ORDER BY product_revenue DESC NULLS FIRST) AS INTEGER) AS rank_in_category,
  {pct_sql('product_revenue', 'sum(product_revenue) OVER (PARTITION BY category)')} AS category_share_pct,
  CASE WHEN rank() OVER (PARTITION BY category ORDER BY product_revenue DESC NULLS FIRST) = 1 THEN 'Category Leader'
       WHEN rank() OVER (PARTITION BY category ORDER BY product_revenue DESC NULLS FIRST) <= 3 THEN 'Top 3'
       WHEN rank() OVER (PARTITION BY category ORDER BY product_revenue DESC NULLS FIRST) <= 10 THEN 'Top 10'
       ELSE 'Standard' END AS performance_tier
FROM (SELECT product_id, max(category) AS category, sum(total_amount) AS product_revenue
      FROM orders_base GROUP BY product_id)"""
