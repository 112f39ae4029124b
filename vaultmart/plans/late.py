"""Records that arrived after a night's run had started: merging them and what they change.

A late record joins its feed's raw log with its arrival time unchanged, so the
next run stages it as if it had always been there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.functions.calendar import BatchCalendar
from vaultmart.functions.json_fields import FieldSpec, extract_fields
from vaultmart.plans import staging

# feed name of a late record -> its staging feed and the payload field with its id
LATE_FEEDS = {
    "customers": (staging.CUSTOMERS, FieldSpec("customer_id", ("id",), "integer")),
    "products": (staging.PRODUCTS, FieldSpec("product_id", ("id",), "integer")),
    "orders": (staging.ORDERS, FieldSpec("order_id", ("order_id",))),
    "returns": (staging.RETURNS, FieldSpec("return_id", ("return_id",))),
    "inventory": (staging.INVENTORY, FieldSpec("snapshot_id", ("snapshot_id",))),
}


def late_rows(late: DataFrame, name: str) -> DataFrame:
    """The late records of one feed as rows of its raw table."""
    feed, key = LATE_FEEDS[name]
    rows = extract_fields(late.where(F.col("feed") == name), "raw_data", [key], keep=["raw_data", "ingested_at"])
    return rows.select(feed.raw_id, "raw_data", "ingested_at")


def append_late(late: DataFrame, raw_root: str) -> dict[str, DataFrame]:
    """Append the late records to the raw tables below ``raw_root``; return what stands there, by feed."""
    out = {}
    for name, (feed, _) in LATE_FEEDS.items():
        path = f"{raw_root.rstrip('/')}/{feed.raw_table}"
        rows = late_rows(late, name)
        rows.write.mode("append").parquet(path)
        out[name] = late.sparkSession.read.schema(rows.schema).parquet(path)
    return out


def _keyed(rows: DataFrame, name: str) -> DataFrame:
    """feed, key, raw_data and ingested_at of the rows with a key, which is the one that staging uses."""
    feed, key = LATE_FEEDS[name]
    if feed.key_from_payload:
        rows = extract_fields(rows, "raw_data", [key], keep=["raw_data", "ingested_at"])
    rows = rows.select(F.lit(name).alias("feed"), F.col(feed.key).cast("string").alias("key"), "raw_data", "ingested_at")
    return rows.where(F.col("key").isNotNull())


def delivery_report(raws: dict[str, DataFrame], arrived: dict[str, DataFrame], late: DataFrame,
                    calendar: BatchCalendar) -> DataFrame:
    """Per run and feed: late records, the keys new with them, and the keys whose staged row is a late record.

    ``raws`` holds the raw tables without the late records, ``arrived`` the
    late records by feed, ``late`` all of them as delivered.  Only the log rows
    of keys that came late are shuffled.
    """
    day = calendar.run_day(F.col("ingested_at")).alias("run_date")
    rows = None
    for name, (feed, _) in LATE_FEEDS.items():
        new = _keyed(arrived[name], name)
        known = _keyed(raws[feed.raw_table], name).join(new.select("key").distinct(), "key", "left_semi")
        part = new.withColumn("is_late", F.lit(True)).unionByName(known.withColumn("is_late", F.lit(False)))
        rows = part if rows is None else rows.unionByName(part)

    version = F.struct("ingested_at", "raw_data")
    keys = rows.select("feed", "key", day, "is_late", version.alias("version")).groupBy("feed", "key", "run_date").agg(
        F.max("version").alias("staged"), F.max(F.when(F.col("is_late"), F.col("version"))).alias("late"))
    first = F.min("run_date").over(Window.partitionBy("feed", "key"))
    keys = keys.withColumn("first", first).where(F.col("late").isNotNull()).select(
        "run_date", "feed", F.lit(0).alias("late_rows"),
        (F.col("first") == F.col("run_date")).cast("int").alias("new_keys"),
        (F.col("staged") == F.col("late")).cast("int").alias("staged_keys"))
    delivered = late.select(day, "feed", F.lit(1).alias("late_rows"), F.lit(0).alias("new_keys"), F.lit(0).alias("staged_keys"))
    return delivered.unionByName(keys).groupBy("run_date", "feed").agg(
        *[F.sum(c).alias(c) for c in ("late_rows", "new_keys", "staged_keys")])


def revenue_restatements(orders: DataFrame, calendar: BatchCalendar) -> DataFrame:
    """Each order month's revenue as every run published it, split into new orders and corrections.

    ``orders`` is the raw order log, late records included.  An order's staged
    versions (at most one a run) become additions to and subtractions from its
    months; their running sum is the revenue that a run published.
    """
    versions = staging.run_versions(orders, staging.ORDERS, calendar).select(
        "order_id", "run_day", F.trunc("order_date", "month").alias("month"),
        F.coalesce("total_amount", F.lit(0).cast("decimal(10,2)")).alias("amount"))
    w = Window.partitionBy("order_id").orderBy("run_day")
    versions = versions.select(
        "*", F.lag("run_day").over(w).isNotNull().alias("known"), F.lag("month").over(w).alias("old_month"),
        F.lag("amount").over(w).alias("old_amount"))
    zero = F.lit(0).cast("decimal(11,2)")
    amount, old = F.col("amount").cast("decimal(11,2)"), (-F.col("old_amount")).cast("decimal(11,2)")
    now = F.struct(F.col("month").alias("order_month"), F.lit(1).alias("n"), amount.alias("revenue"),
                   F.when(F.col("known"), zero).otherwise(amount).alias("added"))
    before = F.struct(F.col("old_month").alias("order_month"), F.lit(-1).alias("n"), old.alias("revenue"), zero.alias("added"))
    steps = versions.select(
        F.col("run_day"), F.inline(F.when(F.col("known"), F.array(now, before)).otherwise(F.array(now))))
    steps = steps.groupBy("order_month", "run_day").agg(*[F.sum(c).alias(c) for c in ("n", "revenue", "added")])

    # one row per month and run with changes, at most one for each day of the calendar; the runs up to the next repeat it
    w = Window.partitionBy("order_month").orderBy("run_day")
    until = F.coalesce(F.date_sub(F.lead("run_day").over(w), 1), F.lit(calendar.last_day))
    held = steps.select(
        "order_month", "run_day", "added", (F.col("revenue") - F.col("added")).alias("corrected"),
        F.sum("n").over(w).alias("n_orders"), F.sum("revenue").over(w).alias("total"), until.alias("until"))
    held = held.withColumn("run_date", F.explode(F.sequence("run_day", "until")))
    changed = F.col("run_date") == F.col("run_day")
    return held.select(
        "run_date", "order_month", "n_orders", F.col("total").cast("decimal(20,2)").alias("revenue"),
        F.when(changed, F.col("added")).otherwise(0).cast("decimal(20,2)").alias("added_revenue"),
        F.when(changed, F.col("corrected")).otherwise(0).cast("decimal(20,2)").alias("corrected_revenue"))


# Reference SQL (DuckDB) over the raw tables and late_deliveries, used to test this module.
_RUN_DAY_SQL = staging.RUN_DAY_SQL.format(first_day="2025-08-01")


def delivery_report_sql() -> str:
    """Looks up, for every late record, the rows of its key that its run and the run before could see."""
    text, number = "json_extract_string(raw_data, '$.{}')", "CAST(json_extract_string(raw_data, '$.id') AS BIGINT)"
    keys = {"customers": (number, "customer_id"), "products": (number, "product_id"),
            "orders": (text.format("order_id"),) * 2, "returns": (text.format("return_id"),) * 2,
            "inventory": (text.format("snapshot_id"), "snapshot_id")}
    logs = " UNION ALL ".join(
        f"SELECT '{name}' AS feed, CAST({raw} AS VARCHAR) AS key, raw_data, ingested_at, false AS late FROM raw_{name} "
        f"UNION ALL SELECT feed, CAST({payload} AS VARCHAR), raw_data, ingested_at, true FROM late_deliveries WHERE feed = '{name}'"
        for name, (payload, raw) in keys.items())
    return f"""
WITH log AS (SELECT *, {_RUN_DAY_SQL} AS run_date FROM ({logs})),
l AS (SELECT * FROM log WHERE late AND key IS NOT NULL),
fresh AS (SELECT run_date, feed, count(DISTINCT key) AS n FROM l
  WHERE NOT EXISTS (SELECT 1 FROM log o WHERE o.feed = l.feed AND o.key = l.key AND o.run_date < l.run_date) GROUP BY ALL),
chosen AS (SELECT run_date, feed, count(DISTINCT key) AS n FROM l
  WHERE NOT EXISTS (SELECT 1 FROM log o WHERE o.feed = l.feed AND o.key = l.key AND o.run_date <= l.run_date
    AND (o.ingested_at > l.ingested_at OR (o.ingested_at = l.ingested_at AND o.raw_data > l.raw_data))) GROUP BY ALL),
delivered AS (SELECT {_RUN_DAY_SQL} AS run_date, feed, count(*) AS n FROM late_deliveries GROUP BY ALL)
SELECT d.run_date, d.feed, d.n, coalesce(f.n, 0), coalesce(c.n, 0) FROM delivered d
LEFT JOIN fresh f USING (run_date, feed) LEFT JOIN chosen c USING (run_date, feed)"""


REVENUE_RESTATEMENTS_SQL = f"""
WITH typed AS (
  SELECT json_extract_string(raw_data, '$.order_id') AS order_id,
    CAST(date_trunc('month', TRY_CAST(json_extract_string(raw_data, '$.order_date') AS DATE)) AS DATE) AS order_month,
    coalesce(TRY_CAST(ROUND(TRY_CAST(json_extract_string(raw_data, '$.total_amount') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)), 0) AS amount,
    ingested_at, raw_data, {_RUN_DAY_SQL} AS run_day
  FROM (SELECT raw_data, ingested_at FROM raw_orders
        UNION ALL SELECT raw_data, ingested_at FROM late_deliveries WHERE feed = 'orders')),
versions AS (
  SELECT *, lead(run_day) OVER w AS next_day, lag(run_day) OVER w IS NULL AS is_new
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, run_day ORDER BY ingested_at DESC, raw_data DESC) AS rn FROM typed)
  WHERE rn = 1 WINDOW w AS (PARTITION BY order_id ORDER BY run_day)),
days AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2025-08-01', DATE '2026-08-02', INTERVAL 1 DAY)),
held AS (
  SELECT day, order_month, count(*) AS n, sum(amount) AS revenue, coalesce(sum(amount) FILTER (is_new AND run_day = day), 0) AS added
  FROM versions JOIN days ON day >= run_day AND (next_day IS NULL OR day < next_day) GROUP BY ALL),
grid AS (
  SELECT day, order_month FROM days JOIN (SELECT order_month, min(day) AS first_day FROM held GROUP BY ALL) ON day >= first_day),
full_grid AS (
  SELECT g.day, g.order_month, coalesce(n, 0) AS n, coalesce(revenue, 0) AS revenue, coalesce(added, 0) AS added
  FROM grid g LEFT JOIN held h ON g.day = h.day AND g.order_month IS NOT DISTINCT FROM h.order_month)
SELECT day, order_month, n, revenue, added, revenue - lag(revenue, 1, 0) OVER (PARTITION BY order_month ORDER BY day) - added
FROM full_grid"""
