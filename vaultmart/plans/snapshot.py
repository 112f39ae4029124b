"""Type-2 customer snapshot on email, shipping address and phone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultmart.functions.calendar import BatchCalendar
from vaultmart.operators.history import change_points, scd2_step

CHECK_COLUMNS = ["email", "shipping_address", "phone"]
STAGED_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "shipping_address", "city", "state", "country",
    "ingested_at",
]
SNAPSHOT_COLUMNS = STAGED_COLUMNS + ["scd_id", "updated_at", "valid_from", "valid_to"]


def scd_id(customer_id: Column, valid_from: Column) -> Column:
    """MD5 of the id's text, '|' and the version start written 'yyyy-MM-dd HH:mm:ss'."""
    return F.md5(F.concat(customer_id.cast("string"), F.lit("|"), F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss")))


def snapshot_step(stg_customers: DataFrame, prior: DataFrame | None, load_ts) -> DataFrame:
    """The snapshot after one load: changed customers get a new version, their open one is closed."""
    ts = F.lit(load_ts).cast("timestamp_ntz")
    staged = stg_customers.where(F.col("customer_id").isNotNull()).select(*STAGED_COLUMNS)
    out = scd2_step(
        staged, prior, ["customer_id"], CHECK_COLUMNS, load_ts, "valid_from", "valid_to",
        extra={"scd_id": scd_id(F.col("customer_id"), ts), "updated_at": ts},
    )
    return out.select(*SNAPSHOT_COLUMNS)


def snapshot_after_runs(customer_versions: DataFrame, calendar: BatchCalendar) -> DataFrame:
    """The snapshot after every run of ``calendar``, from staged customer versions."""
    v = customer_versions.where(F.col("customer_id").isNotNull())
    cp = change_points(v, ["customer_id"], "run_day", [F.col(c) for c in CHECK_COLUMNS], valid_to="next_run")
    start = calendar.run_ts(F.col("run_day"))
    return cp.select(
        *STAGED_COLUMNS,
        scd_id(F.col("customer_id"), start).alias("scd_id"),
        start.alias("updated_at"),
        start.alias("valid_from"),
        calendar.run_ts(F.col("next_run")).alias("valid_to"),
    )


# Reference SQL (DuckDB) of the snapshot after every run, over the staged
# customer versions of ``staging.STAGING_CTES_SQL``.  Used to test this module.
SNAPSHOT_CTES_SQL = """
snapshot_changes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w AS n, lag(email) OVER w AS pe, lag(shipping_address) OVER w AS pa,
      lag(phone) OVER w AS pp
    FROM ver_customers WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY run_day))
  WHERE n = 1 OR email IS DISTINCT FROM pe OR shipping_address IS DISTINCT FROM pa OR phone IS DISTINCT FROM pp),
customer_snapshot AS (
  SELECT customer_id, first_name, last_name, email, phone, shipping_address, city, state, country, ingested_at,
    md5(CAST(customer_id AS VARCHAR) || '|' || strftime(run_day + INTERVAL 23 HOUR, '%Y-%m-%d %H:%M:%S')) AS scd_id,
    run_day + INTERVAL 23 HOUR AS updated_at, run_day + INTERVAL 23 HOUR AS valid_from,
    lead(run_day) OVER (PARTITION BY customer_id ORDER BY run_day) + INTERVAL 23 HOUR AS valid_to
  FROM snapshot_changes)
"""
