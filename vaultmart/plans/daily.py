"""The daily transform: staging, vault, snapshot, marts, wide table and quality gates.

``run_day`` performs one run exactly as the nightly job does: it reads the
raw rows that arrived by the run time and the state left by earlier runs,
and writes every layer into a run-versioned ``TableStore``.  A run reads only
runs before its own, so a run that stopped midway is simply run again with
the same load time and reaches the same state; failed expectations are
recorded and never stop the run.  Model tests run after staging, the vault and
the facts; their results are kept per run, and with ``blocking`` a test in
error keeps that run from building later layers.

``backfill`` writes the vault and snapshot state after a whole range of runs
in one set-based pass (equal to running them one by one), so catching up a
year of batches does not take a year of runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.functions.calendar import BatchCalendar
from vaultmart.operators import quality
from vaultmart.operators.quality_history import model_tests_per_run
from vaultmart.plans import analytics, marts, snapshot, staging, suites, vault
from vaultmart.plans.marts_over_runs import failed_expectations, marts_over_runs
from vaultmart.plans.warehouse import Warehouse
from vaultmart.sources.raw import raw_feeds
from vaultmart.sources.store import TableStore

STAGING_TABLES = ["stg_customers", "stg_products", "stg_orders", "stg_returns", "stg_inventory"]
HUB_TABLES = ["hub_customer", "hub_product", "hub_order"]
APPEND_TABLES = HUB_TABLES + ["lnk_order_product"]
SAT_TABLES = ["sat_customer_details", "sat_product_details"]
MART_TABLES = ["dim_customer", "dim_product", "dim_date", "fact_orders", "fact_returns", "fact_inventory", "obt_orders"]
QUARANTINE_TABLES = ["quarantine/staging_checkpoint", "quarantine/marts_checkpoint", "quarantine/backfill"]
REPORT_TABLES = STAGING_TABLES + APPEND_TABLES + SAT_TABLES + ["customer_snapshot"] + MART_TABLES + ["quarantine"]

# layer names in run order; a run can be stopped after any of them
LAYERS = ["staging", "staging_checkpoint", "hubs", "link", "satellites", "snapshot", "dimensions", "facts",
          "wide_table", "marts_checkpoint", "quarantine"]


class RunStopped(RuntimeError):
    """Raised by ``run_day(stop_after=...)`` to stop a run after a layer, as a failure would."""


def _run_id(day: dt.date) -> str:
    return f"scheduled__{day.isoformat()}"


def run_day(
    spark: SparkSession,
    raw_root: str,
    store: TableStore,
    day: dt.date,
    calendar: BatchCalendar,
    run_id: str | None = None,
    stop_after: str | None = None,
    blocking: bool = False,
) -> None:
    """One daily run at ``calendar.run_time(day)``.

    With ``blocking``, a model test with status error ends the run after its
    layer; later tables stay as the previous run left them.
    """
    load_ts = calendar.run_time(day)
    run_id = run_id or _run_id(day)

    def done(layer: str) -> None:
        if stop_after == layer:
            raise RunStopped(f"run {load_ts} stopped after {layer}")

    raws = raw_feeds(spark, raw_root, cutoff=load_ts)
    st: dict[str, DataFrame] = {}
    for name in STAGING_TABLES:
        feed = staging.FEEDS[name]
        store.write(name, load_ts, staging.stage(raws[feed.raw_table], feed))
        st[name] = store.latest(name, load_ts, inclusive=True)
    done("staging")

    staged4 = {k: st[k] for k in ("stg_customers", "stg_products", "stg_orders", "stg_returns")}
    _record_failures(store, "quarantine/staging_checkpoint", load_ts, staged4, suites.staging_suite(day), run_id)
    done("staging_checkpoint")
    if _record_model_tests(store, "staging", load_ts, day, staged4, suites.staging_model_tests()) and blocking:
        return

    for hub in HUB_TABLES:
        key = vault.HUBS[hub][0]
        source = {"customer_id": "stg_customers", "product_id": "stg_products", "order_id": "stg_orders"}[key]
        rows = vault.hub_step(st[source], store.union(hub, load_ts), hub, load_ts)
        store.write(hub, load_ts, rows)
    done("hubs")
    rows = vault.link_step(st["stg_orders"], st["stg_products"], store.union("lnk_order_product", load_ts), load_ts)
    store.write("lnk_order_product", load_ts, rows)
    done("link")

    for sat, source in (("sat_customer_details", "stg_customers"), ("sat_product_details", "stg_products")):
        store.write(sat, load_ts, vault.sat_step(st[source], store.latest(sat, load_ts), sat, load_ts))
    done("satellites")
    snap = snapshot.snapshot_step(st["stg_customers"], store.latest("customer_snapshot", load_ts), load_ts)
    store.write("customer_snapshot", load_ts, snap)
    done("snapshot")

    now = {t: store.union(t, load_ts, inclusive=True) for t in APPEND_TABLES}
    sats = {t: store.latest(t, load_ts, inclusive=True) for t in SAT_TABLES}
    if _record_model_tests(store, "vault", load_ts, day, now | sats, suites.vault_model_tests()) and blocking:
        return
    store.write("dim_customer", load_ts, marts.dim_customer(now["hub_customer"], sats["sat_customer_details"]))
    store.write("dim_product", load_ts, marts.dim_product(now["hub_product"], sats["sat_product_details"]))
    store.write("dim_date", load_ts, marts.dim_date(spark))
    dims = {t: store.latest(t, load_ts, inclusive=True) for t in ("dim_customer", "dim_product", "dim_date")}
    done("dimensions")

    store.write("fact_orders", load_ts, marts.fact_orders(st["stg_orders"], st["stg_returns"], dims["dim_customer"],
                                                          dims["dim_product"], dims["dim_date"]))
    store.write("fact_returns", load_ts, marts.fact_returns(st["stg_returns"], st["stg_orders"], dims["dim_customer"],
                                                            dims["dim_product"], dims["dim_date"]))
    store.write("fact_inventory", load_ts, marts.fact_inventory(st["stg_inventory"], dims["dim_product"], dims["dim_date"]))
    facts = {t: store.latest(t, load_ts, inclusive=True) for t in ("fact_orders", "fact_returns", "fact_inventory")}
    done("facts")
    if _record_model_tests(store, "marts", load_ts, day, dims | facts, suites.marts_model_tests()) and blocking:
        return

    store.write("obt_orders", load_ts, analytics.wide_orders(facts["fact_orders"], dims["dim_customer"], dims["dim_product"],
                                                             st["stg_returns"], facts["fact_inventory"]))
    done("wide_table")

    mart_tables = {"fact_orders": facts["fact_orders"], "fact_returns": facts["fact_returns"],
                   "obt_orders": store.latest("obt_orders", load_ts, inclusive=True)}
    _record_failures(store, "quarantine/marts_checkpoint", load_ts, mart_tables, suites.marts_suite(day), run_id)
    done("marts_checkpoint")
    done("quarantine")


def _record_failures(store: TableStore, table: str, load_ts: dt.datetime, tables: dict[str, DataFrame],
                     suite: list[quality.Expectation], run_id: str) -> None:
    """Evaluate a checkpoint and append its failed expectations to the quarantine (never raises on failures)."""
    results = quality.evaluate_expectations(tables, suite)
    store.write(table, load_ts, quality.quarantine_records(tables, suite, results, run_id))


def _record_model_tests(store: TableStore, layer: str, load_ts: dt.datetime, day: dt.date, tables: dict[str, DataFrame],
                        tests: list[quality.ModelTest]) -> bool:
    """Keep a layer's test results of this run; True if any is in error."""
    table = f"model_tests/{layer}"
    results = quality.run_model_tests(tables, tests).select(F.lit(day).alias("run_date"), "*")
    store.write(table, load_ts, results)
    return not store.latest(table, load_ts, inclusive=True).where(F.col("status") == "error").isEmpty()


def backfill_model_tests(wh: Warehouse, store: TableStore, marts_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Keep the staging, vault and mart test results of every run of the calendar, as runs without blocking give them."""
    runs = wh.calendar.runs(wh.spark)
    staged = model_tests_per_run(wh.staging_over_runs(), suites.staging_model_tests(), runs)
    vaulted = model_tests_per_run(wh.vault_over_runs(), suites.vault_model_tests(), runs)
    built = model_tests_per_run(marts_tables or marts_over_runs(wh), suites.marts_model_tests(), runs)
    results = None
    for layer, part in (("staging", staged), ("vault", vaulted), ("marts", built)):
        part = part.withColumn("layer", F.lit(layer))
        results = part if results is None else results.unionByName(part)
    store.write("model_tests/backfill", wh.calendar.last_run_time, results)
    return store.latest("model_tests/backfill")


def backfill_quarantine(wh: Warehouse, store: TableStore, marts_tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Keep the failed expectations of every run of the calendar, each with its run's date and id."""
    found = failed_expectations(wh, marts_tables)
    details = F.to_json(F.struct("rule_no", "unexpected_count", "observed_value"))
    store.write("quarantine/backfill", wh.calendar.last_run_time, found.select(
        "run_date", F.col("table_name").alias("source_table"), "rule_no", F.col("expectation_type").alias("failed_expectation"),
        F.col("column_name").alias("failed_column"), "unexpected_count", "raw_record", details.alias("failure_details"),
        F.concat(F.lit("scheduled__"), F.col("run_date").cast("string")).alias("dag_run_id")))
    return store.latest("quarantine/backfill")


def backfill(spark: SparkSession, raw_root: str, store: TableStore, calendar: BatchCalendar, checks: bool = False) -> None:
    """Write the vault and snapshot state after every run of ``calendar`` as the last run's tables.

    Equal to running each day's vault and snapshot loads in order; later days
    continue with ``run_day``.  ``checks`` also keeps every run's model test
    results and failed expectations.
    """
    wh = Warehouse(spark, raw_root, calendar)
    load_ts = calendar.last_run_time
    for name, df in (
        ("hub_customer", wh.hub_customer), ("hub_product", wh.hub_product), ("hub_order", wh.hub_order),
        ("lnk_order_product", wh.lnk_order_product), ("sat_customer_details", wh.sat_customer_details),
        ("sat_product_details", wh.sat_product_details), ("customer_snapshot", wh.customer_snapshot),
    ):
        store.write(name, load_ts, df)
    if checks:
        built = marts_over_runs(wh)
        backfill_model_tests(wh, store, built)
        backfill_quarantine(wh, store, built)


def table_counts(store: TableStore, load_ts: dt.datetime, tables: list[str] = REPORT_TABLES) -> DataFrame:
    """Row count of every table as it stands after the run at ``load_ts``."""
    spark = store.spark
    rows = []
    for t in tables:
        if t == "quarantine":
            parts = [store.union(q, load_ts, inclusive=True) for q in QUARANTINE_TABLES]
        else:
            parts = [(store.union if t in APPEND_TABLES else store.latest)(t, load_ts, inclusive=True)]
        rows.append((t, sum(df.count() for df in parts if df is not None)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def transform_daily_run(spark: SparkSession, raw_root: str, store: TableStore, calendar: BatchCalendar,
                        full_runs: int = 1) -> DataFrame:
    """Bring the warehouse up to the calendar's last day and report every table's rows.

    The vault, the snapshot and the results of every run's checks are
    backfilled in one pass through the day before the last ``full_runs`` days,
    which then run as full daily runs.
    """
    days = calendar.days()
    head, tail = days[:-full_runs], days[-full_runs:]
    if head:
        backfill(spark, raw_root, store, calendar.until(head[-1]), checks=True)
    for d in tail:
        run_day(spark, raw_root, store, d, calendar)
    return table_counts(store, calendar.last_run_time)


def rerun_after_stop(spark: SparkSession, raw_root: str, store: TableStore, calendar: BatchCalendar,
                     stop_after: str = "hubs") -> DataFrame:
    """Stop the last day's run after ``stop_after``, start it again, then run it once more in full.

    Returns each written table's rows (quarantine excluded), which equal those
    of a single uninterrupted run.
    """
    days = calendar.days()
    last = days[-1]
    if len(days) > 1:
        backfill(spark, raw_root, store, calendar.until(days[-2]))
    try:
        run_day(spark, raw_root, store, last, calendar, stop_after=stop_after)
    except RunStopped:
        pass
    run_day(spark, raw_root, store, last, calendar)
    run_day(spark, raw_root, store, last, calendar)
    return table_counts(store, calendar.last_run_time, [t for t in REPORT_TABLES if t != "quarantine"])


def replay_report(wh: Warehouse) -> DataFrame:
    """Per run of the calendar: new hub and link rows, satellite writes and snapshot versions opened and closed."""
    runs = wh.calendar.runs(wh.spark)
    counts = [
        ("new_customers", wh.hub_customer, "load_date"),
        ("new_products", wh.hub_product, "load_date"),
        ("new_orders", wh.hub_order, "load_date"),
        ("new_links", wh.lnk_order_product, "load_date"),
        ("changed_customers", wh.sat_customer_history, "load_date"),
        ("changed_products", wh.sat_product_history, "load_date"),
        ("snapshot_opened", wh.customer_snapshot, "valid_from"),
        ("snapshot_closed", wh.customer_snapshot, "valid_to"),
    ]
    out = runs
    for name, df, col in counts:
        per_run = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("__ts")).agg(F.count(F.lit(1)).alias(name))
        out = out.join(per_run, F.col("run_ts") == F.col("__ts"), "left").drop("__ts")
    return out.select(
        "run_day", *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name, _, _ in counts]
    ).withColumnRenamed("run_day", "run_date")


def replay_daily_batches(spark: SparkSession, raw_root: str, store: TableStore, calendar: BatchCalendar) -> DataFrame:
    """Backfill the vault and snapshot over every batch and report what each run produced."""
    wh = Warehouse(spark, raw_root, calendar)
    backfill(spark, raw_root, store, calendar)
    return replay_report(wh)
