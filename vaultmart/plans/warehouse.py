"""Every table of the shop after the last daily run, built lazily from the raw feeds.

The vault and snapshot are the state after every run of the calendar,
computed in one set-based pass (see ``vault`` and ``snapshot``) rather than by
replaying the runs.  Staging, dimensions, facts and the wide table are
rebuilt in full by each run, so after the last run they depend only on the
raw rows.  Layers that several later steps read are written once when they are
first asked for; the others are lazy.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultmart.functions.calendar import BatchCalendar
from vaultmart.plans import analytics, marts, snapshot, staging, vault
from vaultmart.session import stored
from vaultmart.sources.raw import read_raw

# the shop's daily batch calendar: one run per day at 23:00, an hour after each batch lands
SHOP_CALENDAR = BatchCalendar(dt.date(2025, 8, 1), dt.date(2026, 8, 1), "23:00:00")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, calendar: BatchCalendar = SHOP_CALENDAR,
                 materialize: bool = True):
        """``materialize`` writes the layers that many later steps read (staged
        versions, dimensions, facts, the order base and the wide table) once to
        the session's checkpoint folder."""
        self.spark = spark
        self.materialize = materialize
        self.root = root
        self.calendar = calendar
        self._raw: dict[str, DataFrame] = {}
        self._written: dict[str, DataFrame] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """``df``, written first if layers are to be."""
        return stored(df, "layer") if self.materialize else df

    @property
    def as_of(self) -> dt.date:
        return self.calendar.last_day

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = read_raw(self.spark, self.root, table)
        return self._raw[table]

    def staged(self, name: str) -> DataFrame:
        feed = staging.FEEDS[name]
        return staging.stage(self.raw(feed.raw_table), feed)

    def versions(self, name: str) -> DataFrame:
        feed = staging.FEEDS[name]
        raw = read_raw(self.spark, self.root, feed.raw_table, cutoff=self.calendar.last_run_time)
        return staging.run_versions(raw, feed, self.calendar)

    # ---------------------------------------------------------------- staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return self.staged("stg_customers")

    @cached_property
    def stg_products(self) -> DataFrame:
        return self.staged("stg_products")

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self.staged("stg_orders")

    @cached_property
    def stg_returns(self) -> DataFrame:
        return self.staged("stg_returns")

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return self.staged("stg_inventory")

    def staging_tables(self, materialized: bool = False) -> dict[str, DataFrame]:
        """The four checked staging tables; ``materialized`` writes them once for checks that read them often."""
        tables = {
            "stg_customers": self.stg_customers, "stg_products": self.stg_products,
            "stg_orders": self.stg_orders, "stg_returns": self.stg_returns,
        }
        return {k: self.written(k) for k in tables} if materialized else tables

    def written(self, name: str) -> DataFrame:
        """A staging table, written when first asked for."""
        if name not in self._written:
            self._written[name] = self.keep(getattr(self, name))
        return self._written[name]

    # ------------------------------------------------------------------ vault
    @cached_property
    def customer_versions(self) -> DataFrame:
        return self.keep(self.versions("stg_customers"))

    @cached_property
    def product_versions(self) -> DataFrame:
        return self.keep(self.versions("stg_products"))

    @cached_property
    def order_versions(self) -> DataFrame:
        return self.keep(self.versions("stg_orders"))

    @cached_property
    def return_versions(self) -> DataFrame:
        return self.keep(self.versions("stg_returns"))

    @cached_property
    def hub_customer(self) -> DataFrame:
        return vault.hub_after_runs(self.customer_versions, "hub_customer", self.calendar)

    @cached_property
    def hub_product(self) -> DataFrame:
        return vault.hub_after_runs(self.product_versions, "hub_product", self.calendar)

    @cached_property
    def hub_order(self) -> DataFrame:
        return vault.hub_after_runs(self.order_versions, "hub_order", self.calendar)

    @cached_property
    def lnk_order_product(self) -> DataFrame:
        return vault.link_after_runs(self.order_versions, self.product_versions, self.calendar)

    @cached_property
    def sat_customer_history(self) -> DataFrame:
        return vault.sat_history_after_runs(self.customer_versions, "sat_customer_details", self.calendar)

    @cached_property
    def sat_product_history(self) -> DataFrame:
        return vault.sat_history_after_runs(self.product_versions, "sat_product_details", self.calendar)

    @cached_property
    def sat_customer_details(self) -> DataFrame:
        return vault.sat_after_runs(self.customer_versions, "sat_customer_details", self.calendar)

    @cached_property
    def sat_product_details(self) -> DataFrame:
        return vault.sat_after_runs(self.product_versions, "sat_product_details", self.calendar)

    @cached_property
    def customer_snapshot(self) -> DataFrame:
        return snapshot.snapshot_after_runs(self.customer_versions, self.calendar)

    def vault_tables(self) -> dict[str, DataFrame]:
        return {
            "hub_customer": self.hub_customer, "hub_product": self.hub_product, "hub_order": self.hub_order,
            "lnk_order_product": self.lnk_order_product, "sat_customer_details": self.sat_customer_details,
            "sat_product_details": self.sat_product_details,
        }

    # -------------------------------------------------------- tables per run
    def staging_over_runs(self) -> dict[str, DataFrame]:
        """Staged rows of all runs with the run days that first hold them (``since``) and no longer do (``until``)."""
        return {name: self.over_runs(name) for name in ("stg_customers", "stg_products", "stg_orders", "stg_returns")}

    def over_runs(self, name: str) -> DataFrame:
        written = {"stg_customers": "customer_versions", "stg_products": "product_versions", "stg_orders": "order_versions", "stg_returns": "return_versions"}
        versions = getattr(self, written[name]) if name in written else self.keep(self.versions(name))
        until = F.lead("run_day").over(Window.partitionBy(staging.FEEDS[name].key).orderBy("run_day"))
        return versions.withColumn("until", until).withColumnRenamed("run_day", "since")

    def vault_over_runs(self) -> dict[str, DataFrame]:
        """Vault rows of all runs with ``since`` and ``until`` as in ``staging_over_runs``."""
        histories = {"sat_customer_details": self.sat_customer_history, "sat_product_details": self.sat_product_history}
        return {
            name: histories.get(name, df).withColumns({
                "since": F.to_date("load_date"),
                "until": F.to_date("end_date") if name in histories else F.lit(None).cast("date"),
            })
            for name, df in self.vault_tables().items()
        }

    # ------------------------------------------------------------------ marts
    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.keep(marts.dim_customer(self.hub_customer, self.sat_customer_details))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.keep(marts.dim_product(self.hub_product, self.sat_product_details))

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark)

    def _fact_orders(self) -> DataFrame:
        return marts.fact_orders(self.written("stg_orders"), self.written("stg_returns"), self.dim_customer, self.dim_product, self.dim_date)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.keep(self._fact_orders())

    @cached_property
    def fact_returns(self) -> DataFrame:
        return self.keep(marts.fact_returns(self.written("stg_returns"), self.written("stg_orders"), self.dim_customer, self.dim_product, self.dim_date))

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return marts.fact_inventory(self.stg_inventory, self.dim_product, self.dim_date)

    @cached_property
    def orders_base(self) -> DataFrame:
        fact = self.__dict__.get("fact_orders")  # written only if another step has asked for it
        fact = self._fact_orders() if fact is None else fact
        return self.keep(marts.orders_base(fact, self.dim_customer, self.dim_product, self.dim_date))

    def wide_orders(self) -> DataFrame:
        return analytics.wide_orders(self.fact_orders, self.dim_customer, self.dim_product, self.written("stg_returns"), self.fact_inventory)

    @cached_property
    def obt_orders(self) -> DataFrame:
        return self.keep(self.wide_orders())

    def mart_tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer, "dim_product": self.dim_product, "dim_date": self.dim_date,
            "fact_orders": self.fact_orders, "fact_returns": self.fact_returns, "fact_inventory": self.fact_inventory,
        }
