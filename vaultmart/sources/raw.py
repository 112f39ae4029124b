"""Raw feed tables: append-only logs of (business id, JSON text, arrival time)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# raw table name -> its id column
RAW_TABLES = {
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_orders": "order_id",
    "raw_returns": "return_id",
    "raw_inventory": "snapshot_id",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, root: str, name: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """A raw feed, optionally limited to rows that arrived at or before ``cutoff``.

    The arrival filter is a plain comparison on ``ingested_at`` and reaches the
    Parquet scan as a pushed filter.
    """
    df = read_table(spark, root, name).withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz"))
    if cutoff is not None:
        df = df.where(F.col("ingested_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    return df


def raw_feeds(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All five raw feeds keyed by table name."""
    return {name: read_raw(spark, root, name, cutoff) for name in RAW_TABLES}
