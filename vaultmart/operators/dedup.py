"""Keep one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """The first row of each key under ``order_by`` (for example newest first).

    Written as row_number = 1 so Catalyst plans a partial per-key limit before
    the shuffle (WindowGroupLimit): a hot key is cut down on the map side.
    ``order_by`` should be a total order within a key so the pick is the same
    under any partitioning; rows that tie on every sort column are treated as
    interchangeable copies.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
