"""Ranks, tiles and prefix sums over a global order, without a single-partition window.

A window with no PARTITION BY moves every row into one task.  Here the rows
are range-partitioned on the sort order instead; each range is summed in its
own task and the ranges are stitched together with per-range offsets, a table
with one row per range that is broadcast (its size is the partition count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.session import stored


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def prefix_sums(
    df: DataFrame, order_by: list[Column], sums: dict[str, Column], partitions: int | None = None
) -> DataFrame:
    """Add, per row, the sum of each ``sums`` expression over all rows strictly before it.

    ``order_by`` must order the rows totally (aggregate equal keys first).
    Output columns are named after the keys of ``sums``; sums are never NULL.
    The rows are written once to the shared work folder: pass only needed columns.
    """
    n = _partitions(df, partitions)
    vals = {name: F.coalesce(expr, F.lit(0)) for name, expr in sums.items()}
    base = df.select("*", *[v.alias(f"__v_{k}") for k, v in vals.items()])
    # the split is written, so that rows and offsets read the same one: a second split may draw other limits
    ranged = stored(base.repartitionByRange(n, *order_by).withColumn("__part", F.spark_partition_id()), "ranges")
    local_w = Window.partitionBy("__part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(f"__v_{k}").over(local_w), F.lit(0)).alias(f"__l_{k}") for k in vals]
    )
    totals = ranged.groupBy("__part").agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in vals])
    off_w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__part", *[F.coalesce(F.sum(f"__t_{k}").over(off_w), F.lit(0)).alias(f"__o_{k}") for k in vals]
    )
    # one row per range partition: bounded by the partition count
    joined = local.join(F.broadcast(offsets), "__part", "left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"__l_{k}") + F.coalesce(F.col(f"__o_{k}"), F.lit(0))).alias(k) for k in vals],
    )
    return out


def grouped_rank(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    weight_col: str | None = None,
    descending: bool = True,
    nulls_first: bool = True,
    out: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Rank rows of a (group, value, weight) table within each group by ``value_col``.

    The rank is 1 + the total weight of rows in the same group with a strictly
    better value; with unit weights this is SQL RANK.  The input must have one
    row per (group, value): pass the count of rows sharing a value as
    ``weight_col`` to rank over those rows, or omit it for a dense rank over
    distinct values.  NULL group values form one group.
    """
    val = F.col(value_col)
    if descending:
        order = val.desc_nulls_first() if nulls_first else val.desc_nulls_last()
    else:
        order = val.asc_nulls_first() if nulls_first else val.asc_nulls_last()
    weight = F.col(weight_col) if weight_col else F.lit(1)
    order_by = [F.col(g).asc_nulls_last() for g in group_cols] + [order]
    summed = prefix_sums(df, order_by, {"__before": weight}, partitions)
    if not group_cols:
        return summed.withColumn(out, (F.col("__before") + 1).cast("int")).drop("__before")
    starts = summed.groupBy(*group_cols).agg(F.min("__before").alias("__start"))
    cond = [summed[g].eqNullSafe(starts[g]) for g in group_cols]
    joined = summed.join(starts, cond, "left").select(
        summed["*"], (summed["__before"] - starts["__start"] + 1).cast("int").alias(out)
    )
    return joined.drop("__before")


def ntile_from_position(position: Column, total: Column, tiles: int = 4) -> Column:
    """SQL NTILE(tiles) of the row at 1-based ``position`` among ``total`` ordered rows.

    The first total mod tiles tiles hold one row more than the others.
    """
    q = F.floor(total / tiles)
    m = total - q * tiles
    big = m * (q + 1)
    first_part = F.floor((position - 1) / (q + 1)) + 1
    second_part = m + F.floor((position - 1 - big) / q) + 1
    return F.when(position <= big, first_part).otherwise(second_part).cast("int")
