"""Per-key sequence windows that stay distributed when one key is very large.

Row numbers, running sums, previous and next values over a key's rows in a
fixed order are usually a window partitioned by the key, which puts all rows
of a hot key (a busy account) in one task.  Here the rows are range-partitioned
on (key, order) so a hot key is cut into several chunks; each chunk is
windowed on its own and the chunks are stitched with per-chunk offsets:
rows and sums of the key's earlier chunks, the last values of the previous
chunk and the first values of the next one.

NULL keys form one key.  Keys are wrapped in a struct, whose equality treats
NULL fields as equal, so the stitching join stays a plain equi-join on the
partitioning the local windows already produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.session import stored


def sequence_metrics(
    df: DataFrame,
    key: str,
    order_by: list[Column],
    running: dict[str, Column] | None = None,
    previous: dict[str, Column] | None = None,
    following: dict[str, Column] | None = None,
    seq_col: str = "seq",
    key_table: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add per-key sequence columns to ``df``.

    seq_col: 1-based position of the row in its key's order.
    running: name -> expression; SQL SUM of it over the key's rows up to and
      including this one (NULL while every value so far is NULL).
    previous / following: name -> expression; its value on the key's previous /
      next row, NULL on the first / last row.
    key_table: optional table with one row per ``key`` (NULL included) whose
      other columns are attached to every row of that key in the same join.
    ``order_by`` must order each key's rows totally.  The rows are written once
    to the shared work folder: pass only needed columns and join the rest after.
    """
    running = running or {}
    previous = previous or {}
    following = following or {}
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    base = df.select(
        "*",
        F.struct(F.col(key)).alias("__gk"),
        *[e.alias(f"__r_{name}") for name, e in running.items()],
        *[e.alias(f"__p_{name}") for name, e in previous.items()],
        *[e.alias(f"__f_{name}") for name, e in following.items()],
    )
    # the split is written, so that rows and offsets read the same one: a second split may draw other limits
    ranged = stored(
        base.repartitionByRange(n, F.col(key).asc_nulls_last(), *order_by).withColumn("__chunk", F.spark_partition_id()), "chunks"
    )
    w = Window.partitionBy("__gk", "__chunk").orderBy(*order_by)
    w_all = Window.partitionBy("__gk", "__chunk")
    w_upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        F.row_number().over(w).alias("__lrn"),
        F.count(F.lit(1)).over(w_all).alias("__lcnt"),
        *[F.sum(f"__r_{name}").over(w_upto).alias(f"__lr_{name}") for name in running],
        *[F.lag(f"__p_{name}").over(w).alias(f"__lp_{name}") for name in previous],
        *[F.lead(f"__f_{name}").over(w).alias(f"__lf_{name}") for name in following],
    )
    # per (key, chunk): row count, sums, last values (for the next chunk) and first values (for the previous one)
    stats = local.groupBy("__gk", "__chunk").agg(
        F.max("__lcnt").alias("__cnt"),
        *[F.sum(f"__r_{name}").alias(f"__cs_{name}") for name in running],
        *[F.max(F.when(F.col("__lrn") == F.col("__lcnt"), F.struct(F.col(f"__p_{name}").alias("v"))))
          .alias(f"__cl_{name}") for name in previous],
        *[F.max(F.when(F.col("__lrn") == 1, F.struct(F.col(f"__f_{name}").alias("v"))))
          .alias(f"__cf_{name}") for name in following],
    )
    # chunks of one key: at most the partition count, so this window stays small
    kw = Window.partitionBy("__gk").orderBy("__chunk")
    before = kw.rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "__gk",
        "__chunk",
        F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__orows"),
        *[F.sum(f"__cs_{name}").over(before).alias(f"__os_{name}") for name in running],
        *[F.lag(f"__cl_{name}").over(kw).getField("v").alias(f"__op_{name}") for name in previous],
        *[F.lead(f"__cf_{name}").over(kw).getField("v").alias(f"__of_{name}") for name in following],
    )
    extra_cols: list[str] = []
    if key_table is not None:
        extra_cols = [c for c in key_table.columns if c != key]
        kt = key_table.select(F.struct(F.col(key)).alias("__gk"), *extra_cols)
        offsets = offsets.join(kt, "__gk", "left")
    j = local.join(offsets, ["__gk", "__chunk"], "left")
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col("__lrn") + F.col("__orows")).cast("int").alias(seq_col))
    for name in running:
        lr, os_ = F.col(f"__lr_{name}"), F.col(f"__os_{name}")
        out_cols.append(F.when(lr.isNull(), os_).when(os_.isNull(), lr).otherwise(lr + os_).alias(name))
    for name in previous:
        out_cols.append(
            F.when(F.col("__lrn") == 1, F.col(f"__op_{name}")).otherwise(F.col(f"__lp_{name}")).alias(name)
        )
    for name in following:
        out_cols.append(
            F.when(F.col("__lrn") == F.col("__lcnt"), F.col(f"__of_{name}"))
            .otherwise(F.col(f"__lf_{name}"))
            .alias(name)
        )
    out_cols += [F.col(c) for c in extra_cols]
    return j.select(*out_cols)


def sequence_metrics_in_place(
    df: DataFrame,
    key: str,
    order_by: list[Column],
    running: dict[str, Column],
    previous: dict[str, Column],
    following: dict[str, Column],
    seq_col: str,
) -> DataFrame:
    """The same columns for keys whose rows fit one task: the rows move once and are not written."""
    w = Window.partitionBy(key).orderBy(*order_by)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "*",
        F.row_number().over(w).alias(seq_col),
        *[F.sum(e).over(upto).alias(name) for name, e in running.items()],
        *[F.lag(e).over(w).alias(name) for name, e in previous.items()],
        *[F.lead(e).over(w).alias(name) for name, e in following.items()],
    )
