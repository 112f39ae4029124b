"""Keyed history: new keys, upserts, type-2 versions and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.session import stored


def new_rows(incoming: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``existing`` (a shuffled anti join,
    never a NOT IN subquery, which Spark can only plan as a broadcast)."""
    return incoming.join(existing.select(*keys).distinct(), keys, "left_anti")


def upsert(target: DataFrame | None, delta: DataFrame, keys: list[str]) -> DataFrame:
    """First load takes every delta row; later loads replace matching keys and add new ones."""
    if target is None:
        return delta
    return target.join(delta.select(*keys), keys, "left_anti").unionByName(delta)


def change_points(
    versions: DataFrame, keys: list[str], order_col: str, tracked: list[Column], valid_to: str = "valid_to"
) -> DataFrame:
    """Closed-form type-2 history of a key's successive versions.

    ``versions`` holds one row per key and point in time (``order_col``).  A
    version starts a new history row when it is the key's first or when any
    ``tracked`` column differs, null-safely, from the key's previous version.
    The kept rows get ``valid_to``: the next kept row's time, NULL while open.
    The window runs over one key's versions, so its size is bounded by the
    number of loads, not by the data volume.
    """
    w = Window.partitionBy(*keys).orderBy(order_col)
    lags = [F.lag(t).over(w).alias(f"__prev{i}") for i, t in enumerate(tracked)]
    curs = [t.alias(f"__cur{i}") for i, t in enumerate(tracked)]
    marked = versions.select("*", F.row_number().over(w).alias("__n"), *lags, *curs)
    differs = F.lit(False)
    for i in range(len(tracked)):
        differs = differs | ~F.col(f"__cur{i}").eqNullSafe(F.col(f"__prev{i}"))
    changed = marked.where((F.col("__n") == 1) | differs)
    helper = ["__n"] + [f"__prev{i}" for i in range(len(tracked))] + [f"__cur{i}" for i in range(len(tracked))]
    return changed.drop(*helper).withColumn(valid_to, F.lead(order_col).over(w))


def scd2_step(
    staged: DataFrame,
    prior: DataFrame | None,
    keys: list[str],
    tracked: list[str],
    load_ts,
    valid_from: str,
    valid_to: str,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One load of a type-2 table.

    A staged key with no open version, or whose ``tracked`` columns differ
    null-safely from its open version, gets a new open version starting at
    ``load_ts``; that open version is closed at ``load_ts``.  ``extra`` adds
    computed columns to new versions.  Keys missing from ``staged`` stay open.
    Loading the same staging again changes nothing.
    """
    ts = F.lit(load_ts).cast("timestamp_ntz")
    new = staged.select(
        "*",
        *[e.alias(n) for n, e in (extra or {}).items()],
        ts.alias(valid_from),
        F.lit(None).cast("timestamp_ntz").alias(valid_to),
    )
    if prior is None:
        return new
    open_ = prior.where(F.col(valid_to).isNull()).select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(f"__t{j}") for j, c in enumerate(tracked)],
    )
    cond = [F.col(k) == F.col(f"__k{i}") for i, k in enumerate(keys)]
    cond += [F.col(c).eqNullSafe(F.col(f"__t{j}")) for j, c in enumerate(tracked)]
    changed = new.join(open_, cond, "left_anti")
    closing = prior.where(F.col(valid_to).isNull()).join(changed.select(*keys), keys, "left_semi")
    keep = prior.join(closing.select(*keys, valid_from), keys + [valid_from], "left_anti")
    closed = closing.withColumn(valid_to, ts)
    return keep.unionByName(closed).unionByName(changed.select(*prior.columns))


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    at: Column,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    take: list[str] | None = None,
) -> DataFrame:
    """Attach to each fact the version of its key valid at ``at``.

    Intervals are half-open, [valid_from, valid_to), and a NULL valid_to is
    open, so a fact on a boundary takes the newer version.  Facts before the
    first version, in a gap, or with a NULL key or time, keep NULLs.  The
    versions of one key must not overlap.

    Facts and versions are merged in order of key and time, and each fact takes
    the last version before it, so the work grows with their number and not
    with facts times versions of a key.  A busy key is cut into chunks; the
    last version of earlier chunks is handed on to the next, one row per chunk.
    """
    take = take or [c for c in versions.columns if c != key]
    version = F.struct(F.col(valid_to).alias("until"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(take)])
    starts = versions.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull()).select(
        F.col(key).alias("__k"), F.col(valid_from).alias("__at"), version.alias("__version"))
    asked = facts.select(
        F.col(key).alias("__k"), at.cast(versions.schema[valid_from].dataType).alias("__at"),
        F.struct(*[F.col(f"`{c}`") for c in facts.columns]).alias("__fact"))
    merged = starts.unionByName(asked, allowMissingColumns=True)
    order = [F.col("__at").asc_nulls_first(), F.col("__fact").isNotNull(), F.col("__version.until").asc_nulls_last(), F.xxhash64("__fact")]
    n = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # written, so that every step below sees the same chunks
    merged = stored(merged.repartitionByRange(n, "__k", *order).withColumn("__chunk", F.spark_partition_id()), "merged")

    newest = F.max_by("__version", F.struct("__at", F.col("__version.until").isNull(), "__version.until")).alias("__version")
    last = merged.where("__version is not null").groupBy("__k", F.col("__chunk").alias("__from")).agg(newest)
    firsts = merged.groupBy("__chunk").agg(F.min("__k").alias("__k"))  # only a chunk's first key has earlier chunks
    handed = last.join(F.broadcast(firsts), "__k").where("__from < __chunk")
    handed = handed.groupBy("__k", "__chunk").agg(F.max_by("__version", "__from").alias("__handed"))
    before = Window.partitionBy("__k", "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("__seen", F.last("__version", ignorenulls=True).over(before)).where("__fact is not null")
    found = found.join(F.broadcast(handed), ["__k", "__chunk"], "left").withColumn("__v", F.coalesce("__seen", "__handed"))
    valid = F.col("__v.until").isNull() | (F.col("__at") < F.col("__v.until"))
    return found.select("__fact.*", *[F.when(valid, F.col(f"__v.v{i}")).alias(c) for i, c in enumerate(take)])
