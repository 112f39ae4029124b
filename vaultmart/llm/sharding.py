"""Shards of nearly equal size that hold similar documents, by a k-d tree over document metadata."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultmart.session import stored

#: Places of a document along a dimension are 62-bit numbers: the value on this many steps, then a hash of the text.
STEPS, HASHED = 1 << 20, 42
#: Bits of the places that one pass over the documents settles.
DIGIT = 16
#: Shares of a shard: how close cuts come to the wanted size if the documents allow it, and the most that equal texts
#: may take up together before they are dealt out one by one.
CLOSE, TOGETHER = 0.002, 0.02


def _by_leaf(values: dict[int, Column], otherwise: Column) -> Column:
    """The value for a row's leaf."""
    return reduce(lambda rest, leaf: F.when(F.col("leaf") == leaf, values[leaf]).otherwise(rest), values, otherwise)


def text_dimensions(text: str = "text") -> dict[str, Column]:
    """Length, bytes a character and share of line breaks: metadata on which equal texts agree."""
    t = F.coalesce(F.col(text), F.lit(""))
    length = F.greatest(F.length(t), F.lit(1))
    breaks = length - F.length(F.translate(t, "\n", ""))
    return {"length": F.log2(length), "width": F.octet_length(t) / length, "breaks": F.sqrt(F.greatest(breaks, F.lit(0)) / length)}


def _widest(rows: DataFrame, names: list[str]) -> dict[int, str]:
    """For each leaf the dimension in which its documents spread widest."""
    spread = [F.struct((F.max(n) - F.min(n)).alias("wide"), F.lit(n).alias("name")) for n in names]
    found = rows.groupBy("leaf").agg(F.array_max(F.array(*spread)).getField("name").alias("name"))
    return {r["leaf"]: r["name"] for r in found.collect()}  # one row per leaf


def _medians(placed: DataFrame, shares: dict[int, float], close: float) -> dict[int, int]:
    """For each leaf of ``placed`` (leaf, place, size) the place before which its share of the sizes lies.

    Places are found digit by digit: a pass sums the sizes of each value of the
    next digit, and the value where the sum passes the wanted share is settled.
    A leaf is done once moving the cut by one more value changes no more than ``close``.
    """
    cuts: dict[int, int] = {}
    settled = {leaf: (0, 0, None) for leaf in shares}  # digits, sizes before them, size wanted before the cut
    for shift in (48, 32, 16, 0):
        inside = _by_leaf({leaf: F.shiftright("place", min(shift + DIGIT, 63)) == at[0] for leaf, at in settled.items()}, F.lit(False))
        sums = placed.where(inside).groupBy("leaf", F.shiftright("place", shift).alias("digit")).agg(F.sum("size").alias("size"))
        own = Window.partitionBy("leaf")  # at most 2 ** DIGIT rows a leaf
        running = sums.select("*", F.sum("size").over(own.orderBy("digit")).alias("upto"), F.sum("size").over(own).alias("all"))
        wanted = _by_leaf({leaf: F.col("all") * shares[leaf] if at[2] is None else F.lit(at[2] - at[1]) for leaf, at in settled.items()}, F.lit(0.0))
        found = running.withColumn("wanted", wanted.cast("double")).where("upto >= wanted").groupBy("leaf").agg(
            F.min_by(F.struct("digit", "size", "upto", "wanted"), "digit").alias("at"))
        for leaf, at in found.collect():  # one row per leaf
            below = at["upto"] - at["size"]
            if at["size"] <= close or shift == 0:
                cuts[leaf] = (at["digit"] + (at["upto"] - at["wanted"] <= at["wanted"] - below)) << shift
                del settled[leaf]
            else:
                before = settled[leaf][1]
                settled[leaf] = (at["digit"], before + below, before + at["wanted"])
        if not settled:
            break
    return cuts


def kd_shards(docs: DataFrame, shards: int, dimensions: dict[str, Column], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, size, text_crc32, shard (from 0) and slot (its place there, gapless from 0).

    size is the number of UTF-8 bytes of the text plus 1 (NULL: no bytes), and
    the shards get nearly equal sums of it.  All documents start as one leaf.  A
    leaf with several shards is cut along the dimension in which it spreads
    widest, where the sizes before the cut reach half of its shards' share.
    ``dimensions`` are numbers (NULL counts as 0) that are scaled to their range.

    Texts that agree in every dimension stand beside each other in order of
    their hash, so equal texts stay in one shard.  Only those that together
    exceed a small share of a shard are dealt out row by row.  A shard may stay
    empty if there are fewer rows than shards or single texts exceed a shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    names = [f"d{i}" for i in range(len(dimensions))]
    numbers = [F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0)).alias(n) for n, c in zip(names, dimensions.values(), strict=True)]
    # written, so that row numbers stay what they are
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"), F.monotonically_increasing_id().alias("row"), *numbers), "sizes")
    ends = rows.agg(F.sum("size").alias("size"), *[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]).first()
    target = (ends["size"] or 0) / shards
    close = max(1.0, target * CLOSE)

    # each of these groups takes up more than TOGETHER of a shard, so there are at most shards / TOGETHER of them
    hot = rows.groupBy("text_key").agg(F.sum("size").alias("all"), F.count("*").alias("n")).where((F.col("all") > target * TOGETHER) & (F.col("n") > 1))
    rows = rows.join(F.broadcast(hot.select("text_key", F.lit(True).alias("hot"))), "text_key", "left")
    mark = F.shiftrightunsigned(F.when(F.col("hot"), F.xxhash64("text_key", "row")).otherwise(F.xxhash64("text_key")), 64 - HASHED)

    def place(name: str) -> Column:
        low, high = ends[f"min_{name}"] or 0.0, ends[f"max_{name}"] or 0.0
        step = F.floor((F.col(name) - low) / (high - low) * (STEPS - 1)) if high > low else F.lit(0)
        return F.shiftleft(step.cast("long"), HASHED).bitwiseOR(mark).alias(name)

    rows = stored(rows.select("id", "size", "text_crc32", "row", F.lit(0).alias("leaf"), *[place(n) for n in names]), "places")
    leaves = {0: shards}  # a leaf is named by its first shard
    while max(leaves.values()) > 1:
        along = {leaf: name for leaf, name in _widest(rows, names).items() if leaves[leaf] > 1}
        if not along:
            break
        place_there = _by_leaf({leaf: F.col(name) for leaf, name in along.items()}, F.lit(None).cast("long"))
        placed = rows.select("leaf", place_there.alias("place"), "size").where("place is not null")
        cuts = _medians(placed, {leaf: leaves[leaf] // 2 / leaves[leaf] for leaf in along}, close)
        moved = _by_leaf({leaf: F.when(F.col(along[leaf]) >= F.lit(cut), leaves[leaf] // 2).otherwise(0) for leaf, cut in cuts.items()}, F.lit(0))
        rows = stored(rows.withColumn("leaf", F.col("leaf") + moved), "leaves")
        leaves = {first: n for leaf, all_ in leaves.items() for first, n in ((leaf, max(1, all_ // 2)), (leaf + all_ // 2, all_ - all_ // 2))}

    # row numbers carry their partition, so slots are counted there and moved by what earlier partitions hold
    placed = rows.select("id", "size", "text_crc32", F.col("leaf").alias("shard"), F.shiftright("row", 33).alias("part"), "row")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    slot = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")) - 1
    return placed.withColumn("slot", slot).join(starts, ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("slot") + F.col("start")).cast("long").alias("slot"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` in 16 shards of nearly equal bytes; their number cannot grow without moving rows."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return kd_shards(docs, 16, text_dimensions()).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
