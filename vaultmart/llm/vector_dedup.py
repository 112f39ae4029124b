"""Near copies among embeddings, found with spherical-cap filters from a random product code."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.llm.graph import connected_components, local_roots
from vaultmart.llm.similar import keyed_tables
from vaultmart.session import stored

#: Vectors a filter holds on average, and the most of each side that one task compares.
FILTER_SIZE, BLOCK = 1000, 1024
#: Blocks of the product code.
PARTS = 2
#: How far, in standard deviations, a pair's scores may drift apart before it is missed.
DRIFT = 5.0


def product_code(dimension: int, words: int) -> list[np.ndarray]:
    """``words`` random directions for each part of the dimensions; a filter is one direction from each part."""
    draw = np.random.default_rng(dimension)
    return [draw.standard_normal((len(part), words)) / math.sqrt(dimension) for part in np.array_split(np.arange(dimension), PARTS)]


def decode(unit: np.ndarray, code: list[np.ndarray], margin: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's best filter, and all (row, filter) that score within ``margin`` of it.

    The list is built part by part: a partial choice is dropped as soon as it
    has lost more than the margin, so that the filters are never all scored.
    """
    rows, filters, lost = np.arange(len(unit)), np.zeros(len(unit), np.int64), np.zeros(len(unit))
    home, column = np.zeros(len(unit), np.int64), 0
    for part in code:
        scores = unit[:, column : column + len(part)] @ part
        column += len(part)
        home = home * part.shape[1] + scores.argmax(1)
        total = lost[:, None] + (scores.max(1)[:, None] - scores)[rows]
        place, word = np.nonzero(total <= margin)
        rows, filters, lost = rows[place], filters[place] * part.shape[1] + word, total[place, word]
    return home, rows, filters


def near_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row (id, n_links, component_id, kept) per row of ``vectors``.

    Two vectors link when their labels and lengths are equal and their cosine,
    in double precision, is at least ``cosine``.  n_links counts the vectors
    linked directly, component_id is the smallest id reachable by links and
    kept marks that one.

    Every vector is stored under its best filter only, and asks all filters
    that score nearly as high for it, so each pair is counted once from each
    end.  The margin covers ``DRIFT`` standard deviations of how a pair at the
    threshold drifts apart, whatever the data, as the filters are random.  A
    filter with many vectors is compared in a grid of blocks.

    Vectors that are NULL, zero, or hold NULL or non-finite values link with
    nothing, and neither do those with a NULL label or id.  Of rows that repeat
    an id, the smallest (label, vector) counts for all.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where("id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    single = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.label", "v.vector")
    single = stored(single.withColumn("size", F.size("vector")), "vectors")
    words = max(2, math.ceil((single.count() / FILTER_SIZE) ** (1 / PARTS)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["size"])
            for size in np.unique(sizes).tolist():
                code, margin = product_code(size, words), DRIFT * math.sqrt(2 * max(0.0, 2 - 2 * cosine) / size)
                chosen = np.flatnonzero(sizes == size)
                for start in range(0, len(chosen), 1024):
                    own = batch.take(pa.array(chosen[start : start + 1024]))
                    values = np.asarray(own["vector"].flatten()).reshape(-1, size)
                    scale = np.abs(values).max(1)
                    filled = np.flatnonzero(scale > 0)
                    unit = values[filled] / scale[filled, None]
                    unit /= np.sqrt((unit * unit).sum(1))[:, None]
                    home, asking, filters = decode(unit, code, margin)
                    lists = np.searchsorted(asking, np.arange(len(filled) + 1)) if len(asking) else np.zeros(len(filled) + 1)
                    order = np.argsort(asking, kind="stable")
                    own = own.take(pa.array(filled))
                    yield pa.RecordBatch.from_arrays(
                        [own["id"], own["label"], own["size"], pa.array(home), pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), pa.array(filters[order])), pa.array([x.tobytes() for x in unit], pa.binary())],
                        ["id", "label", "size", "home", "filters", "unit"],
                    )

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    placed = stored(single.mapInArrow(place, f"id {kinds['id']}, label {kinds['label']}, size int, home long, filters array<long>, unit binary"), "filters")
    key = ["label", "size", "filter"]
    kept = placed.select("label", "size", F.col("home").alias("filter"), F.lit(True).alias("stored"), "id", "unit")
    asked = placed.select("label", "size", F.explode("filters").alias("filter"), F.lit(False).alias("stored"), "id", "unit")
    both = kept.unionByName(asked)
    blocks = lambda side: F.ceil(F.sum(F.when(side, 1).otherwise(0)) / BLOCK).cast("int")
    grid = both.groupBy(*key).agg(blocks(F.col("stored")).alias("down"), blocks(~F.col("stored")).alias("across")).where("down > 0 and across > 0")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    cells = both.join(grid, key).withColumn("other", F.explode(F.sequence(F.lit(0), F.when(F.col("stored"), F.col("across")).otherwise(F.col("down")) - 1)))
    cells = cells.select(
        F.xxhash64(*key, F.when(F.col("stored"), own("down")).otherwise(F.col("other")), F.when(F.col("stored"), F.col("other")).otherwise(own("across"))).alias("cell"),
        "stored", "id", "unit",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in keyed_tables(batches, ["cell"]):
            side, ids = np.asarray(table["stored"]), np.asarray(table["id"])
            unit = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(len(ids), -1)
            near = unit[~side] @ unit[side].T >= cosine
            near &= ids[~side][:, None] != ids[side][None, :]
            count = near.sum(1)
            if count.any():
                asking, found = np.nonzero(near)
                nodes, roots = local_roots(ids[~side][asking], ids[side][found])
                a = np.concatenate([ids[~side][count > 0], nodes])
                b = pa.array(np.concatenate([np.zeros((count > 0).sum(), np.int64), roots]), mask=np.arange(len(a)) < (count > 0).sum())
                yield pa.RecordBatch.from_arrays([pa.array(a), b, pa.array(np.concatenate([count[count > 0], np.zeros(len(nodes), np.int64)]))], ["a", "b", "n"])

    links = stored(cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long, n long"), "vector_links")
    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    components = connected_components(links.where("b is not null").select("a", "b"))
    result = rows.select("id").join(counts, F.col("id") == F.col("a"), "left").join(components, F.col("id") == F.col("node"), "left")
    component = F.coalesce("component", "id")
    return result.select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def near_copy_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among ``embeddings`` of the same label, at a cosine of 0.98 or more."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
