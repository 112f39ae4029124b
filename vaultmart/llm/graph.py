"""Connected components of a link table, without collecting links, components or hubs anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.session import stored


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links (a, b) that are not the smallest of their component, and that smallest node."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = places[: len(a)], places[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right, root[left], root[right]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    own = root != np.arange(len(nodes))
    return nodes[own], nodes[root[own]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by links to the smallest node of each component they form."""
    both = [(np.asarray(b["a"]), np.asarray(b["b"])) for b in batches]
    if both:
        a, b = (np.concatenate(side) for side in zip(*both, strict=True))
        nodes, roots = local_roots(a, b)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long) that has a link to another node.

    The component is its smallest node.  Self links and NULLs are ignored,
    repeated links do no harm, and no links give no rows.  Each task first
    contracts the links it holds.  Then, until every node links only to a
    smallest one, nodes pass their smallest neighbour to their larger ones and
    after that to their smaller ones, which shrinks a component to a star in
    about log(size) rounds.  Each round's links are written to the shared work
    folder, which bounds what a lost executor has to repeat.
    """
    settled = lambda df: stored(df.distinct().mapInArrow(_contract, "a long, b long"), "links")
    edges = settled(links.where("a <> b").select("a", "b"))
    while True:
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        outward = stored(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a").where("b <> low").select("b", "low").toDF("a", "b")
        edges = settled(inward.unionByName(lowest.toDF("a", "b")))
    return edges.toDF("node", "component").unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
