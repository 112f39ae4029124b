"""Shared steps of the set-similarity operators: MinHash bands, candidate groups and exact Jaccard checks.

Items are identified by a 64-bit hash of their content, so equal items are one
item from the start.  Items that share a band become candidates, the connected
components of candidates are groups, and only inside a group are contents
compared exactly.  Every content is therefore moved once, however many bands
it shares, except in groups too large for one task, which are compared in a
grid of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmart.llm.graph import connected_components, local_roots
from vaultmart.llm.words import mix, seeds
from vaultmart.session import stored

#: Items of one group that are compared in one task; larger groups are compared block by block.
BLOCK = 512
#: Values that are hashed together.
CACHED = 1 << 16
#: Bands as (bucket, band keys, items), or links found early as (bucket, left items, right items, linked).
PACKED = "bucket int, keys binary, items binary, linked boolean"


def band_count(percent: int, rows: int, missed: float = 1e-6) -> int:
    """Bands of ``rows`` values each after which a pair at ``percent`` similarity is missed with that chance at most."""
    return math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** rows))


def band_keys(values: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash band keys, one row per set; no set may be empty.  Repeated values do no harm."""
    factors = (seeds(bands * rows, 4) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    keys = np.empty((len(offsets) - 1, bands), np.uint64)
    first = 0
    while first < len(keys):  # runs of sets that stay in the processor's cache
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CACHED, "right")) - 1)
        short = (values[offsets[first] : offsets[end]] >> np.uint64(32)).astype(np.uint32)
        starts, scratch = offsets[first:end] - offsets[first], np.empty_like(short)
        lowest = np.empty((len(factors), end - first), np.uint64)
        for i, factor in enumerate(factors):
            np.multiply(short, factor, out=scratch)
            lowest[i] = np.minimum.reduceat(scratch, starts)
        key = np.arange(1, bands + 1, dtype=np.uint64)[:, None]
        for own in lowest.reshape(bands, rows, -1).transpose(1, 0, 2):
            key = key * np.uint64(0x9E3779B97F4A7C15) + own
        keys[first:end] = mix(key).T
        first = end
    return keys


def packed_bands(keys: np.ndarray, items: np.ndarray, buckets: int, merge: bool = True) -> pa.RecordBatch:
    """Band keys dealt to buckets, one row per bucket; with ``merge``, items that meet here already keep one of them per band.

    Without it, keys are cut to 32 bits, so a few items may meet by chance.
    """
    flat, owner = keys.ravel(), np.repeat(items, keys.shape[1])
    if not merge:
        return _dealt(flat, owner, buckets, [], np.uint32)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    first = np.concatenate([[True], flat[1:] != flat[:-1]]) if len(flat) else np.zeros(0, bool)
    leader = owner[first][np.cumsum(first) - 1] if len(flat) else owner
    met = owner != leader
    nodes, roots = local_roots(owner[met], leader[met])
    links = [(int(flat[0] % np.uint64(buckets)), nodes.tobytes(), roots.tobytes(), True)] if len(nodes) else []
    return _dealt(flat[first], owner[first], buckets, links)


def _dealt(flat: np.ndarray, owner: np.ndarray, buckets: int, rows: list, kind: type = np.uint64) -> pa.RecordBatch:
    target = (flat % np.uint64(buckets)).astype(np.int64)
    flat = flat if kind is np.uint64 else (flat >> np.uint64(32)).astype(kind)
    order = np.argsort(target, kind="stable")
    cuts = np.searchsorted(target[order], np.arange(buckets + 1))
    rows = rows + [(b, flat[order[i:j]].tobytes(), owner[order[i:j]].tobytes(), False) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if j > i]
    columns = list(zip(*rows, strict=True)) or [[], [], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary(), pa.bool_()), strict=True)], ["bucket", "keys", "items", "linked"])


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, items, left, right = [], [], [], []
    for batch in batches:
        for key, item, linked in zip(batch["keys"].to_pylist(), batch["items"].to_pylist(), batch["linked"].to_pylist(), strict=True):
            (left if linked else keys).append(np.frombuffer(key, np.int64 if linked else np.uint64))
            (right if linked else items).append(np.frombuffer(item, np.int64))
    if keys:
        flat, owner = np.concatenate(keys), np.concatenate(items)
        order = np.argsort(flat)
        flat, owner = flat[order], owner[order]
        same = np.flatnonzero(flat[1:] == flat[:-1])
        left.append(owner[same])
        right.append(owner[same + 1])
    if left:
        yield link_batch(*local_roots(np.concatenate(left), np.concatenate(right)))


def link_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def candidate_groups(packed: DataFrame, buckets: int) -> DataFrame:
    """(item, grp) of all items that share a band with another one, directly or through others."""
    links = packed.repartition(buckets, "bucket").mapInArrow(_bucket_links, "a long, b long")
    return connected_components(links).select(F.col("node").alias("item"), F.col("component").alias("grp"))


def bucket_count(df: DataFrame) -> int:
    """Buckets for the bands of ``df``: they grow with its partitions, so that each stays small."""
    return max(4 * df.rdd.getNumPartitions(), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def keyed_tables(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by the key columns."""
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [np.asarray(batch[k]) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for column in columns:
            change[1:] |= column[1:] != column[:-1]
        starts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for i, j in zip(starts[:-1], starts[1:], strict=True):
            key = tuple(c[i] for c in columns)
            if key != last and waiting:
                yield pa.concat_tables(waiting)
                waiting = []
            last = key
            waiting.append(table.slice(i, j - i))
    if waiting:
        yield pa.concat_tables(waiting)


def verified_components(members: DataFrame, content: str, link: Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(item, component) of items linked by ``link`` inside their group; see ``verified_links``."""
    return connected_components(verified_links(members, content, link)).select(F.col("node").alias("item"), "component")


def verified_links(members: DataFrame, content: str, link: Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links (a, b) that join the items that ``link`` finds similar inside their group.

    members: (item, grp, content), one row per item.  ``link`` gets the
    contents of a block and returns the places of linked pairs.  A group of
    more than BLOCK items is dealt to chunks, and every two chunks meet in a
    task of their own, so that no task holds more than a few blocks.  Items of
    a group that are known to be linked to each other, directly or through
    others, may be marked in a column ``joined``; they meet only the other
    items, of which each group has to have one.
    """
    members = stored(members if "joined" in members.columns else members.withColumn("joined", F.lit(False)), "members")
    blocks = lambda which: F.ceil(F.count_if(which) / BLOCK).cast("int")
    chunks = members.groupBy("grp").agg(blocks(~F.col("joined")).alias("open"), blocks(F.col("joined")).alias("closed"))
    dealt = lambda n: F.pmod(F.xxhash64("item"), F.col(n)).cast("int")
    cells = (
        members.join(chunks, "grp")
        .withColumn("own", F.when(F.col("joined"), F.col("open") + dealt("closed")).otherwise(dealt("open")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("open") - 1 + F.when(F.col("joined"), 0).otherwise(F.col("closed")))))
        .select("grp", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "item", content)
    )
    keys = ["grp", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in keyed_tables(batches, keys):
            if table.num_rows > 1:
                items = np.asarray(table["item"])
                left, right = link(table[content])
                if len(left):
                    yield link_batch(*local_roots(items[left], items[right]))

    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def similar_pairs(values: np.ndarray, offsets: np.ndarray, percent: int, group: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of sets with 100 * intersection >= percent * union, by a token-group matrix.

    Sets with equal smallest values are put side by side and taken in groups.
    For each group the union of its tokens is kept; a set needs at least its
    own ``percent`` share of tokens in that union to be similar to any member,
    so only groups that reach this bound are opened and counted member by member.
    """
    sizes = np.diff(offsets)
    n = len(sizes)
    if n == 2:
        common = len(np.intersect1d(values[: offsets[1]], values[offsets[1] :], assume_unique=True))
        near = common and 100 * common >= percent * (sizes.sum() - common)
        return (np.array([0]), np.array([1])) if near else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    order = np.argsort(values[offsets[:-1]], kind="stable")
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    _, token, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count[token] > 1)
    renumber = np.cumsum(count > 1) - 1
    token, owner = renumber[token[shared]], np.repeat(place, sizes)[shared]
    by_token = np.argsort(token, kind="stable")
    token, owner = token[by_token], owner[by_token]
    total, width = int(renumber[-1]) + 1, 4096
    cuts = np.searchsorted(token, np.arange(0, total + width, width))
    groups = np.arange(0, n, group)

    def blocks() -> Iterator[np.ndarray]:
        for k, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            block = np.zeros((n, width), np.float32)
            block[owner[i:j], token[i:j] - k * width] = 1
            yield block

    bound = np.zeros((n, len(groups)), np.float32)
    for block in blocks():
        bound += block @ np.maximum.reduceat(block, groups, axis=0).T
    sizes = sizes[order]
    opened = 100 * bound >= percent * sizes[:, None]
    common = np.zeros((n, n), np.float32)
    for block in blocks():
        for g in np.flatnonzero(opened.any(axis=0)):
            asking, end = np.flatnonzero(opened[:, g]), min(n, (g + 1) * group)
            common[asking, g * group : end] += block[asking] @ block[g * group : end].T
    common = common.astype(np.int64)
    left, right = np.nonzero((common > 0) & (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)))
    above = left < right
    return order[left[above]], order[right[above]]
