"""Hard negatives by exact inner products, reading only the blocks of vectors that can matter to an anchor.

Vectors are sorted along a Hilbert curve, one label after the other, and
written as Parquet rows that hold a block each.  Beside its vectors a block
keeps its label and the least and greatest value of every dimension.  From
these, interval arithmetic bounds the scores of a whole block against an
anchor, so a search reads the bounds first and then only blocks whose scores
can fall into one of the anchor's windows and among its best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultmart.session import stored

#: Vectors of a block, and anchors or blocks that meet in one task.
BLOCK, ANCHORS, MEETING = 1024, 4096, 64
#: Dimensions of the curve and bits of each: together fewer than 64.
CURVE, BITS = 15, 4
BLOCKS = "block long, label long, n int, low binary, high binary, ids binary, vectors binary"
FOUND = "anchor long, window int, id long, score long"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``points``, whose whole numbers have ``bits`` bits."""
    x = points.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):  # turn each cell into the orientation that its parent gives it
        below = (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= parity
    key = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> level) & 1
    return key


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter rows end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes, values = np.asarray(column.value_lengths()), np.asarray(column.flatten())
    if len(values) == width * len(column):
        return values.reshape(len(column), width)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in the narrowest type that holds them; ``_unpacked`` tells it by the length."""
    most = max(abs(int(values.min())), abs(int(values.max()))) if values.size else 0
    return values.astype(next(t for t in ("<i2", "<i4", "<i8") if most < 1 << (8 * np.dtype(t).itemsize - 1))).tobytes()


def _unpacked(data: bytes, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{len(data) // max(1, rows * width)}").reshape(rows, width) if width and rows else np.zeros((rows, width), np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers."""
    most = np.abs(a.astype(np.float64)).sum(1).max(initial=0) * np.abs(b.astype(np.float64)).max(initial=0)
    kind = np.float64 if most < 2**53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def write_blocks(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` (id long, label long, vector array<long>) as written blocks (see BLOCKS), in order of label and curve."""
    spread = [F.struct((F.max(F.get("vector", F.lit(i))) - F.min(F.get("vector", F.lit(i)))).alias("wide"), F.lit(i).alias("i"),
                       F.min(F.get("vector", F.lit(i))).alias("low")) for i in range(width)]
    widest = rows.agg(F.slice(F.reverse(F.array_sort(F.array(*spread))), 1, CURVE).alias("s")).first()["s"] if width else []
    chosen = [(r["i"], r["low"] or 0, max(1, r["wide"] or 0)) for r in widest or []]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch["vector"], width).astype(np.float64)
            cells = [np.clip((vectors[:, i] - low) / wide * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64) for i, low, wide in chosen]
            keys = hilbert_keys(np.stack(cells, 1), BITS) if cells else np.zeros(batch.num_rows, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], [*batch.schema.names, "key"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 32, None

        def block(part: pa.Table) -> pa.RecordBatch:
            nonlocal number
            vectors = _matrix(part["vector"], width)
            low, high = (vectors.min(0), vectors.max(0)) if width else (vectors, vectors)
            number += 1
            values = [number, part["label"][0].as_py(), len(part), low.astype("<i8").tobytes(), high.astype("<i8").tobytes(), np.asarray(part["id"]).astype("<i8").tobytes(), _packed(vectors)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, (pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 4), strict=True)],
                ["block", "label", "n", "low", "high", "ids", "vectors"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            labels = np.asarray(waiting["label"])
            cuts = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(), len(labels)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                while end - start >= BLOCK or (end < len(labels) and end > start):
                    size = min(BLOCK, end - start)
                    yield block(waiting.slice(start, size))
                    start += size
            waiting = waiting.slice(start) if start < len(labels) else None
        if waiting is not None:
            yield block(waiting)

    keys = rows.select("id", "label", "vector").mapInArrow(keyed, "id long, label long, vector array<long>, key long")
    parts = max(rows.rdd.getNumPartitions(), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = keys.repartitionByRange(parts, "label", "key", "id").sortWithinPartitions("label", "key", "id").select("id", "label", "vector")
    return stored(ordered.mapInArrow(pack, BLOCKS), "blocks")


def _bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any vector between ``low`` and ``high`` of each block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(up, low) + products(down, high), products(up, high) + products(down, low)


def best_in_windows(blocks: DataFrame, anchors: DataFrame, width: int, k: int, same_label: bool) -> DataFrame:
    """(anchor, window, id, score, rank): the ``k`` best rows of ``blocks`` in each window of each anchor.

    anchors: (anchor long, id long, label long, vector array<long>, windows
    array<struct<low long, high long>>), scores within both ends of a window.
    Rows with the anchor's own id are left out; of the others those with its
    label count if ``same_label``, and those with another label if not.  Higher
    scores come first, and of equal ones the smaller id.
    """
    groups = max(1, -(-anchors.count() // ANCHORS))
    meetings = max(1, -(-blocks.count() // MEETING))
    packed = anchors.withColumn("grp", F.pmod(F.xxhash64("anchor"), F.lit(groups)).cast("int")).groupBy("grp").agg(F.collect_list(F.struct("anchor", "id", "label", "vector", "windows")).alias("own"))
    packed = stored(packed, "anchors")  # a row holds some ANCHORS anchors
    everywhere = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    meeting = F.pmod(F.xxhash64("block"), F.lit(meetings)).cast("int").alias("meeting")

    def opened(own: pa.Table, table: pa.Table) -> tuple:
        """The anchors of a group; their least and greatest score in each block; and whether they need to read it."""
        rows = own["own"].combine_chunks().flatten()
        names = {f.name: rows.field(i) for i, f in enumerate(rows.type)}
        vectors = _matrix(names["vector"], width)
        sizes = np.asarray(names["windows"].value_lengths())
        windows = names["windows"].flatten()
        owner, low, high = np.repeat(np.arange(len(sizes)), sizes), np.asarray(windows.field(0)), np.asarray(windows.field(1))
        ends = [np.stack([np.frombuffer(x, "<i8") for x in table[c].to_pylist()]) if width else np.zeros((len(table), 0), np.int64) for c in ("low", "high")]
        least, most = _bounds(vectors, *ends)
        fits = (np.asarray(names["label"])[:, None] == np.asarray(table["label"])[None]) == same_label
        reaches = fits[owner] & (most[owner] >= low[:, None]) & (least[owner] <= high[:, None])
        # blocks that lie in the window as a whole and hold k rows besides the anchor set a score that the others must reach
        whole = reaches & (least[owner] >= low[:, None]) & (most[owner] <= high[:, None]) & (np.asarray(table["n"]) > k)[None]
        needed = np.where(whole, least[owner], np.iinfo(np.int64).min).max(1, initial=np.iinfo(np.int64).min)
        return names, vectors, owner, low, high, most, reaches & (most[owner] >= needed[:, None])

    def choose(key: tuple, zones: pa.Table, own: pa.Table) -> pa.Table:
        if not len(zones) or not len(own):
            return pa.table({"grp": pa.array([], pa.int32()), "block": pa.array([], pa.int64())})
        wanted = opened(own, zones)[-1].any(0)
        return pa.table({"grp": pa.array(np.full(int(wanted.sum()), key[0].as_py(), np.int32)), "block": zones["block"].filter(pa.array(wanted))})

    def compare(_: tuple, table: pa.Table, own: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
        if len(table) and len(own):
            names, vectors, owner, low, high, most, reaches = opened(own, table)
            ids, number = np.asarray(names["id"]), np.arange(len(owner)) - np.searchsorted(owner, owner)
            best = np.full(len(owner), np.iinfo(np.int64).min)  # the k-th best score of each window so far
            kept: list[tuple] = []
            for b in np.argsort(-most.max(0)):  # promising blocks first
                asking = np.flatnonzero(reaches[:, b] & (most[owner, b] >= best))
                if not len(asking):
                    continue
                others = np.frombuffer(table["ids"][b].as_py(), "<i8")
                people, place = np.unique(owner[asking], return_inverse=True)
                scores = products(vectors[people], _unpacked(table["vectors"][b].as_py(), len(others), width))[place]
                inside = (scores >= np.maximum(low[asking], best[asking])[:, None]) & (scores <= high[asking][:, None]) & (others != ids[owner[asking]][:, None])
                w, column = np.nonzero(inside)
                kept.append((asking[w], others[column], scores[w, column]))
                w, i, s = (np.concatenate(x) for x in zip(*kept, strict=True))
                order = np.lexsort((i, -s, w))
                w, i, s = w[order], i[order], s[order]
                rank = np.arange(len(w)) - np.searchsorted(w, w)
                kept = [(w[rank < k], i[rank < k], s[rank < k])]
                last = rank == k - 1
                best[w[last]] = s[last]
            if kept:
                w, i, s = kept[0]
                out = [[np.asarray(names["anchor"])[owner[w]]], [number[w]], [i], [s]]
        arrays = [np.concatenate(x) for x in out]
        return pa.table([pa.array(arrays[0]), pa.array(arrays[1].astype(np.int32)), pa.array(arrays[2]), pa.array(arrays[3])], ["anchor", "window", "id", "score"])

    zones = blocks.select("block", "label", "n", "low", "high", meeting, everywhere("grp", groups))
    groups_there = packed.select("grp", "own", everywhere("meeting", meetings))
    wanted = zones.groupBy("grp", "meeting").cogroup(groups_there.groupBy("grp", "meeting")).applyInArrow(choose, "grp int, block long")
    read = blocks.join(wanted, "block").select("grp", "block", "label", "n", "low", "high", "ids", "vectors", meeting)
    found = read.groupBy("grp", "meeting").cogroup(groups_there.groupBy("grp", "meeting")).applyInArrow(compare, FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: Column | str, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
    scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` selects.

    Each component x counts as floor(scale * x), and a score is the inner
    product of these whole numbers; a shorter vector is filled up with zeros.
    An anchor's positives are the best rows of its label, and for each of them
    the best rows of other labels are returned whose score is ``least`` to
    ``most`` percent of the positive's.  Equal scores go by id.

    Rows with a NULL id or label, a NULL vector, or a component that is NULL or
    not finite take no part.  A row that repeats an id counts as another row,
    but none is its own positive.  Anchors without positives, or positives
    without negatives in their range, give no rows.
    """
    finite = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
    rows = stored(rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
        (F.expr(anchors) if isinstance(anchors, str) else anchors).alias("asks"), F.monotonically_increasing_id().alias("anchor")), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = write_blocks(rows, width)
    all_ = F.array(F.struct(F.lit(-(1 << 63)).cast("long").alias("low"), F.lit((1 << 63) - 1).cast("long").alias("high")))
    asking = rows.where("asks").select("anchor", "id", "label", "vector", all_.alias("windows"))
    near = stored(best_in_windows(blocks, asking, width, positives, True), "positives")

    share = lambda percent, f: f(F.col("score").cast("decimal(19,0)") * percent / 100).cast("long")
    window = F.struct("rank", F.col("id").alias("positive"), "score", share(least, F.ceil).alias("low"), share(most, F.floor).alias("high"))
    windows = near.groupBy("anchor").agg(F.array_sort(F.collect_list(window)).alias("near"))  # at most ``positives`` each
    asking = asking.drop("windows").join(windows, "anchor")
    ends = F.transform("near", lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high")))
    found = best_in_windows(blocks, asking.select("anchor", "id", "label", "vector", ends.alias("windows")), width, negatives, False)
    own = asking.select("anchor", F.col("id").alias("anchor_id"), F.posexplode("near").alias("window", "near"))
    return found.join(own, ["anchor", "window"]).select(
        "anchor_id", F.col("near.positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        F.col("near.score").alias("positive_score"), F.col("score").alias("negative_score"))
