"""Best-fit packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultmart.llm.tokens import encoder, tokenizer_file
from vaultmart.session import stored

#: Texts that are encoded together.
STEP = 256


class CapacityTree:
    """Segment tree over remaining capacities that finds the tightest open one in logarithmic time."""

    def __init__(self, limit: int) -> None:
        self.size = 1 << limit.bit_length()
        self.filled = [False] * (2 * self.size)

    def set(self, capacity: int, filled: bool) -> None:
        node = capacity + self.size
        self.filled[node] = filled
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest capacity of at least ``length`` that has open sequences."""
        node = length + self.size
        while not self.filled[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.size


def best_fit(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over the number of pieces of each length.

    Equal pieces meet equal open sequences, so whole runs are placed at once:
    the result is that of placing piece by piece, but its size depends on the
    number of lengths and not of pieces.  Returns runs (length, first piece,
    pieces, first sequence, offset); the k-th piece of a run goes to the k-th
    sequence from the first one.
    """
    tree, opened, runs, sequences = CapacityTree(limit), {}, [], 0
    for length in sorted(counts, reverse=True):
        left, piece = counts[length], 0
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                capacity = limit
                first, n = sequences, -(-left // (limit // length))
                sequences += n
            else:
                first, n = opened[capacity].pop()
                if not opened[capacity]:
                    tree.set(capacity, False)
            each = min(capacity // length, left)
            used = min(n, left // each)
            for k in range(each):
                runs.append((length, piece, used, first, limit - capacity + k * length))
                piece += used
            left -= used * each
            for rest, start, size in ((capacity - each * length, first, used), (capacity, first + used, n - used)):
                if rest and size:
                    opened.setdefault(rest, []).append((start, size))
                    tree.set(rest, True)
    return runs


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document's token ids, followed by ``end_id``, in sequences of at most ``limit`` tokens.

    Only documents longer than ``limit`` are cut, into pieces of ``limit``
    tokens and a last one.  One row per piece: id, piece (from 0), start (the
    document's ids before it), length, ids_crc32 (of its ids as little-endian
    unsigned 32-bit integers), sequence_id and offset (its place there, without
    gaps).  NULL texts are empty and give one piece that holds the end id; rows
    that repeat an id, or have none, are packed like others.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (limit + 1)
        for batch in batches:
            for first in range(0, batch.num_rows, STEP):
                own, found = batch.slice(first, STEP), []
                for row, tokens in enumerate(ids(own["text"].to_pylist())):
                    tokens += end
                    for piece, start in enumerate(range(0, len(tokens), 4 * limit)):
                        data = tokens[start : start + 4 * limit]
                        length = len(data) // 4
                        found.append((row, piece, start // 4, length, zlib.crc32(data), seen[length]))
                        seen[length] += 1
                row, *columns = zip(*found, strict=True)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [own["id"].take(pa.array(row)), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), pa.array(np.full(len(row), part, np.int32))],
                    ["id", "piece", "start", "length", "ids_crc32", "seen", "part"],
                )

    pieces = stored(rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long, seen long, part int"), "pieces")
    # number the pieces of each length: those of earlier tasks, then the task's own count
    sizes = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = dict(sizes.groupBy("length").agg(F.sum("n")).collect())  # at most ``limit`` rows
    runs = np.array(sorted(best_fit(counts, limit)), np.int64).reshape(-1, 5)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.asarray(batch["seen"]) + np.asarray(batch["before"])
            run = np.searchsorted(keys, (np.asarray(batch["length"]) << 48) + number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(runs[run, 3] + number - runs[run, 1]), pa.array(runs[run, 4])],
                ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    numbered = pieces.join(offsets, ["length", "part"]).select("id", "piece", "start", "length", "ids_crc32", "seen", "before")
    return numbered.mapInArrow(place, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
