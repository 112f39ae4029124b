"""Quality classifier: a factorisation machine over hashed words and statistics of a text's structure."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.llm.words import SPACED, byte_slices, span_hashes, word_spans

#: Places for hashed words, and for the binned statistics that follow them.
WORD_BITS, BINS = 15, 24
#: Labelled documents that a model is fitted on at most, about; more do not change it noticeably.
SAMPLE = 10_000
#: Score from which a text counts as good.
ACCEPTED = 0.7


def _classes() -> np.ndarray:
    """Byte classes: 1 upper case, 2 digit, 3 sentence mark, 4 other sign, 5 line break, 6 beyond ASCII, 0 the rest."""
    table = np.zeros(256, np.uint8)
    table[0x21:0x7F] = 4
    table[0x41:0x5B], table[0x61:0x7B], table[0x30:0x3A], table[10], table[0x80:] = 1, 0, 2, 5, 6
    table[[ord(c) for c in ".,;:'\"-?"]] = 3
    return table


_CLASSES = _classes()


def features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, end row, places, values, offsets) of the sparse features of whole texts.

    Hashed words have the square root of their count, scaled to length one;
    each statistic has a one in its bin: text and word length, shares of byte
    classes, of distinct words and of words that repeat the one before.
    """
    for first, end, data, offsets in byte_slices(column):
        starts, ends, words = word_spans(data, offsets, SPACED)
        hashes = span_hashes(data, starts, ends)
        n = np.diff(offsets)
        row = np.repeat(np.arange(len(n)), np.diff(words))
        keys, counts = np.unique((row << WORD_BITS) + (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), return_counts=True)
        owner = keys >> WORD_BITS
        scale = np.sqrt(np.maximum(np.diff(words), 1))
        size, total = np.maximum(n, 1), np.maximum(np.diff(words), 1)
        kinds = np.bincount(np.repeat(np.arange(len(n)), n) * 7 + _CLASSES[data], minlength=7 * len(n)).reshape(-1, 7)
        again = np.zeros(len(hashes) + 1, np.int64)
        again[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else 0
        share = lambda x: np.sqrt(x)
        distinct = np.bincount(owner, minlength=len(n))
        statistics = [
            np.log2(size) / 24, np.log2(1 + n / total) / 8, *(share(kinds[:, k] / size) for k in range(1, 7)),
            distinct / total, share((again[words[1:]] - again[np.minimum(words[:-1] + 1, words[1:])]) / total),
        ]
        bins = np.stack([(1 << WORD_BITS) + BINS * k + np.minimum(x * BINS, BINS - 1).astype(np.int64) for k, x in enumerate(statistics)], 1)
        places = np.concatenate([keys & ((1 << WORD_BITS) - 1), bins.ravel()])
        values = np.concatenate([np.sqrt(counts) / scale[owner], np.ones(bins.size)])
        order = np.argsort(np.concatenate([owner, np.repeat(np.arange(len(n)), bins.shape[1])]), kind="stable")
        yield first, end, places[order], values[order].astype(np.float32), np.concatenate([[0], np.cumsum(distinct + bins.shape[1])])


@dataclass
class FactorisationMachine:
    """w0 + sum w_i x_i + sum of <v_i, v_j> x_i x_j over all pairs, in time linear in the features present."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, places: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores before the sigmoid; also the scaled factors and their sums, from which gradients follow."""
        scaled = self.factors[places] * values[:, None]
        sums = np.add.reduceat(scaled, offsets[:-1], axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(1), offsets[:-1])
        pairs = 0.5 * ((sums * sums).sum(1) - squares)
        return self.bias + np.add.reduceat(self.weights[places] * values, offsets[:-1]) + pairs, scaled, sums

    def scores(self, places: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(places, values, offsets)[0].astype(np.float64), -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 6, epochs: int = 8, rate: float = 0.05, batch: int = 64) -> FactorisationMachine:
    """Logistic loss by adaptive gradient steps over batches of (places, values) rows."""
    draw = np.random.default_rng(11)
    n = (1 << WORD_BITS) + BINS * 16
    machine = FactorisationMachine(0.0, np.zeros(n, np.float32), draw.normal(0, 0.02, (n, rank)).astype(np.float32))
    seen_w, seen_v = np.full(n, 1e-2, np.float32), np.full((n, rank), 1e-2, np.float32)
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for start in range(0, len(rows), batch):
            chosen = order[start : start + batch]
            places = np.concatenate([rows[i][0] for i in chosen])
            values = np.concatenate([rows[i][1] for i in chosen])
            sizes = np.array([len(rows[i][0]) for i in chosen])
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            raw, scaled, sums = machine.raw(places, values, offsets)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]).astype(np.float32) / len(chosen)
            each = np.repeat(error, sizes) * values
            used, back = np.unique(places, return_inverse=True)
            step_w = np.bincount(back, each, len(used)).astype(np.float32) + 1e-6 * machine.weights[used]
            inner = each[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)
            step_v = np.stack([np.bincount(back, inner[:, f], len(used)) for f in range(rank)], 1).astype(np.float32) + 1e-5 * machine.factors[used]
            seen_w[used] += step_w**2
            seen_v[used] += step_v**2
            machine.weights[used] -= rate * step_w / np.sqrt(seen_w[used])
            machine.factors[used] -= rate * step_v / np.sqrt(seen_v[used])
            machine.bias -= rate * float(error.sum())
    return machine


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: crc32 of its id, as text, leaves 2 modulo 4."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Fit a model on labelled documents (doc_id, quality 0 or 1) that are not held out.

    About ``sample`` of them, chosen by a hash of the id, reach the driver as
    numbers, not texts.  Labels that are NULL or differ for one id are left
    out.  Without any usable label every text scores one half.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
    usable = usable.where((F.col("quality") == F.col("other")) & ~held_out())
    count = max(1, usable.count())
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(count)) < sample).select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("quality"))
    rows = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id")  # about ``sample`` rows

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, places, values, offsets in features(batch["text"]):
                pairs = [(places[a:b].astype(np.int32).tobytes(), values[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, end - first), batch["quality"].slice(first, end - first), *(pa.array(c, pa.binary()) for c in zip(*pairs, strict=True))], ["id", "quality", "places", "values"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(prepare, f"id {kind}, quality int, places binary, values binary").collect()
    found.sort(key=lambda r: (r["id"], r["places"]))
    if not found:
        return fit([], np.zeros(0), epochs=0)
    return fit([(np.frombuffer(r["places"], np.int32), np.frombuffer(r["values"], np.float32)) for r in found], np.array([r["quality"] for r in found], np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted) for every row of ``docs``, from its whole text alone; NULL texts are empty."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, *sparse in features(batch["text"]):
                found = model.scores(*sparse)
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, end - first), pa.array(found), pa.array((found >= ACCEPTED).astype(np.int32))], ["id", "score", "predicted"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that a model fitted on ``labels`` rejects; all columns and whole texts stay.

    Without any usable label there is nothing to reject by, and all documents stay.
    """
    model = fit_quality(docs, labels)
    if not model.weights.any():
        return docs
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index("text")]

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [model.scores(*sparse) >= ACCEPTED for _, _, *sparse in features(batch[text])]
            if keep:
                yield batch.filter(pa.array(np.concatenate(keep)))

    plain = docs.toDF(*names)
    return plain.mapInArrow(accept, plain.schema).toDF(*docs.columns)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document of ``documents``: doc_id, held_out, score, predicted."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scores = score_quality(docs, fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")
