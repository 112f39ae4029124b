"""Language-model scores of whole documents, next to a smoothed unigram score, learned from the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.llm import recurrent
from vaultmart.llm.similar import bucket_count
from vaultmart.llm.words import SPACED, seeds, word_hashes
from vaultmart.session import stored

#: Frequent words, whose counts every task knows and which the model predicts one by one, are about this many times
#: the square root of all distinct words: they grow with the corpus, and a task can still hold them.  The others are
#: counted where they meet.
FREQUENT = 50
#: Passes of training, each over another part of the corpus, with the models of all tasks averaged in between.
ROUNDS = 3
#: Tokens that are laid out together.
BLOCK_TOKENS = 1_500_000
#: The token after every text; words are 64-bit hashes, and this value stands for no word.
END = seeds(1, 9)
PACKED = "bucket int, words binary, numbers binary"


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: crc32 of its id, as text, leaves 1 modulo 5."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 1, F.lit(False))


def _deal(words: np.ndarray, numbers: np.ndarray, buckets: int) -> pa.RecordBatch:
    target = (words % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    cuts = np.searchsorted(target[order], np.arange(buckets + 1))
    rows = [(b, words[order[i:j]].tobytes(), numbers[order[i:j]].tobytes()) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if j > i]
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["bucket", "words", "numbers"])


def _gather(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    words, numbers = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in batches:
        words += [np.frombuffer(x, np.uint64) for x in batch["words"].to_pylist()]
        numbers += [np.frombuffer(x, np.int64) for x in batch["numbers"].to_pylist()]
    return np.concatenate(words), np.concatenate(numbers)


def _runs(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, tokens, offsets) of slices of texts, each text followed by the end token."""
    for batch in batches:
        for first, end, words, offsets in word_hashes(batch["text"], SPACED):
            n = end - first
            tokens = np.insert(words, offsets[1:], END[0])
            yield batch.slice(first, n), tokens, offsets + np.arange(n + 1)


class Vocabulary:
    """Counts of the frequent words, and the symbols that the model knows them by."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, tokens: int, distinct: int) -> None:
        order = np.argsort(words)
        self.words, self.counts, self.tokens, self.distinct = words[order], counts[order], tokens, distinct
        self.norm = tokens + 0.5 * (distinct + 1)
        # symbol 0 stands for every other word
        rank = np.lexsort((self.words, -self.counts))
        self.symbols = np.zeros(len(words), np.int32)
        self.symbols[rank] = np.arange(1, len(rank) + 1)
        shares = np.full(len(rank) + 1, 0.5)
        shares[1 : len(rank) + 1] += self.counts[rank]
        self.rest = self.norm - (self.counts + 0.5).sum()
        shares[0] = self.rest
        self.shares = shares / shares.sum()

    def places(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token among the frequent words, and whether it is one."""
        if not len(self.words):
            return np.zeros(len(tokens), np.int64), np.zeros(len(tokens), bool)
        place = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return place, self.words[place] == tokens

    def sequence(self, tokens: np.ndarray, offsets: np.ndarray, place: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the model reads and predicts at each token: it reads the one before, and a start sign first."""
        targets = np.where(known, self.symbols[place], 0) if len(self.words) else np.zeros(len(tokens), np.int32)
        other = recurrent.SHARED + (tokens % np.uint64(recurrent.INPUTS - recurrent.SHARED)).astype(np.int32)
        inputs = np.empty(len(tokens), np.int32)
        inputs[1:] = np.where((targets > 0) & (targets < recurrent.SHARED), targets, other)[:-1]
        inputs[offsets[:-1]] = recurrent.INPUTS
        return inputs, targets.astype(np.int32)


def count_words(docs: DataFrame, buckets: int) -> Vocabulary:
    """Count every token of ``docs`` (text); the most frequent words and the totals come to the driver."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, tokens, _ in _texts(batches):
            held.append(tokens)
            size += len(tokens)
            if size >= BLOCK_TOKENS:
                yield _deal(*np.unique(np.concatenate(held), return_counts=True), buckets)
                held, size = [], 0
        if held:
            yield _deal(*np.unique(np.concatenate(held), return_counts=True), buckets)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = _gather(batches)
        order = np.argsort(words)
        first = _runs(words[order])
        if len(first):
            words, counts = words[order][first], np.add.reduceat(counts[order], first)
            each = math.ceil(FREQUENT * math.sqrt(len(words) / buckets))  # of about len(words) * buckets in all
            top = np.lexsort((words, -counts))[:each]
            yield pa.RecordBatch.from_arrays([pa.array([words[top].tobytes()]), pa.array([counts[top].tobytes()]), pa.array([int(counts.sum())]), pa.array([len(words)])], ["words", "counts", "tokens", "distinct"])

    merged = docs.select("text").mapInArrow(local, PACKED).repartition(buckets, "bucket").mapInArrow(merge, "words binary, counts binary, tokens long, distinct long")
    rows = merged.collect()  # the frequent words, and two totals per task
    words = np.frombuffer(b"".join(bytes(r["words"]) for r in rows), np.uint64)
    counts = np.frombuffer(b"".join(bytes(r["counts"]) for r in rows), np.int64)
    return Vocabulary(words, counts, sum(r["tokens"] for r in rows), sum(r["distinct"] for r in rows))


def train_model(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Train on all ``docs`` (text, part): every task learns from its own texts, and their parameters are averaged."""
    flat = recurrent.initial(vocabulary.shares)
    seen = np.full(len(flat), 1e-6, np.float32)
    pieces = 16
    cuts = np.linspace(0, len(flat), pieces + 1).astype(int)

    for part in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch], flat: np.ndarray = flat, seen: np.ndarray = seen) -> Iterator[pa.RecordBatch]:
            own, history, learned, held, size = flat, seen, 0, [], 0

            def step() -> None:
                nonlocal own, history, learned, held, size
                inputs, targets, sizes = (np.concatenate(x) for x in zip(*held, strict=True))
                own, history = recurrent.train(own, history, inputs, targets, np.concatenate([[0], np.cumsum(sizes)]))
                learned, held, size = learned + len(inputs), [], 0

            for _, tokens, offsets in _texts(batches):
                held.append((*vocabulary.sequence(tokens, offsets, *vocabulary.places(tokens)), np.diff(offsets)))
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    step()
            if held:
                step()
            if learned:
                both = [np.stack([own[a:b], history[a:b]]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(pieces, dtype=np.int32)), pa.array([x.tobytes() for x in both]), pa.array(np.full(pieces, learned))], ["piece", "values", "n"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list] = {}
            for batch in batches:
                for piece, data, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    total = sums.setdefault(piece, [0.0, 0])
                    total[0], total[1] = total[0] + np.frombuffer(data, np.float32).astype(np.float64) * n, total[1] + n
            for piece, (data, n) in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([(data / n).astype(np.float32).tobytes()]), pa.array([n])], ["piece", "values", "n"])

        schema = "piece int, values binary, n long"
        texts = docs.where(F.col("part") == part).select("text")
        rows = texts.mapInArrow(learn, schema).repartition(pieces, "piece").mapInArrow(average, schema).collect()  # one model
        if rows:
            both = [np.frombuffer(r["values"], np.float32).reshape(2, -1) for r in sorted(rows, key=lambda r: r["piece"])]
            flat, seen = np.concatenate(both, axis=1)
    return flat


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with two decimal log-probabilities of its whole text.

    Tokens are words split at ASCII white space, A-Z as a-z, and one end token;
    a NULL text has the end only.  Both scores learn from all documents that
    ``held_out`` does not keep back.  base_score sums log10((c + 0.5) / (N +
    0.5 * (V + 1))) over the tokens, c being a token's count, N that of all and
    V that of distinct ones.  score is the recurrent model's probability: it
    predicts the frequent words, which grow in number with the corpus, one by
    one and the rare others as one symbol, whose probability they share by
    their smoothed counts.

    Also n_tokens, n_known (tokens with c > 0), train_tokens (N) and held_out.
    Rare words, too many for one task, are sent to where their counts meet and
    their sums back to the document.  Rows with a NULL id are learned from.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out(id_col).alias("held_out"),
        F.shiftleft(F.shiftright(F.xxhash64(id_col, text_col), 1), 1).alias("key"), F.pmod(F.xxhash64(text_col, id_col), F.lit(ROUNDS)).alias("part"),
    )
    buckets = bucket_count(docs)
    learned = rows.where("not held_out")
    vocabulary = count_words(learned, buckets)
    model = train_model(learned, vocabulary)
    kind = rows.schema["id"].dataType.simpleString()
    norm = math.log10(vocabulary.norm) if vocabulary.norm else 0.0
    rest = math.log10(max(vocabulary.rest, 0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def scored() -> pa.RecordBatch:
            ids, keys, out, inputs, targets, sizes, base, known, rare = zip(*held, strict=True)
            found = recurrent.log_probabilities(model, np.concatenate(inputs), np.concatenate(targets), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]))
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids), pa.concat_arrays(keys), pa.concat_arrays(out), pa.array(np.concatenate(sizes)), pa.array(np.concatenate(known)), pa.array(np.concatenate(base)), pa.array(found + np.concatenate(rare))],
                ["id", "key", "held_out", "n_tokens", "n_known", "base", "score"],
            )

        log_counts = np.log10(vocabulary.counts + 0.5)
        for own, tokens, offsets in _texts(batches):
            place, known = vocabulary.places(tokens)
            inputs, targets = vocabulary.sequence(tokens, offsets, place, known)
            value = np.where(known, log_counts[place], 0.0) if len(log_counts) else np.zeros(len(tokens))
            starts = offsets[:-1]
            shared = np.add.reduceat(np.where(targets == 0, value - rest, 0.0), starts)
            held.append((own["id"], own["key"], own["held_out"], inputs, targets, np.diff(offsets), np.add.reduceat(value, starts), np.add.reduceat(known.astype(np.int64), starts), shared))
            size += len(tokens)
            if size >= BLOCK_TOKENS:
                yield scored()
                held, size = [], 0
        if held:
            yield scored()

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, tokens, offsets in _texts(batches):
            _, known = vocabulary.places(tokens)
            owner = np.asarray(own["key"]) + np.asarray(own["held_out"])
            yield _deal(tokens[~known], np.repeat(owner, np.diff(offsets))[~known], buckets)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, owner = _gather(batches)
        if not len(words):
            return
        order = np.argsort(words)
        owner, first = owner[order], _runs(words[order])
        counts = np.repeat(np.add.reduceat(1 - (owner & 1), first), np.diff(np.append(first, len(order))))
        order = np.argsort(owner)
        owner, counts = owner[order], counts[order]
        first = _runs(owner)
        sums = np.stack([np.add.reduceat(np.log10(counts + 0.5), first), np.add.reduceat((counts > 0).astype(float), first)], 1)
        keys = (owner[first] >> 1 << 1).view(np.uint64)
        target = (keys >> np.uint64(8)) % np.uint64(buckets)
        order = np.argsort(target, kind="stable")
        cuts = np.searchsorted(target[order], np.arange(buckets + 1))
        packed = [(b, keys[order[i:j]].tobytes(), sums[order[i:j]].tobytes()) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if j > i]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packed, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["bucket", "words", "numbers"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = _gather(batches)
        if len(keys):
            order = np.argsort(keys)
            first = _runs(keys[order])
            both = np.add.reduceat(sums.view(np.float64).reshape(-1, 2)[order], first, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(keys[order][first].view(np.int64)), pa.array(both[:, 0]), pa.array(both[:, 1].astype(np.int64))], ["key", "rare", "rare_known"])

    frequent = stored(rows.select("id", "key", "held_out", "text").mapInArrow(score, f"id {kind}, key long, held_out boolean, n_tokens long, n_known long, base double, score double"), "scores")
    rare = rows.select("key", "held_out", "text").mapInArrow(rare_words, PACKED).repartition(buckets, "bucket").mapInArrow(meet, PACKED)
    rare = rare.repartition(buckets, "bucket").mapInArrow(total, "key long, rare double, rare_known long")
    times = frequent.groupBy("key").agg(F.count("*").alias("times"))  # rows that repeat id and text share their sums
    own = rare.join(times, "key").select("key", (F.col("rare") / F.col("times")).alias("rare"), (F.col("rare_known") / F.col("times")).cast("long").alias("rare_known"), "times")
    others = F.col("n_tokens") - F.col("n_known")
    value = F.coalesce("rare", F.lit(0.0))
    return frequent.join(own, "key", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.col("base") + value - F.col("n_tokens") * norm).alias("base_score"), (F.col("score") + value).alias("score"),
        others.alias("n_rare"),
    )


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Unigram and recurrent-model log-probabilities of all ``documents``."""
    return score_documents(spark.read.parquet(f"{root}/documents.parquet"))
