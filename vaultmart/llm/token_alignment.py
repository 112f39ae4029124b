"""Aligns the tokens of two tokenizers over the same texts, and counts which ids stand for each other in the corpus.

A token ends at a byte of its text.  Where tokens of both tokenizers end, a
group ends; all tokens of one group are linked with each other.  The ends of
both sides are merged along equal pieces of the merge path: a binary search on
each diagonal finds how many ends of either side come before it, pieces then
find their common ends on their own, and where a pair of equal ends was cut
apart, the pieces are stitched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from vaultmart.llm.similar import bucket_count
from vaultmart.llm.tokens import encoder, piece_encoder, tokenizer_file
from vaultmart.session import stored

#: Texts that are tokenized together, tokens that are aligned together, and ends in a piece of the merge path.
STEP, BLOCK_TOKENS, PIECE = 128, 300_000, 1 << 14
#: Words that each tokenizer remembers: fewer than with one tokenizer, as a worker holds both.
REMEMBERED = 300_000
#: Links of a group above which its repeated ids are counted first.
LARGE = 4096
GROUPS = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"


class Bytes:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, entries: list[bytes]) -> None:
        self.sizes = np.array([len(x) for x in entries], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(entries), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)]


def byte_level_bytes(path: str) -> Bytes:
    """Entries of a byte-level vocabulary, in which every character stands for a byte."""
    from tokenizers import Tokenizer

    from vaultmart.llm.tokens import BYTE_OF

    vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
    entries = [b""] * (max(vocabulary.values()) + 1)
    for entry, i in vocabulary.items():
        entries[i] = bytes(BYTE_OF.get(c, 63) for c in entry)
    return Bytes(entries)


def piece_bytes(path: str) -> Bytes:
    """Entries of a sentencepiece vocabulary: UTF-8 with U+2581 for the space, or single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    piece = lambda i: bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return Bytes([piece(i) for i in range(model.get_piece_size())])


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that two ascending arrays without repeats have in common."""
    total = len(a) + len(b)
    diagonals = np.arange(0, total + piece, piece).clip(max=total)
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while True:  # on every diagonal at once: the ends of ``a`` before it, which come first among equals
        searching = np.flatnonzero(low < high)
        if not len(searching):
            break
        middle = (low[searching] + high[searching]) // 2
        before = a[middle] <= b[diagonals[searching] - middle - 1]
        low[searching[before]] = middle[before] + 1
        high[searching[~before]] = middle[~before]
    left, right = low, diagonals - low
    found = []
    for i, j, k, n in zip(left[:-1].tolist(), left[1:].tolist(), right[:-1].tolist(), right[1:].tolist(), strict=True):
        if i and k < n and a[i - 1] == b[k]:  # its partner closed the piece before
            found.append((np.array([i - 1]), np.array([k])))
        if j > i and n > k:
            place = np.searchsorted(b[k:n], a[i:j])
            same = np.flatnonzero(b[k:n][np.minimum(place, n - k - 1)] == a[i:j])
            found.append((same + i, place[same] + k))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


class Block:
    """Aligned tokens of some texts: ids of both sides, and per group the place after its last token on each side."""

    def __init__(self, a: list[bytes], b: list[bytes], texts: list[str], bytes_a: Bytes, bytes_b: Bytes) -> None:
        whole = [(" " + text).encode() if text else b"" for text in texts]

        def checked(side: list[bytes], table: Bytes) -> np.ndarray:
            ids, text = np.frombuffer(b"".join(side), np.uint32), np.frombuffer(b"".join(whole), np.uint8)
            if np.array_equal(table.joined(ids), text):
                return np.ones(len(side), bool)
            return np.array([table.joined(np.frombuffer(x, np.uint32)).tobytes() == text for x, text in zip(side, whole, strict=True)], bool)

        good = checked(a, bytes_a) & checked(b, bytes_b)
        a, b = ([x if ok else b"" for x, ok in zip(side, good, strict=True)] for side in (a, b))
        self.n_a, self.n_b = (np.array([len(x) // 4 for x in side], np.int64) for side in (a, b))
        self.a, self.b = (np.frombuffer(b"".join(side), np.uint32).astype(np.int64) for side in (a, b))
        last_a, last_b = common_ends(np.cumsum(bytes_a.sizes[self.a]), np.cumsum(bytes_b.sizes[self.b]))
        self.after_a, self.after_b = last_a + 1, last_b + 1
        self.sizes_a, self.sizes_b = np.diff(self.after_a, prepend=0), np.diff(self.after_b, prepend=0)
        self.cuts = np.searchsorted(self.after_a, np.concatenate([[0], np.cumsum(self.n_a)]), "right")  # groups of each text

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair of ids (a in the upper half) and number of the links, those of large groups counted first."""
        owner = np.repeat(np.arange(len(self.n_a)), np.diff(self.cuts))
        many = self.sizes_a * self.sizes_b
        small = np.flatnonzero(many <= LARGE)
        group = np.repeat(small, many[small])
        within = np.arange(len(group)) - np.repeat(np.cumsum(many[small]) - many[small], many[small])
        width = self.sizes_b[group]
        first_a, first_b = (self.after_a - self.sizes_a)[group], (self.after_b - self.sizes_b)[group]
        found = [(owner[group], self.a[first_a + within // width] << 32 | self.b[first_b + within % width], np.ones(len(group), np.int64))]
        for g in np.flatnonzero(many > LARGE):
            a, times_a = np.unique(self.a[self.after_a[g] - self.sizes_a[g] : self.after_a[g]], return_counts=True)
            b, times_b = np.unique(self.b[self.after_b[g] - self.sizes_b[g] : self.after_b[g]], return_counts=True)
            pairs = (a[:, None] << 32 | b[None]).ravel()
            found.append((np.full(len(pairs), owner[g]), pairs, np.outer(times_a, times_b).ravel()))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def written(self, shown: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups as ``a1,a2|b1;a3|b2``; empty without tokens.  ``shown`` is from ``digits``."""
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        group_a, group_b = (np.repeat(np.arange(len(s)), s) for s in (self.sizes_a, self.sizes_b))
        last_a, last_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        last_a[self.after_a - 1], last_b[self.after_b - 1] = 1, 2
        codes[np.arange(len(self.a)) + (self.after_b - self.sizes_b)[group_a]] = self.a * 3 + last_a
        codes[np.arange(len(self.b)) + self.after_a[group_b]] = self.b * 3 + last_b
        text = shown[codes]
        seen = text != 0
        ends = np.concatenate([[0], np.cumsum(seen.sum(1))])[np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])].tolist()
        flat = text[seen].tobytes()
        return [hashlib.sha256(flat[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends[:-1], ends[1:], strict=True)]


def digits(ids: int) -> np.ndarray:
    """Bytes of every id in decimal, followed by a comma, a bar and a semicolon in turn; filled up with zeros."""
    entries = [f"{i}{sign}".encode() for i in range(ids) for sign in ",|;"]
    width = max(map(len, entries), default=1)
    return np.frombuffer(b"".join(x.ljust(width, b"\0") for x in entries), np.uint8).reshape(-1, width)


def _blocks(batches: Iterator[pa.RecordBatch], a_file: str, b_file: str) -> Iterator[tuple[pa.Array, Block]]:
    """(ids, aligned tokens) of runs of rows (id, text) with about BLOCK_TOKENS tokens."""
    a_ids, b_ids = encoder(a_file, REMEMBERED), piece_encoder(b_file, REMEMBERED)
    a_bytes, b_bytes = byte_level_bytes(a_file), piece_bytes(b_file)
    held, size = [], 0
    block = lambda: (pa.concat_arrays([x[0] for x in held]), Block(*[sum((x[i] for x in held), []) for i in (1, 2, 3)], a_bytes, b_bytes))
    for batch in batches:
        for start in range(0, batch.num_rows, STEP):
            own = batch.slice(start, STEP)
            texts = [text or "" for text in own["text"].to_pylist()]
            spaced = [" " + text if text else "" for text in texts]
            held.append((own["id"], a_ids(spaced), b_ids(spaced), texts))
            size += sum(map(len, held[-1][1])) // 4
            if size >= BLOCK_TOKENS:
                yield block()
                held, size = [], 0
    if held:
        yield block()


def aligned_tokens(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its tokens a_ids and b_ids, and how many of them each group holds (a_sizes, b_sizes).

    a_file is a byte-level vocabulary of the tokenizers library and b_file a
    sentencepiece model that puts a space before a text; a_file reads the text
    with that space too.  Names of special tokens inside a text are plain text.
    All lists are empty for a text that is NULL or empty, or that either side
    does not give back byte by byte.
    """
    rows = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _blocks(batches, a_file, b_file):
            lists = [(block.a, np.cumsum(block.n_a)), (block.b, np.cumsum(block.n_b)), (block.sizes_a, block.cuts[1:]), (block.sizes_b, block.cuts[1:])]
            columns = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values.astype(np.int32))) for values, ends in lists]
            yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return rows.mapInArrow(align, f"id {rows.schema['id'].dataType.simpleString()}, {GROUPS}").withColumnRenamed("id", id_col)


def alignment_digests(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of each text align (see ``aligned_tokens``) and how usual its links are in all of ``docs``.

    One row per row of ``docs``: n_a and n_b tokens, n_groups, n_links (pairs of
    tokens of one group), n_best (links whose pair of ids no other pair with the
    same a id exceeds in the number of documents that link it), count_sum (that
    number, over all links), and groups_sha256, the hash of the groups written
    as ``a1,a2|b1;a3|b2``, which is empty for a text without tokens.

    A task names the distinct pairs of a whole block of texts once, sends them
    to where each a id is counted, and gets their counts back.
    """
    rows = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
    kind, buckets = rows.schema["id"].dataType.simpleString(), bucket_count(docs)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown, number = digits(1 << 16), TaskContext.get().partitionId() << 32
        for ids, block in _blocks(batches, a_file, b_file):
            if max(block.a.max(initial=0), block.b.max(initial=0)) * 3 + 2 >= len(shown):
                shown = digits(int(max(block.a.max(), block.b.max())) + 1)
            owner, pairs, times = block.links()
            pairs, place = np.unique(pairs, return_inverse=True)
            linked, first = np.unique(owner * len(pairs) + place, return_inverse=True)
            times = np.bincount(first, times, len(linked)).astype(np.int64)
            text, place = linked // max(1, len(pairs)), linked % max(1, len(pairs))
            n_links = np.bincount(text, times, len(ids)).astype(np.int64)
            facts = np.stack([block.n_a, block.n_b, np.diff(block.cuts), n_links, np.searchsorted(text, np.arange(len(ids)), "right")], 1)
            number += 1
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), one(ids), one(pa.array(block.written(shown))), pa.array([facts.tobytes()]), pa.array([place.astype(np.int32).tobytes()]),
                 pa.array([times.tobytes()]), pa.array([pairs.tobytes()]), pa.array([np.bincount(place, minlength=len(pairs)).astype(np.int32).tobytes()])],
                ["block", "ids", "hashes", "facts", "places", "times", "pairs", "counts"])

    blocks = stored(rows.mapInArrow(align, f"block long, ids array<{kind}>, hashes array<string>, facts binary, places binary, times binary, pairs binary, counts binary"), "blocks")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, pairs, counts in zip(*(batch[c].to_pylist() for c in ("block", "pairs", "counts")), strict=True):
                pairs, counts = np.frombuffer(pairs, np.int64), np.frombuffer(counts, np.int32)
                target = (pairs >> 32) % buckets
                order = np.argsort(target, kind="stable")
                cuts = np.searchsorted(target[order], np.arange(buckets + 1))
                parts = [(b, number, order[i:j]) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if j > i]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _, _ in parts], pa.int32()), pa.array([n for _, n, _ in parts], pa.int64()), pa.array([o.astype(np.int32).tobytes() for *_, o in parts], pa.binary()),
                     pa.array([pairs[o].tobytes() for *_, o in parts], pa.binary()), pa.array([counts[o].tobytes() for *_, o in parts], pa.binary())],
                    ["bucket", "block", "places", "pairs", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [x for batch in batches for x in zip(*(batch[c].to_pylist() for c in ("block", "places", "pairs", "counts")), strict=True)]
        if not asked:
            return
        pairs, place = np.unique(np.concatenate([np.frombuffer(x[2], np.int64) for x in asked]), return_inverse=True)
        total = np.bincount(place, np.concatenate([np.frombuffer(x[3], np.int32) for x in asked])).astype(np.int64)
        first = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
        best = total == np.repeat(np.maximum.reduceat(total, first), np.diff(np.append(first, len(pairs))))
        answer, at = (total << 1 | best)[place], 0
        for number, places, own, _ in asked:
            n = len(own) // 8
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([places]), pa.array([answer[at : at + n].tobytes()])], ["block", "places", "counts"])
            at += n

    asked = blocks.select("block", "pairs", "counts").mapInArrow(deal, "bucket int, block long, places binary, pairs binary, counts binary")
    answers = asked.repartition(buckets, "bucket").mapInArrow(count, "block long, places binary, counts binary")

    def digest(_: tuple, own: pa.Table, answers: pa.Table) -> pa.Table:
        own = own.to_batches()[0]
        ids, hashes = own["ids"].flatten(), own["hashes"].flatten()
        facts = np.frombuffer(own["facts"][0].as_py(), np.int64).reshape(-1, 5)
        found = np.zeros(sum(map(len, answers["places"].to_pylist())) // 4, np.int64)
        for places, counts in zip(answers["places"].to_pylist(), answers["counts"].to_pylist(), strict=True):
            found[np.frombuffer(places, np.int32)] = np.frombuffer(counts, np.int64)
        counts, times = found[np.frombuffer(own["places"][0].as_py(), np.int32)], np.frombuffer(own["times"][0].as_py(), np.int64)
        sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum([times * (counts & 1), times * (counts >> 1)], axis=1)], axis=1)
        both = np.diff(sums[:, facts[:, 4]], axis=1, prepend=0)
        return pa.table([ids, *[pa.array(facts[:, i]) for i in range(4)], pa.array(both[0]), pa.array(both[1]), hashes], NAMES)

    NAMES = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    facts = blocks.select("block", "ids", "hashes", "facts", "places", "times")
    schema = f"id {kind}, {', '.join(f'{n} long' for n in NAMES[1:-1])}, groups_sha256 string"
    return facts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(digest, schema).withColumnRenamed("id", id_col)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer align on all ``documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return alignment_digests(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
