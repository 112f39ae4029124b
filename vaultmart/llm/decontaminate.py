"""Benchmark decontamination with a positional inverted index over the words of all training texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.llm.similar import keyed_tables
from vaultmart.llm.words import ALNUM, word_hashes
from vaultmart.session import stored

#: Words of one shard of the index, and free places between documents, so that no phrase runs from one into the next.
SHARD_WORDS, GAP = 1_500_000, 64
#: Test words that are looked up in one pass; a larger benchmark takes several.
BLOCK_WORDS = 500_000
_TERM = 40


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write and return the index: one row per shard and term with its places, one per document with its first place.

    Words are runs of digits, letters and characters beyond ASCII, A-Z as a-z.
    A shard covers consecutive documents of one task, so the index is built in
    one pass without a shuffle.  Rows: (shard, term, places as 32-bit integers)
    or, with a NULL term, (shard, id, row, first, n_words).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType
    names = ["shard", "term", "places", "id", "row", "first", "n_words"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng()

        def shard(ids: list, hashes: list, sizes: list) -> Iterator[pa.RecordBatch]:
            size, name = np.concatenate(sizes), int(draw.integers(2**62))
            before = np.concatenate([[0], np.cumsum(size)])
            first = before[:-1] + GAP * np.arange(1, len(size) + 1)
            none = lambda n, t: pa.nulls(n, t)
            ids = pa.concat_arrays(ids)
            n = len(ids)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, name)), none(n, pa.int64()), none(n, pa.binary()), ids, pa.array(np.arange(n, dtype=np.int32)), pa.array(first.astype(np.int32)), pa.array(size)], names)
            words = np.concatenate(hashes).view(np.int64)
            if len(words):
                order = np.argsort(words, kind="stable")
                words = words[order]
                places = (np.arange(len(words)) + GAP * np.repeat(np.arange(1, n + 1), size))[order].astype(np.int32)
                starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
                cuts = (np.append(starts, len(words)) * 4).astype(np.int32)
                n = len(starts)
                lists = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(places.tobytes())])
                table = pa.RecordBatch.from_arrays([pa.array(np.full(n, name)), pa.array(words[starts]), lists, none(n, ids.type), none(n, pa.int32()), none(n, pa.int32()), none(n, pa.int64())], names)
                for i in range(0, n, 50_000):
                    yield table.slice(i, 50_000)

        ids, hashes, sizes, held = [], [], [], 0
        for batch in batches:
            for start, end, words, offsets in word_hashes(batch["text"], ALNUM):
                ids.append(batch["id"].slice(start, end - start))
                hashes.append(words)
                sizes.append(np.diff(offsets))
                held += len(words) + end - start
                if held >= SHARD_WORDS:
                    yield from shard(ids, hashes, sizes)
                    ids, hashes, sizes, held = [], [], [], 0
        if ids:
            yield from shard(ids, hashes, sizes)

    return stored(rows.mapInArrow(build, f"shard long, term long, places binary, id {kind.simpleString()}, row int, first int, n_words long"), "index")


def _windows(texts: list[str], width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(terms, text numbers) of all windows, one pair of arrays per window length."""
    found: dict[int, tuple[list, list]] = {}
    for first, _, words, offsets in word_hashes(pa.array(texts, pa.string()), ALNUM):
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True), first):
            if b > a:
                rows = np.lib.stride_tricks.sliding_window_view(words[a:b], min(width, b - a))
                terms, owners = found.setdefault(rows.shape[1], ([], []))
                terms.append(rows)
                owners.append(np.full(len(rows), i))
    return [(np.concatenate(t).view(np.int64), np.concatenate(o)) for t, o in found.values()]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    block, held = [], 0
    for name, text in benchmark.toLocalIterator():
        block.append((name, text))
        held += len(text) // 2 + 1
        if held >= BLOCK_WORDS:
            yield block
            block, held = [], 0
    if block:
        yield block


def _search(batches: Iterator[pa.RecordBatch], names: list[str], windows: list[tuple[np.ndarray, np.ndarray]], slop: int) -> Iterator[pa.RecordBatch]:
    """(shard, row, item, hit words, near) for each document and item with a phrase or proximity match."""
    for table in keyed_tables(batches, ["shard"]):
        is_term = np.asarray(table["term"].is_valid())
        docs = table.filter(pa.array(~is_term)).sort_by("row")
        lists = table.filter(pa.array(is_term)).sort_by("term")
        if not lists.num_rows:
            continue
        terms, first = np.asarray(lists["term"]), np.asarray(docs["first"]).astype(np.int64)
        places = [np.frombuffer(x, np.int32) for x in lists["places"].to_pylist()]
        count = np.array([len(x) for x in places])
        starts = np.concatenate([[0], np.cumsum(count)])
        flat = np.concatenate(places).astype(np.int64)
        keys = (np.repeat(np.arange(len(terms)), count) << _TERM) + flat
        hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        nearly: list[np.ndarray] = []
        for words, owners in windows:
            number = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
            known = (terms[number] == words).all(axis=1)
            number, item = number[known], owners[known]
            if not len(number):
                continue
            rarest = np.argsort(count[number], axis=1, kind="stable")
            anchors = count[np.take_along_axis(number, rarest[:, :1], 1)[:, 0]]
            cuts = np.searchsorted(np.cumsum(anchors), np.arange(0, anchors.sum() + 1, 1_000_000), "right")
            for i, j in zip(cuts, [*cuts[1:], len(anchors)], strict=True):
                if j == i:
                    continue
                window = np.repeat(np.arange(i, j), anchors[i:j])
                shift = rarest[window, 0]
                within = np.arange(len(window)) - np.repeat(np.cumsum(anchors[i:j]) - anchors[i:j], anchors[i:j])
                begin = flat[starts[number[window, shift]] + within] - shift
                for k in range(1, words.shape[1]):
                    shift = rarest[window, k]
                    wanted = (number[window, shift] << _TERM) + begin + shift
                    near = keys[np.minimum(np.searchsorted(keys, wanted - slop), len(keys) - 1)]
                    keep = np.abs(near - wanted) <= slop
                    window, begin = window[keep], begin[keep]
                exact = np.ones(len(window), bool)
                for k in range(words.shape[1]) if slop else ():
                    wanted = (number[window, k] << _TERM) + begin + k
                    exact &= keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
                row = np.maximum(np.searchsorted(first, begin + (0 if not slop else slop), "right") - 1, 0)
                nearly.append(np.stack([row, item[window]], 1))
                row, begin, own = row[exact], begin[exact], item[window][exact]
                hit = (begin - first[row])[:, None] + np.arange(words.shape[1])
                hits.append(tuple(np.repeat(x, words.shape[1]) for x in (row, own)) + (hit.ravel(),))
        if not nearly:
            continue
        pairs = np.unique(np.concatenate(nearly), axis=0)
        found = np.unique(np.stack([np.concatenate(x) for x in zip(*hits, strict=True)], 1), axis=0)
        owner = (pairs[:, 0] << 32) + pairs[:, 1]
        cuts = np.searchsorted((found[:, 0] << 32) + found[:, 1], np.append(owner, np.iinfo(np.int64).max))
        if len(pairs):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pairs), table["shard"][0].as_py())), pa.array(pairs[:, 0].astype(np.int32)), pa.array([names[i] for i in pairs[:, 1].tolist()], pa.string()),
                 pa.array([found[a:b, 2].astype(np.int32) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.list_(pa.int32()))],
                ["shard", "row", "item", "hits"],
            )


def find_phrases(index: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 2, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(shard, row, item, hits): indexed documents that hold a window of an item, and the words inside such windows.

    A window is ``width`` consecutive words of an item, or all its words if it
    has fewer.  The rarest word of a window gives the places to look at, and
    the lists of the others, moved by their offset, are intersected in order of
    rarity.  ``hits`` numbers the words of exact phrases; it is empty where the
    words only stand within ``slop`` places of where the phrase has them.
    Items with a NULL id or text, or without words, are left out.  The
    benchmark is read in blocks of about BLOCK_WORDS words, each searched in
    the whole index.
    """
    spark = index.sparkSession
    wanted = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).dropna()
    results = []
    for block in _blocks(wanted):
        windows = _windows([text for _, text in block], width)
        if not windows:
            continue
        terms = np.unique(np.concatenate([w.ravel() for w, _ in windows]))
        known = spark.createDataFrame(pa.table({"term": terms}))  # at most BLOCK_WORDS numbers
        lists = index.where("term is not null").join(F.broadcast(known), "term", "left_semi").select("shard", "term", "places", "row", "first")
        rows = lists.unionByName(index.where("term is null").select("shard", "term", "places", "row", "first"))
        names = [name for name, _ in block]
        results.append(
            rows.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(lambda b, names=names, windows=windows: _search(b, names, windows, slop), "shard long, row int, item string, hits array<int>")
        )
    if not results:
        return spark.createDataFrame([], "shard long, row int, item string, hits array<int>")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, slop: int = 2, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: how much of it repeats benchmark items, and which.

    n_words counts its words and n_hit those inside an exact window of an item;
    n_items counts the items with such windows and items_sha256 is the hash of
    their ids, sorted as text and joined by commas; contaminated tells whether
    there are any; n_near counts the items found only by proximity.  Texts that
    are NULL or empty have no words.  See ``find_phrases`` for windows.
    """
    index = positional_index(docs, id_col)
    matches = find_phrases(index, benchmark, width, slop).groupBy("shard", "row").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set(F.when(F.size("hits") > 0, F.col("item")))).alias("items"),
        F.countDistinct("item").alias("n_found"),
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_items = F.size(items).cast("long")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        index.where("term is null").select("shard", "row", "id", "n_words").join(matches, ["shard", "row"], "left")
        .select(
            F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), n_items.alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"), (F.coalesce("n_found", F.lit(0)) - n_items).alias("n_near"),
        )
    )


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark item; those with a NULL ``doc_id`` stay."""
    found = contamination(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """What every document of ``documents`` repeats of the ``benchmark`` items, in windows of ten words."""
    return contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
