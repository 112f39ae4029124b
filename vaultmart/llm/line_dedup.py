"""Fuzzy line deduplication: of all lines that are nearly the same anywhere in the corpus, one stays."""

from __future__ import annotations

import time
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultmart.llm.graph import connected_components
from vaultmart.llm.similar import (
    PACKED,
    band_count,
    band_keys,
    bucket_count,
    packed_bands,
    similar_pairs,
    verified_links,
)
from vaultmart.llm.words import SLICE_BYTES, SPACED, byte_slices, mix, sequence_hashes, span_hashes
from vaultmart.session import stored

#: How lines are compared, by their number of characters (fewest, most): width of the shingles and values of a MinHash
#: band.  One changed letter alters as many shingles as they are wide, so short lines need narrow ones; these are shared
#: by chance more often, which longer bands make up for.  The ranges overlap, so that near copies meet in one of them.
KINDS = [(8, 128, 3, 8), (79, 1 << 62, 8, 4)]
#: Lines that share a band are compared pair by pair up to this number; more of them are compared as a set.
FEW = 16
#: Bands that are dealt out together.
DEALT = 1 << 20


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every line of the texts, and the line offsets of the texts."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    owner = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    return starts, ends, owner


def _filled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each line holds anything but white space."""
    seen = np.concatenate([[0], np.cumsum(SPACED[data])])
    return seen[ends] > seen[starts]


def _alternating(outside: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A mask of runs of False and True, of these lengths in turn."""
    return np.repeat(np.tile([False, True], len(inside)), np.stack([outside, inside], axis=1).ravel())


def character_shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kinds: list = KINDS) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of lines its band size, the places of its lines, and the hashes of their shingles, A-Z as a-z, with offsets."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    points[(points >= 65) & (points <= 90)] += np.uint64(32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    starts, ends = before[starts], before[ends]
    for fewest, most, width, band_rows in kinds:
        chosen = np.flatnonzero((ends - starts >= fewest) & (ends - starts <= most))
        if len(chosen):
            first, last = starts[chosen], ends[chosen]
            gaps = first - np.concatenate([[0], last[:-1]])
            runs = sequence_hashes(points[: last[-1]][_alternating(gaps, last - first)], width)
            sizes = last - first - width + 1
            between = np.full(len(chosen), width - 1)  # runs that cross two lines
            between[0] = 0
            yield band_rows, chosen, runs[_alternating(between, sizes)], np.concatenate([[0], np.cumsum(sizes)])


def _bands(percent: int, buckets: int, kind: tuple):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for _, _, data, offsets in byte_slices(batch["text"]):
                starts, ends, _ = _lines(data, offsets)
                lines, places = np.unique(span_hashes(data, starts, ends).view(np.int64), return_index=True)
                lines = lines[np.argsort(places, kind="stable")]
                for band_rows, chosen, values, runs in character_shingles(data, np.sort(starts[places]), np.sort(ends[places]), [kind]):
                    keys = band_keys(values, runs, band_count(percent, band_rows), band_rows)
                    found.append((keys.ravel(), np.repeat(lines[chosen], keys.shape[1])))
                if sum(len(keys) for keys, _ in found) >= DEALT:
                    yield _packed(found, buckets)
                    found = []
            if found:
                yield _packed(found, buckets)

    return sketch


def _packed(found: list[tuple[np.ndarray, np.ndarray]], buckets: int) -> pa.RecordBatch:
    keys, items = (np.concatenate(x) for x in zip(*found, strict=True))
    return packed_bands(keys[:, None], items, buckets, merge=False)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of lines that share a band, and where ``many`` do, each line (a) with a number of their set (b).

    Few lines are paired all with all, many only each with a next one, in an order that differs from band to band.
    """
    keys, items = [], []
    for batch in batches:
        keys += [np.frombuffer(x, np.uint32) for x in batch["keys"].to_pylist()]
        items += [np.frombuffer(x, np.int64) for x in batch["items"].to_pylist()]
    if not keys:
        return
    key, item = np.concatenate(keys), np.concatenate(items)
    del keys, items
    order = np.argsort(key)
    shared = key[order][1:] == key[order][:-1]
    order = order[np.concatenate([[False], shared]) | np.concatenate([shared, [False]])]  # most bands have one line
    if not len(order):
        return
    order = order[np.lexsort((item[order], key[order]))]
    key, item = key[order], item[order]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (item[1:] != item[:-1])])
    key, item = key[new], item[new]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    size = np.diff(np.append(first, len(key)))
    few, group = np.repeat(size <= FEW, size), np.repeat(np.arange(len(first)), size)
    scrambled = mix(item.view(np.uint64))
    members = mix(np.add.reduceat(scrambled, first)).view(np.int64)  # bands with the same lines are one set
    found = [(item[~few], members[group[~few]], True)]
    item_few, group_few = item[few], group[few]
    for step in range(1, FEW):
        together = np.flatnonzero(group_few[step:] == group_few[:-step])
        found.append((item_few[together], item_few[together + step], False))
    item, group, key = item[~few], group[~few], mix(scrambled[~few] + key[~few])
    item = item[np.lexsort((key, group))]
    together = np.flatnonzero(group[1:] == group[:-1])
    found.append((np.minimum(item[together], item[together + 1]), np.maximum(item[together], item[together + 1]), False))
    for a, b, many in found:
        if len(a):
            yield from pa.table([pa.array(a), pa.array(b), pa.array(np.full(len(a), many))], ["a", "b", "many"]).group_by(["a", "b", "many"]).aggregate([]).combine_chunks().to_batches()


def _near(left: pa.Array, right: pa.Array, percent: int) -> np.ndarray:
    """Whether the two lines of each pair are near copies."""
    n, near = len(left), np.zeros(len(left), bool)
    bits = np.uint64(n.bit_length())  # a value is the number of its pair, followed by the upper bits of a shingle
    bounds = np.arange(n, dtype=np.uint64) << (np.uint64(64) - bits)

    def distinct(values: np.ndarray) -> np.ndarray:
        values.sort()
        return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values

    def per_pair(values: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(values, bounds), append=len(values))

    for _, _, data, offsets in byte_slices(pa.concat_arrays([left, right]), 1 << 62):
        for _, chosen, runs, cuts in character_shingles(data, offsets[:-1], offsets[1:]):
            runs >>= bits
            runs |= np.repeat(bounds[chosen % n], np.diff(cuts))
            middle = cuts[np.searchsorted(chosen, n)]
            one, other = distinct(runs[:middle]), distinct(runs[middle:])
            both = np.sort(np.concatenate([one, other]))
            common = per_pair(both[1:][both[1:] == both[:-1]])
            near |= (common > 0) & (100 * common >= percent * (per_pair(one) + per_pair(other) - common))
    return near


def _similar(percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(pc.binary_length(batch[c]).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("left", "right"))
            part = np.cumsum(sizes) // SLICE_BYTES  # pairs with about so many bytes are compared together
            for start, end in zip(cuts := np.flatnonzero(np.diff(part, prepend=-1)), np.append(cuts[1:], batch.num_rows), strict=True):
                own = batch.slice(start, end - start)
                yield own.select(["a", "b"]).filter(pa.array(_near(own["left"], own["right"], percent)))

    return similar


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in byte_slices(batch["text"]):
            starts, ends, _ = _lines(data, offsets)
            lines, places = np.unique(span_hashes(data, starts, ends).view(np.int64), return_index=True)
            long = ends[places] - starts[places] >= KINDS[0][0]
            raw, places = data.tobytes(), places[long]
            texts = [raw[a:b] for a, b in zip(starts[places].tolist(), ends[places].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(lines[long]), pa.array(texts, pa.binary()).cast(pa.string())], ["item", "line"])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, data, offsets in byte_slices(batch["text"]):
            starts, ends, owner = _lines(data, offsets)
            keep = np.flatnonzero(_filled(data, starts, ends))
            row = np.searchsorted(owner, keep, "right") - 1
            place = pa.array(row + first)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(place), batch["text_key"].take(place), pa.array((keep - owner[row]).astype(np.int32)), pa.array(span_hashes(data, starts[keep], ends[keep]).view(np.int64))],
                ["id", "text_key", "line", "item"],
            )


def _link(percent: int):
    def link(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        sets: dict[int, list] = {}
        for first, _, data, offsets in byte_slices(texts):
            for kind, chosen, runs, cuts in character_shingles(data, offsets[:-1], offsets[1:]):
                sets.setdefault(kind, []).extend((first + i, np.unique(runs[a:b])) for i, a, b in zip(chosen.tolist(), cuts[:-1], cuts[1:], strict=True))
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for own in sets.values():
            if len(own) > 1:
                places, values = np.array([i for i, _ in own]), [x for _, x in own]
                a, b = similar_pairs(np.concatenate(values), np.cumsum([0, *map(len, values)]), percent)
                left.append(places[a])
                right.append(places[b])
        return np.concatenate(left), np.concatenate(right)

    return link


def _unsettled(sets: DataFrame, components: DataFrame) -> DataFrame:
    """The sets (item, grp) whose lines are not all linked yet; ``joined`` marks those of the largest component in a set.

    Many near copies of one line share many bands and so form many sets of
    nearly the same lines.  Sets with the same largest component become one,
    with all lines of the components that meet in them, if that takes fewer
    comparisons than the sets one by one.
    """
    placed = stored(sets.join(components.select(F.col("node").alias("item"), "component"), "item", "left").withColumn("component", F.coalesce("component", "item")), "sets")
    parts = placed.groupBy("grp", "component").count()
    sizes = parts.groupBy("grp").agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.max("count").alias("closed"), F.sum("count").alias("size"))
    sizes = stored(sizes.where("closed < size"), "sizes")
    met = parts.join(sizes, "grp").select("largest", "component").distinct()
    lines = placed.select("item", "component").distinct()
    joined = F.col("component") == F.col("largest")
    merged = met.join(lines.groupBy("component").count(), "component").groupBy("largest").agg(F.sum("count").alias("all"), F.sum(F.when(~joined, F.col("count"))).alias("open"))
    single = sizes.groupBy("largest").agg(F.sum((F.col("size") - F.col("closed")) * F.col("size")).alias("pairs"))
    fewer = stored(merged.join(single, "largest").where(F.col("open") * F.col("all") < F.col("pairs")).select("largest"), "merged")
    whole = lines.join(met.join(fewer, "largest"), "component").select("item", F.col("largest").alias("grp"), joined.alias("joined"))
    return whole.unionByName(placed.join(sizes.join(fewer, "largest", "left_anti"), "grp").select("item", "grp", joined.alias("joined")))


def _free_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of steps whose results are stored.

    They keep them until the driver's JVM has collected the plans, which may
    take it half an hour.  Plans of the latest step are still held by its
    listeners for a moment, hence the second round.
    """
    for _ in range(2):
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)


def repeated_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_key, removed): the line numbers, from 0, that repeat an earlier line, for texts that have any.

    Lines are equal if they are so without regard to the case of A-Z, and
    near copies if at least ``percent`` of 100 of their distinct shingles are
    shared: of three characters in lines of 8 to 128, of eight in lines of 79
    and more (a pair at the threshold is missed by MinHash with a chance below
    one in a million, and every candidate is checked exactly).  At 80, one
    changed letter is tolerated anywhere in a line from about 30 characters on.
    Of each component of such lines the first in order of id and line number
    stays.  Blank lines are neither compared nor removed; texts with a NULL id
    are left out.  ``text_key`` is ``xxhash64`` of the text, which tells apart
    rows that repeat an id.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    buckets = 2 * bucket_count(docs)  # each line has many bands
    found = []
    for kind in KINDS:  # one after the other, as bands take up more room than the texts
        packed = rows.select("text").mapInArrow(_bands(percent, buckets, kind), PACKED)
        found.append(stored(packed.repartition(buckets, "bucket").mapInArrow(_meetings, "a long, b long, many boolean").distinct(), "meetings"))
        _free_shuffles(docs.sparkSession)
    met = reduce(DataFrame.unionByName, found).distinct()
    pairs = met.where("not many").select("a", "b")
    lines = rows.select("text").mapInArrow(_line_texts, "item long, line string")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("item")).distinct()
    lines = stored(lines.join(needed, "item").groupBy("item").agg(F.min("line").alias("line")), "texts")
    _free_shuffles(docs.sparkSession)
    texts = lambda item, line: lines.select(F.col("item").alias(item), F.col("line").alias(line))
    links = pairs.join(texts("a", "left"), "a").join(texts("b", "right"), "b").mapInArrow(_similar(percent), "a long, b long")
    many = met.where("many").select(F.col("a").alias("item"), F.col("b").alias("grp"))
    if not many.isEmpty():
        links = stored(links, "pairs")
        unsettled = _unsettled(many, connected_components(links))
        links = links.unionByName(verified_links(lines.join(unsettled, "item"), "line", _link(percent)))
    linked = connected_components(links).select(F.col("node").alias("item"), "component")
    _free_shuffles(docs.sparkSession)

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_occurrences, f"id {kind}, text_key long, line int, item long")
    place = F.struct("id", "line", "text_key")
    found = stored(found.join(linked, "item", "left").select(F.coalesce("component", "item").alias("item"), place.alias("place")), "lines")
    first = found.groupBy("item").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    return (
        found.join(first, "item").where("place <> first")
        .groupBy("place.id", "place.text_key").agg(F.collect_set("place.line").alias("removed"))
    )


def dedupe_lines(docs: DataFrame, percent: int = 80, counts: bool = False) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; other columns and the number of rows stay.

    See ``repeated_lines`` for what repeats.  With ``counts``, the columns
    n_lines (lines before) and n_removed follow.  NULL texts stay NULL, and a
    document whose every line stands elsewhere is left with an empty text.  Of
    rows that repeat both id and text one keeps its lines, the others only
    their blank ones.
    """
    row = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    gone = repeated_lines(docs, percent).select(F.struct("id", "text_key").alias("__row"), F.col("removed").alias("__removed"))
    again = stored(docs.where("doc_id is not null").groupBy(row.alias("__row")).count().where("count > 1"), "repeats").select("__row")
    joined = docs.withColumn("__row", row).join(gone, "__row", "left").withColumn("__again", F.lit(False))
    if not again.isEmpty():  # only rows that repeat are put side by side
        number = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
        joined = joined.join(again, "__row", "left_anti").unionByName(joined.join(again, "__row", "left_semi").withColumn("__again", number > 1))
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.array_contains("__removed", i))
    blank = F.filter(lines, lambda line: ~line.rlike(r"\S"))
    text = F.when(F.col("__again"), F.array_join(blank, "\n")).when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("__again"), F.size(lines) - F.size(blank)).otherwise(F.size("__removed"))
    more = [F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.greatest(removed, F.lit(0)).alias("n_removed")]
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns], *(more if counts else []))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` without lines that nearly repeat an earlier one: doc_id, text, n_lines, n_removed."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return dedupe_lines(docs, counts=True)
