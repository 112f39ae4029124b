"""N-gram Jaccard join: which documents share nearly all their word n-grams, as components of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultmart.llm.similar import (
    PACKED,
    band_count,
    band_keys,
    bucket_count,
    candidate_groups,
    packed_bands,
    similar_pairs,
    verified_components,
)
from vaultmart.llm.words import SPACED, mix, shingle_sets, word_hashes
from vaultmart.session import stored


def ngram_components(
    docs: DataFrame, width: int = 5, percent: int = 80, band_rows: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row (id, n_shingles, component_id) per row of ``docs``.

    A document's set holds its distinct runs of ``width`` words (split at
    ASCII white space, A-Z lower-cased), or its whole word sequence if that is
    shorter.  Two documents link when 100 * intersection >= percent * union;
    component_id is the smallest id reachable by links, itself included.

    Equal sets are collapsed first.  The others are partitioned into groups of
    similar documents by MinHash bands (a pair at the threshold is missed with
    a chance below one in a million), and inside a group a token-group matrix
    bounds the overlap before members are compared exactly.

    Texts that are NULL or without words have no shingles and link with
    nothing.  Rows that repeat an id are compared as they are and share that
    id's component; rows with a NULL id take part but never name a component
    that has another id.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    bands = band_count(percent, band_rows)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, hashes, words in word_hashes(batch["text"], SPACED):
                values, offsets = shingle_sets(hashes, words, width)
                sizes = np.diff(offsets)
                filled = np.flatnonzero(sizes)
                items, keys = np.zeros(len(sizes), np.int64), [None] * len(sizes)
                if len(filled):
                    starts = offsets[:-1][filled]
                    items[filled] = mix(np.add.reduceat(mix(values), starts) + sizes[filled].astype(np.uint64)).view(np.int64)
                    own = band_keys(values, np.append(starts, len(values)), bands, band_rows)
                    for i, key in zip(filled.tolist(), own, strict=True):
                        keys[i] = key.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, end - first), batch["text_key"].slice(first, end - first), pa.array(sizes), pa.array(items, mask=sizes == 0), pa.array(keys, pa.binary())],
                    ["id", "text_key", "n_shingles", "item", "bands"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    sets = stored(rows.mapInArrow(sketch, f"id {kind}, text_key long, n_shingles long, item long, bands binary"), "sets")
    buckets = bucket_count(docs)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, places = np.unique(np.asarray(batch["item"]), return_index=True)
            if len(items):
                own = np.frombuffer(b"".join(batch["bands"].take(pa.array(places)).to_pylist()), np.uint64)
                yield packed_bands(own.reshape(len(items), bands), items, buckets)

    groups = candidate_groups(sets.where("n_shingles > 0").select("item", "bands").mapInArrow(deal, PACKED), buckets)
    chosen = sets.join(groups, "item").groupBy("item", "grp").agg(F.min(F.struct("id", "text_key")).alias("row"))
    members = rows.join(chosen, rows["id"].eqNullSafe(F.col("row.id")) & (rows["text_key"] == F.col("row.text_key")))

    def link(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        values, sizes = [], [np.zeros(1, np.int64)]
        for _, _, hashes, words in word_hashes(texts, SPACED):
            own, offsets = shingle_sets(hashes, words, width)
            values.append(own)
            sizes.append(np.diff(offsets))
        return similar_pairs(np.concatenate(values), np.cumsum(np.concatenate(sizes)), percent)

    linked = verified_components(members.select("item", "grp", "text"), "text", link)
    named = sets.select("id", "n_shingles", "item").join(linked, "item", "left").withColumn("component", F.coalesce("component", "item"))
    smallest = named.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component of near copies, the one with the smallest ``doc_id``.

    Documents without words or without an id stay; columns are those of ``docs``.
    Of rows that share an id, near copies count as such, and of those that
    repeat the text too one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"))
    rows = docs.withColumn("__row", row)
    dropped = ngram_components(rows, width, percent, id_col="__row").where("not __row.unnamed and __row <> component_id").select("__row").distinct()
    copy = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    return rows.join(dropped, "__row", "left_anti").withColumn("__copy", copy).where("__copy = 1 or __row.unnamed").select(*docs.columns)


def near_copy_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among ``documents``: components of links at 90 % shared three-word shingles."""
    return ngram_components(spark.read.parquet(f"{root}/documents.parquet"), width=3, percent=90, band_rows=6)
