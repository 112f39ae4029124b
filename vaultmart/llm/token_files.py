"""Token ids of a corpus as ORC files: sorted by document, indexed, and readable stripe by stripe."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultmart.llm.tokens import encoder, tokenizer_file
from vaultmart.session import fresh_work_dir

#: Texts that are encoded together.
STEP = 256


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write (id, part, first, tokens) as ORC to ``path``, in ascending order of id.

    Each text's ids are followed by ``end_id``.  Integer columns are run-length
    encoded; row indexes and a Bloom filter on the id let readers skip stripes
    and row groups.  ``part`` numbers the files in order and ``first`` counts
    the ids before the document in its file, so that no later step has to sort.
    NULL texts are empty, NULL ids come first, and rows that repeat an id stay.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end, first = encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, batch.num_rows, STEP):
                own = batch.slice(start, STEP)
                values = [x + end for x in ids(own["text"].to_pylist())]
                cuts = np.concatenate([[0], np.cumsum([len(x) // 4 for x in values])])
                tokens = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(np.frombuffer(b"".join(values), "<i4")))
                yield pa.RecordBatch.from_arrays([own["id"], pa.array(np.full(own.num_rows, part, np.int32)), pa.array(cuts[:-1] + first), tokens], ["id", "part", "first", "tokens"])
                first += int(cuts[-1])

    partitions = max(docs.rdd.getNumPartitions(), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(partitions, "id").sortWithinPartitions("id", F.xxhash64("text"))
    (
        ordered.mapInArrow(encode, f"id {kind}, part int, first long, tokens array<int>")
        .write.option("compression", "zstd").option("orc.create.index", "true").option("orc.row.index.stride", "1000")
        .option("orc.bloom.filter.columns", "id").option("orc.bloom.filter.fpp", "0.01").orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows as (id, start, tokens); ``start`` counts the ids of all documents before it.

    A filter on ``id`` reaches the files' indexes.
    """
    rows = spark.read.orc(path)
    sizes = rows.groupBy("part").agg(F.max(F.col("first") + F.size("tokens")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))  # one row per file
    return rows.join(F.broadcast(offsets), "part").select("id", (F.col("before") + F.col("first")).alias("start"), "tokens")


def token_digests(rows: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of rows with token lists; the CRC is over little-endian unsigned 32-bit ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            cuts, flat = np.asarray(lists.offsets), np.asarray(lists.values).astype("<u4", copy=False)
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["start"], pa.array(np.diff(cuts).astype(np.int64)), pa.array(crc, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"id {kind}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all ``documents`` as token files and return what each holds: doc_id, start, n_tokens, ids_crc32."""
    path = fresh_work_dir(spark, "tokens")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_digests(read_token_files(spark, path)).withColumnRenamed("id", "doc_id")
