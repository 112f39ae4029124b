"""Prepare a training corpus from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
as Parquet and read again as the next one's ``docs``.  All but the last keep
the columns of the documents.  ``root`` is the folder that also holds
``labels.parquet`` and ``benchmark.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultmart.llm.decontaminate import without_benchmark_items
from vaultmart.llm.line_dedup import dedupe_lines
from vaultmart.llm.ngram_join import without_near_copies
from vaultmart.llm.packing import pack_documents
from vaultmart.llm.quality import good_documents
from vaultmart.llm.tokens import tokenizer_file
from vaultmart.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that a classifier, fitted on the labelled ones, rejects."""
    return good_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines that nearly repeat an earlier one out of the texts; a document with nothing left goes."""
    found = dedupe_lines(docs, counts=True)
    return found.where(~((F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S"))).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return without_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item."""
    return without_benchmark_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document's tokens in sequences of 4,096."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
