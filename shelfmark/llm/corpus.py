"""Helpers for reading the input tables and joining results back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from shelfmark.sources import files

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rows with the same ID and text are treated as one document and share one result. The ID may be null.
DOCUMENT_KEY = ("doc_id", "text_hash")

_BYTES_PER_TASK = 256 << 10


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` column expressions for a documents table."""
    return [col("doc_id").cast("long"), xxhash64("text").alias("text_hash")]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left`` only."""
    key_aliases = {key: f"_side_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition documents when too few input files would leave most cores idle during expensive per-document work."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_files = len(docs.inputFiles())
    if not 0 < 2 * num_files <= num_cores:
        return docs
    num_partitions = min(num_cores, files.estimate_input_bytes(docs) // _BYTES_PER_TASK)
    return (
        docs.repartition(num_partitions, xxhash64("doc_id", "text"))
        if num_partitions > num_files
        else docs
    )
