"""Pipeline that turns raw documents into token ids for a training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
return the ``documents`` schema. Stages that use Python workers cap the Arrow batch size unless the session already
sets a limit. Their results are evaluated lazily, so only ``run`` can restore that setting.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from shelfmark.llm import byte_bpe, language_id, line_dedup, mixing, near_dedup
from shelfmark.llm.chunks import resolve_tokenizer_path
from shelfmark.llm.corpus import read_documents
from shelfmark.llm.queries import RANKS_FILE, SOURCE_WEIGHTS, is_held_out
from shelfmark.scratch import ScratchTable, stash
from shelfmark.session import apply_default_settings, preferring

# Each batch is copied several times outside the executor's heap, and Spark's default allows batches of up to 64 MB.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages."""
    apply_default_settings(spark, SMALL_ARROW_BATCH_CONF)
    return language_id.filter_known_languages(
        docs, language_id.learn_profiles(docs.filter(~is_held_out()))
    )


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left without content."""
    return line_dedup.remove_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    apply_default_settings(spark, SMALL_ARROW_BATCH_CONF)
    return near_dedup.remove_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave the sources by weight. Each document appears zero to three times."""
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return (doc_id, ids, n_tokens, decoded_sha256): the token ids and a hash of their decoded bytes."""
    apply_default_settings(spark, SMALL_ARROW_BATCH_CONF)
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))
    # Materialise the ids before decoding so that each task needs one Python worker instead of two.
    return stash(byte_bpe.encode_documents(docs, ranks)).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "decoded_sha256": sha2(byte_bpe.decode("ids", ranks), 256),
        }
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_duplicate_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``. Each output is kept as Parquet until the next is written."""
    docs = read_documents(spark, data_dir)
    current_table = None
    with preferring(spark, SMALL_ARROW_BATCH_CONF):
        for _, stage in STAGES:
            previous_table, current_table = current_table, ScratchTable(
                stage(spark, docs, data_dir)
            )
            docs = current_table.rows
            if previous_table:
                previous_table.discard()
    return docs
