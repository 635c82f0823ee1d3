"""Cluster documents into topics using spherical k-means on their phrases (Dhillon and Modha, 2001).

The model is a table with one row per phrase and its weight in each topic, trained and applied with joins. It scales
with the vocabulary, and neither the model nor a document is ever collected on one node. Each document is compared with
leave-one-out centroids, so its rare phrases get full weight without biasing it toward its initial topic.

Document vectors are shuffled into blocks once. Each iteration shuffles only one row per document and one row per
(phrase, block) pair.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    log,
    pmod,
    sqrt,
    xxhash64,
)

from shelfmark.operators.blocks import BLOCK_COLUMN, KeyedBlocks
from shelfmark.operators.documents import phrase_rows
from shelfmark.operators.ranking import top_per_group
from shelfmark.scratch import ScratchTable, cache_on_disk, self_contained, stash

# Weights are summed as integer multiples of this unit, so results don't depend on how documents are partitioned.
_WEIGHT_UNIT = 1e-6


def _partition_phrases(keywords: DataFrame) -> tuple[KeyedBlocks, DataFrame]:
    """Partition the distinct (dkey, phrase) pairs into blocks by ``document``, a hash of ``dkey``."""
    rows = phrase_rows(keywords).select(
        "dkey", xxhash64("dkey").alias("document"), "phrase"
    )
    blocks = KeyedBlocks.measure(rows, "document")
    pairs = blocks.deal(rows, "phrase").drop("document").distinct()
    return blocks, pairs.withColumn("document", xxhash64("dkey"))


def _build_unit_vectors(
    blocks: KeyedBlocks, doc_phrases: DataFrame, num_docs: int
) -> DataFrame:
    """Build L2-normalized IDF vectors as (document, phrase, weight) rows.

    Phrases that occur in only one document are dropped because they don't contribute to similarity.
    """
    doc_freqs = doc_phrases.groupBy("phrase").count().filter("count > 1")
    idf = log((1 + num_docs) / col("count")).alias("rarity")
    weighted = blocks.look_up(doc_phrases, doc_freqs.select("phrase", idf), "phrase")
    norm = sqrt(F.sum(ceil(F.pow("rarity", 2) / _WEIGHT_UNIT)) * _WEIGHT_UNIT).alias(
        "length"
    )
    with_norms = blocks.join(weighted, weighted.groupBy("document").agg(norm))
    weight = ceil(col("rarity") / col("length") / _WEIGHT_UNIT).alias("weight")
    return with_norms.select(BLOCK_COLUMN, "document", "phrase", weight)


def _compute_centroids(members: DataFrame, topics: int) -> ScratchTable:
    """Sum each phrase's weight per topic and list the ``blocks`` containing it. Record centroid norms as metrics."""
    sums = {
        f"in_{topic}": expr(f"sum(if(topic = {topic}, weight, 0))")
        for topic in range(topics)
    }
    partial_sums = members.groupBy(BLOCK_COLUMN, "phrase").agg(
        *(total.alias(name) for name, total in sums.items())
    )
    centroids = partial_sums.groupBy("phrase").agg(
        collect_list(BLOCK_COLUMN).alias("blocks"),
        *(F.sum(name).alias(name) for name in sums),
    )
    return ScratchTable(
        centroids, **{name: expr(f"sqrt(sum(pow({name}, 2)))") for name in sums}
    )


def _closest_topic(norms: list[float | None]) -> Column:
    """Build an aggregate over a document's phrases that selects the most similar topic.

    The centroid norms are rounded because their least significant digits depend on partitioning.
    """
    similarities = ", ".join(
        f"sum(ceil(double(weight) * (in_{topic} - if(topic = {topic}, weight, 0)) * {scale:e}))"
        for topic, scale in enumerate(
            1 / (_WEIGHT_UNIT**0.5 * float(np.float32(norm or 1))) for norm in norms
        )
    )
    return expr(
        f"int(array_position(array({similarities}), array_max(array({similarities})))) - 1"
    )


@self_contained
def keyword_topics(keywords: DataFrame, topics: int = 20, passes: int = 5) -> DataFrame:
    """Return the number of ``phrases`` and the zero-based ``topic`` for each document with at least one phrase.

    A document that shares no phrase with any other keeps its initial topic, which is assigned by hashing its phrases.
    """
    if topics < 1 or passes < 1:
        raise ValueError("Choose at least one topic and one pass.")
    blocks, pairs = _partition_phrases(keywords)
    doc_phrases = cache_on_disk(
        pairs.withColumn("phrase", xxhash64("phrase")).sortWithinPartitions(
            BLOCK_COLUMN, "document"
        )
    )
    initial_topic = pmod(bit_xor("phrase"), lit(topics)).cast("int").alias("dealt")
    documents = ScratchTable(
        doc_phrases.groupBy("dkey", "document").agg(
            count("*").alias("phrases"), initial_topic
        ),
        n=count("*"),
    )
    vectors = cache_on_disk(
        _build_unit_vectors(blocks, doc_phrases, documents.metrics["n"])
    )

    assigned = documents.rows.select("document", col("dealt").alias("topic"))
    for _ in range(passes):
        members = blocks.join(vectors, assigned)
        centroids = _compute_centroids(members, topics)
        closest = _closest_topic(
            [centroids.metrics[f"in_{topic}"] for topic in range(topics)]
        )
        with_centroids = blocks.meet(
            members,
            centroids.rows.withColumn(BLOCK_COLUMN, explode("blocks")),
            "phrase",
        )
        assigned = stash(with_centroids.groupBy("document").agg(closest.alias("topic")))
        centroids.discard()
    labelled = documents.rows.join(assigned, "document", "left")
    return labelled.select("dkey", "phrases", coalesce("topic", "dealt").alias("topic"))


@self_contained
def leading_phrases(keywords: DataFrame, assigned: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` phrases per topic, favoring those that are frequent in the topic and rare outside it."""
    blocks, pairs = _partition_phrases(keywords)
    members = blocks.join(
        pairs, assigned.select(xxhash64("dkey").alias("document"), "topic")
    )
    partial_counts = (
        members.groupBy(BLOCK_COLUMN, "topic", "phrase").count().repartition("phrase")
    )
    counts = partial_counts.groupBy("topic", "phrase").agg(
        F.sum("count").alias("documents")
    )
    with_share = counts.withColumn(
        "share",
        col("documents") / F.sum("documents").over(Window.partitionBy("phrase")),
    )
    top_phrases = top_per_group(
        with_share, "topic", [expr("documents * share").desc(), "phrase"], n
    )
    return top_phrases.select("topic", "place", "phrase", "documents", "share")
