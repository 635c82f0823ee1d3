"""Detect near-duplicate documents with an inverted-index join on their MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) pair of its signature. Two sets collide in a
coordinate with a probability equal to their Jaccard similarity, so similar sets reach a match threshold T with high
probability. Prefix filtering skips a set's T - 1 longest posting lists, since any set with T collisions also appears
in the remaining prefix; this keeps passages shared by many documents out of the join. Merging the prefix lists yields
the candidate pairs, excluding those that are already connected. Their collisions are then counted over all
coordinates, and the pairs that reach T are verified against their full shingle sets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    desc,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    struct,
    xxhash64,
    zip_with,
)

from shelfmark.llm import linking
from shelfmark.llm.batches import (
    rebatch_by_bytes,
    frugal,
    matrix_to_list_array,
    find_run_starts,
)
from shelfmark.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    join_null_safe,
    ensure_parallelism,
)
from shelfmark.operators.joins import prepare_lookup_table, sample_fraction
from shelfmark.scratch import self_contained, stash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES = 4 << 20
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class DocumentSimilarity:
    """The Jaccard threshold, shingle size and MinHash settings for near-duplicate detection.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold has too few collisions to be verified.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.coordinates) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )

    @property
    def match_threshold(self) -> int:
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1].copy()
        for offset in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
            hashes += word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return hashes[find_run_starts(hashes)]

    def holds(self, text_a: bytes, text_b: bytes) -> bool:
        a = self.shingles(text_a)
        b = self.shingles(text_b)
        intersection_size = len(np.intersect1d(a, b, assume_unique=True))
        return (
            intersection_size / (len(a) + len(b) - intersection_size) >= self.threshold
        )


def _compute_sketches(docs: DataFrame, similarity: DocumentSimilarity) -> DataFrame:
    """Compute the size, digest, MinHash signature and ``linking`` bitmap of each row's shingle set."""
    permutations = (
        np.random.default_rng(0).integers(
            1 << 64, size=similarity.coordinates, dtype=np.uint64
        )
        | 1
    )
    num_bits = 64 * linking.BITMAP_WORDS

    def compute_signature(shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full(len(permutations), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = (
                shingles[start : start + _SHINGLES_PER_BATCH, None] * permutations
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes.view(np.int64)

    def compute_bitmap(shingles: np.ndarray) -> np.ndarray:
        return np.packbits(
            np.bincount((shingles % num_bits).astype(np.int64), minlength=num_bits) & 1
        ).view(np.int64)

    @frugal
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            sets = [similarity.shingles(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "signature": matrix_to_list_array(
                        np.stack([compute_signature(shingles) for shingles in sets])
                    ),
                    "bitmap": matrix_to_list_array(
                        np.stack([compute_bitmap(shingles) for shingles in sets])
                    ),
                }
            )

    schema = "doc_id long, text_hash long, size long, digest binary, signature array<long>, bitmap array<long>"
    return docs.mapInArrow(sketch_batches, schema)


def _build_postings(sketches: DataFrame) -> DataFrame:
    entries = sketches.select(
        "node", posexplode("signature").alias("coordinate", "value")
    )
    return entries.select(xxhash64("coordinate", "value").alias("bucket"), "node")


def _link_similar_sets(
    sketches: DataFrame, docs: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    """Return connected components as (node, root), given the ``sketches`` of distinct, non-empty shingle sets."""
    min_collisions = similarity.match_threshold
    size_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("members"), "bucket")
    )
    sample = sketches.sample(sample_fraction(sketches), seed=0)
    postings = linking.drop_singleton_buckets(
        _build_postings(sketches), _build_postings(sample)
    ).withColumn("place", size_rank)
    prefixes = linking.with_centrality(postings.filter(col("place") >= min_collisions))

    candidates = stash(sketches.join(prefixes.select("node").distinct(), "node"))
    texts = stash(
        join_null_safe(
            docs,
            prepare_lookup_table(candidates.select(*DOCUMENT_KEY, "node")),
            DOCUMENT_KEY,
        ).select("node", "text")
    )

    @frugal
    def filter_by_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "a_text", _BATCH_BYTES):
            is_similar = map(
                similarity.holds,
                batch["a_text"].to_pylist(),
                batch["b_text"].to_pylist(),
            )
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        collisions = size(
            array_remove(
                zip_with("a_signature", "b_signature", lambda a, b: a == b), False
            )
        )
        matched = linking.join_pair_attributes(
            pairs, candidates.select("node", "signature")
        ).filter(collisions >= min_collisions)
        return linking.join_pair_attributes(matched.select("a", "b"), texts).mapInArrow(
            filter_by_jaccard, "a long, b long"
        )

    return linking.link_similar(
        prefixes,
        candidates.select("node", "size", "bitmap"),
        similarity.threshold,
        verify_pairs,
    )


@self_contained
def _assign_components(docs: DataFrame, similarity: DocumentSimilarity) -> DataFrame:
    docs = ensure_parallelism(docs.select("doc_id", "text")).select(
        *document_key_columns(), col("text").cast("binary")
    )
    sketches = stash(
        _compute_sketches(docs, similarity).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    non_empty = sketches.filter("size > 0")
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("node").alias("original"), count("*").alias("n")
    )
    duplicate_digests = prepare_lookup_table(digest_groups.filter("n > 1").drop("n"))
    with_canonical = non_empty.join(duplicate_digests, "digest", "left").withColumn(
        "original", coalesce("original", "node")
    )

    roots = _link_similar_sets(
        with_canonical.filter("node = original").drop("digest", "original"),
        docs,
        similarity,
    )
    members = with_canonical.join(
        roots.toDF("original", "root"), "original", "left"
    ).select(*DOCUMENT_KEY, "size", coalesce("root", "original").alias("root"))
    members = stash(
        members.union(sketches.filter("size = 0").select(*DOCUMENT_KEY, "size", "node"))
    )
    components = members.groupBy("root").agg(
        F.min("doc_id").alias("smallest"), count("*").alias("n")
    )
    return members.join(
        prepare_lookup_table(components.filter("n > 1").drop("n")), "root", "left"
    ).select(
        *DOCUMENT_KEY,
        col("size").alias("n_shingles"),
        coalesce("smallest", "doc_id").alias("component_id"),
        col("doc_id").eqNullSafe(coalesce("smallest", "doc_id")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) per row. A component's smallest id identifies it and is kept.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle size becomes a single
    shingle. A null or blank text has no shingles and matches nothing. Texts are never truncated. A null id is kept
    only if its component has no other id. Rows with the same id and text are treated as one document and get the
    same result. Empty input returns no rows.
    """
    return _assign_components(docs, similarity).drop("text_hash")


def remove_near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` marks as kept, with all their columns."""
    duplicate_keys = prepare_lookup_table(
        _assign_components(docs, similarity).filter("NOT kept").select(*DOCUMENT_KEY)
    )
    rows = docs.select(struct("*").alias("row"), *document_key_columns())
    return join_null_safe(rows, duplicate_keys, DOCUMENT_KEY, "left_anti").select(
        "row.*"
    )
