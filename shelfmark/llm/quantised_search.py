"""Nearest neighbour search using a block matrix join of int8-quantised vectors.

Each query block is paired with each candidate block in a tile, where the product of their int8 codes gives the
distances between the quantised vectors. By the triangle inequality, the exact distance differs from this by at most
the sum of the two quantisation errors. Only pairs whose lower bound is within a query's k-th smallest upper bound are
recomputed in floating point. The bounds are guaranteed, so the search is exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, lit

from shelfmark.llm.vector_tiles import QUERY_BATCH_SIZE, VectorSet, search_in_tiles
from shelfmark.scratch import self_contained

_LEVELS = 127
# Tolerance for floating-point cancellation in |a|^2 + |b|^2 - 2ab, relative to the norms.
_EPSILON = 1e-7


class QuantisedVectors(NamedTuple):
    """Vectors approximated as ``scale * codes``, with each approximation's squared norm and Euclidean ``error``."""

    codes: np.ndarray
    scale: np.ndarray
    square: np.ndarray
    error: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    scale = np.abs(vectors).max(axis=1) / _LEVELS
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    dequantised = codes * scale[:, None]
    sq_norms = np.square(dequantised).sum(axis=1)
    return QuantisedVectors(
        codes,
        scale,
        sq_norms,
        np.linalg.norm(vectors - dequantised, axis=1) + _EPSILON * np.sqrt(sq_norms),
    )


def surviving_pairs(
    queries: np.ndarray, candidates: np.ndarray, n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the indices and exact distances of candidates the bounds can't prune from its top ``n``."""
    queries = queries.astype(np.float64)
    candidates = candidates.astype(np.float64)
    quant_candidates = quantise(candidates)
    # NumPy has no fast integer matmul. A float accumulator is exact as long as it can represent the integer results.
    acc_dtype = np.float32 if candidates.shape[1] * _LEVELS**2 < 1 << 24 else np.float64
    candidate_matrix = quant_candidates.codes.T.astype(acc_dtype)
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        block = queries[start : start + QUERY_BATCH_SIZE]
        quant_queries = quantise(block)
        products = quant_queries.codes.astype(acc_dtype) @ candidate_matrix
        for row, query in enumerate(block):
            sq_dists = (
                quant_queries.square[row]
                + quant_candidates.square
                - 2 * quant_queries.scale[row] * quant_candidates.scale * products[row]
            )
            approx_dists = np.sqrt(np.maximum(sq_dists, 0))
            error = quant_queries.error[row] + quant_candidates.error
            shortlist = np.flatnonzero(
                approx_dists - error <= np.partition(approx_dists + error, n - 1)[n - 1]
            )
            yield shortlist, np.sqrt(
                np.square(candidates[shortlist] - query).sum(axis=1)
            )


@self_contained
def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's ``k`` nearest candidates, or all if there are fewer.

    The score is the Euclidean distance in double precision, with ties broken by the smaller id. A query never matches
    its own id. Rows with a null id, and vectors that are null, zero or have null or non-finite components, are ignored.
    Duplicate ids are deduplicated, keeping the vector that sorts first. Shorter vectors are zero-padded. Returns no
    rows if either input is empty.
    """
    is_not_zero = exists("embedding", lambda x: x != 0)
    query_set, candidate_set = (
        VectorSet.of(vectors.filter(is_not_zero)) for vectors in (queries, candidates)
    )
    neighbours = search_in_tiles(
        query_set.rows.withColumn("group", lit(0)),
        candidate_set.rows.withColumn("group", lit(0)),
        sizes=[(query_set.count, candidate_set.count)],
        dimensions=max(query_set.dimensions, candidate_set.dimensions),
        solve=surviving_pairs,
        cost_type=pa.float64(),
        k=k,
    )
    return neighbours.withColumnRenamed("cost", "score")
