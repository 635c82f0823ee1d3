"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Inner products don't satisfy the triangle inequality, so vectors are first projected onto a unit sphere, where the
maximum inner product is the nearest neighbour: queries are normalised, and candidates get an extra coordinate that pads
their norm. Each vector is then assigned to the cell of its nearest pivot. Per-cell statistics bound the distance from
a query's pivot to its neighbours, so a candidate is replicated only to the cell groups where it could be a neighbour.
Each group is searched using the original integer vectors. On unclustered data the bounds prune little, and the join
degrades to a block nested loop join.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, transform, xxhash64

from shelfmark.llm.batches import (
    list_array_to_matrix,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
)
from shelfmark.llm.vector_tiles import (
    QUERY_BATCH_SIZE,
    TILE_QUERIES,
    VectorSet,
    is_finite_vector,
    search_in_tiles,
)
from shelfmark.operators.ranking import top_per_group
from shelfmark.scratch import self_contained, stash

# Well above the rounding error of distances on the unit sphere, so ties are never pruned.
_TOLERANCE = 1e-6
_ROWS_PER_BATCH = 2048

Projection = Callable[[pa.Array], np.ndarray]


def quantise_embeddings(vectors_df: DataFrame, scale: float) -> DataFrame:
    """Return (vec_id, embedding) for the finite vectors, quantising each component x to floor(scale * x)."""
    quantised = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors_df.filter(is_finite_vector()).select(
        "vec_id", quantised.alias("embedding")
    )


@dataclass(frozen=True)
class _SphereProjection:
    dimensions: int
    max_norm: float

    def query_points(self, embeddings: pa.Array) -> np.ndarray:
        """Normalise queries to unit length. A zero vector stays at the origin, equidistant from all candidates."""
        points = list_array_to_matrix(embeddings, self.dimensions + 1).astype(
            np.float64
        )
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)

    def candidate_points(self, embeddings: pa.Array) -> np.ndarray:
        points = list_array_to_matrix(embeddings, self.dimensions + 1) / max(
            self.max_norm, 1.0
        )
        points[:, -1] = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
        return points


def _compute_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _with_distances(
    batches: Iterator[pa.RecordBatch], project: Projection, pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            yield rows, _compute_distances(project(rows["embedding"]), pivots)


def _assign_cells(
    vectors: VectorSet, project: Projection, max_pivots: int
) -> tuple[np.ndarray, DataFrame]:
    """Return pivots sampled by id hash, and the vectors with their ``cell`` and ``distance`` to its pivot."""
    sample_df = vectors.rows.orderBy(xxhash64("vec_id")).limit(
        min(max_pivots, 4 * math.isqrt(vectors.count))
    )
    pivots = project(sample_df.toArrow()["embedding"])

    def assign_nearest_pivot(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, distances in _with_distances(batches, project, pivots):
            rows_with_cell = rows.append_column(
                "cell", pa.array(distances.argmin(axis=1), pa.int32())
            )
            yield rows_with_cell.append_column(
                "distance", pa.array(distances.min(axis=1))
            )

    return pivots, vectors.rows.mapInArrow(
        assign_nearest_pivot,
        "vec_id long, embedding array<long>, cell int, distance double",
    )


def plan_groups(
    queries: VectorSet, candidates: VectorSet, k: int, max_pivots: int
) -> tuple[DataFrame, DataFrame, list[tuple[int, int]]]:
    """Return queries with their ``group``, candidates replicated to each group that needs them, and group sizes."""
    projection = _SphereProjection(
        max(queries.dimensions, candidates.dimensions), candidates.max_norm
    )
    query_pivots, query_cells_df = _assign_cells(
        queries, projection.query_points, max_pivots
    )
    candidate_pivots, candidate_cells_df = _assign_cells(
        candidates, projection.candidate_points, max_pivots
    )

    # Collect one summary row per query cell, and k + 1 per candidate cell, since one may be the query itself.
    query_cells_df = stash(query_cells_df)
    cell_stats = (
        query_cells_df.groupBy("cell")
        .agg(F.count("*").alias("n"), F.max("distance").alias("radius"))
        .toArrow()
    )
    nearest_to_pivot = top_per_group(
        candidate_cells_df.select("cell", "distance"), "cell", ["distance"], k + 1
    ).toArrow()
    cells, counts, radius = (
        cell_stats[column].to_numpy() for column in ("cell", "n", "radius")
    )
    pivot_distances = _compute_distances(query_pivots[cells], candidate_pivots)
    nearest_cells = nearest_to_pivot["cell"].to_numpy()
    nearest_distances = nearest_to_pivot["distance"].to_numpy()
    kth = min(k, len(nearest_to_pivot) - 1)
    knn_bounds = np.array(
        [
            np.partition(row[nearest_cells] + nearest_distances, kth)[kth]
            for row in pivot_distances
        ]
    )
    search_radius = knn_bounds + 2 * radius + _TOLERANCE

    # Pack cells into groups in order of distance from a reference pivot, to keep nearby cells together.
    order = np.argsort(
        _compute_distances(query_pivots[cells], query_pivots[:1])[:, 0], kind="stable"
    )
    pivots, counts, search_radius = (
        query_pivots[cells[order]],
        counts[order],
        search_radius[order],
    )
    group_starts = find_run_starts(
        lengths_to_offsets(counts)[:-1] // TILE_QUERIES.of(query_cells_df.sparkSession)
    )
    cell_to_group = np.zeros(len(query_pivots), np.int32)
    cell_to_group[cells[order]] = (
        np.searchsorted(group_starts, np.arange(len(cells)), side="right") - 1
    )

    def route_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, distances in _with_distances(
            batches, projection.candidate_points, pivots
        ):
            group_mask = np.logical_or.reduceat(
                distances <= search_radius, group_starts, axis=1
            )
            groups = to_list_array(
                group_mask.nonzero()[1].astype(np.int32),
                lengths_to_offsets(group_mask.sum(axis=1)),
            )
            yield rows.append_column("groups", groups)

    routed_df = stash(
        candidates.rows.mapInArrow(
            route_candidates, "vec_id long, embedding array<long>, groups array<int>"
        )
    )
    replicated_df = routed_df.select(
        explode("groups").alias("group"), "vec_id", "embedding"
    )
    candidate_counts = dict(replicated_df.groupBy("group").count().collect())
    sizes = [
        (int(count), candidate_counts.get(group, 0))
        for group, count in enumerate(np.add.reduceat(counts, group_starts))
    ]
    return (
        query_cells_df.withColumn("group", lit(cell_to_group)[col("cell")]),
        replicated_df,
        sizes,
    )


@self_contained
def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 20, max_pivots: int = 1024
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` inner products, or all if there are fewer.

    Embeddings are integers, ties go to the smaller id, and a query never matches its own id. Rows with a null id, null
    vector or null component are dropped; zero vectors are kept. Ids are deduplicated, keeping the vector that sorts
    first. Shorter vectors are zero-padded. The result is empty if either input is. Raises ``ValueError`` if a score
    could overflow 64 bits. ``max_pivots`` caps the number of pivots per input and never affects the result.
    """
    query_set, candidate_set = (
        VectorSet.of(df.select("vec_id", col("embedding").cast("array<long>")))
        for df in (queries, candidates)
    )
    if not query_set.count or not candidate_set.count:
        return candidate_set.rows.limit(0).selectExpr(
            "vec_id AS query_id", "1 AS rank", "vec_id", "0L AS score"
        )
    score_bound = query_set.max_norm * candidate_set.max_norm
    if score_bound >= 1 << 62:
        raise ValueError("The inner products of these vectors may not fit 64 bits.")
    # Floating-point products are much faster, and exact as long as every partial sum fits in 53 bits.
    accumulator_dtype = np.float64 if score_bound < 1 << 52 else np.int64

    def find_top_n(
        query_matrix: np.ndarray, candidate_matrix: np.ndarray, n: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        negated_candidates = -candidate_matrix.T.astype(accumulator_dtype)
        for start in range(0, len(query_matrix), QUERY_BATCH_SIZE):
            for costs in (
                query_matrix[start : start + QUERY_BATCH_SIZE].astype(accumulator_dtype)
                @ negated_candidates
            ):
                top_indices = np.flatnonzero(costs <= np.partition(costs, n - 1)[n - 1])
                yield top_indices, costs[top_indices].astype(np.int64)

    dimensions = max(query_set.dimensions, candidate_set.dimensions)
    neighbours_df = search_in_tiles(
        *plan_groups(query_set, candidate_set, k, max_pivots),
        dimensions,
        find_top_n,
        pa.int64(),
        k
    )
    return neighbours_df.select(
        "query_id", "rank", "vec_id", (-col("cost")).alias("score")
    )
