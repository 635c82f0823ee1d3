"""Shared vector search utilities: input cleaning, bounded-size tiling, and merging of per-tile results."""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmark.llm.batches import list_array_to_matrix
from shelfmark.scratch import ScratchTable
from shelfmark.settings import Limit

# Approximate numbers of queries and candidates that a task holds in memory at once.
TILE_QUERIES = Limit("spark.shelfmark.llm.tileQueries", 4096)
TILE_CANDIDATES = Limit("spark.shelfmark.llm.tileCandidates", 16_384)

QUERY_BATCH_SIZE = 64

# Takes a query matrix, a candidate matrix and n, and yields candidate indices and costs for each query. These must
# include every candidate whose cost is at most the query's n-th lowest.
Solver = Callable[
    [np.ndarray, np.ndarray, int], Iterator[tuple[np.ndarray, np.ndarray]]
]


def is_finite_vector() -> Column:
    """Check that ``embedding`` is non-null and all of its components are finite numbers."""
    return forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf).eqNullSafe(
        True
    )


@dataclass(frozen=True)
class VectorSet:
    """Materialised (vec_id, embedding) rows, with their row count, maximum dimensionality and maximum norm."""

    rows: DataFrame
    count: int
    dimensions: int
    max_norm: float

    @classmethod
    def of(cls, vectors_df: DataFrame) -> "VectorSet":
        """Build a set of the finite vectors with non-null ids, deduplicated by id to the vector that sorts first."""
        valid_df = (
            vectors_df.select(col("vec_id").cast("long"), "embedding")
            .dropna()
            .where(is_finite_vector())
        )
        squared_norm = aggregate(
            "embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)
        )
        scratch_table = ScratchTable(
            valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
            count=F.count("*"),
            dimensions=zeroifnull(F.max(F.size("embedding"))),
            max_norm=sqrt(zeroifnull(F.max(squared_norm))),
        )
        return cls(scratch_table.rows, **scratch_table.metrics)


def _group_into_tiles(
    queries: DataFrame, candidates: DataFrame, sizes: Sequence[tuple[int, int]]
) -> GroupedData:
    """Hash each group's queries and candidates into blocks, and replicate them to form one tile per block pair."""
    spark = queries.sparkSession
    limits = TILE_QUERIES.of(spark), TILE_CANDIDATES.of(spark)
    query_blocks, candidate_blocks = (
        [max(1, math.ceil(size[side] / limit)) for size in sizes]
        for side, limit in enumerate(limits)
    )

    def assign_block(block_counts: list[int]) -> Column:
        return pmod(xxhash64("vec_id"), lit(block_counts)[col("group")]).cast("int")

    def explode_blocks(block_counts: list[int]) -> Column:
        return explode(sequence(lit(0), lit(block_counts)[col("group")] - 1))

    tile_keys = ["group", "query_block", "candidate_block"]
    vector_columns = ["vec_id", "embedding"]
    query_tiles_df = queries.select(
        "group",
        assign_block(query_blocks),
        explode_blocks(candidate_blocks),
        lit(True),
        *vector_columns,
    )
    candidate_tiles_df = candidates.select(
        "group",
        explode_blocks(query_blocks),
        assign_block(candidate_blocks),
        lit(False),
        *vector_columns,
    )
    # Tiles are small but compute-heavy, so base the partition count on the number of tiles rather than data size.
    num_partitions = min(
        4 * int(np.dot(query_blocks, candidate_blocks)),
        16 * spark.sparkContext.defaultParallelism,
    )
    return (
        query_tiles_df.toDF(*tile_keys, "is_query", *vector_columns)
        .union(candidate_tiles_df)
        .repartition(num_partitions, *tile_keys)
        .groupBy(tile_keys)
    )


def search_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    sizes: Sequence[tuple[int, int]],
    dimensions: int,
    solve: Solver,
    cost_type: pa.DataType,
    k: int,
) -> DataFrame:
    """Return (query_id, rank, vec_id, cost) for each query's ``k`` lowest-cost candidates, excluding its own id.

    Ties go to the smaller id. Both inputs have columns (group, vec_id, embedding), and a query is compared only with
    candidates in its group. ``sizes`` holds the query and candidate counts of each group.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    partial_schema = pa.schema(
        {
            "query_id": pa.int64(),
            "costs": pa.list_(cost_type),
            "ids": pa.list_(pa.int64()),
        }
    )
    output_schema = pa.schema(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "vec_id": pa.int64(),
            "cost": cost_type,
        }
    )

    def solve_tile(tile: pa.Table) -> pa.Table:
        tile_queries = tile.filter(tile["is_query"])
        tile_candidates = tile.filter(pc.invert(tile["is_query"]))
        if not len(tile_queries) or not len(tile_candidates):
            return partial_schema.empty_table()
        matrices = list_array_to_matrix(
            tile_queries["embedding"], dimensions
        ), list_array_to_matrix(tile_candidates["embedding"], dimensions)
        candidate_ids = tile_candidates["vec_id"].to_numpy()
        results = []
        matches = solve(*matrices, min(k + 1, len(tile_candidates)))
        for query_id, (indices, costs) in zip(
            tile_queries["vec_id"].to_pylist(), matches, strict=True
        ):
            ids = candidate_ids[indices]
            order = np.lexsort((ids, costs))
            top_k = order[ids[order] != query_id][:k]
            results.append(
                {"query_id": query_id, "costs": costs[top_k], "ids": ids[top_k]}
            )
        return pa.Table.from_pylist(results, partial_schema)

    def rank_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        results = (result for batch in batches for result in batch.to_pylist())
        for query_id, query_results in groupby(results, itemgetter("query_id")):
            neighbours = (
                pair
                for result in query_results
                for pair in zip(result["costs"], result["ids"], strict=True)
            )
            for rank, (cost, vec_id) in enumerate(
                heapq.nsmallest(k, neighbours), start=1
            ):
                yield query_id, rank, vec_id, cost

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(rank_neighbours(batches), 1 << 14):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(output_schema))
            )

    tile_results_df = _group_into_tiles(queries, candidates, sizes).applyInArrow(
        solve_tile, from_arrow_schema(partial_schema)
    )
    sorted_df = tile_results_df.repartition("query_id").sortWithinPartitions("query_id")
    return sorted_df.mapInArrow(merge_top_k, from_arrow_schema(output_schema))
