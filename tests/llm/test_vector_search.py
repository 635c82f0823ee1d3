import math

import numpy as np
import pytest

from shelfmark.llm import queries
from shelfmark.llm.quantised_search import nearest_neighbours, surviving_pairs
from shelfmark.llm.vector_tiles import VectorSet
from shelfmark.llm.voronoi_search import (
    plan_groups,
    quantise_embeddings,
    top_inner_products,
)
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.building import make_vectors_df

INVALID_VECTORS = [
    (10, None),
    (11, [1.0, None]),
    (12, [math.nan, 1.0]),
    (13, [-math.inf, 1.0]),
    (None, [1.0, 0.0]),
]


@pytest.fixture(scope="module")
def clustered():
    """Return vectors in tight clusters whose centres have different norms. A third of the vectors are identical."""
    rng = np.random.default_rng(15)
    centres = np.eye(8)[:6] * rng.uniform(4.5, 5, (6, 1))
    points = (
        centres[rng.integers(6, size=600)] + rng.normal(0, 0.05, (600, 8))
    ).astype(np.float32)
    points[::3] = points[0]
    return points.astype(np.float64)


def test_queries_match_reference_sql(spark, sample_dir, matches_sql):
    matches_sql(
        queries.nearest_embeddings(spark, sample_dir), queries.NEAREST_EMBEDDINGS_SQL
    )
    matches_sql(
        queries.top_scoring_embeddings(spark, sample_dir),
        queries.TOP_SCORING_EMBEDDINGS_SQL,
    )


def test_quantised_tiles_have_full_recall(spark, clustered, small_tiles):
    vectors_df = make_vectors_df(spark, enumerate(clustered.tolist()))
    distances = np.linalg.norm(clustered[:, None] - clustered, axis=2)
    expected = brute_force.find_nearest_neighbours(distances, range(0, 600, 10), 10)
    assert_rows_equal(
        nearest_neighbours(vectors_df.filter("vec_id % 10 = 0"), vectors_df), expected
    )


def test_distance_bounds_prune_most_candidate_pairs():
    points = np.random.default_rng(16).normal(size=(5000, 64))
    assert (
        max(
            len(candidates)
            for candidates, _ in surviving_pairs(points[:50], points, 10)
        )
        < 100
    )


def test_voronoi_join_is_exact_and_limits_candidate_replication(
    spark, clustered, small_tiles
):
    vectors_df = quantise_embeddings(
        make_vectors_df(spark, enumerate(clustered.tolist())), 64
    )
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    quantised = np.floor(64 * clustered).astype(int)
    expected = brute_force.find_nearest_neighbours(
        -quantised @ quantised.T, range(0, 600, 5), 20
    )
    assert_rows_equal(
        top_inner_products(queries_df, vectors_df),
        [(*row, -cost) for *row, cost in expected],
    )
    _, _, group_sizes = plan_groups(
        VectorSet.of(queries_df), VectorSet.of(vectors_df), k=20, max_pivots=64
    )
    assert len(group_sizes) > 4 and sum(
        n_candidates for _, n_candidates in group_sizes
    ) < 0.7 * 600 * len(group_sizes)


def test_nearest_neighbours_handles_edge_case_vectors(spark):
    vectors_df = make_vectors_df(
        spark,
        [
            *INVALID_VECTORS,
            (0, [3.0, 0.0]),
            (1, [3.0]),
            *[(2, [0.0, 4.0])] * 2,
            (3, [0.0, -0.0]),
            (4, []),
        ],
    )
    expected = [
        (0, 1, 1, 0.0),
        (0, 2, 2, 5.0),
        (1, 1, 0, 0.0),
        (1, 2, 2, 5.0),
        (2, 1, 0, 5.0),
        (2, 2, 1, 5.0),
    ]
    assert_rows_equal(nearest_neighbours(vectors_df, vectors_df), expected)


def test_top_inner_products_handles_edge_case_vectors(spark):
    large_value = 2**30 + 128
    valid_vectors = [
        (0, [0.0]),
        *[(1, [float(large_value), -0.5])] * 2,
        (2, [float(large_value), 1.0]),
    ]
    vectors_df = quantise_embeddings(
        make_vectors_df(spark, INVALID_VECTORS + valid_vectors), 1
    )
    score = large_value**2 - 1
    expected = [
        (0, 1, 1, 0),
        (0, 2, 2, 0),
        (1, 1, 2, score),
        (1, 2, 0, 0),
        (2, 1, 1, score),
        (2, 2, 0, 0),
    ]
    assert_rows_equal(top_inner_products(vectors_df, vectors_df), expected)


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_empty_input_or_self_match_returns_no_rows(spark, search):
    empty_df = make_vectors_df(spark, [])
    single_df = make_vectors_df(spark, [(0, [1.0])])
    for queries_df, candidates_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert_rows_equal(search(queries_df, candidates_df), [])
