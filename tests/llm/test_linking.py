"""Tests for union-find, running totals and similarity linking within buckets."""

import random
from itertools import accumulate, combinations, pairwise

from shelfmark.llm import linking
from shelfmark.llm.running_totals import running_total
from shelfmark.llm.union_find import find_roots
from tests.building import make_df
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm import brute_force


def expected_roots(edges):
    nodes = {node for edge in edges for node in edge}
    return [
        (node, root)
        for node, root in brute_force.find_component_roots(nodes, edges).items()
        if node != root
    ]


def test_find_roots_returns_min_node_for_chains_stars_and_self_loops(spark):
    shuffled_nodes = random.Random(1).sample(range(100, 200), 100)
    edges = [
        *pairwise(range(-5, 60)),
        *pairwise(shuffled_nodes),
        *((300, leaf) for leaf in range(200, 300)),
        (7, 7),
        (1, 0),
    ]
    assert_rows_equal(
        find_roots(make_df(spark, edges, "a long, b long")), expected_roots(edges)
    )


def test_large_cluster_needs_one_comparison_per_member_and_preserves_other_edges(spark):
    cluster = range(10, 3000)
    outliers = range(6)
    pair_counts = []
    postings_df = make_df(
        spark,
        [(1, node, 2996) for node in (*cluster, *outliers)],
        "bucket long, node long, members long",
    )
    sketches = [
        (node, 100 if node in cluster else 10, [0] * linking.BITMAP_WORDS)
        for node in (*cluster, *outliers)
    ]

    def verify_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        return pairs_df.filter("least(a, b) >= 10 OR (a + b) % 2 = 0")

    sketches_df = make_df(spark, sketches, "node long, size long, bitmap array<long>")
    roots_df = linking.link_similar(
        linking.with_centrality(postings_df), sketches_df, 0.8, verify_pairs
    )
    assert_rows_equal(
        roots_df, expected_roots([*pairwise(cluster), (0, 2), (2, 4), (1, 3), (3, 5)])
    )
    assert pair_counts == [len(cluster) - 1, len(list(combinations(outliers, 2)))]


def test_running_total_spans_range_partitions_without_single_partition_shuffle(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = {"hot": range(400), None: range(50), "lone": range(1)}
    df = make_df(
        spark,
        [(group, n) for group, values in groups.items() for n in values],
        "g string, n long",
    )
    totals_df = running_total(df, "n", ["n"], "total", by=["g"])
    assert_rows_equal(
        totals_df,
        [
            (g, *pair)
            for g, values in groups.items()
            for pair in zip(values, accumulate(values))
        ],
    )
    assert "SinglePartition" not in get_physical_plan(totals_df)
