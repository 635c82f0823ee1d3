"""Cluster similar sets from hash buckets into connected components, using only DataFrame operations.

The result matches an all-pairs comparison within each bucket, but needs far fewer comparisons:

1. The set with the highest centrality in a bucket is its hub, and each set is compared with its closest hub. This
   links a cluster of near-duplicates of any size with one comparison per member.
2. In buckets that still span multiple components, only cross-component pairs remain. They are compared in tiles of
   bounded size, and the join emits only the pairs that pass the sketch filter.

A sketch consists of a set's size and a bitmap in which each element flips one bit. Shared elements cancel out, so the
Hamming distance of two bitmaps is at most the size of the symmetric difference. The filter has no false negatives.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfmark.llm.union_find import find_roots
from shelfmark.operators.joins import (
    SALT_COLUMN,
    Salting,
    prepare_lookup_table,
    sample_fraction,
)
from shelfmark.scratch import ScratchTable, stash
from shelfmark.settings import Limit

BITMAP_WORDS = 16

# Maximum number of bucket members on each side of a tile compared by one task.
TILE_MEMBERS = Limit("spark.shelfmark.llm.tileMembers", 4096)

# Placeholder size for a hot bucket that is salted across tasks. Only the relative order of sizes matters.
_LARGE_SENTINEL = 1 << 40

PairFilter = Callable[[DataFrame], DataFrame]


def drop_singleton_buckets(postings: DataFrame, sample: DataFrame) -> DataFrame:
    """Keep the ``postings`` whose ``bucket`` has more than one member, and add the bucket size as ``members``.

    Most postings are singletons, so they are shuffled only once, here. Hot buckets to salt are detected from
    ``sample``, which holds the postings for a ``sample_fraction`` of the sets.
    """
    salting = Salting.from_sample(sample, "bucket", sample_fraction(sample))
    bucket_size = when(salting.is_hot(), _LARGE_SENTINEL).otherwise(
        count("*").over(Window.partitionBy(*salting.columns))
    )
    return (
        salting.spread(postings)
        .withColumn("members", bucket_size)
        .filter("members > 1")
        .drop(SALT_COLUMN)
    )


def with_centrality(postings: DataFrame) -> DataFrame:
    """Materialize (bucket, node, centrality), summing bucket sizes: widely copied sets are in the largest buckets."""
    centrality = F.sum("members").over(Window.partitionBy("node"))
    return stash(postings.select("bucket", "node", centrality.alias("centrality")))


def join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``attributes`` (node, ...) to both sides of each pair, prefixing its columns with ``a_`` and ``b_``."""
    for side in ("a", "b"):
        column_names = [
            side if column == "node" else f"{side}_{column}"
            for column in attributes.columns
        ]
        # Force a sort-merge join: near-duplicates compress so well that file size is no guide to in-memory size.
        pairs = pairs.join(attributes.toDF(*column_names).hint("merge"), side, how)
    return pairs


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))


def _distance_lower_bound() -> Column:
    """Return a lower bound on the symmetric difference divided by the combined set size; 0 if a sketch is missing."""
    hamming_distance = " + ".join(
        f"bit_count(a_bitmap[{word}] ^ b_bitmap[{word}])"
        for word in range(BITMAP_WORDS)
    )
    return expr(
        f"coalesce(greatest({hamming_distance}, abs(a_size - b_size)) / (a_size + b_size), 0)"
    )


def _max_distance(threshold: float) -> float:
    return (1 - threshold) / (1 + threshold) + 1e-12


def _generate_hub_pairs(
    postings: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    hubs = prepare_lookup_table(
        postings.groupBy("bucket").agg(F.max(struct("centrality", "node")).alias("hub"))
    )
    pairs = postings.join(hubs, "bucket").selectExpr(
        "node AS a", "hub.node AS b", "hub.centrality"
    )
    with_sketches = join_pair_attributes(
        pairs.filter("a != b").distinct(), sketches, "left"
    )
    sort_key = struct(
        _distance_lower_bound().alias("distance"), -col("centrality"), "b"
    )
    closest_hubs = with_sketches.groupBy("a").agg(F.min(sort_key).alias("hub"))
    return closest_hubs.filter(col("hub.distance") <= _max_distance(threshold)).select(
        "a", "hub.b"
    )


def _find_unresolved_postings(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the postings of buckets that span multiple components.

    ``outside`` flags nodes not in the bucket's largest component. ``earlier`` lists the node's unresolved buckets
    that sort before this one, so each pair is compared only in the first bucket it shares.
    """
    with_roots = postings.join(roots, "node", "left").select(
        "bucket", "node", coalesce("root", "node").alias("root")
    )
    component_sizes = with_roots.groupBy("bucket", "root").agg(count("*").alias("n"))
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("n").alias("members"), F.max(struct("n", "root")).alias("largest")
    )
    tile_size = TILE_MEMBERS.of(postings.sparkSession)
    preceding_window = (
        Window.partitionBy("node")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_roots.join(
        prepare_lookup_table(buckets.filter("largest.n < members")), "bucket"
    ).select(
        "bucket",
        "node",
        "root",
        (col("root") != col("largest.root")).alias("outside"),
        collect_list("bucket").over(preceding_window).alias("earlier"),
        ceil((col("members") - col("largest.n")) / tile_size).alias("a_blocks"),
        ceil(col("members") / tile_size).alias("b_blocks"),
    )


def _generate_cross_component_pairs(postings: DataFrame, threshold: float) -> DataFrame:
    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "bucket",
            pmod(xxhash64("node"), f"{side}_blocks").alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
            col("node").alias(side),
            *(
                col(column).alias(f"{side}_{column}")
                for column in ("root", "outside", "earlier", "size", "bitmap")
            ),
        )

    outside_largest = assign_tiles(postings.filter("outside"), "a", "b")
    all_members = assign_tiles(postings, "b", "a")
    pairs = all_members.join(
        outside_largest.hint("merge"), ["bucket", "a_block", "b_block"]
    )
    is_unresolved = expr("a_root != b_root AND (a < b OR NOT b_outside)")
    passes_sketch_filter = _distance_lower_bound() <= _max_distance(threshold)
    return _canonicalize_pairs(
        pairs.filter(
            is_unresolved
            & passes_sketch_filter
            & ~arrays_overlap("a_earlier", "b_earlier")
        )
    )


def link_similar(
    postings: DataFrame, sketches: DataFrame, threshold: float, verify_pairs: PairFilter
) -> DataFrame:
    """Link nodes that share a bucket and pass ``verify_pairs``, returning (node, root) as in ``find_roots``.

    ``postings`` is the output of ``with_centrality``. ``sketches`` has columns (node, size, bitmap) and may omit nodes.
    ``verify_pairs`` filters (a, b) pairs and must reject any with Jaccard similarity below ``threshold``.
    """
    hub_pairs = stash(_generate_hub_pairs(postings, sketches, threshold))
    roots = find_roots(verify_pairs(hub_pairs))
    unresolved_postings = stash(
        _find_unresolved_postings(postings, roots).join(sketches, "node", "left")
    )
    remaining_pairs = _generate_cross_component_pairs(
        unresolved_postings, threshold
    ).join(_canonicalize_pairs(hub_pairs), ["a", "b"], "left_anti")
    new_edges = ScratchTable(
        verify_pairs(remaining_pairs).select("a", "b"), links=count("*")
    )
    return (
        find_roots(new_edges.rows.union(roots)) if new_edges.metrics["links"] else roots
    )
