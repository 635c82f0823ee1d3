"""PageRank and breadth-first search on the co-authorship graph.

The graph is bipartite, with authors on one side and documents on the other. Each superstep sends every author's value
to their documents and from there to all of a document's authors, so its cost is linear in the length of the author
lists rather than quadratic.
"""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from shelfmark import settings
from shelfmark.operators.cleaning import union_slices
from shelfmark.operators.documents import document_authors
from shelfmark.operators.joins import Salting, salted_join
from shelfmark.scratch import ScratchTable
from shelfmark.session import run_concurrently, clone_session

DAMPING = 0.85

_STEPS_PER_CHECKPOINT = 5
_MIN_TASK_EDGES = 10_000


class _Network:
    """Author-document edges with numeric ids, cached once per join key so that supersteps don't shuffle them.

    Every author also has a private document with a negative id, which acts as a self-loop. It carries their own value
    forward, so a superstep reads the previous state only once and the query plan stays linear across supersteps.
    """

    def __init__(self, metadata: DataFrame):
        spark = metadata.sparkSession
        raw_edges = ScratchTable(document_authors(metadata), rows=count("*"))
        self.authorships = raw_edges.metrics["rows"]
        vertex_id = monotonically_increasing_id()
        authors = (
            raw_edges.rows.groupBy("author").count().withColumn("person", vertex_id)
        )
        self.authors, documents = run_concurrently(
            spark,
            lambda: ScratchTable(authors, people=count("*")),
            lambda: ScratchTable(
                raw_edges.rows.select("dkey")
                .distinct()
                .withColumn("document", vertex_id)
            ),
        )
        indexed_edges = salted_join(raw_edges.rows, self.authors.rows, "author")
        indexed_edges = salted_join(
            indexed_edges, documents.rows, "dkey", probe=raw_edges.rows
        )
        self_loops = self.authors.rows.select("person", -1 - col("person"))
        self._edges = ScratchTable(
            indexed_edges.select("person", "document").union(self_loops)
        )
        raw_edges.discard()
        documents.discard()

        # A fixed partition count keeps each aggregation's output co-partitioned with the cached side of the next join.
        min_partitions = math.ceil(self.authorships / settings.TASK_EDGES.of(spark))
        num_partitions = max(
            min_partitions,
            min(
                spark.sparkContext.defaultParallelism,
                1 + self.authorships // _MIN_TASK_EDGES,
            ),
        )
        self.session = clone_session(
            spark,
            {
                "spark.sql.shuffle.partitions": str(num_partitions),
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        )
        edges = self._edges.read(self.session)
        self._sides = {}
        for key in ("person", "document"):
            salting = Salting.measure(edges, key)
            salted_edges = (
                salting.spread(edges)
                .repartition(num_partitions, *salting.columns)
                .sortWithinPartitions(*salting.columns)
            )
            self._sides[key] = salting, salted_edges.persist()

    def __enter__(self) -> "_Network":
        return self

    def __exit__(self, *_: object) -> None:
        for _, salted_edges in self._sides.values():
            salted_edges.unpersist()
        self._edges.discard()

    @staticmethod
    def is_private() -> Column:
        return col("document") < 0

    def _along_edges(self, values: DataFrame, key: str) -> DataFrame:
        salting, salted_edges = self._sides[key]
        return salting.join(salted_edges, values)

    def step(
        self, state: DataFrame, send_condition: Column, *document_aggs: Column
    ) -> GroupedData:
        """Aggregate the states matching ``send_condition`` per document, then group the results by receiving author."""
        messages = (
            self._along_edges(state, "person")
            .filter(send_condition)
            .groupBy("document")
            .agg(*document_aggs)
        )
        return self._along_edges(messages, "document").groupBy("person")


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev weights, rounded to two decimals so they soon repeat and Spark can reuse its generated code."""
    spectral_radius_sq = (damping / (2 - damping)) ** 2
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius_sq * weight / 4)
        yield min(round(weight, 2), 1.99)


def _pagerank_step(
    network: _Network, state: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Advance each author's ``value`` and ``earlier`` by one iteration. ``plain`` holds the unaccelerated update."""
    value = col("value")
    prev_value = col("earlier")
    is_self_loop = network.is_private()
    received = network.step(
        state, lit(True), avg(value).alias("value"), F.max(prev_value).alias("earlier")
    ).agg(
        F.max(when(is_self_loop, value)).alias("value"),
        F.max(when(is_self_loop, prev_value)).alias("earlier"),
        F.sum(when(~is_self_loop, value)).alias("inflow"),
        count_if(~is_self_loop).alias("documents"),
    )
    unaccelerated = (1 - damping + damping * col("inflow")) / col("documents")
    extrapolated = value + (unaccelerated - value) * 2 / (2 - damping)
    updates = {
        "plain": unaccelerated,
        "value": prev_value + weight * (extrapolated - prev_value),
        "earlier": value,
    }
    return received.withColumns(updates).drop("inflow")


def _error_bound(damping: float) -> Column:
    """Return the tighter of two residual-based bounds on the relative error of every ``plain`` value."""
    scaled_residual = F.abs(col("plain") - col("earlier")) / (1 - damping)
    max_error = damping * F.max(scaled_residual)
    min_value = F.min("plain")
    return least(
        F.max(scaled_residual * col("documents")),
        when(min_value > max_error, max_error / (min_value - max_error)),
    )


def author_rank(
    metadata: DataFrame, damping: float = DAMPING, tolerance: float = 0.01
) -> DataFrame:
    """Return each author's ``documents`` count and PageRank ``score``, the stationary probability of a random walk.

    With probability ``damping`` the walk moves to a random author of one of the current author's documents, and
    otherwise teleports to any author. Iteration stops once every score's relative error is provably within
    ``tolerance``. The walk is reversible, so Chebyshev acceleration applies and about ten iterations are enough.
    """
    if not (0 <= damping < 1 and tolerance >= 1e-6):
        raise ValueError(
            "Damping must be at least 0 and below 1, and the tolerance no finer than 1e-6."
        )
    with _Network(metadata) as network:
        # An author's value is their score per document, scaled so that the mean score is 1.
        num_authors = max(network.authors.metrics["people"], 1)
        initial_value = (1 - damping) / col("count") + damping * num_authors / max(
            network.authorships, 1
        )
        state = network.authors.read(network.session).select(
            "person", initial_value.alias("value"), initial_value.alias("earlier")
        )
        weights, checkpoint = _chebyshev_weights(damping), None
        while checkpoint is None or (checkpoint.metrics["error"] or 0) > tolerance:
            for weight in islice(weights, _STEPS_PER_CHECKPOINT):
                state = _pagerank_step(network, state, damping, weight)
            prev_checkpoint, checkpoint = checkpoint, ScratchTable(
                state, error=_error_bound(damping)
            )
            state = checkpoint.rows
            if prev_checkpoint:
                prev_checkpoint.discard()

    ranks = checkpoint.read(metadata.sparkSession).join(network.authors.rows, "person")
    return ranks.select(
        "author",
        "documents",
        (col("plain") * col("documents") / num_authors).alias("score"),
    )


def collaboration_distance(metadata: DataFrame, names: DataFrame) -> DataFrame:
    """Return each author's co-authorship ``distance`` from the ``nearest`` source author, or null if unreachable.

    Source authors are those whose name equals an ``entry`` in ``names``. Ties go to the name that sorts first. Runs a
    multi-source breadth-first search until no new authors are reached.
    """
    spark = metadata.sparkSession
    distance = col("distance")
    nearest = col("nearest")
    with _Network(metadata) as network:
        authors = network.authors.rows
        is_self_loop = network.is_private()
        sources = authors.join(names, col("author") == col("entry"), "left_semi")
        initial_state = sources.select(
            "person", lit(0).alias("distance"), col("author").alias("nearest")
        )
        checkpoint = ScratchTable(initial_state, reach=F.max(distance))
        document_aggs = (
            F.min(distance).alias("distance"),
            F.min(nearest).alias("nearest"),
        )
        author_aggs = (
            F.min(when(is_self_loop, distance).otherwise(distance + 1)).alias(
                "distance"
            ),
            coalesce(F.min(when(is_self_loop, nearest)), F.min(nearest)).alias(
                "nearest"
            ),
        )

        visited, level = [checkpoint.rows], 0
        while checkpoint.metrics["reach"] == level:
            # The frontier can only link back to the previous level, so earlier levels can be dropped from the state.
            state = checkpoint.read(network.session).filter(distance >= level - 1)
            for frontier_level in range(level, level + _STEPS_PER_CHECKPOINT):
                state = network.step(
                    state, is_self_loop | (distance == frontier_level), *document_aggs
                ).agg(*author_aggs)
            checkpoint = ScratchTable(state, reach=F.max(distance))
            visited.append(checkpoint.read(spark).filter(distance > level))
            level += _STEPS_PER_CHECKPOINT
    return authors.join(union_slices(visited), "person", "left").select(
        "author", distance, nearest
    )
