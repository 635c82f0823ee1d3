"""Connected components of members that share links, such as authors who share documents.

Each iteration range-partitions the (link, member) edges, and every task finds the components within its partition
and assigns each a root. A member assigned to several roots connects them, which produces the edges for the next
iteration. Roots are chosen by a hash reseeded on each iteration, so even a long chain contracts geometrically.
Members of a link are never expanded into pairs, and a very large link can span partitions, so tasks stay balanced.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    size,
    when,
    xxhash64,
)

from shelfmark import settings
from shelfmark.operators.joins import salted_join
from shelfmark.scratch import ScratchTable, self_contained, stash


def _local_roots(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Return (is_member, name, root) rows with each partition's local roots for its members and boundary links."""

    def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        parent = np.arange(num_nodes)
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            unmerged = parent[left] != parent[right]
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
        return parent

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        partition = pa.Table.from_batches(batches).sort_by(
            [("lot", "ascending"), ("member", "ascending")]
        )
        members, links = (
            partition[name].combine_chunks().dictionary_encode()
            for name in ("member", "link")
        )
        member_ids = members.indices.filter(links.is_valid()).to_numpy()
        link_ids = links.indices.drop_null().to_numpy()
        hub_ids = np.empty(len(links.dictionary), dtype=np.int64)
        hub_ids[link_ids] = member_ids
        roots = members.dictionary.take(
            union_find(len(members.dictionary), member_ids, hub_ids[link_ids])
        )
        yield pa.record_batch(
            {
                "is_member": pa.repeat(True, len(roots)),
                "name": members.dictionary,
                "root": roots,
            }
        )
        if len(hub_ids):
            bounds = [
                pc.index(links.dictionary, bound).as_py()
                for bound in pc.min_max(links.dictionary).values()
            ]
            boundary_rows = {
                "is_member": [False, False],
                "name": links.dictionary.take(bounds),
                "root": roots.take(hub_ids[bounds]),
            }
            yield pa.record_batch(boundary_rows)

    partitioned_df = (
        edges.repartitionByRange(num_tasks, "link", "member")
        if num_tasks > 1
        else edges.repartition(1)
    )
    hashed_df = partitioned_df.withColumn("lot", xxhash64(lit(seed), "member"))
    return hashed_df.mapInArrow(
        find_partition_roots, "is_member boolean, name string, root string"
    )


def component_roots(memberships: DataFrame, link: str, member: str) -> DataFrame:
    """Map each ``member`` to a ``root``, an arbitrary member that represents its whole component.

    Both columns must be strings. A row with a null link adds the member without connecting it to any other.
    """
    spark = memberships.sparkSession
    edges_per_task = settings.TASK_EDGES.of(spark)
    edge_table = ScratchTable(
        memberships.select(link, member).toDF("link", "member").distinct(),
        rows=count("*"),
    )
    edges = edge_table.rows
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(edge_table.metrics["rows"] / edges_per_task),
    )

    mappings = []
    root_count = size("roots")
    while num_tasks:
        # A name has at most one root per task, which bounds the size of the collected set.
        grouped_roots = _local_roots(edges, num_tasks, seed=len(mappings)).groupBy(
            "is_member", "name"
        )
        root_table = ScratchTable(
            grouped_roots.agg(collect_set("root").alias("roots")),
            ties=F.sum(when(root_count > 1, root_count)),
        )
        mappings.append(
            root_table.rows.filter("is_member")
            .select("name", array_min("roots"))
            .toDF("member", "root")
        )
        link_id = concat(when(col("is_member"), "m").otherwise("l"), "name")
        edges = root_table.rows.filter(root_count > 1).select(
            link_id.alias("link"), explode("roots").alias("member")
        )
        num_tasks = math.ceil((root_table.metrics["ties"] or 0) / edges_per_task)
    edge_table.discard()

    resolved_df = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = salted_join(
            mapping, resolved_df.toDF("root", "final"), "root", "left"
        )
        resolved_df = stash(
            joined_df.select("member", coalesce("final", "root").alias("root"))
        )
    return resolved_df.toDF(member, "root")


@self_contained
def connected_components(
    memberships: DataFrame, link: str, member: str, name: str = "component"
) -> DataFrame:
    """Label each ``member`` with its component's smallest member (``name``) and member count (``<name>_size``)."""
    roots = component_roots(memberships, link, member)
    components = roots.groupBy("root").agg(
        F.min(member).alias(name), count("*").alias(f"{name}_size")
    )
    return salted_join(roots, components, "root").drop("root")
