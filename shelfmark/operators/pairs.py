"""Exact co-occurrence counts that avoid a pair explosion in wide documents (those with many items).

Both algorithms defer each item's widest documents. Deferred documents are skipped during pair generation, and their
contribution is added afterwards with a lookup. This is the prefix filter of set-similarity joins (Chaudhuri, Ganti and
Kaushik, 2006) with the documents ordered by size.
"""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from shelfmark import settings
from shelfmark.operators.joins import Salting, fits_broadcast, salted_join, block_join
from shelfmark.operators.ranking import top_per_group
from shelfmark.scratch import stash
from shelfmark.session import run_concurrently, target_parallelism, preferring

# A pair is two 64-bit ids.
_BYTES_PER_PAIR = 16


def _collect_sum(df: DataFrame, sql_expr: str) -> int:
    return df.agg(F.sum(expr(sql_expr))).first()[0] or 0


def _num_tasks_for_pairs(spark: SparkSession, num_pairs: int) -> int:
    return max(
        target_parallelism(spark), math.ceil(num_pairs / settings.TASK_PAIRS.of(spark))
    )


def _shuffle_settings(spark: SparkSession, num_pairs: int) -> dict[str, str]:
    """Return AQE settings that give each reduce task about as many pairs as each map task generates."""
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            _num_tasks_for_pairs(spark, num_pairs)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            settings.TASK_PAIRS.of(spark) * _BYTES_PER_PAIR
        ),
    }


def _build_block_pairs(
    members: DataFrame, block_size: int, num_partitions: int
) -> DataFrame:
    """Split each wide document into blocks, and join each block's ``openers`` to every block of ``partners``."""
    num_blocks = ceil(col("size") / block_size).cast("int")
    block_members = members.withColumns(
        {"blocks": num_blocks, "block": pmod(F.hash("member.id"), num_blocks)}
    )
    right_blocks = block_members.groupBy("dkey", "block").agg(
        collect_list("member").alias("partners")
    )
    left_blocks = (
        block_members.filter("member.open")
        .groupBy("dkey", "blocks", col("block").alias("own_block"))
        .agg(collect_list("member").alias("openers"))
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    )
    # Block pairs are small but expensive to process. Repartition so that AQE doesn't coalesce them into a few tasks.
    block_pairs = left_blocks.hint("merge").join(right_blocks, ["dkey", "block"])
    block_pairs = block_pairs.repartition(num_partitions, "dkey", "own_block", "block")
    return block_pairs.select("openers", "partners")


def document_sizes(memberships: DataFrame) -> DataFrame:
    """Return the row count of each ``dkey`` as ``size``."""
    return memberships.groupBy("dkey").agg(count("*").alias("size"))


def frequent_pairs(
    memberships: DataFrame,
    item_col: str,
    min_documents: int,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return all pairs of items that co-occur in at least ``min_documents`` documents.

    ``memberships`` must be materialized, distinct (dkey, item) rows. ``sizes`` optionally supplies their materialized
    ``document_sizes``. The result has ``<item_col>_a`` and ``<item_col>_b`` in sorted order, their co-occurrence count
    in ``documents``, and each item's document count in ``documents_a`` and ``documents_b``.

    Infrequent items are pruned first. Each remaining item defers up to ``min_documents - 1`` of its widest documents,
    and two items that both defer a document aren't paired in it. A frequent pair shares more documents than both can
    defer, so it is generated from another one, and the documents that both deferred are added to its count.

    A task keeps a counter for every pair it processes, so the task count scales with pairs rather than input rows.
    """
    spark = memberships.sparkSession
    wide_threshold = settings.WIDE_GROUP_SIZE.of(spark)
    doc_salting, item_salting, sizes = run_concurrently(
        spark,
        lambda: Salting.measure(memberships, "dkey"),
        lambda: Salting.measure(memberships, item_col),
        lambda: sizes or stash(document_sizes(memberships)),
    )
    # Give wide documents numeric ids, since every member carries its deferred list through pair generation.
    wide_docs = stash(
        sizes.filter(col("size") > wide_threshold).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    wide_rows = stash(doc_salting.join(memberships, wide_docs))
    narrow_rows = doc_salting.join(memberships, wide_docs, "left_anti")
    deferred_docs = top_per_group(
        wide_rows, item_col, [desc("size"), "number"], min_documents - 1
    )
    frequent_items = (
        memberships.groupBy(item_col)
        .agg(count("*").alias("total"))
        .filter(col("total") >= min_documents)
    )
    frequent_items = frequent_items.join(
        deferred_docs.groupBy(item_col).agg(collect_list("number").alias("deferred")),
        item_col,
        "left",
    )
    items = stash(frequent_items.withColumn("id", monotonically_increasing_id()))

    def build_member(not_deferred: Column) -> Column:
        return struct("id", "deferred", coalesce(not_deferred, lit(True)).alias("open"))

    not_deferred = ~array_contains("deferred", col("number"))
    wide_members = stash(
        item_salting.join(wide_rows, items).select(
            "dkey", "size", build_member(not_deferred).alias("member")
        )
    )
    pairs_per_doc = wide_members.groupBy("dkey").agg(
        (count_if("member.open") * count("*")).alias("pairs")
    )
    num_wide_pairs = _collect_sum(pairs_per_doc, "pairs")
    num_narrow_pairs = _collect_sum(
        sizes.filter(col("size") <= wide_threshold), "size * (size - 1) DIV 2"
    )

    narrow_members = item_salting.join(narrow_rows, items).repartition(
        _num_tasks_for_pairs(spark, num_narrow_pairs), "dkey"
    )
    narrow_members = narrow_members.groupBy("dkey").agg(
        collect_list(build_member(lit(True))).alias("openers")
    )
    block_pairs = narrow_members.select("openers", col("openers").alias("partners"))
    block_pairs = block_pairs.union(
        _build_block_pairs(
            wide_members, wide_threshold, _num_tasks_for_pairs(spark, num_wide_pairs)
        )
    )

    both_deferred = [
        when(array_contains("b.deferred", get("a.deferred", index)), 1).otherwise(0)
        for index in range(min_documents - 1)
    ]
    pairs = (
        block_pairs.select(explode("openers").alias("a"), "partners")
        .select("a", explode("partners").alias("b"))
        .filter("a.id < b.id OR NOT b.open")
        .groupBy(
            least("a.id", "b.id").alias("first"),
            greatest("a.id", "b.id").alias("second"),
        )
        .agg((count("*") + F.max(sum(both_deferred, lit(0)))).alias("documents"))
        .filter(col("documents") >= min_documents)
    )
    with preferring(spark, _shuffle_settings(spark, num_narrow_pairs + num_wide_pairs)):
        pairs = stash(pairs)

    hot_ids = (
        tuple(
            row.id
            for row in items.filter(col(item_col).isin(*item_salting.hot)).collect()
        )
        if item_salting.hot
        else ()
    )
    for side in ("first", "second"):
        item_lookup = items.select(
            col("id").alias(side), struct(item_col, "total").alias(f"{side}_item")
        )
        pairs = Salting(side, hot_ids, item_salting.slots).join(pairs, item_lookup)
    a = least("first_item", "second_item")
    b = greatest("first_item", "second_item")
    return pairs.select(
        a[item_col].alias(f"{item_col}_a"),
        b[item_col].alias(f"{item_col}_b"),
        "documents",
        a["total"].alias("documents_a"),
        b["total"].alias("documents_b"),
    )


class JournalPairs(NamedTuple):
    """Co-occurring (owner, target) pairs, with pairs that occur only in a deferred document left implicit.

    ``listed`` holds the explicit pairs: owner, target, shared ``documents`` count and ``in_deferred``, which flags
    targets in the owner's deferred document. ``deferred`` maps each owner to that ``dkey``, and ``wide_targets`` holds
    the targets of all wide documents; both are None if there are no wide documents. A target of the deferred document
    that isn't listed shares only that document with the owner.
    """

    listed: DataFrame
    deferred: DataFrame | None = None
    wide_targets: DataFrame | None = None


def build_journal_pairs(
    journals: DataFrame,
    items: DataFrame,
    owner_col: str,
    target_col: str,
    doc_salting: Salting,
    partitioned_items: DataFrame | None = None,
) -> JournalPairs:
    """Pair the journals of each document with its authors or phrases.

    ``journals`` and ``items`` each hold distinct rows of ``dkey`` and either ``owner_col`` or ``target_col``.
    ``doc_salting`` must match the key skew of ``items``. Among the documents with many journals, each owner defers
    the one with the most targets.

    If ``items`` isn't materialized, also pass the output of ``doc_salting.distinct`` as ``partitioned_items`` to avoid
    a shuffle in the join with the journals. Spark can't push filters down through that DataFrame, so wide documents
    are still selected from ``items``.
    """

    def count_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(owner_col, target_col).agg(count("*").alias("documents"))

    max_fan_out = settings.FAN_OUT.of(journals.sparkSession)
    journals = stash(journals)
    partitioned_items = partitioned_items or items
    wide_docs = stash(
        journals.groupBy("dkey")
        .count()
        .filter(col("count") > max_fan_out)
        .select("dkey")
    )
    if wide_docs.isEmpty():
        return JournalPairs(
            count_pairs(doc_salting.join(partitioned_items, journals)).withColumn(
                "in_deferred", lit(False)
            )
        )

    owners, targets = (journals, items) if owner_col == "journal" else (items, journals)
    # Broadcast keys need no salting, and without it Spark pushes the semi join below the deduplication shuffle.
    salting, wide_keys = (
        (Salting("dkey"), broadcast(wide_docs))
        if fits_broadcast(wide_docs)
        else (doc_salting, wide_docs)
    )
    materialize_jobs = [
        partial(stash, salting.join(side, wide_keys, "left_semi"))
        for side in (owners, targets)
    ]
    wide_owners, wide_targets = run_concurrently(
        journals.sparkSession, *materialize_jobs
    )
    owner_doc_sizes = salted_join(
        wide_owners, wide_targets.groupBy("dkey").count(), "dkey"
    )
    deferred_docs = stash(
        owner_doc_sizes.groupBy(owner_col).agg(
            F.max(struct("count", "dkey"))["dkey"].alias("dkey")
        )
    )

    narrow_pairs = doc_salting.join(
        partitioned_items, doc_salting.join(journals, wide_docs, "left_anti")
    )
    wide_pairs = block_join(
        wide_targets,
        wide_owners.join(deferred_docs, ["dkey", owner_col], "left_anti"),
        "dkey",
    )
    pair_counts = stash(count_pairs(narrow_pairs.unionByName(wide_pairs)))
    explicit_pairs = salted_join(
        pair_counts,
        broadcast(deferred_docs) if fits_broadcast(deferred_docs) else deferred_docs,
        owner_col,
        "left",
    )

    target_lookup = wide_targets.withColumn("in_deferred", lit(True))
    flagged_pairs = explicit_pairs.filter(isnotnull("dkey")).join(
        target_lookup, ["dkey", target_col], "left"
    )
    explicit_pairs = flagged_pairs.unionByName(
        explicit_pairs.filter(isnull("dkey")), allowMissingColumns=True
    ).fillna(False)
    explicit_pairs = explicit_pairs.withColumn(
        "documents", col("documents") + col("in_deferred").cast("int")
    )
    return JournalPairs(
        explicit_pairs.select(owner_col, target_col, "documents", "in_deferred"),
        deferred_docs,
        wide_targets,
    )
