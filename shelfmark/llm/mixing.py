"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents, reshuffled every epoch. An entry's virtual finish time is the source's
cumulative word count through that entry, divided by the source's target. Sorting all entries by finish time interleaves
the sources so that every prefix has the target proportions, and the mix is the prefix that fills the budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.llm.corpus import WORD_PATTERN, join_null_safe
from shelfmark.llm.running_totals import running_total
from shelfmark.operators.joins import prepare_lookup_table
from shelfmark.scratch import ScratchTable, self_contained, stash

# Rows with the same values in these columns form a single queue entry.
_ENTRY_KEY = ["doc_id", "source"]


@dataclass(frozen=True)
class Budget:
    """The mix size as a ``share`` of the total word count, and the maximum number of times a document may appear."""

    share: float = 1.0
    max_epochs: int = 3

    def __post_init__(self):
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "The share can't be negative, and a document must be allowed at least once."
            )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``cycle`` round-robin to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("one", lit(1))
    cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
    weight = lit([float(weight) for weight in cycle])[cycle_index]
    return running_total(sources, "one", ["source"], "place").select(
        "source", weight.alias("weight")
    )


def _compute_word_counts(docs: DataFrame, budget: Budget) -> tuple[DataFrame, float]:
    """Return each row's word count as ``size``, and the budget in words."""
    size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    sizes = ScratchTable(
        docs.select(*_ENTRY_KEY, size.alias("size")), words=F.sum("size")
    )
    return sizes.rows, budget.share * (sizes.metrics["words"] or 0)


def _allocate_source_targets(
    sizes: DataFrame, weights: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Return (source, source_size, target), iteratively redistributing any source's shortfall among the others."""
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stash(
        join_null_safe(sources, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    capacity = col("source_size") * float(max_epochs)

    words_per_weight = 0.0
    while True:
        is_capped = capacity <= col("weight") * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            zeroifnull(F.sum(when(is_capped, capacity))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = (word_budget - capped_words) / uncapped_weight
    target = least(capacity, col("weight") * words_per_weight)
    return prepare_lookup_table(
        sources.select("source", "source_size", target.alias("target"))
    )


def _build_schedule(
    sizes: DataFrame, targets: DataFrame, word_budget: float, seed: int
) -> DataFrame:
    """Return (doc_id, source, position) for each occurrence of a document. The position is its word offset."""
    entries = (
        sizes.groupBy(_ENTRY_KEY).agg(F.sum("size").alias("size")).filter("size > 0")
    )
    epochs = sequence(lit(1), ceil(col("target") / col("source_size")))
    entries = join_null_safe(
        entries, targets.filter("target > 0"), ["source"]
    ).withColumn("epoch", explode(epochs))
    shuffled = entries.withColumn("lot", xxhash64(lit(seed), "epoch", "doc_id"))

    queued = running_total(
        shuffled, "size", ["epoch", "lot", "doc_id"], "served", by=["source"]
    )
    finish_times = queued.filter("served - size < target").selectExpr(
        *_ENTRY_KEY, "epoch", "size", "served / target AS finish"
    )
    mixed = running_total(
        finish_times, "size", ["finish", "source", "epoch", "doc_id"], "filled"
    )
    return mixed.filter(col("filled") <= word_budget).selectExpr(
        *_ENTRY_KEY, "filled - size AS position"
    )


@self_contained
def mix_plan(
    docs: DataFrame, weights: DataFrame, budget: Budget = Budget(), seed: int = 0
) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, source) per row. ``taken`` is its word count in the mix.

    Documents are sampled whole, so a source misses its target by less than its longest document, and the mix never
    exceeds the budget. ``weights`` has (source, weight); a source without a positive weight contributes nothing. Null
    is treated as a regular source. A null or blank text has size 0 and isn't sampled. Rows with the same id and source,
    including null ids, are sampled together. Ties in finish time are broken by source, so the result is deterministic.
    Empty input returns no rows.
    """
    sizes, word_budget = _compute_word_counts(docs, budget)
    targets = _allocate_source_targets(sizes, weights, word_budget, budget.max_epochs)
    occurrences = (
        _build_schedule(sizes, targets, word_budget, seed).groupBy(_ENTRY_KEY).count()
    )
    plan = join_null_safe(
        join_null_safe(sizes, occurrences, _ENTRY_KEY, "left"), targets, ["source"]
    )
    sampled_words = col("size") * zeroifnull("count")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


@self_contained
def mix_order(
    docs: DataFrame, weights: DataFrame, budget: Budget = Budget(), seed: int = 0
) -> DataFrame:
    """Return (doc_id, source, position) for each occurrence of a document in the mix described by ``mix_plan``."""
    sizes, word_budget = _compute_word_counts(docs, budget)
    return _build_schedule(
        sizes,
        _allocate_source_targets(sizes, weights, word_budget, budget.max_epochs),
        word_budget,
        seed,
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, budget: Budget = Budget(), seed: int = 0
) -> DataFrame:
    """Return the sampled rows of ``docs`` with all their columns, in mix order and once per occurrence."""
    schedule = prepare_lookup_table(mix_order(docs, weights, budget, seed))
    rows = docs.select(struct("*").alias("row"), *_ENTRY_KEY)
    return (
        join_null_safe(rows, schedule, _ENTRY_KEY).orderBy("position").select("row.*")
    )
