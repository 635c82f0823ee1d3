"""Joins that handle data skew, where one key accounts for a large fraction of the rows.

Adaptive query execution (AQE) only splits a skewed partition when both sides of the join come directly from a
shuffle. Here the other side is usually a per-key aggregate, which rules that out, so hot keys are salted explicitly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from shelfmark import settings
from shelfmark.scratch import ScratchTable
from shelfmark.session import target_parallelism

SALT_COLUMN = "_salt"

# Expected number of sampled rows for a key at the hot-key threshold.
_HOT_KEY_SAMPLE_ROWS = 100
# A key's splits never need to be smaller than an average task divided by this factor.
_SPLITS_PER_TASK = 4
_BYTES_PER_VALUE = 24


def estimate_size_bytes(df: DataFrame) -> Column:
    """Build an aggregate estimating the byte size of a table of numbers, strings, small structs and numeric arrays."""
    row_bytes = lit(_BYTES_PER_VALUE * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += zeroifnull(array_size(field.name)) * 8
    return zeroifnull(F.sum(row_bytes))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold. Triggers one Spark job."""
    return df.agg(estimate_size_bytes(df)).first()[0] <= settings.BROADCAST_BYTES.of(
        df.sparkSession
    )


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize the smaller join side, with a broadcast hint if its size, measured on write, is within the threshold.

    A larger table uses a sort-merge join. Because it is read from files, AQE can then split hot keys.
    """
    table = ScratchTable(df, size=estimate_size_bytes(df))
    can_broadcast = table.metrics["size"] <= settings.BROADCAST_BYTES.of(
        df.sparkSession
    )
    return table.rows.hint("broadcast" if can_broadcast else "merge")


def sample_fraction(df: DataFrame) -> float:
    """Return the sampling fraction needed to detect a table's hot keys."""
    return min(1.0, _HOT_KEY_SAMPLE_ROWS / settings.HOT_KEY_ROWS.of(df.sparkSession))


@dataclass(frozen=True)
class Salting:
    """The hot values of a join key, and the number of salt buckets that each is spread over."""

    key: str
    hot: tuple = ()
    slots: int = 1

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> "Salting":
        """Detect hot keys by sampling the key column. Sampling affects only partition balance, never results."""
        fraction = sample_fraction(df)
        return cls.from_sample(df.select(key).sample(fraction, seed=0), key, fraction)

    @classmethod
    def from_sample(cls, sample: DataFrame, key: str, fraction: float) -> "Salting":
        """Detect a table's hot keys from a ``sample`` drawn with the given ``fraction``.

        The n-th most frequent key has at most 1/n of the rows, so only a few keys per task can need splitting.
        """
        max_splits = _SPLITS_PER_TASK * target_parallelism(sample.sparkSession)
        threshold = settings.HOT_KEY_ROWS.of(sample.sparkSession) * fraction
        hot_keys = (
            sample.groupBy(key)
            .count()
            .filter(col("count") > threshold)
            .orderBy(desc("count"))
            .take(max_splits)
        )
        if not hot_keys:
            return cls(key)
        num_buckets = _SPLITS_PER_TASK * math.ceil(hot_keys[0]["count"] / threshold)
        return cls(
            key, tuple(row[key] for row in hot_keys), min(max_splits, num_buckets)
        )

    @property
    def columns(self) -> list[str]:
        """The columns used to partition and join both sides."""
        return [self.key, SALT_COLUMN] if self.hot else [self.key]

    def is_hot(self) -> Column:
        in_hot_keys = col(self.key).isin(
            [value for value in self.hot if value is not None]
        )
        return in_hot_keys | isnull(self.key) if None in self.hot else in_hot_keys

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each hot-key row to a salt bucket.

        The salt combines the row hash, which splits a key within one partition, with the partition ID, which splits
        exact duplicates. Unlike a random salt, it is deterministic across task retries.
        """
        if not self.hot or SALT_COLUMN in df.columns:
            return df
        salt = pmod(
            F.hash("*").cast("long") + spark_partition_id(), lit(self.slots)
        ).cast("int")
        return df.withColumn(SALT_COLUMN, when(self.is_hot(), salt).otherwise(0))

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, leaving it salted, partitioned and sorted for ``join`` so that both share one shuffle.

        Hot keys may have too many duplicates for one task, so only their rows are deduplicated beforehand.
        """
        value_columns = [name for name in df.columns if name != self.key]
        if self.hot:
            is_hot = self.is_hot().eqNullSafe(True)
            hot_df = (
                df.filter(is_hot)
                .distinct()
                .withColumn(SALT_COLUMN, pmod(F.hash("*"), lit(self.slots)))
            )
            df = df.filter(~is_hot).withColumn(SALT_COLUMN, lit(0)).union(hot_df)
        # These tasks also sort the duplicates, so use twice the usual number of partitions.
        df = df.repartition(2 * target_parallelism(df.sparkSession), *self.columns)
        # A window shares the join's sort, whereas an aggregate would also hold hash tables in memory.
        row_number = F.row_number().over(
            Window.partitionBy(*self.columns, *value_columns).orderBy(self.key)
        )
        return (
            df.withColumn("_copy", row_number).filter(col("_copy") == 1).drop("_copy")
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot-key row across all salt buckets."""
        if not self.hot:
            return lookup_df
        max_salt = when(self.is_hot(), self.slots - 1).otherwise(0)
        return lookup_df.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the skewed ``df`` to a ``lookup_df`` with few rows per key, using an inner, left, semi or anti join."""
        return (
            self.spread(df)
            .join(self.replicate(lookup_df), self.columns, how)
            .drop(SALT_COLUMN)
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join on ``key``, salting the keys that are hot in ``df``.

    If ``df`` is expensive to compute, pass its upstream table as ``probe`` to sample that instead.
    """
    return Salting.measure(df if probe is None else probe, key).join(df, lookup_df, how)


def block_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join where a key's Cartesian product would be too large for one task.

    Each key's rows in ``left_df`` are split into small blocks, and its rows in ``right_df`` are replicated to each.
    """
    spark = left_df.sparkSession
    salting = Salting.measure(left_df, key)
    block_counts = left_df.groupBy(key).agg(
        ceil(count("*") / settings.WIDE_GROUP_SIZE.of(spark)).alias("_blocks")
    )
    blocks = salting.join(left_df, block_counts).withColumn(
        "_block", pmod(xxhash64(*left_df.columns), "_blocks")
    )
    replicas = salting.join(right_df, block_counts).repartition(
        target_parallelism(spark), *right_df.columns
    )
    # The planner can't estimate the size after the explode, and might broadcast this side without the hint.
    replicas = replicas.withColumn(
        "_block", explode(sequence(lit(0), col("_blocks") - 1))
    ).hint("merge")
    return (
        blocks.repartition(target_parallelism(spark), key, "_block")
        .join(replicas, [key, "_block"])
        .drop("_block", "_blocks")
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    keys = keys.select(key).distinct()
    if fits_broadcast(keys):
        keys, salting = broadcast(keys), Salting(key)
    else:
        salting = Salting.measure(df, key)
    lookup_df = salting.replicate(keys).toDF(
        *(f"_wanted_{name}" for name in salting.columns)
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"_wanted_{name}")) for name in salting.columns
    ]
    return salting.spread(df).join(lookup_df, join_conditions, how).drop(SALT_COLUMN)


def semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is in ``keys`` (null-safe). A small key set is broadcast to avoid shuffling ``df``."""
    return _filter_by_keys(df, keys, key, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is not in ``keys`` (null-safe), the complement of ``semi_join``."""
    return _filter_by_keys(df, keys, key, "left_anti")


def prefilter_by_hash(
    df: DataFrame, lookup_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Drop rows that can't match any row of ``lookup_df`` on ``columns``, without shuffling ``df``.

    Only 64-bit hashes are broadcast, and nothing is dropped if they exceed the broadcast threshold. False positives
    are therefore possible, so the caller still has to compare the remaining rows exactly.
    """
    hashes = lookup_df.select(xxhash64(*columns).alias("_hash")).distinct()
    if not fits_broadcast(hashes):
        return df
    return df.join(broadcast(hashes), xxhash64(*columns) == col("_hash"), "left_semi")
