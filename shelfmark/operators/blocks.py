"""Co-partitioned joins that shuffle the smaller tables and avoid reshuffling the large one.

The large table is partitioned once into blocks of bounded size and cached. Aggregations and joins whose keys include
``BLOCK_COLUMN`` then need no shuffle. For any other join, each block looks up its distinct keys, so a hot key costs
one row per block, and the query plan is the same at any data size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfmark import settings
from shelfmark.functions import ColumnOrName
from shelfmark.operators.joins import sample_fraction
from shelfmark.scratch import ScratchTable

BLOCK_COLUMN = "_block"
PIECES_COLUMN = "_pieces"


@dataclass(frozen=True)
class Blocks:
    """A partitioning into ``count`` blocks, where ``BLOCK_COLUMN`` holds each row's partition id."""

    count: int

    @staticmethod
    def holding(spark: SparkSession, row_count: float) -> "Blocks":
        return Blocks(
            max(
                spark.sparkContext.defaultParallelism,
                math.ceil(row_count / settings.BLOCK_ROWS.of(spark)),
            )
        )

    def send(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the partition id in ``BLOCK_COLUMN``."""
        return df.repartitionById(self.count, BLOCK_COLUMN)

    def meet(
        self, df: DataFrame, other_df: DataFrame, *keys: str, how: str = "inner"
    ) -> DataFrame:
        """Co-partition ``other_df`` by its ``BLOCK_COLUMN`` and join it to ``df``, which is not reshuffled."""
        return df.join(self.send(other_df).hint("merge"), [BLOCK_COLUMN, *keys], how)

    def look_up(
        self, df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
    ) -> DataFrame:
        """Run an inner or left join on arbitrary ``keys``. ``df`` is read twice but not reshuffled."""
        matches_df = (
            df.select(BLOCK_COLUMN, *keys)
            .distinct()
            .join(lookup_df.hint("merge"), list(keys))
        )
        return self.meet(df, matches_df, *keys, how=how)


@dataclass(frozen=True)
class KeyedBlocks(Blocks):
    """Blocks that co-locate rows by ``key``. Only ``hot`` keys are salted across several blocks."""

    key: str
    hot: DataFrame

    @classmethod
    def for_sizes(cls, sizes_df: DataFrame, key: str) -> "KeyedBlocks":
        """Plan blocks from the per-key row counts in ``size``. The counts affect only load balance, never results."""
        spark = sizes_df.sparkSession
        hot_key_threshold = settings.HOT_KEY_ROWS.of(sizes_df.sparkSession)
        sizes_table = ScratchTable(sizes_df.select(key, "size"), rows=F.sum("size"))
        num_blocks = Blocks.holding(spark, sizes_table.metrics["rows"] or 0).count
        num_salts = least(ceil(col("size") / hot_key_threshold), lit(num_blocks)).alias(
            PIECES_COLUMN
        )
        # There are at most a few hot keys per block, so they are safe to broadcast.
        return cls(
            num_blocks,
            key,
            broadcast(
                sizes_table.rows.filter(col("size") > hot_key_threshold).select(
                    key, num_salts
                )
            ),
        )

    @classmethod
    def measure(cls, df: DataFrame, key: str) -> "KeyedBlocks":
        """Plan blocks for ``df`` by sampling its key column."""
        fraction = sample_fraction(df)
        sample_df = df.select(key).sample(fraction, seed=0)
        return cls.for_sizes(
            sample_df.groupBy(key).agg((F.count("*") / fraction).alias("size")), key
        )

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add ``PIECES_COLUMN``, the number of salt buckets for each row's key, if it is missing."""
        if PIECES_COLUMN in df.columns:
            return df
        return df.join(self.hot, self.key, "left").withColumn(
            PIECES_COLUMN, coalesce(PIECES_COLUMN, lit(1))
        )

    def _addressed(self, df: DataFrame, salt: Column) -> DataFrame:
        block_id = (
            pmod(xxhash64(self.key), lit(self.count)) + col(BLOCK_COLUMN)
        ) % self.count
        return (
            self.with_pieces(df)
            .withColumn(BLOCK_COLUMN, salt)
            .withColumn(BLOCK_COLUMN, block_id.cast("int"))
            .drop(PIECES_COLUMN)
        )

    def deal(self, df: DataFrame, salt_by: ColumnOrName) -> DataFrame:
        """Partition ``df`` into blocks. A hot key's rows stay co-located if they have the same ``salt_by`` value."""
        return self.send(self._addressed(df, pmod(xxhash64(salt_by), PIECES_COLUMN)))

    def join(self, df: DataFrame, other_df: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join the already partitioned ``df`` on its key, replicating ``other_df`` per salt bucket."""
        replicated_df = self._addressed(
            other_df, explode(sequence(lit(0), col(PIECES_COLUMN) - 1))
        )
        return self.meet(df, replicated_df, self.key, how=how)
