"""Size thresholds for selecting execution strategies.

Each one is a Spark configuration key, so it can be set per cluster or per session. None of them affects results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join key with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_ROWS = Limit("spark.shelfmark.hotKeyRows", 200_000)

# Target rows per block for a table whose partitioning stays fixed during a job.
BLOCK_ROWS = Limit("spark.shelfmark.blockRows", 1_000_000)

# A table is broadcast only if its measured size is below this threshold.
BROADCAST_BYTES = Limit("spark.shelfmark.broadcastBytes", 32 << 20)

# Lists of names or keys up to this length are inlined into the plan as literals; longer ones are joined.
INLINE_ENTRIES = Limit("spark.shelfmark.inlineEntries", 200)

# Number of graph edges held in memory per task.
TASK_EDGES = Limit("spark.shelfmark.taskEdges", 1_000_000)

# Number of phrase or author pairs counted per task.
TASK_PAIRS = Limit("spark.shelfmark.taskPairs", 1_000_000)

# Groups with more members than this are never collected into a single array or expanded into pairs directly.
WIDE_GROUP_SIZE = Limit("spark.shelfmark.wideGroup", 128)

# If a document has more journals than this, they are not cross-joined with its authors or phrases.
FAN_OUT = Limit("spark.shelfmark.fanOut", 8)
