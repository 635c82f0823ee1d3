"""Streaming file sources and helpers for starting checkpointed queries."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfmark.sources import files
from shelfmark.sources.tables import Table

# State that grows with the dataset must be kept on disk. Changelog checkpointing uploads only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, state and compaction settings for a streaming query.

    Without a trigger ``interval``, such as "5 minutes", the query processes all available data and stops.
    ``state_partitions`` is fixed by the first run and defaults to the session's shuffle partition count. Output tables
    are compacted every ``compact_every`` batches to limit their file and version counts.
    """

    interval: str | None = None
    state_partitions: int | None = None
    compact_every: int = 50


def read_arrivals(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = 1000,
    pattern: str = "*",
) -> DataFrame:
    """Stream Parquet files from ``folder`` in micro-batches of at most ``files_per_batch`` files."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, pathGlobFilter=pattern
    )
    return reader.parquet(str(folder))


def read_arriving_dumps(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream plain-text dumps from ``folder`` as ``file_name`` and ``line_text``. Files must be added atomically."""
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        str(folder), lineSep="\n"
    )
    return lines.select(
        files.source_file_name().alias("file_name"), lines["value"].alias("line_text")
    )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(
    stream: DataFrame,
    output_mode: str,
    tables: Sequence[Table],
    write_batch: Callable[[DataFrame, int], object],
    config: Pace,
    large_state: bool = False,
) -> StreamingQuery:
    """Run ``write_batch`` on each micro-batch. It must be idempotent because a restart can replay a batch.

    The checkpoint is stored in the first output table's directory to keep the two in sync.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for table in (
            tables if batch_id and batch_id % config.compact_every == 0 else ()
        ):
            # Clean up before compacting so readers have until the next cycle to finish with newly superseded files.
            table.free()
            table.compact()
        write_batch(batch, batch_id)

    settings = dict(LARGE_STATE_SETTINGS) if large_state else {}
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # A query copies the session's settings when it starts.
    with _temporary_settings(stream.sparkSession, settings):
        return writer.option("checkpointLocation", f"{tables[0].path}/stream").start()


def make_upsert_writer(table: Table, key: str) -> Callable[[DataFrame, int], object]:
    """Create a batch writer that upserts by ``key``. Rows hold running totals, so replays are idempotent."""
    return lambda batch, _: table.upsert(batch, key)
