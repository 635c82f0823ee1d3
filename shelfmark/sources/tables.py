"""Versioned Parquet tables with atomic commits.

Each write goes to its own directory under ``data/`` and becomes visible once a numbered manifest under ``versions/``
references it. A failed job therefore leaves the previous version intact, and a job can read the table it overwrites.
Upserts are merge-on-read: they write only the new rows and, under ``replaced/``, their keys. Reads filter out older
rows with those keys until the table is compacted. Concurrent writers are not supported.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfmark import settings
from shelfmark.operators.joins import estimate_size_bytes
from shelfmark.operators.matching import filter_equals_any
from shelfmark.sources import files

FILE_BYTES = 256 << 20

_BUCKET_COLUMN = "key_bucket"
_MIN_BUCKETS = 16
_MAX_BUCKETS = 16_384
_SMALL_BUCKET_COUNT = 64

# Paths written by this run, keyed by table path. Only these paths are ever deleted.
_written_in_this_run: dict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class Layout:
    """A table's partitioning, bucketing and writer options. Subsequent writes reuse them."""

    partition_by: str | None = None
    lookup_key: str | None = None
    buckets: int = _MIN_BUCKETS
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def for_lookup(cls, key: str, rows: DataFrame) -> "Layout":
        """Create a layout bucketed and sorted by ``key``, with the bucket count based on the size of ``rows``."""
        num_buckets = (files.estimate_input_bytes(rows) or 0) // FILE_BYTES
        return cls(
            _BUCKET_COLUMN, key, min(max(num_buckets, _MIN_BUCKETS), _MAX_BUCKETS)
        )

    @classmethod
    def in_chunks(cls, chunk_rows: int, partition_by: str | None = None) -> "Layout":
        """Create a layout of gzip-compressed files with at most ``chunk_rows`` rows each."""
        if chunk_rows < 1:
            raise ValueError("A chunk must hold at least one row.")
        return cls(
            partition_by,
            options={"compression": "gzip", "maxRecordsPerFile": str(chunk_rows)},
        )

    def bucket_of(self, key: str) -> Column:
        return pmod(xxhash64(key), lit(self.buckets)).cast("int").alias(_BUCKET_COLUMN)

    def write(self, rows: DataFrame, path: str, **options: object) -> None:
        if self.lookup_key:
            # Unlike repartition, the rebalance hint splits a skewed bucket across multiple tasks.
            rows = rows.select("*", self.bucket_of(self.lookup_key)).hint(
                "rebalance", self.buckets, _BUCKET_COLUMN
            )
            rows = rows.sortWithinPartitions(_BUCKET_COLUMN, self.lookup_key)
        rows.write.options(**options | self.options).parquet(
            path, partitionBy=self.partition_by
        )


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table snapshot.

    ``paths`` lists write directories under ``data/``, or individual partitions of them. ``upserts`` maps each write
    that supersedes older rows by ``key`` to the in-memory size of its keys. ``state`` is a token that changes whenever
    the data may have changed, and ``source`` is lineage metadata supplied by the writer.
    """

    number: int
    schema: dict
    layout: Layout
    paths: Sequence[str] = ()
    key: str | None = None
    upserts: dict[str, int] = field(default_factory=dict)
    state: str | None = None
    source: dict | None = None

    @property
    def columns(self) -> list[str]:
        return [column["name"] for column in self.schema["fields"]]

    def next_write(self, label: str = "") -> str:
        """Generate a unique write directory name that sorts after those of all earlier versions."""
        return f"write=v{self.number + 1:010}-{label}{uuid.uuid4().hex}"


class Table:
    """A versioned Parquet table stored at ``folder/name`` on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.path = f"{files.qualify_path(spark, folder)}/{name}"

    def current(self) -> TableVersion | None:
        """Return the latest version, or None if the table has never been written."""
        name = files.last_matching_name(self.spark, f"{self.path}/versions", "*.json")
        if name is None:
            return None
        manifest = json.loads(
            files.read_text(self.spark, f"{self.path}/versions/{name}")
        )
        return TableVersion(**{**manifest, "layout": Layout(**manifest["layout"])})

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the result until ``free`` deletes its files."""
        return self.rows_of(self._existing())

    def rows_of(self, version: TableVersion) -> DataFrame:
        return self._live(self._scan(version), version)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return rows whose lookup key is in the ``entry`` column of ``keys``, scanning only the matching buckets."""
        version = self._existing()
        key = version.layout.lookup_key
        if key is None:
            raise ValueError(f"{self.path} is not laid out for lookup.")
        buckets = [
            row[0]
            for row in keys.select(version.layout.bucket_of("entry"))
            .distinct()
            .collect()
        ]
        if len(buckets) <= _SMALL_BUCKET_COUNT:
            # Pass explicit partition paths so Spark doesn't have to list every bucket.
            folders = (
                f"{path}/{_BUCKET_COLUMN}={bucket}"
                for path in version.paths
                for bucket in buckets
            )
            existing_paths = [
                folder
                for folder in folders
                if files.exists(self.spark, f"{self.path}/data/{folder}")
            ]
            version = replace(version, paths=existing_paths)
        return filter_equals_any(
            self._live(
                self._scan(version).filter(col(_BUCKET_COLUMN).isin(buckets)), version
            ),
            key,
            keys,
        )

    def replace(
        self, rows: DataFrame, layout: Layout | None = None, source: dict | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the new snapshot."""
        base = self.current() or TableVersion(0, {}, Layout())
        empty_version = TableVersion(
            base.number, rows.schema.jsonValue(), layout or base.layout, source=source
        )
        return self.rows_of(self._add(empty_version, rows))

    def append(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Append ``rows`` and return them as read back from storage.

        Reusing the latest ``batch`` ID overwrites the previous attempt, which makes retries idempotent.
        """
        base = self.current() or TableVersion(0, rows.schema.jsonValue(), Layout())
        label = "" if batch is None else f"batch{batch}-"
        retained_paths = [
            path for path in base.paths if batch is None or label not in path
        ]
        new_version = self._add(replace(base, paths=retained_paths), rows, label)
        return self.rows_of(
            replace(new_version, paths=new_version.paths[-1:], upserts={})
        )

    def upsert(self, rows: DataFrame, key: str) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same ``key``, and return the new snapshot.

        Key matching is null-safe. Existing rows are neither read nor rewritten.
        """
        base = self.current()
        if base is None:
            return self.replace(rows)
        if base.upserts and base.key != key:
            raise ValueError(
                f"Compact {self.path} before changing its key from {base.key} to {key}."
            )
        write_dir = base.next_write()
        metrics = Observation()
        self._write(base, rows, write_dir)
        keys = self._scan(replace(base, paths=[write_dir])).select(key).distinct()
        keys.observe(metrics, estimate_size_bytes(keys).alias("size")).write.parquet(
            self._new(f"replaced/{write_dir}")
        )
        upserts = base.upserts | {write_dir: metrics.get["size"]}
        return self.rows_of(
            self._publish(
                base,
                paths=[*base.paths, write_dir],
                key=key,
                upserts=upserts,
                state=write_dir,
            )
        )

    def replace_values(
        self,
        column: str,
        values: Collection,
        rows: DataFrame,
        layout: Layout | None = None,
        source: dict | None = None,
    ) -> DataFrame:
        """Overwrite the rows whose ``column`` is in ``values`` with ``rows`` and return the new snapshot.

        If the table is partitioned by ``column``, other partitions are not rewritten. An existing table keeps its
        partitioning and takes only the writer options from ``layout``.
        """
        base = self.current()
        if base is None:
            return self.replace(rows, layout, source)
        layout = replace(base.layout, options=(layout or base.layout).options)
        if layout.partition_by != column:
            unaffected = self.rows_of(base).filter(
                ~col(column).isin(list(values)).eqNullSafe(True)
            )
            return self.replace(unaffected.unionByName(rows), layout, source)
        stale_partitions = {f"{column}={value}" for value in values}
        retained_paths = []
        for path in base.paths:
            partitions = (
                [path]
                if "/" in path
                else [f"{path}/{name}" for name in self._names(f"data/{path}", "*=*")]
            )
            unaffected = [
                folder
                for folder in partitions
                if unquote(folder.partition("/")[2]) not in stale_partitions
            ]
            retained_paths += [path] if unaffected == partitions else unaffected
        return self.rows_of(
            self._add(
                replace(base, layout=layout, paths=retained_paths, source=source), rows
            )
        )

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Compact the table into files of about ``file_bytes``, dropping rows superseded by upserts.

        The table's contents and layout are unchanged. The latest batch is skipped because it may still be retried.
        Previously compacted files are also skipped if they are large enough and there are no pending upserts.
        """
        base = self._existing()
        label = f"compact{file_bytes}-"
        sizes = {
            path: files.get_storage_usage(self.spark, f"{self.path}/data/{path}")
            for path in base.paths
        }
        retained_paths = [
            path for path in base.paths if "-batch" in path.partition("/")[0]
        ][-1:]
        if not base.upserts:
            retained_paths += [
                path
                for path, size in sizes.items()
                if label in path and 2 * size.bytes >= file_bytes
            ]
        paths_to_compact = [path for path in base.paths if path not in retained_paths]
        pending_upserts = {
            name: size
            for name, size in base.upserts.items()
            if any(path < name for path in retained_paths)
        }
        if (
            pending_upserts == base.upserts
            and len(paths_to_compact) <= 1
            and all(label in path for path in paths_to_compact)
        ):
            return

        input_version = replace(base, paths=paths_to_compact)
        rows = self.rows_of(input_version)
        layout = base.layout
        write_dir = base.next_write(label)
        num_files = max(
            1,
            math.ceil(sum(sizes[path].bytes for path in paths_to_compact) / file_bytes),
        )
        if not layout.lookup_key:
            rows = (
                rows.hint("rebalance", layout.partition_by)
                if layout.partition_by
                else rows.coalesce(num_files)
            )
        self._write(
            base,
            rows,
            write_dir,
            maxRecordsPerFile=math.ceil(self._scan(input_version).count() / num_files),
        )
        self._publish(base, paths=[*retained_paths, write_dir], upserts=pending_upserts)

    def unused_paths(self) -> list[str]:
        """List old manifests and unreferenced write directories. They are safe to delete once no job uses them."""
        version = self._existing()
        referenced = {f"data/{path.partition('/')[0]}" for path in version.paths} | {
            f"versions/{version.number:010}.json"
        }
        referenced |= {f"replaced/{write_dir}" for write_dir in version.upserts}
        patterns = {"data": "write=*", "replaced": "write=*", "versions": "*.json"}
        existing = {
            f"{folder}/{name}"
            for folder, pattern in patterns.items()
            for name in self._names(folder, pattern)
        }
        return [f"{self.path}/{path}" for path in sorted(existing - referenced)]

    def free(self) -> list[str]:
        """Delete unused paths written by this run. Unused paths from other runs are returned but not deleted."""
        unused = set(self.unused_paths())
        current_run_paths = _written_in_this_run[self.path]
        other_run_paths = sorted(unused - current_run_paths)
        for path in sorted(current_run_paths & unused):
            files.delete(self.spark, path)
            current_run_paths.remove(path)
        return other_run_paths

    def _existing(self) -> TableVersion:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return version

    def _names(self, folder: str, pattern: str) -> list[str]:
        return files.names(self.spark, f"{self.path}/{folder}", pattern)

    def _read(
        self, folder: str, paths: Collection[str], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.schema(schema.add("write", "string")).option(
            "basePath", f"{self.path}/{folder}"
        )
        return reader.parquet(
            *(files.escape_glob(f"{self.path}/{folder}/{path}") for path in paths)
        )

    def _scan(self, version: TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if version.layout.lookup_key:
            schema.add(_BUCKET_COLUMN, "integer")
        return self._read("data", version.paths, schema)

    def _live(self, rows: DataFrame, version: TableVersion) -> DataFrame:
        """Filter out rows superseded by later upserts and drop internal columns."""
        if version.upserts:
            keys = self._read(
                "replaced", version.upserts, StructType([rows.schema[version.key]])
            )
            can_broadcast = sum(
                version.upserts.values()
            ) <= settings.BROADCAST_BYTES.of(self.spark)
            is_superseded = col(version.key).eqNullSafe(col("_key")) & (
                col("write") < col("_upsert")
            )
            keys = keys.toDF("_key", "_upsert").hint(
                "broadcast" if can_broadcast else "merge"
            )
            rows = rows.join(keys, is_superseded, "left_anti")
        return rows.selectExpr(*(f"`{name}`" for name in version.columns))

    def _new(self, path: str) -> str:
        _written_in_this_run[self.path].add(f"{self.path}/{path}")
        return f"{self.path}/{path}"

    def _write(
        self, version: TableVersion, rows: DataFrame, write_dir: str, **options: object
    ) -> None:
        rows = (
            rows if rows.columns == version.columns else rows.select(*version.columns)
        )
        version.layout.write(rows, self._new(f"data/{write_dir}"), **options)

    def _publish(self, base: TableVersion, **changes: object) -> TableVersion:
        version = replace(base, number=base.number + 1, **changes)
        name = f"versions/{version.number:010}.json"
        files.publish_text(
            self.spark, f"{self.path}/{name}", json.dumps(asdict(version))
        )
        self._new(name)
        return version

    def _add(
        self, base: TableVersion, rows: DataFrame, label: str = ""
    ) -> TableVersion:
        """Write ``rows`` and commit them, together with the paths in ``base``, as the next version."""
        write_dir = base.next_write(label)
        self._write(base, rows, write_dir)
        return self._publish(base, paths=[*base.paths, write_dir], state=write_dir)


def materialize(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Save ``rows`` as table ``name`` in ``folder``, or register a temporary view if ``folder`` is None."""
    if folder is None:
        rows.createOrReplaceTempView(name)
        return rows.sparkSession.table(name)
    return Table(rows.sparkSession, folder, name).replace(rows)


def write_clustered(rows: DataFrame, key: str, table: Table) -> DataFrame:
    """Overwrite ``table`` with ``rows``, bucketed by ``key`` so that ``Table.lookup`` can prune partitions."""
    return table.replace(rows, Layout.for_lookup(key, rows))
