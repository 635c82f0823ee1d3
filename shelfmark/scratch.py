"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized result has truncated lineage, can be reused by several plans and survives executor loss. Unlike
an RDD checkpoint, a Parquet table supports column pruning and gives the planner accurate size statistics.
"""

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfmark.session import preferring
from shelfmark.sources import files

# Upstream shuffle files are no longer needed once a table is written. When joining two materialized tables, an
# extra shuffle is cheaper than a skewed join.
_ITERATIVE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_job_cleanups: ContextVar[list[Callable[[], object]] | None] = ContextVar(
    "cleanups_of_job", default=None
)
_application_folders: dict[tuple[str, str | None], str] = {}
_lock = threading.Lock()


def _create_application_folder(spark: SparkSession, checkpoint_dir: str | None) -> str:
    if checkpoint_dir:
        folder = (
            f"{files.qualify_path(spark, checkpoint_dir)}/shelfmark-{uuid.uuid4().hex}"
        )
    elif spark.sparkContext.master.split("[")[0] == "local":
        folder = f"file:{tempfile.mkdtemp(prefix='shelfmark-')}"
    else:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    filesystem, path = files.resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. What is written there lasts until the application ends.

    Only a session in local mode falls back on a temporary folder of its machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    cache_key = (sc.applicationId, checkpoint_dir)
    with _lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = _create_application_folder(
                spark, checkpoint_dir
            )
        return f"{_application_folders[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def _register_job_cleanup(cleanup: Callable[[], object]) -> None:
    if (cleanups := _job_cleanups.get()) is not None:
        cleanups.append(cleanup)


class ScratchTable:
    """A DataFrame materialized in the checkpoint directory, with optional metrics observed during the write."""

    def __init__(self, rows: DataFrame, /, **metrics: Column):
        self._spark = rows.sparkSession
        self._path = scratch_folder(self._spark, "table")
        _register_job_cleanup(self.discard)
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        rows.write.parquet(self._path)
        self.metrics = observation.get if metrics else {}
        self._schema = rows.schema
        self.rows = self.read(self._spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table using the given session."""
        return spark.read.schema(self._schema).parquet(files.escape_glob(self._path))

    def discard(self) -> None:
        """Delete the table's files early. Iterative jobs call this once the next state is safely written."""
        files.delete(self._spark, self._path)


def stash(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and return a DataFrame that reads them back."""
    return ScratchTable(rows).rows


def cache_on_disk(rows: DataFrame) -> DataFrame:
    """Eagerly persist ``rows`` on the executors' disks. Unlike ``stash``, this preserves partitioning."""
    _register_job_cleanup(rows.unpersist)
    rows.persist(StorageLevel.DISK_ONLY).count()
    return rows


def self_contained(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step job to materialize its result, then clean up its intermediate tables and caches."""

    @functools.wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = next(
            arg.sparkSession
            for arg in (*args, *kwargs.values())
            if isinstance(arg, DataFrame)
        )
        cleanups: list[Callable[[], object]] = []
        try:
            with preferring(spark, _ITERATIVE_SETTINGS):
                token = _job_cleanups.set(cleanups)
                try:
                    result_df = job(*args, **kwargs)
                finally:
                    _job_cleanups.reset(token)
                return stash(result_df)
        finally:
            for cleanup in reversed(cleanups):
                cleanup()

    return wrapper
