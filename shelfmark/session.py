"""SparkSession setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skip the pre-write sort for tasks that write to only a few output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Iterative jobs repeatedly generate the same code. The library adds no classes to a session, so per-session
    # class loaders can be disabled, which lets sessions share compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("shelfmark").config(
        map={**DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def target_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, independent of the number of input files."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Return a new session with the same SparkContext and settings, plus ``overrides``. ``spark`` is not modified."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def apply_default_settings(
    spark: SparkSession, preferred: Mapping[str, str]
) -> list[str]:
    """Apply the ``preferred`` settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in preferred if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, preferred[key])
    return unset_keys


@contextmanager
def preferring(spark: SparkSession, preferred: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``preferred`` settings that are not already set on the session."""
    applied_keys = apply_default_settings(spark, preferred)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that a low-parallelism final stage doesn't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
