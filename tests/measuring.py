"""Helpers for collecting the Spark task metrics of a job."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> list[dict]:
    """Run ``job`` and return its per-task metrics from an event log written to ``log_dir``, which must be empty."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty(120_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with open(log_dir / "job", "rb") as events:
        tasks = [
            json.loads(event)
            for event in events
            if event.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]
    return [task["Task Metrics"] for task in tasks if "Task Metrics" in task]


def count_shuffled_rows(
    spark: SparkSession, log_dir: Path, job: Callable[[], object]
) -> int:
    """Run ``job`` and count the shuffle records it writes. The event log goes to ``log_dir``, which must be empty."""
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in collect_task_metrics(spark, log_dir, job)
    )
