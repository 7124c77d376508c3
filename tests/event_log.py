"""Helpers for reading task metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

_PLAN_EVENTS = [
    "SparkListenerSQLExecutionStart",
    "SparkListenerSQLAdaptiveExecutionUpdate",
]

# Write a single uncompressed log file and exclude the large query plan events.
SETTINGS = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.excludedPatterns": ",".join(
        f"org.apache.spark.sql.execution.ui.{name}" for name in _PLAN_EVENTS
    ),
}


def shuffled_rows_per_task(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the number of shuffle records read by each task."""
    return [
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in _collect_task_metrics(spark, action)
    ]


def rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows read from files."""
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in _collect_task_metrics(spark, action)
    )


def rows_per_sort_or_hash_task(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the number of rows read by each task that sorts or hashes."""
    return [
        metrics["Input Metrics"]["Records Read"]
        + metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in _collect_task_metrics(spark, action)
        if metrics["Peak Execution Memory"]
    ]


def _collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    action()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        task_events = [
            json.loads(line)
            for line in log_file
            if b'"SparkListenerTaskEnd"' in line[:40]
        ]
    return [event["Task Metrics"] for event in task_events if "Task Metrics" in event]
