"""Utilities for intermediate storage, task sizing and concurrent job steps."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# During aggregation, rows of repetitive text take over ten times their Parquet size in memory.
FILE_BYTES_PER_TASK = 16 << 20

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which all executors must be able to access.

    It may only be unset in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerfold-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/ledgerfold/{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output directory: ``output_dir`` if set, otherwise a new shared path."""
    return output_dir.rstrip("/") if output_dir else new_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage. The result survives executor loss and has size statistics that
    Spark can use to choose a join strategy.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "scratch")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def reused(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across the writes in this block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def small_tasks(table: DataFrame) -> Iterator[None]:
    """Limit per-task memory for high-cardinality aggregations of ``table`` in this block.

    With nearly as many groups as rows, a task holds its entire input in memory on both sides of
    the shuffle. Files are therefore read in small splits, down to one row group, and shuffles get
    at least one partition per split. Existing settings are kept if they yield smaller tasks.
    The overrides apply to the whole session until the block exits.
    """
    spark = table.sparkSession
    original_conf = {
        key: spark.conf.get(key, None) for key in (_SPLIT_SETTING, _PARTITIONS_SETTING)
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    split_bytes = min(parse_bytes(spark.conf.get(_SPLIT_SETTING)), FILE_BYTES_PER_TASK)
    try:
        spark.conf.set(_SPLIT_SETTING, split_bytes)
        # A DataFrame caches its query plan, so create a new one to pick up the new split size.
        num_splits = table.select("*").rdd.getNumPartitions()
        spark.conf.set(
            _PARTITIONS_SETTING,
            max(int(spark.conf.get(_PARTITIONS_SETTING)), num_splits),
        )
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Result], at_once: int = 8
) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all steps to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
