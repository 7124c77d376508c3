"""Stream a table's files and apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from ledgerfold.schemas import TABLE_SCHEMAS
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import table_path

_LAST_BATCH_KEY = "last batch"
_BYTES_PER_CORE = 512 * 2**20

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would cost a lookup before every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a file stream.

    ``bytes_per_batch`` is a soft limit that by default scales with the cluster's cores. With an
    ``interval`` such as "5 minutes" the query keeps running; otherwise it stops once caught up.
    """

    bytes_per_batch: int = 0
    interval: str | None = None


DEFAULT_TRIGGER = TriggerConfig()


@dataclass(frozen=True)
class Sink:
    """A streaming DataFrame and the ``foreachBatch`` function that writes it."""

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, int], None]
    output_mode: str = "append"


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, pace: TriggerConfig
) -> DataFrame:
    """Read table ``name`` as a file stream, using its declared schema."""
    parent_dir, _, basename = table_path(data_dir, name).rpartition("/")
    batch_bytes = (
        pace.bytes_per_batch or _BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # By default Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # A glob pattern lets the file source accept a single file as well as a directory.
    return reader.schema(TABLE_SCHEMAS[name]).parquet(f"{parent_dir}/{{{basename}}}")


def aggregate_stream(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream for update mode, flagging groups first seen in this batch as ``is_new``.

    Filtering on ``is_new`` deduplicates the stream. Unlike ``dropDuplicates``, this uses partial
    aggregation before the shuffle, so a heavily duplicated key does not overload a single task.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    timestamped_df = rows.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(*aggregates, is_new)


def append_once(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently, skipping it if it is already committed."""
    if is_new_batch(table, rows, batch_id):
        table.append(rows, batch_metadata(batch_id))


def patch_once(
    table: StoredTable, key: Sequence[str], rows: DataFrame, batch_id: int
) -> None:
    """Upsert a batch by ``key`` idempotently, skipping it if it is already committed."""
    if is_new_batch(table, rows, batch_id):
        table.patch(rows, key, batch_metadata(batch_id))


def has_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, which indicates a replay."""
    return batch_id <= table.note(_LAST_BATCH_KEY, -1)


def batch_metadata(batch_id: int) -> dict[str, int]:
    """Return the metadata to commit with a batch so that ``has_batch`` can detect replays."""
    return {_LAST_BATCH_KEY: batch_id}


def is_new_batch(table: StoredTable, rows: DataFrame, batch_id: int) -> bool:
    """Return whether the batch is not yet committed. Safe to use with stateful streams."""
    if not has_batch(table, batch_id):
        return True
    # Spark commits state only when the batch is evaluated, so run replays through a no-op sink.
    rows.write.format("noop").mode("append").save()
    return False


def run_streams(
    spark: SparkSession, output_dir: str, pace: TriggerConfig, *sinks: Sink
) -> None:
    """Run one query per sink concurrently until all terminate. If one fails, stop the others."""
    with ExitStack() as stack:
        queries = []
        with _session_defaults(spark, _ROCKSDB_STATE_SETTINGS):
            for sink in sinks:
                queries.append(
                    _start_query(sink, f"{output_dir}/checkpoints/{sink.name}", pace)
                )
                stack.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]


def _start_query(
    sink: Sink, checkpoint_dir: str, pace: TriggerConfig
) -> StreamingQuery:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        sink.rows.writeStream.outputMode(sink.output_mode)
        .foreachBatch(sink.write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. Queries keep the config they started with."""
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
