"""Build an SCD Type 2 change history from a sequence of states per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from ledgerfold.operators.frames import union_by_name
from ledgerfold.operators.skew import ROWS_PER_PIECE, find_hot_keys
from ledgerfold.workspace import materialize


def build_change_history(
    df: DataFrame,
    key: str,
    date_col: str,
    sequence_col: str,
    tracked_cols: Sequence[str],
    hot_key_threshold: int = ROWS_PER_PIECE,
) -> DataFrame:
    """Return one row per change in a key's ``tracked_cols``, versioned by date and sequence.

    Each row has a 1-based ``version_no`` and is valid from its own date until the next version's.

    A window over a whole key would sort a hot key in a single task. Hot keys are therefore
    range-partitioned and split into one chunk (``piece``) per date and partition. Changes are
    detected within each chunk, and the chunks are then merged using one summary row per chunk.
    """
    state = struct(*tracked_cols).alias("state")
    df = df.select(key, col(date_col).alias("valid_from"), sequence_col, state)
    hot_keys = find_hot_keys(df, [key], hot_key_threshold)
    chunked_states = (
        df.join(hot_keys, key, "left_semi")
        .repartitionByRange(key, "valid_from", sequence_col)
        .withColumn(
            "piece", struct("valid_from", spark_partition_id().alias("partition"))
        )
    )
    states = union_by_name([df.join(hot_keys, key, "left_anti"), chunked_states])
    chunk_window = Window.partitionBy(key, "piece").orderBy("valid_from", sequence_col)
    changes = materialize(
        states.withColumn("previous", lag("state").over(chunk_window))
        .where("state IS DISTINCT FROM previous")
        .select(
            key,
            "piece",
            row_number().over(chunk_window).alias("version_no"),
            "valid_from",
            lead("valid_from").over(chunk_window).alias("valid_to"),
            "state",
        )
    )
    unchunked = changes.where(isnull("piece")).drop("piece")
    versions = unchunked.unionByName(
        _merge_history_chunks(changes.where(isnotnull("piece")), key)
    )
    return versions.select(key, "version_no", "valid_from", "valid_to", "state.*")


def _merge_history_chunks(changes: DataFrame, key: str) -> DataFrame:
    """Renumber versions across the chunks of each key.

    A chunk's first version is dropped if it repeats the last state of the previous chunk.
    """
    key_window = Window.partitionBy(key).orderBy("piece")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.partitionBy(key).orderBy(desc("piece"))
    following_window = following_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = col("first_state").eqNullSafe(lag("last_state").over(key_window))
    chunk_summaries = (
        changes.groupBy(key, "piece")
        .agg(
            min_by("state", "version_no").alias("first_state"),
            max_by("state", "version_no").alias("last_state"),
            F.min("valid_from").alias("day"),
            count("*").alias("changes"),
        )
        .withColumn("continued", is_continuation.cast("int"))
        .withColumn("opened", expr("changes - continued"))
        .select(
            key,
            "piece",
            "continued",
            coalesce(F.sum("opened").over(preceding_window), lit(0)).alias(
                "opened_before"
            ),
            F.min(expr("IF(opened > 0, day, NULL)"))
            .over(following_window)
            .alias("next_opened_on"),
        )
    )
    return (
        changes.join(chunk_summaries, [key, "piece"])
        .where("version_no > continued")
        .selectExpr(
            key,
            "int(opened_before + version_no - continued) AS version_no",
            "valid_from",
            "coalesce(valid_to, next_opened_on) AS valid_to",
            "state",
        )
    )
