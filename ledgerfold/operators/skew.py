"""Mitigate data skew by salting hot keys so that their rows are spread across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ledgerfold.workspace import materialize

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_PIECE = 100_000

# No cluster runs more tasks than this. If hot keys need more salt buckets, all buckets are enlarged.
MAX_PIECES = 500_000


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], rows_per_piece: int | None = None
) -> DataFrame:
    """Return keys that need salting and their salt bucket count (``pieces``), with a broadcast hint."""
    return find_hot_keys_from_counts(rows.groupBy(*key).count(), key, rows_per_piece)


def find_hot_keys_from_counts(
    key_counts: DataFrame, key: Sequence[str], rows_per_piece: int | None = None
) -> DataFrame:
    """Like ``find_hot_keys``, but for a DataFrame with a precomputed row ``count`` per key.

    The result must be broadcast, since a shuffle join with it would itself be skewed on the hot
    keys. Each hot key takes more than one of the ``MAX_PIECES`` salt buckets, which bounds its size.
    """
    num_salts = ceil(col("count") / (rows_per_piece or ROWS_PER_PIECE)).alias("pieces")
    hot_keys = materialize(key_counts.select(*key, num_salts).where("pieces > 1"))
    scale_factor = (hot_keys.agg(F.sum("pieces")).first()[0] or 0) // MAX_PIECES + 1
    rescaled = hot_keys.withColumn("pieces", ceil(col("pieces") / scale_factor))
    return broadcast(rescaled.where("pieces > 1"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_column: str,
    how: str = "inner",
    rows_per_piece: int | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup`` with a salted inner, left, semi or anti join.

    Rows with a hot key are assigned to salt buckets by the hash of ``salt_column``, and that key's
    lookup rows are replicated to each bucket. Other keys are not replicated. Unlike AQE skew join
    handling, this also works when a side comes directly from an aggregation. ``rows`` is read
    twice, so it should be a stored table or cheap to compute.
    """
    hot_keys = find_hot_keys(rows, key, rows_per_piece)
    return salted_join_with_hot_keys(rows, lookup, hot_keys, salt_column, how)


def salted_join_with_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    hot_keys: DataFrame,
    salt_column: str,
    how: str = "inner",
) -> DataFrame:
    """Run a ``salted_join`` on the key columns of ``hot_keys``, a result of ``find_hot_keys``."""
    join_keys = hot_keys.drop("pieces").columns
    num_salts = coalesce("pieces", lit(1))
    # Null keys never match, but an outer join would still shuffle all of those rows to one task.
    has_null_key = expr(" OR ".join(f"{column} IS NULL" for column in join_keys))
    salt_hash = xxhash64(salt_column)
    salt = when(has_null_key, salt_hash).otherwise(pmod(salt_hash, num_salts))
    all_salts = explode(sequence(lit(0), num_salts - 1))

    salted = (
        rows.join(hot_keys, join_keys, "left").withColumn("_piece", salt).drop("pieces")
    )
    replicated = (
        lookup.join(hot_keys, join_keys, "left")
        .withColumn("_piece", all_salts)
        .drop("pieces")
    )
    return salted.join(replicated, [*join_keys, "_piece"], how).drop("_piece")
