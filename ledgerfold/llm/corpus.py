"""Helpers to read documents, materialise intermediate results and join them back to the input."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from ledgerfold.operators.skew import salted_join
from ledgerfold.workspace import new_folder

# Broadcast join threshold in fixed-width entries, equivalent to tens of megabytes.
BROADCAST_ENTRIES = 500_000

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: int>"

# Larger key sets are broadcast as a Bloom filter: a table of at most this many 64-bit words.
_MAX_FILTER_WORDS = 1 << 20
_VALUES_PER_WORD = 4
_BITS_PER_VALUE = 4

_FREE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    # Match the stored key's type exactly so joins need no cast and can reuse the partitioning.
    return struct(doc_id(), F.hash(text_or_empty())).cast(ROW_KEY_TYPE)


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, for operators that process each row independently."""
    use_small_batches(docs.sparkSession)
    return docs.select(doc_id(), text_or_empty().alias("text"))


def texts_by_key(docs: DataFrame) -> DataFrame:
    """Select ``key`` and ``text``, for operators that join their results back to the input."""
    use_small_batches(docs.sparkSession)
    return docs.select(row_key().alias("key"), text_or_empty().alias("text"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a size.

    A task holds several copies of a batch outside the JVM heap, and the default is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet in the shared folder, so they survive executor loss.

    Upstream shuffle files are no longer needed, so Spark is told to clean them up immediately. An
    operator's peak disk usage is then that of its largest step, not the sum of all steps.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "scratch")
    previous_setting = spark.conf.get(_FREE_SHUFFLES_SETTING)
    spark.conf.set(_FREE_SHUFFLES_SETTING, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_FREE_SHUFFLES_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small; otherwise the join shuffles as usual.

    Unless ``at_most`` gives an upper bound, this triggers a count, so ``rows`` should be
    materialised. For rows with array columns, ``at_most`` must bound the number of array elements.
    """
    num_entries = rows.count() if at_most is None else at_most
    return broadcast(rows) if num_entries <= BROADCAST_ENTRIES else rows


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a materialised ``lookup``.

    A small lookup of fixed-width rows is broadcast. Otherwise hot keys are salted by ``salt_by``.
    """
    if lookup.count() <= BROADCAST_ENTRIES:
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, [key], salt_by, how)


def picked(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Inner, left or semi join wide ``rows`` to a ``lookup`` that has a subset of their keys.

    A small lookup is broadcast, as in ``broadcast_if_small``. For a large one, only the rows that
    pass its Bloom filter are shuffled.
    """
    num_entries = lookup.count() if at_most is None else at_most
    if num_entries <= BROADCAST_ENTRIES:
        return rows.join(broadcast(lookup), key, how)
    lookup = stored(lookup)
    bloom, might_match = _build_bloom_filter(lookup.select(key), num_entries, col(key))
    joined = rows.join(bloom, might_match, "left_semi").join(lookup, key, how)
    if how != "left":
        return joined
    return joined.unionByName(
        rows.join(bloom, might_match, "left_anti"), allowMissingColumns=True
    )


def rows_in(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``docs`` by row key to the ``key`` column of the materialised ``keys``."""
    return _filter_by_keys(docs, keys, "left_semi")


def rows_not_in(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join ``docs`` by row key to the ``key`` column of the materialised ``keys``."""
    return _filter_by_keys(docs, keys, "left_anti")


def _filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    lookup = keys.select("key")
    num_entries = keys.count()
    key_matches = row_key() == lookup["key"]
    if num_entries <= BROADCAST_ENTRIES:
        return docs.join(broadcast(lookup), key_matches, how)
    bloom, might_match = _build_bloom_filter(lookup, num_entries, row_key())
    joined = docs.join(bloom, might_match, "left_semi").join(lookup, key_matches, how)
    return (
        joined.union(docs.join(bloom, might_match, how))
        if how == "left_anti"
        else joined
    )


def _build_bloom_filter(
    values: DataFrame, count: int, probe: Column
) -> tuple[DataFrame, Column]:
    """Return a broadcast Bloom filter of single-column ``values`` and a ``probe`` join condition.

    There are no false negatives. The false positive rate is below 1% until the filter reaches its
    maximum size and rises after that, which shuffles more data but does not affect results.
    """
    num_words = min(count // _VALUES_PER_WORD + 1, _MAX_FILTER_WORDS)

    def get_word_index(value: Column) -> Column:
        return pmod(shiftright(xxhash64(value), 6 * _BITS_PER_VALUE), lit(num_words))

    def get_bitmask(value: Column) -> Column:
        hashes = (shiftright(xxhash64(value), 6 * n) for n in range(_BITS_PER_VALUE))
        one = lit(1).cast("long")
        bits = (
            call_function("shiftleft", one, h.bitwiseAND(63).cast("int"))
            for h in hashes
        )
        return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    by_word = values.groupBy(get_word_index(values[0]).alias("word"))
    bloom = stored(by_word.agg(bit_or(get_bitmask(values[0])).alias("bits")))
    all_bits_set = bloom["bits"].bitwiseAND(get_bitmask(probe)) == get_bitmask(probe)
    return broadcast(bloom), (bloom["word"] == get_word_index(probe)) & all_bits_set
