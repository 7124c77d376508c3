"""Transaction table layouts that speed up lookups through partition pruning and data skipping.

Both writers use Spark's rebalance hint, which splits a skewed month or bucket across several tasks
and coalesces small ones.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, trunc, xxhash64

from ledgerfold.functions.periods import DateRange
from ledgerfold.operators.skew import salted_join
from ledgerfold.schemas import PARTY_ID, POSTED_DATE
from ledgerfold.sources.stored import StoredTable
from ledgerfold.workspace import materialize

POSTED_MONTH = "posted_month"
PARTY_BUCKET = "party_bucket"


def write_by_month(table: StoredTable, transactions: DataFrame) -> None:
    """Write rows partitioned by posted month, sorted by date. Null dates get their own partition."""
    df = transactions.withColumn(POSTED_MONTH, trunc(POSTED_DATE, "month"))
    _write_clustered(table, df, POSTED_MONTH, POSTED_DATE)


def read_by_posted_date(table: StoredTable, dates: DateRange) -> DataFrame:
    """Read the rows posted within ``dates``, scanning only the matching month partitions."""
    months = DateRange(date(dates.start.year, dates.start.month, 1), dates.end)
    return table.read().where(months.holds(POSTED_MONTH) & dates.holds(POSTED_DATE))


def write_by_party(table: StoredTable, transactions: DataFrame, buckets: int) -> None:
    """Write rows to ``buckets`` partitions by the hash of ``party_id``, sorted by that key."""
    df = transactions.withColumn(PARTY_BUCKET, _bucket_of(col(PARTY_ID), buckets))
    _write_clustered(table, df, PARTY_BUCKET, PARTY_ID, buckets=buckets)


def read_party(table: StoredTable, party_id: str) -> DataFrame:
    """Read one party's rows from its bucket. The sort order lets Parquet skip most of the data."""
    version = table.version()
    in_bucket = col(PARTY_BUCKET) == _bucket_of(lit(party_id), version.notes["buckets"])
    df = table.read(version.number).where(in_bucket & (col(PARTY_ID) == party_id))
    return df.drop(PARTY_BUCKET)


def read_parties(table: StoredTable, parties_df: DataFrame) -> DataFrame:
    """Read the rows for each ``party_id`` in ``parties_df``, scanning only the matching buckets."""
    version = table.version()
    bucket = _bucket_of(col(PARTY_ID), version.notes["buckets"])
    keys_df = materialize(parties_df.select(PARTY_ID).distinct())
    bucket_ids = keys_df.agg(collect_set(bucket)).first()[0]
    df = table.read(version.number).where(col(PARTY_BUCKET).isin(bucket_ids))
    return salted_join(df, keys_df, [PARTY_ID], "trans_id", "left_semi").drop(
        PARTY_BUCKET
    )


def _bucket_of(party_id: Column, buckets: int) -> Column:
    return pmod(xxhash64(party_id), lit(buckets)).cast("int")


def _write_clustered(
    table: StoredTable, df: DataFrame, partition_by: str, sort_by: str, **metadata: int
) -> None:
    clustered_df = df.hint("rebalance", partition_by).sortWithinPartitions(
        partition_by, sort_by
    )
    table.create(df.schema, partition_by=partition_by).overwrite(clustered_df, metadata)
