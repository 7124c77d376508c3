"""Detect which days or windows of a table have changed since a job last processed them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, shiftright, xxhash64

from ledgerfold.functions.identifiers import quoted


def checksums_by(df: DataFrame, day: Column) -> dict[str, str]:
    """Compute an order-independent checksum of the rows for each day number in ``day``.

    The collected result is bounded by the number of days. It is sorted by day and can be stored as
    table metadata.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    columns = [col(quoted(name)) for name in df.columns]
    row_hash = xxhash64(*columns, *map(isnull, columns))
    checksums_df = df.groupBy(day).agg(F.count("*"), F.sum(shiftright(row_hash, 32)))
    return {
        str(key): f"{count}:{total}"
        for key, count, total in sorted(checksums_df.collect())
    }


def changed_groups(
    previous: Mapping[str, str], current: Mapping[str, str]
) -> list[int]:
    """Return the sorted day numbers whose checksum was added, removed or changed."""
    return sorted({int(key) for key, _ in previous.items() ^ current.items()})
