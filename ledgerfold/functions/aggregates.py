"""Aggregates that support partial (map-side) aggregation before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    when,
)


def sum_where(values: Column | str, condition: Column) -> Column:
    """Sum ``values`` over rows matching ``condition``; null if none match."""
    return F.sum(when(condition, col(values) if isinstance(values, str) else values))


def sum_counts(counts: Column | str, where: Column | None = None) -> Column:
    """Sum ``counts`` over rows matching the optional ``where`` filter; 0 if none match."""
    return coalesce(
        F.sum(counts) if where is None else sum_where(counts, where), lit(0)
    )


def count_distinct_in_range(value_range: range, column: Column) -> Column:
    """Count the distinct values of ``column`` within a small range of consecutive integers.

    Values are tracked in 64-bit masks, so unlike ``count_distinct`` this adds no shuffle.
    """

    def count_chunk(chunk_start: int) -> Column:
        bit = call_function("shiftleft", lit(1).cast("bigint"), column - chunk_start)
        in_chunk = column.between(chunk_start, min(chunk_start + 63, value_range[-1]))
        return bit_count(bit_or(when(in_chunk, bit).otherwise(0)))

    return sum(map(count_chunk, value_range[::64]), lit(0))
