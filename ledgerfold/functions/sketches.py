"""Mergeable HyperLogLog sketches for approximate distinct counts."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

# 2**14 registers give a standard error of 0.8% in at most 16 KB. Up to about 1,500 values, a sketch
# is sparse and nearly exact, so the many low-cardinality parties stay cheap.
LOG_REGISTERS = 14


def distinct_sketch(*columns: str) -> Column:
    """Aggregate tuples of ``columns`` into a sketch, skipping tuples that contain a null.

    Values are hashed first because a sketch over strings would skip the empty string.
    """
    all_non_null = reduce(operator.and_, map(isnotnull, columns))
    return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), LOG_REGISTERS)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate a sketch's distinct count; 0 if and only if the sketch is empty."""
    return hll_sketch_estimate(sketch)


def merged_estimate(sketches: Column | str) -> Column:
    """Merge sketches across rows and estimate the distinct count of their union."""
    return distinct_estimate(hll_union_agg(sketches))
