"""Approximate table statistics computed by merging per-partition sketches."""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    spark_partition_id,
)

from ledgerfold.functions.identifiers import quoted

MERGE_GROUPS = 512

# A KLL sketch of this size has a rank error of about 0.02%.
_QUANTILE_SKETCH_SIZE = 16384


def group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group rows by Spark partition ID into a fixed number of groups.

    A global aggregate would send every input partition's sketch to a single final task.
    Pre-aggregating these groups limits that task to at most ``MERGE_GROUPS`` sketches.
    """
    merge_group = spark_partition_id() % MERGE_GROUPS
    return df.withColumn("merge_group", merge_group).groupBy("merge_group")


def estimate_quantile_cuts(df: DataFrame, column: str, num_buckets: int) -> DataFrame:
    """Estimate the quantiles that split a bigint column into ``num_buckets`` equal-count buckets.

    Returns ``cut_no`` and ``cut_value``. The sketch stores integers, so there is no precision loss
    and even the largest cut point is a value present in the data.
    """
    ranks = lit([i / num_buckets for i in range(1, num_buckets)]).cast("array<double>")
    return (
        group_for_partial_merge(df.where(isnotnull(column)))
        .agg(kll_sketch_agg_bigint(column, _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .agg(
            kll_merge_agg_bigint("sketch").alias("sketch"), count("*").alias("sketches")
        )
        .where("sketches > 0")
        .select(posexplode(kll_sketch_get_quantile_bigint("sketch", ranks)))
        .selectExpr("pos + 1 AS cut_no", "col AS cut_value")
    )


def estimate_frequent_values(
    df: DataFrame, column: str, min_support: float
) -> DataFrame:
    """Return ``column`` values found in at least ``min_support`` of rows, with ``row_count_est``.

    ``min_support`` is a fraction, and values above 75% of it may also be returned. The sketch never
    overestimates, and is sized to underestimate by less than an eighth of ``min_support``.
    """
    max_items_tracked = math.ceil(24 / min_support)
    top_k = math.ceil(2 / min_support)
    sketches = group_for_partial_merge(df).agg(
        expr(f"approx_top_k_accumulate({quoted(column)}, {max_items_tracked})").alias(
            "sketch"
        ),
        count("*").alias("row_count"),
    )
    # Group by a constant so that empty input yields no rows; a global merge would fail on it.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("row_count").alias("row_count"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "row_count"
        )
        .where(col("count") >= col("row_count") * min_support * 0.75)
        .select(col("item").alias(column), col("count").alias("row_count_est"))
    )
