"""Date slice planning.

The planners take ``daily_counts``, a DataFrame of ``day`` and ``row_count``. It has at most one row
per calendar day regardless of the source table's size, so unpartitioned windows are safe here.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    datediff,
    element_at,
    explode,
    expr,
    inline,
    lead,
    least,
    lit,
    log2,
    sequence,
    shiftright,
    struct,
    when,
)

from ledgerfold.functions.aggregates import sum_counts
from ledgerfold.functions.periods import date_literal
from ledgerfold.functions.slices import SLICE_ID, CutSlices, DateSlices


def build_slice_table(spark: SparkSession, slices: DateSlices) -> DataFrame:
    """Return one row per slice with its ``slice_id``, ``slice_start`` and ``slice_end``."""
    plan = slices.plan
    slice_id = col("id").cast("int")
    start = date_add(date_literal(plan.dates.start), slice_id * plan.days)
    end = least(date_add(start, plan.days), date_literal(plan.dates.end))
    ids_df = spark.range(len(plan.numbers), numPartitions=1)
    return ids_df.select(slice_id, start, end).toDF(
        SLICE_ID, "slice_start", "slice_end"
    )


def compute_balanced_slices(daily_counts: DataFrame, num_slices: int) -> DataFrame:
    """Return up to ``num_slices`` contiguous slices of whole days with roughly equal row counts."""
    cumulative = daily_counts.withColumns(
        {
            "rows_before": F.sum("row_count").over(Window.orderBy("day"))
            - col("row_count"),
            "all_rows": F.sum("row_count").over(Window.partitionBy()),
        }
    )
    slices = cumulative.groupBy(
        expr(f"int(rows_before * {num_slices} div all_rows)").alias(SLICE_ID)
    ).agg(
        F.min("day").alias("slice_start"),
        F.max("day").alias("last_day"),
        F.sum("row_count").alias("row_count"),
    )
    next_start = lead("slice_start").over(Window.orderBy(SLICE_ID))
    end = coalesce(next_start, date_add("last_day", 1))
    return slices.select(SLICE_ID, "slice_start", end.alias("slice_end"), "row_count")


def compute_balanced_cuts(
    daily_counts: DataFrame, column: str, num_slices: int
) -> CutSlices:
    """Return ``compute_balanced_slices`` as cut points on ``column``, so every row is covered."""
    starts = (
        compute_balanced_slices(daily_counts, num_slices)
        .agg(collect_list("slice_start"))
        .first()[0]
    )
    return CutSlices(column, sorted(starts)[1:])


def bisect_date_range(daily_counts: DataFrame, target_slices: int) -> DataFrame:
    """Bisect the range until each slice is one day or has at most 1/``target_slices`` of the rows.

    A slice's midpoint depends only on its bounds. Each day can therefore enumerate all the slices
    that might contain it, and a single aggregation counts the rows at every depth without iterating.
    """
    global_window = Window.partitionBy()
    full_range = _slice_struct(
        F.min("day").over(global_window),
        date_add(F.max("day").over(global_window), 1),
        lit(0),
    )
    candidates = (
        daily_counts.withColumns(
            {"whole": full_range, "all_rows": F.sum("row_count").over(global_window)}
        )
        .withColumn("slice", explode(_enclosing_slices(col("day"), col("whole"))))
        .groupBy("slice", "all_rows")
        .agg(
            sum_counts("row_count").alias("row_count"),
            sum_counts("row_count", col("day") < _slice_midpoint(col("slice"))).alias(
                "first_half_rows"
            ),
        )
    )
    current = col("slice")
    slice_rows = col("row_count")
    left_rows = col("first_half_rows")
    left, right = _bisect_slice(current)
    is_oversized = (_slice_length(current) > 1) & (
        slice_rows * target_slices > col("all_rows")
    )

    def with_row_count(date_slice: Column, row_count: Column) -> Column:
        return struct(date_slice.alias("slice"), row_count.alias("row_count"))

    # Every ancestor of an oversized slice is also oversized, so the leaves are the non-oversized
    # halves of oversized slices, or the full range if it needs no split.
    halves = array(
        with_row_count(left, left_rows), with_row_count(right, slice_rows - left_rows)
    )
    slices = when(is_oversized, halves).when(
        current["depth"] == 0, array(with_row_count(current, slice_rows))
    )
    leaf_slices = candidates.select("all_rows", inline(slices)).where(~is_oversized)
    return leaf_slices.select("slice.*", "row_count")


def _enclosing_slices(day: Column, full_range: Column) -> Column:
    """Return the slices on the bisection path from ``full_range`` down to ``day`` itself."""

    def descend(path: Column, _: Column) -> Column:
        current = element_at(path, -1)
        left, right = _bisect_slice(current)
        child = when(day < _slice_midpoint(current), left).otherwise(right)
        return when(_slice_length(current) > 1, concat(path, array(child))).otherwise(
            path
        )

    steps = sequence(lit(0), ceil(log2(_slice_length(full_range))).cast("int"))
    path = array(full_range).cast(
        "array<struct<slice_start: date, slice_end: date, depth: int>>"
    )
    return aggregate(steps, path, descend)


def _slice_struct(start: Column, end: Column, depth: Column) -> Column:
    return struct(
        start.alias("slice_start"), end.alias("slice_end"), depth.alias("depth")
    )


def _slice_length(date_slice: Column) -> Column:
    return datediff(date_slice["slice_end"], date_slice["slice_start"])


def _slice_midpoint(date_slice: Column) -> Column:
    return date_add(date_slice["slice_start"], shiftright(_slice_length(date_slice), 1))


def _bisect_slice(parent: Column) -> tuple[Column, Column]:
    midpoint = _slice_midpoint(parent)
    depth = parent["depth"] + 1
    return _slice_struct(parent["slice_start"], midpoint, depth), _slice_struct(
        midpoint, parent["slice_end"], depth
    )
