"""Preview what the catalogue jobs would read and identify those that need a restart.

The staging table is scanned once and aggregated to daily counts, so the cost of reading it does not
grow with the number of jobs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    date_add,
    datediff,
    expr,
    isnull,
    least,
    to_date,
    trim,
    when,
)

from ledgerfold.functions.aggregates import sum_counts
from ledgerfold.functions.periods import WINDOW_ID, WINDOW_START, parse_iso_date
from ledgerfold.functions.text import null_if_empty
from ledgerfold.operators.ranges import join_days_to_ranges
from ledgerfold.operators.rollup import count_rows_per_day, filter_valid_transactions
from ledgerfold.plans.catalogue.specs import read_job_specs
from ledgerfold.schemas import LOAD_DATE, POSTED_DATE, USD_AMOUNT
from ledgerfold.sources.audit import SUCCESS
from ledgerfold.sources.tables import read_table

_NUMERIC_COLUMNS = ["trans_id", USD_AMOUNT]
_DATE_COLUMNS = [POSTED_DATE, LOAD_DATE]


def job_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each batched job's windows, counting valid rows and those past the job's end date."""
    required_windows = ceil(
        datediff("end_date", "start_date") / col("window_days")
    ).cast("int")
    max_windows = when(col("max_batches") > 0, col("max_batches"))
    jobs = (
        read_job_specs(spark, data_dir)
        .where("batch_enabled AND start_date < end_date")
        .withColumn("window_count", least(required_windows, max_windows))
        .withColumn("covered_end", _window_boundary(col("window_count")))
    )
    windows = jobs.withColumn(
        WINDOW_ID, expr("explode(sequence(0, window_count - 1))")
    ).select(
        "job_name",
        WINDOW_ID,
        _window_boundary(col(WINDOW_ID)).alias(WINDOW_START),
        _window_boundary(col(WINDOW_ID) + 1).alias("win_end"),
    )

    daily_counts = count_rows_per_day(
        filter_valid_transactions(read_table(spark, data_dir, "card_trans"))
    )
    window_id = expr("int(datediff(day, start_date) div window_days)").alias(WINDOW_ID)
    window_counts = (
        join_days_to_ranges(daily_counts, "day", jobs, "start_date", "covered_end")
        .groupBy("job_name", window_id)
        .agg(
            sum_counts("row_count").alias("valid_rows"),
            sum_counts("row_count", expr("day >= end_date")).alias("rows_past_end"),
        )
    )
    return windows.join(window_counts, ["job_name", WINDOW_ID], "left").fillna(0)


def _window_boundary(window_id: Column) -> Column:
    return date_add("start_date", window_id * col("window_days"))


def resolve_slice_modes(specs: DataFrame) -> DataFrame:
    """Return each job's ``slice_mode``, plus the slice column and bounds for date-sliced jobs."""
    column, lower, upper = (
        null_if_empty(trim(f"partition_{suffix}"))
        for suffix in ("column", "lower", "upper")
    )
    is_configured = column.isNotNull() & lower.isNotNull() & upper.isNotNull()
    integer_pattern = r"\A-?[0-9]+\z"
    has_integer_bounds = lower.rlike(integer_pattern) & upper.rlike(integer_pattern)
    has_date_bounds = (
        parse_iso_date(lower).isNotNull() & parse_iso_date(upper).isNotNull()
    )
    inferred_mode = (
        when(has_integer_bounds & column.isin(_NUMERIC_COLUMNS), "numeric")
        .when(has_date_bounds & column.isin(_DATE_COLUMNS), "date")
        .otherwise("invalid")
    )
    mode = when(is_configured & (col("partition_num") >= 2), inferred_mode).otherwise(
        "off"
    )
    return specs.select(
        "job_name",
        mode.alias("slice_mode"),
        column.alias("slice_column"),
        parse_iso_date(lower).alias("lower"),
        parse_iso_date(upper).alias("upper"),
    )


def job_slice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's slice mode and how many staging rows its read would silently drop.

    Only date slicing drops rows: those with a null date and those outside the bounds.
    """
    daily_counts = (
        read_table(spark, data_dir, "card_trans")
        .unpivot([], _DATE_COLUMNS, "counted_by", "day")
        .groupBy("counted_by", "day")
        .count()
    )
    is_date_sliced = col("slice_mode") == "date"
    # A full-scan job can use either date column, since each one's counts sum to the table total.
    jobs = resolve_slice_modes(read_job_specs(spark, data_dir)).withColumn(
        "counted_by", when(is_date_sliced, col("slice_column")).otherwise(LOAD_DATE)
    )
    category = (
        when(~is_date_sliced, "rows_read")
        .when(isnull("day"), "lost_null")
        .when(expr("day < lower"), "lost_below")
        .when(expr("day < upper"), "rows_read")
        .otherwise("lost_above")
    )
    agg_exprs = [
        when(
            col("slice_mode") != "invalid", sum_counts("count", category == name)
        ).alias(name)
        for name in ("rows_read", "lost_null", "lost_below", "lost_above")
    ]
    return (
        jobs.join(daily_counts, "counted_by", "left")
        .groupBy("job_name", "slice_mode")
        .agg(*agg_exprs)
    )


def failed_job_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag jobs that need a restart and count the valid rows loaded since each last succeeded."""
    audit = read_table(spark, data_dir, "job_audit")
    succeeded = col("run_status") == SUCCESS
    last_successes = (
        audit.where(succeeded)
        .groupBy("job_name")
        .agg(F.max("initial_ts").alias("success"))
    )
    jobs = (
        read_job_specs(spark, data_dir)
        .join(last_successes, "job_name", "left")
        .withColumn("last_success_date", to_date("success"))
    )
    failures = (
        audit.where(~succeeded)
        .join(last_successes, "job_name", "left")
        .where("success IS NULL OR initial_ts > success")
        .groupBy("job_name")
        .agg(count_distinct("initial_ts").alias("failures_since"))
    )
    daily_counts = (
        filter_valid_transactions(read_table(spark, data_dir, "card_trans"))
        .groupBy(*_DATE_COLUMNS)
        .count()
    )
    backlog = (
        join_days_to_ranges(daily_counts, POSTED_DATE, jobs, "start_date", "end_date")
        .where(f"success IS NULL OR {LOAD_DATE} >= last_success_date")
        .groupBy("job_name")
        .agg(F.sum("count").alias("backlog_rows"))
    )
    return (
        jobs.select("job_name", "last_success_date")
        .join(failures, "job_name", "left")
        .join(backlog, "job_name", "left")
        .fillna(0)
        .withColumn(
            "needs_restart", expr("last_success_date IS NULL OR failures_since > 0")
        )
    )
