"""Forecast posted transaction volumes to size upcoming windows and slices."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    lit,
    sequence,
    struct,
    try_divide,
    weekday,
    zip_with,
)

from ledgerfold.functions.aggregates import sum_counts
from ledgerfold.functions.periods import DateRange, date_literal
from ledgerfold.operators.rollup import filter_valid_transactions
from ledgerfold.schemas import CATEGORY, POSTED_DATE
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import materialize

TRAINING_DATES = DateRange(date(2025, 12, 1), date(2026, 12, 1))

# Exponential decay factor per week, used to estimate each category's level.
_WEEKLY_DECAY = 0.85
# Number of recent weeks compared with the preceding period of equal length to estimate growth.
_GROWTH_WEEKS = 13
# Prior weight, in rows, for smoothing a category's day-of-week seasonality toward the overall one.
_SEASONALITY_PRIOR_ROWS = 2_000


def posting_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    training: DateRange = TRAINING_DATES,
    days: int = 28,
) -> DataFrame:
    """Forecast daily valid row counts per category for the ``days`` after ``training``.

    The forecast multiplies the category's recent weekly level by the overall growth trend and the
    weekday's share of weekly volume. ``baseline_rows`` is the unweighted daily mean for comparison.
    """
    horizon = DateRange(training.end, training.end + timedelta(days=days))
    transactions = read_table(spark, data_dir, "card_trans")
    daily_counts = materialize(
        filter_valid_transactions(transactions, DateRange(training.start, horizon.end))
        .groupBy(CATEGORY, col(POSTED_DATE).alias("posted_day"))
        .agg(count("*").alias("actual_rows"))
    )
    model = _fit(daily_counts.where(training.holds("posted_day")), training)

    forecast_dates = sequence(
        date_literal(horizon.start), date_sub(date_literal(horizon.end), 1)
    )
    weeks_ahead = datediff("posted_day", date_literal(training.end)) / 7 + col(
        "level_age"
    )
    weekday_share = get("weekday_shares", weekday("posted_day"))
    predicted = (
        col("weekly_level") * F.pow("weekly_growth", weeks_ahead) * weekday_share
    )
    return (
        model.withColumn("posted_day", explode(forecast_dates))
        .join(daily_counts, [CATEGORY, "posted_day"], "left")
        .select(
            CATEGORY,
            "posted_day",
            F.round(predicted, 6).alias("predicted_rows"),
            coalesce("actual_rows", lit(0)).alias("actual_rows"),
            (col("training_rows") / training.days).alias("baseline_rows"),
        )
    )


def _fit(daily_counts: DataFrame, training: DateRange) -> DataFrame:
    """Fit one row of parameters per category. All use sums, so missing days need no zero-fill."""
    ages_in_weeks = [day // 7 for day in range(training.days)]
    effective_weeks = sum(_WEEKLY_DECAY**age for age in ages_in_weeks) / 7
    level_age = (
        sum((age + 0.5) * _WEEKLY_DECAY**age for age in ages_in_weeks)
        / 7
        / effective_weeks
    )

    weeks_ago = floor((datediff(date_literal(training.end), "posted_day") - 1) / 7)
    # Cast to decimal so the sum is deterministic regardless of row order.
    weighted_rows = (col("actual_rows") * F.pow(lit(_WEEKLY_DECAY), weeks_ago)).cast(
        "decimal(28,9)"
    )
    weekday_counts = array(
        *(sum_counts("actual_rows", weekday("posted_day") == n) for n in range(7))
    )
    overall_stats = daily_counts.agg(
        struct(
            weekday_counts.alias("by_weekday"),
            F.sum("actual_rows").alias("rows"),
            _weekly_growth(weeks_ago, min(_GROWTH_WEEKS, training.days // 14)).alias(
                "growth"
            ),
        )
    )
    category_stats = daily_counts.groupBy(CATEGORY).agg(
        F.sum("actual_rows").alias("training_rows"),
        (F.sum(weighted_rows) / effective_weeks).alias("weekly_level"),
        weekday_counts.alias("by_weekday"),
    )

    def smooth_weekday_share(category_rows: Column, overall_rows: Column) -> Column:
        prior_rows = _SEASONALITY_PRIOR_ROWS * (overall_rows / col("overall.rows"))
        return (category_rows + prior_rows) / (
            col("training_rows") + _SEASONALITY_PRIOR_ROWS
        )

    return category_stats.withColumn("overall", overall_stats.scalar()).select(
        CATEGORY,
        "training_rows",
        "weekly_level",
        lit(level_age).alias("level_age"),
        col("overall.growth").alias("weekly_growth"),
        zip_with("by_weekday", "overall.by_weekday", smooth_weekday_share).alias(
            "weekday_shares"
        ),
    )


def _weekly_growth(weeks_ago: Column, weeks: int) -> Column:
    """Return the weekly growth factor between the last two ``weeks``-week periods; 1 if unknown."""
    if weeks == 0:
        return lit(1.0)
    recent_count = sum_counts("actual_rows", weeks_ago < weeks)
    previous_count = sum_counts("actual_rows", weeks_ago.between(weeks, 2 * weeks - 1))
    return coalesce(
        F.pow(try_divide(recent_count, previous_count), 1 / weeks), lit(1.0)
    )
