"""Sketch-based approximate reports that trade a small error for lower cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from ledgerfold.functions.aggregates import sum_counts
from ledgerfold.functions.periods import FULL_REFRESH_DATES, WINDOW_ID, WindowPlan
from ledgerfold.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merged_estimate,
)
from ledgerfold.operators.rollup import (
    additive_metrics,
    control_totals,
    valid_transactions_with_party_id,
)
from ledgerfold.operators.sketches import (
    estimate_frequent_values,
    group_for_partial_merge,
    estimate_quantile_cuts,
)
from ledgerfold.plans.defaults import REPORTING_WEEKS, SLICE_COUNT, output_table
from ledgerfold.schemas import ACCOUNT, PARTY_ID, POSTED_DATE, TOTAL
from ledgerfold.sources.tables import read_table


def approx_counterparty_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by party in a single shuffle. Only the distinct account count is approximate."""
    rows = valid_transactions_with_party_id(
        read_table(spark, data_dir, "card_trans"), FULL_REFRESH_DATES
    )
    approx_account_count = distinct_estimate(distinct_sketch(ACCOUNT)).alias(
        "counter_party_est"
    )
    return rows.groupBy(PARTY_ID).agg(approx_account_count, *additive_metrics())


def build_window_sketches(transactions: DataFrame, windows: WindowPlan) -> DataFrame:
    """Return the row count and a bounded-size account sketch for each party and window."""
    return (
        valid_transactions_with_party_id(transactions, windows.covered)
        .groupBy(PARTY_ID, windows.number_of(POSTED_DATE).alias(WINDOW_ID))
        .agg(
            F.count("*").alias("total_tnx_count"),
            distinct_sketch(ACCOUNT).alias("accounts"),
        )
    )


def merge_last_windows(
    sketches: DataFrame, window_count: int, spans: Sequence[int]
) -> DataFrame:
    """Compute party totals over the last N windows for each N in ``spans``, using only sketches."""
    return (
        sketches.withColumn("span_windows", explode(lit(list(spans))))
        .where(col(WINDOW_ID) + col("span_windows") >= window_count)
        .groupBy(PARTY_ID, "span_windows")
        .agg(
            F.sum("total_tnx_count").alias("total_tnx_count"),
            merged_estimate("accounts").alias("counter_party_est"),
        )
    )


def approx_window_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    windows: WindowPlan = REPORTING_WEEKS,
    spans: Sequence[int] = (4, 13, 53),
) -> DataFrame:
    """Write weekly party sketches and merge them to estimate distinct accounts in trailing weeks."""
    sketch_table = output_table(spark, output_dir, "weekly_sketches")
    sketch_table.overwrite(
        build_window_sketches(read_table(spark, data_dir, "card_trans"), windows)
    )
    return merge_last_windows(sketch_table.read(), windows.numbers.stop, spans)


def approx_slice_bounds(
    spark: SparkSession, data_dir: str, *, count: int = SLICE_COUNT
) -> DataFrame:
    """Estimate the ID boundaries that split staging into ``count`` equal slices, without sorting."""
    return estimate_quantile_cuts(
        read_table(spark, data_dir, "card_trans"), "trans_id", count
    )


def approx_hot_parties(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Detect the parties with at least ``share`` of the valid rows, without shuffling the keys."""
    rows = valid_transactions_with_party_id(read_table(spark, data_dir, "card_trans"))
    return estimate_frequent_values(rows, PARTY_ID, share)


def approx_staging_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct parties, accounts and party-account pairs in staging before a run."""
    sketches = group_for_partial_merge(
        valid_transactions_with_party_id(read_table(spark, data_dir, "card_trans"))
    ).agg(
        *control_totals(),
        distinct_sketch(PARTY_ID).alias("parties"),
        distinct_sketch(ACCOUNT).alias("accounts"),
        distinct_sketch(PARTY_ID, ACCOUNT).alias("pairs"),
    )
    return sketches.agg(
        sum_counts("row_count").alias("expected_total_tnx"),
        F.sum("total_usd_amount").cast(TOTAL).alias("expected_total_usd"),
        merged_estimate("parties").alias("party_est"),
        merged_estimate("accounts").alias("account_est"),
        merged_estimate("pairs").alias("pair_est"),
    )
