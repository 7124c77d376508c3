"""Reconcile the target against staging, and profile staging for data quality issues."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    equal_null,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from ledgerfold.functions.keys import party_key
from ledgerfold.functions.periods import DateRange
from ledgerfold.functions.predicates import is_valid
from ledgerfold.operators.profile import profile_columns, text_profile
from ledgerfold.operators.reconcile import validate_totals
from ledgerfold.operators.rollup import (
    control_totals,
    valid_transactions_with_party_id,
    aggregate_metrics,
    filter_valid_transactions,
)
from ledgerfold.schemas import LOAD_DATE, PARTY_ID, POSTED_DATE
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import read_table

# Metrics reconciled per party, mapped to their column suffixes in the report.
_RECONCILED_METRICS = {
    "counter_party_cnt": "counter_party_cnt",
    "total_usd_amount": "usd_amount",
    "total_tnx_count": "tnx_count",
}


def _read_target_to_validate(
    spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    """Read the stored table at ``target`` (e.g. refresh output), or ``card_merchants`` if None."""
    if target is None:
        return read_table(spark, data_dir, "card_merchants")
    return StoredTable.open(spark, target).read()


def post_run_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Validate the target's row count and totals against the values expected from staging.

    Uses all of staging, unless ``start`` or ``end`` limits it to the refresh's posted date range.
    """
    transactions = read_table(spark, data_dir, "card_trans")
    if start or end:
        dates = DateRange(start or date.min, end or date.max)
        transactions = transactions.where(dates.holds(POSTED_DATE))
    return validate_totals(
        transactions, _read_target_to_validate(spark, data_dir, target)
    )


def party_reconcile(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Reconcile target metrics against staging per party to diagnose a failed validation.

    The status is ``missing`` (staging only), ``orphan`` (target only), ``match`` or ``differs``.
    """
    expected_df = aggregate_metrics(
        valid_transactions_with_party_id(read_table(spark, data_dir, "card_trans")),
        [PARTY_ID],
    )
    merchants = _read_target_to_validate(spark, data_dir, target)
    metrics = struct(*_RECONCILED_METRICS)
    joined_df = expected_df.select(PARTY_ID, metrics.alias("expected")).join(
        merchants.select(PARTY_ID, metrics.alias("tgt")), PARTY_ID, "full"
    )
    status = (
        when(isnull("tgt"), "missing")
        .when(isnull("expected"), "orphan")
        .when(equal_null("expected", "tgt"), "match")
        .otherwise("differs")
    )
    metric_columns = [
        col(f"{side}.{metric}").alias(f"{side}_{suffix}")
        for side in ("expected", "tgt")
        for metric, suffix in _RECONCILED_METRICS.items()
    ]
    return joined_df.select(PARTY_ID, status.alias("status"), *metric_columns)


def target_integrity_report(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Count the target rows that fail each integrity check (``fault``), with an example party.

    Only the target is read, so this is cheap enough to run after every load.
    """
    violation_conditions = {
        "outdated_key": col(PARTY_ID) != party_key(),
        "invalid_merchant": ~is_valid(),
        "missing_count": isnull("counter_party_cnt") | isnull("total_tnx_count"),
        "missing_date": isnull("first_occur_date") | isnull("last_tnx_date"),
        "impossible_count": expr("counter_party_cnt < 0 OR total_tnx_count < 1"),
        "more_accounts_than_transactions": expr("counter_party_cnt > total_tnx_count"),
        "dates_reversed": expr("first_occur_date > last_tnx_date"),
        "posted_after_load": col("last_tnx_date") > col(LOAD_DATE),
    }
    violations = _read_target_to_validate(spark, data_dir, target).select(
        *(
            when(condition, col(PARTY_ID)).alias(name)
            for name, condition in violation_conditions.items()
        )
    )
    measures = {"party_count": "count({})", "example_party_id": "min({})"}
    violation_summary = profile_columns(
        violations, list(violation_conditions), measures
    )
    return violation_summary.selectExpr("column_name AS fault", *measures)


def load_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid rows by posting-to-load lag in days, to show when a batch window is complete.

    ``share_loaded`` is the cumulative share of rows loaded within that lag. Rows with a null
    posted date are excluded.
    """
    valid_df = filter_valid_transactions(
        read_table(spark, data_dir, "card_trans")
    ).where(isnotnull(POSTED_DATE))
    lag_totals = valid_df.groupBy(
        datediff(LOAD_DATE, POSTED_DATE).alias("lag_days")
    ).agg(*control_totals())
    # Lag in days has low cardinality, so these unpartitioned windows stay small.
    running_count = F.sum("row_count").over(Window.orderBy("lag_days"))
    return lag_totals.withColumn(
        "share_loaded", running_count / F.sum("row_count").over(Window.partitionBy())
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staging text columns for values that cause key mismatches or break delimited loads."""
    return text_profile(read_table(spark, data_dir, "card_trans"))
