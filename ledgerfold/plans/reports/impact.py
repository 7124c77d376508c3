"""Read-only dry runs that measure the data loss of each refresh strategy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    when,
)

from ledgerfold.functions.aggregates import (
    count_distinct_in_range,
    sum_where,
    sum_counts,
)
from ledgerfold.functions.periods import FULL_REFRESH_DATES, WINDOW_ID, WindowPlan
from ledgerfold.operators.merge import (
    anti_join,
    is_unprocessed,
    filter_unprocessed_dates,
    upsert,
)
from ledgerfold.operators.profile import profile_columns
from ledgerfold.operators.reconcile import compare_by_key
from ledgerfold.operators.rollup import (
    control_totals,
    count_accounts,
    merge_partials,
    build_partial_aggregates,
    valid_transactions_with_party_id,
    deduplicate_by_party,
    filter_valid_transactions,
    with_party_id,
)
from ledgerfold.plans.defaults import REPORTING_WEEKS, with_load_date
from ledgerfold.plans.refresh.incremental import incrementally_refreshed
from ledgerfold.schemas import (
    ACCOUNT,
    ATTRIBUTES,
    ENRICHMENT_COLUMNS,
    LOAD_DATE,
    PARTY_ID,
    POSTED_DATE,
    TOTAL,
)
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import materialize, small_tasks


def party_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys shared by multiple attribute tuples and count the rows lost to deduplication."""
    valid_df = filter_valid_transactions(
        read_table(spark, data_dir, "card_trans"), FULL_REFRESH_DATES
    )
    attribute_totals = with_party_id(
        valid_df.groupBy(*ATTRIBUTES).agg(*control_totals())
    )
    dedup_window = Window.partitionBy(PARTY_ID).orderBy(*map(desc, ATTRIBUTES))
    return (
        attribute_totals.withColumn("is_lost", row_number().over(dedup_window) > 1)
        .groupBy(PARTY_ID)
        .agg(
            count("*").alias("tuple_count"),
            F.sum("row_count").alias("total_rows"),
            sum_where("row_count", col("is_lost")).alias("lost_rows"),
            sum_where("total_usd_amount", col("is_lost"))
            .cast(TOTAL)
            .alias("lost_usd_amount"),
        )
        .where("tuple_count > 1")
    )


def batching_loss_report(
    spark: SparkSession, data_dir: str, *, windows: WindowPlan = REPORTING_WEEKS
) -> DataFrame:
    """Measure the per-party errors caused by refreshing in batch windows.

    Overwriting keeps only the latest window's rows, and summing windows double-counts accounts.
    """
    valid_df = valid_transactions_with_party_id(
        read_table(spark, data_dir, "card_trans"), windows.covered
    )
    valid_df = valid_df.withColumn(WINDOW_ID, windows.number_of(POSTED_DATE))
    is_latest = col(WINDOW_ID) == F.max(WINDOW_ID).over(Window.partitionBy(PARTY_ID))
    transaction_totals = (
        valid_df.groupBy(PARTY_ID, WINDOW_ID)
        .agg(*control_totals())
        .withColumn("is_kept", is_latest)
        .groupBy(PARTY_ID)
        .agg(
            count("*").alias("window_count"),
            F.sum("row_count").alias("true_tnx_count"),
            sum_where("row_count", col("is_kept")).alias("kept_tnx_count"),
            sum_where("total_usd_amount", ~col("is_kept"))
            .cast(TOTAL)
            .alias("lost_usd_amount"),
        )
    )
    account_counts = (
        valid_df.groupBy(PARTY_ID, ACCOUNT)
        .agg(
            count_distinct_in_range(windows.numbers, col(WINDOW_ID)).alias(
                "times_counted"
            )
        )
        .groupBy(PARTY_ID)
        .agg(
            count(ACCOUNT).alias("true_counter_party_cnt"),
            sum_counts("times_counted", isnotnull(ACCOUNT)).alias(
                "summed_counter_party_cnt"
            ),
        )
    )
    return transaction_totals.join(account_counts, PARTY_ID)


def enrichment_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per enrichment column, the values lost when a refresh replaces whole rows."""
    valid_df = valid_transactions_with_party_id(
        read_table(spark, data_dir, "card_trans"), FULL_REFRESH_DATES
    )
    replaced_keys = (
        valid_df.select(PARTY_ID).distinct().withColumn("is_replaced", lit(True))
    )
    # Project to non-null flags so the values themselves do not go through the join.
    non_null_flags = read_table(spark, data_dir, "card_merchants").selectExpr(
        PARTY_ID, *(f"{name} IS NOT NULL AS {name}" for name in ENRICHMENT_COLUMNS)
    )
    measures = {
        "filled_before": "count_if({})",
        "wiped": "count_if({} AND is_replaced)",
    }
    counts = profile_columns(
        non_null_flags.join(replaced_keys, PARTY_ID, "left"),
        list(ENRICHMENT_COLUMNS),
        measures,
    )
    return counts.selectExpr(
        "column_name", *measures, "filled_before - wiped AS filled_after"
    )


def legacy_parity_report(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Report the columns that differ between the incremental and full refresh for each party.

    The incremental refresh counts accounts per party, the full refresh per attribute tuple. One
    shuffle of the accounts yields both counts, so each refresh handles a few rows per merchant.
    """
    merchants = read_table(spark, data_dir, "card_merchants")
    is_fresh = is_unprocessed(merchants, LOAD_DATE).alias("is_fresh")
    in_range = FULL_REFRESH_DATES.holds(POSTED_DATE).alias("in_range")
    valid_df = filter_valid_transactions(read_table(spark, data_dir, "card_trans"))
    account_partials = build_partial_aggregates(
        valid_df, [*ATTRIBUTES, is_fresh, in_range], by_party=True
    )
    with small_tasks(valid_df):
        partials = materialize(
            count_accounts(account_partials, [*ATTRIBUTES, "in_range"])
        )

    incremental_df = incrementally_refreshed(
        merchants, partials, run_date, "party_accounts"
    )
    merged_df = merge_partials(partials.where("in_range"), ATTRIBUTES, "group_accounts")
    summaries = with_party_id(merged_df)
    full_df = upsert(
        merchants,
        materialize(with_load_date(deduplicate_by_party(summaries), run_date)),
        [PARTY_ID],
    )
    status = (
        when(~col("in_right"), "legacy_only")
        .when(~col("in_left"), "full_only")
        .when(col("differing_columns") == "", "same")
        .otherwise("differs")
    )
    comparison_df = compare_by_key(
        incremental_df, full_df, [PARTY_ID], ignore=[LOAD_DATE]
    )
    return comparison_df.select(PARTY_ID, status.alias("status"), "differing_columns")


def unprocessed_load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which load dates are pending for the incremental job, with counts of missed parties.

    A new party counts in ``stranded_parties`` if all its load dates are considered processed.
    """
    merchants = read_table(spark, data_dir, "card_merchants")
    valid_df = valid_transactions_with_party_id(
        read_table(spark, data_dir, "card_trans")
    )
    daily_counts = materialize(
        valid_df.groupBy(LOAD_DATE).agg(count("*").alias("valid_rows"))
    )
    pending_dates = filter_unprocessed_dates(
        daily_counts.select(LOAD_DATE), merchants, LOAD_DATE
    )
    pending_dates = pending_dates.withColumn("is_pending", lit(True))
    # Dates have low cardinality, so the sets stay small. Collecting them shuffles the long party
    # key once rather than once per date.
    party_load_dates = valid_df.groupBy(PARTY_ID).agg(
        collect_set(LOAD_DATE).alias("load_dates")
    )
    new_party_counts = (
        anti_join(party_load_dates, merchants, [PARTY_ID])
        .select(PARTY_ID, explode("load_dates").alias(LOAD_DATE))
        .join(pending_dates, LOAD_DATE, "left")
        .withColumn(
            "is_stranded", count("is_pending").over(Window.partitionBy(PARTY_ID)) == 0
        )
        .groupBy(LOAD_DATE)
        .agg(
            count("*").alias("new_parties"),
            count_if("is_stranded").alias("stranded_parties"),
        )
    )
    return (
        pending_dates.join(daily_counts, LOAD_DATE, "right")
        .join(new_party_counts, LOAD_DATE, "left")
        .fillna({"is_pending": False, "new_parties": 0, "stranded_parties": 0})
    )
