"""Exact aggregates of staging data at grains other than the target table's."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    struct,
    trunc,
)

from ledgerfold.functions.aggregates import sum_counts
from ledgerfold.functions.keys import collision_free_key
from ledgerfold.functions.periods import FULL_REFRESH_DATES
from ledgerfold.operators.frames import union_by_name
from ledgerfold.operators.rollup import (
    additive_metrics,
    control_totals,
    merchant_summaries,
    merge_partials_with_variants,
    build_partial_aggregates,
    valid_transactions_with_party_id,
    filter_valid_transactions,
    with_normalized_party_id,
)
from ledgerfold.schemas import (
    ACCOUNT,
    ATTRIBUTES,
    CATEGORY,
    COUNTRY,
    METRICS,
    PARTY_ID,
    POSTED_DATE,
    TOTAL,
)
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import materialize, small_tasks

# Grain labels for a cube over country and category, indexed by grouping ID.
_GRAINS = ["country_category", "country", "category", "all"]


def collision_free_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate merchants under a key that is unique to each attribute tuple."""
    summaries = merchant_summaries(
        read_table(spark, data_dir, "card_trans"), FULL_REFRESH_DATES
    )
    return summaries.select(
        collision_free_key().alias("safe_party_id"), PARTY_ID, *METRICS
    )


def normalized_party_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate merchants by a key normalized for case, whitespace and accent encoding."""
    valid_df = filter_valid_transactions(read_table(spark, data_dir, "card_trans"))
    partials = with_normalized_party_id(build_partial_aggregates(valid_df, ATTRIBUTES))
    merged_df = merge_partials_with_variants(
        partials, "normal_party_id", struct(*ATTRIBUTES)
    )
    totals = merged_df.selectExpr(
        "normal_party_id", "variant_count AS spelling_count", *METRICS
    )
    with small_tasks(valid_df):
        return materialize(totals)


def hot_party_report(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """Return the ``top`` parties by valid row count, with their share of all valid rows.

    The distinct account count is expensive, so it runs in a second pass for these parties only.
    """
    valid_df = valid_transactions_with_party_id(
        read_table(spark, data_dir, "card_trans")
    )
    counts = valid_df.groupBy(PARTY_ID).agg(count("*").alias("row_count"))
    sort_order = [desc("row_count"), asc(PARTY_ID)]
    top_parties = counts.orderBy(*sort_order).limit(top)
    top_party_metrics = (
        valid_df.join(broadcast(top_parties), PARTY_ID)
        .groupBy(PARTY_ID, "row_count")
        .agg(count_distinct(ACCOUNT).alias("counter_party_cnt"))
    )
    rank_window = Window.orderBy(*sort_order)
    total_row_count = counts.agg(F.sum("row_count")).scalar()
    return top_party_metrics.select(
        PARTY_ID,
        row_number().over(rank_window).alias("party_rank"),
        "row_count",
        "counter_party_cnt",
        (col("row_count") / total_row_count).alias("row_share"),
        (F.sum("row_count").over(rank_window) / total_row_count).alias(
            "cumulative_share"
        ),
    )


def party_month_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's five cumulative metrics at the end of every month with transactions.

    Counting an account in the month of its first posting turns the cumulative distinct count into
    a running sum. The window functions then process only one row per party and month.
    """
    valid_df = valid_transactions_with_party_id(
        read_table(spark, data_dir, "card_trans")
    ).where(isnotnull(POSTED_DATE))
    valid_df = valid_df.withColumn("posted_month", trunc(POSTED_DATE, "month"))
    group_keys = [PARTY_ID, "posted_month"]
    new_accounts = (
        valid_df.where(isnotnull(ACCOUNT))
        .groupBy(PARTY_ID, ACCOUNT)
        .agg(F.min("posted_month").alias("posted_month"))
        .groupBy(*group_keys)
        .agg(count("*").alias("new_counter_parties"))
    )
    monthly_totals = valid_df.groupBy(*group_keys).agg(*additive_metrics())
    monthly_totals = monthly_totals.join(new_accounts, group_keys, "left").fillna(
        {"new_counter_parties": 0}
    )
    cumulative_window = Window.partitionBy(PARTY_ID).orderBy("posted_month")
    return monthly_totals.select(
        *group_keys,
        col("total_tnx_count").alias("month_tnx_count"),
        "new_counter_parties",
        F.sum("new_counter_parties").over(cumulative_window).alias("counter_party_cnt"),
        F.sum("total_usd_amount")
        .over(cumulative_window)
        .cast(TOTAL)
        .alias("total_usd_amount"),
        F.sum("total_tnx_count").over(cumulative_window).alias("total_tnx_count"),
        F.min("first_occur_date").over(cumulative_window).alias("first_occur_date"),
        "last_tnx_date",
    )


def category_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals by country and category, by each alone, and overall.

    Parties and accounts are each deduplicated per country and category before the cube, which
    would otherwise expand every transaction into twelve rows.
    """
    valid_df = valid_transactions_with_party_id(
        read_table(spark, data_dir, "card_trans")
    )
    grain = get(lit(_GRAINS), grouping_id().cast("int")).alias("grain")
    party_cube = (
        valid_df.groupBy(COUNTRY, CATEGORY, PARTY_ID)
        .agg(*control_totals())
        .cube(COUNTRY, CATEGORY)
        .agg(
            grain,
            count_distinct(PARTY_ID).alias("party_cnt"),
            F.sum("row_count").alias("row_count"),
            F.sum("total_usd_amount").alias("total_usd_amount"),
        )
    )
    account_cube = (
        valid_df.select(COUNTRY, CATEGORY, ACCOUNT)
        .distinct()
        .cube(COUNTRY, CATEGORY)
        .agg(grain, count_distinct(ACCOUNT).alias("counter_party_cnt"))
    )
    empty_input_grand_total = spark.range(1, numPartitions=1).selectExpr(
        "'all' AS grain"
    )
    return (
        union_by_name([party_cube, account_cube, empty_input_grand_total])
        .groupBy("grain", COUNTRY, CATEGORY)
        .agg(
            sum_counts("party_cnt").alias("party_cnt"),
            sum_counts("counter_party_cnt").alias("counter_party_cnt"),
            sum_counts("row_count").alias("row_count"),
            F.sum("total_usd_amount").cast(TOTAL).alias("total_usd_amount"),
        )
    )
