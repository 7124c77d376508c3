"""Deduplicate staging data and split out rejected rows before a refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from ledgerfold.functions.periods import DEFAULT_DATES, DateRange
from ledgerfold.functions.predicates import ACCEPTED, staging_status
from ledgerfold.operators.rollup import control_totals, filter_valid_transactions
from ledgerfold.plans.defaults import output_table
from ledgerfold.schemas import LOAD_DATE
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import output_folder, run_concurrently, small_tasks


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return the latest row for each transaction, with its occurrence count in ``deliveries``.

    Ties are broken by the remaining columns, descending. Both max and count support map-side
    aggregation, so a heavily duplicated transaction does not skew the shuffle.
    """
    value_columns = [
        name for name in transactions.columns if name not in ("trans_id", LOAD_DATE)
    ]
    latest_record = F.max(struct(LOAD_DATE, *value_columns)).alias("latest")
    return (
        transactions.groupBy("trans_id")
        .agg(latest_record, count("*").alias("deliveries"))
        .select("trans_id", "latest.*", "deliveries")
        .select(*transactions.columns, "deliveries")
    )


def redelivery_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated staging data, keeping the latest delivery of each transaction."""
    deduplicated_table = output_table(spark, output_dir, "card_trans_deduplicated")
    transactions = read_table(spark, data_dir, "card_trans")
    with small_tasks(transactions):
        deduplicated_table.overwrite(deduplicate_transactions(transactions))
    return deduplicated_table.read()


def staging_reject_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    dates: DateRange = DEFAULT_DATES,
) -> DataFrame:
    """Write accepted and rejected rows separately; return totals by load date and ``verdict``."""
    output_dir = output_folder(spark, output_dir)
    transactions = read_table(spark, data_dir, "card_trans")
    classified_df = transactions.withColumn("verdict", staging_status(dates))
    accepted_table = output_table(spark, output_dir, "card_trans_accepted")
    rejected_table = output_table(spark, output_dir, "card_trans_rejected")
    run_concurrently(
        spark,
        lambda: accepted_table.overwrite(
            filter_valid_transactions(transactions, dates)
        ),
        lambda: rejected_table.overwrite(
            classified_df.where(col("verdict") != ACCEPTED)
        ),
    )
    combined_df = (
        accepted_table.read()
        .withColumn("verdict", lit(ACCEPTED))
        .unionByName(rejected_table.read())
    )
    return combined_df.groupBy(LOAD_DATE, "verdict").agg(*control_totals())
