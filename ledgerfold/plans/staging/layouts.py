"""Write staging data in layouts optimized for reads by date or by party."""

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.operators.rollup import control_totals
from ledgerfold.plans.defaults import output_table
from ledgerfold.schemas import ACCOUNT, LOAD_DATE, PARTY_ID, POSTED_DATE, USD_AMOUNT
from ledgerfold.sources.layouts import (
    POSTED_MONTH,
    read_parties,
    write_by_month,
    write_by_party,
)
from ledgerfold.sources.tables import read_table


def date_layout_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write staging partitioned by posted month; return daily totals with their partition month."""
    table = output_table(spark, output_dir, "card_trans_by_month")
    write_by_month(table, read_table(spark, data_dir, "card_trans"))
    return table.read().groupBy(POSTED_DATE, POSTED_MONTH).agg(*control_totals())


def party_layout_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = 0
) -> DataFrame:
    """Write keyed staging bucketed by party; return transactions for parties in ``merchant_loads``.

    ``buckets`` defaults to the cluster's default parallelism, with a minimum of eight.
    """
    table = output_table(spark, output_dir, "card_trans_by_party")
    buckets = buckets or max(spark.sparkContext.defaultParallelism, 8)
    write_by_party(table, read_table(spark, data_dir, "card_trans_keyed"), buckets)
    matched_df = read_parties(table, read_table(spark, data_dir, "merchant_loads"))
    return matched_df.select(
        PARTY_ID, "trans_id", ACCOUNT, USD_AMOUNT, POSTED_DATE, LOAD_DATE
    )
