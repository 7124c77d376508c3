"""Load precomputed summary rows into the merchant table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from ledgerfold.operators.merge import greatest_per_key
from ledgerfold.operators.records import (
    accepted_records,
    parse_records,
    rejected_records,
)
from ledgerfold.plans.defaults import merchant_target, output_table
from ledgerfold.schemas import PARTY_ID, SUMMARY_SCHEMA
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import materialize, output_folder, run_concurrently


def upsert_latest_and_quarantine(
    target: StoredTable,
    accepted: DataFrame,
    quarantine: StoredTable,
    rejected: DataFrame,
    arrival: str,
) -> None:
    """Upsert the latest accepted row for each party and quarantine the rejected rows.

    The ``arrival`` column uniquely identifies and orders the rows, making the load idempotent.
    """
    latest = greatest_per_key(accepted, [PARTY_ID], [arrival]).drop(arrival)
    run_concurrently(
        target.spark,
        lambda: target.upsert(latest, [PARTY_ID]),
        lambda: quarantine.upsert(rejected, [arrival]),
    )


def replace_upsert_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``merchant_loads`` by column name; each key's latest record replaces the whole row."""
    output_dir = output_folder(spark, output_dir)
    loads = read_table(spark, data_dir, "merchant_loads")
    target = merchant_target(spark, data_dir, output_dir)
    upsert_latest_and_quarantine(
        target,
        loads.where(isnotnull(PARTY_ID)),
        output_table(spark, output_dir, "rejected_loads"),
        loads.where(isnull(PARTY_ID)),
        arrival="load_seq",
    )
    return target.read()


def delimited_replace_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse ``merchant_lines`` and upsert by key; invalid records are quarantined with a reason."""
    output_dir = output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "merchant_lines")
    parsed = materialize(parse_records(lines, SUMMARY_SCHEMA, PARTY_ID))
    target = merchant_target(spark, data_dir, output_dir)
    upsert_latest_and_quarantine(
        target,
        accepted_records(parsed),
        output_table(spark, output_dir, "rejected_lines"),
        rejected_records(parsed, SUMMARY_SCHEMA),
        arrival="line_id",
    )
    return target.read()


def append_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append ``merchant_loads`` to the merchant rows without deduplication or validation."""
    table = merchant_target(spark, data_dir, output_dir, name="appended_merchants")
    table.append(read_table(spark, data_dir, "merchant_loads").drop("load_seq"))
    return table.read()
