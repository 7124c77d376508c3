"""Shared defaults for the built-in jobs: run date, reporting weeks and target table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.functions.periods import DateRange, WindowPlan, date_literal, today
from ledgerfold.schemas import LOAD_DATE, MERCHANTS_SCHEMA
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import table_path
from ledgerfold.workspace import output_folder

# The 53 weeks that start in the reporting year.
REPORTING_WEEKS = WindowPlan(DateRange(date(2026, 1, 1), date(2027, 1, 1)), days=7)

# Number of slices used to read the staging table.
SLICE_COUNT = 64


def output_table(spark: SparkSession, output_dir: str | None, name: str) -> StoredTable:
    """Return the stored table ``name`` in a job's output directory."""
    return StoredTable(spark, f"{output_folder(spark, output_dir)}/{name}")


def merchant_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str = "card_merchants",
) -> StoredTable:
    """Return the merchant target table, seeded from ``card_merchants`` on creation."""
    target = output_table(spark, output_dir, name)
    return target.create(
        MERCHANTS_SCHEMA, initial=table_path(data_dir, "card_merchants")
    )


def merchant_path_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> dict[str, str]:
    """Return the settings for reading from ``data_dir`` and writing to ``merchant_target``."""
    return {
        "source.folder": data_dir,
        "target.folder": f"{output_folder(spark, output_dir)}/card_merchants",
        "target.initial": table_path(data_dir, "card_merchants"),
    }


def with_load_date(df: DataFrame, run_date: date | None) -> DataFrame:
    """Set the load date column to ``run_date``, defaulting to today."""
    return df.withColumn(LOAD_DATE, date_literal(run_date or today()))
