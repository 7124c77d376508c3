"""Jobs that run templated SQL files through the generic loader."""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.plans.chain import SqlFile, run_chain
from ledgerfold.plans.loader import run_sql_file
from ledgerfold.workspace import output_folder

SHIPMENTS_SETTINGS = Path(__file__).with_name("customer_shipments.toml")
SHIPMENTS_SQL = Path(__file__).with_name("customer_shipments.sql")
ACCOUNT_WEEKS_SETTINGS = Path(__file__).with_name("account_categories.toml")
ACCOUNT_WEEKS_SQL = Path(__file__).with_name("account_categories.sql")
COMPANY_CHAIN = Path(__file__).with_name("company_chain")


def templated_query_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reload_from: date = date(2001, 7, 1),
) -> DataFrame:
    """Load shipments per customer for all dates, then reload starting at ``reload_from``.

    The target schema is inferred from the query. The second run replaces the rows of customers with
    recent shipments and leaves the rest unchanged.
    """
    overrides = {
        "source.folder": data_dir,
        "target.folder": f"{output_folder(spark, output_dir)}/customer_shipments",
    }
    run_sql_file(spark, SHIPMENTS_SETTINGS, SHIPMENTS_SQL, overrides)
    reload_overrides = {**overrides, "dates.start": reload_from}
    return run_sql_file(spark, SHIPMENTS_SETTINGS, SHIPMENTS_SQL, reload_overrides)


def windowed_query_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings_file: str | Path = ACCOUNT_WEEKS_SETTINGS,
    sql_file: str | Path = ACCOUNT_WEEKS_SQL,
) -> DataFrame:
    """Run a SQL file per window up to the configured limit, then resume for the remaining windows.

    The default query sums spending by account and category, and keeps each pair's latest week.
    """
    overrides = {
        "source.folder": data_dir,
        "target.folder": f"{output_folder(spark, output_dir)}/{Path(sql_file).stem}",
    }
    run_sql_file(spark, settings_file, sql_file, overrides)
    return run_sql_file(
        spark, settings_file, sql_file, {**overrides, "windows.limit": 0}
    )


def dependent_sql_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run three SQL files in dependency order and return totals per company."""
    output_dir = output_folder(spark, output_dir)
    sql_files = [
        SqlFile.read(
            sql_path.with_suffix(".toml"),
            sql_path,
            {
                "source.folder": data_dir,
                "target.folder": f"{output_dir}/{sql_path.stem}",
            },
        )
        for sql_path in sorted(COMPANY_CHAIN.glob("*.sql"))
    ]
    return run_chain(spark, sql_files, f"{output_dir}/file_status")["company_totals"]
