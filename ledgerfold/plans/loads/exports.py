"""Export tables as delimited files for a bulk loader, and load those files.

Exports are never overwritten: a repeated export gets a numeric suffix on its folder name.
"""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerfold.functions.delimited import DEFAULT_DIALECT, Dialect, encode_record
from ledgerfold.functions.periods import (
    FULL_REFRESH_DATES,
    WINDOW_ID,
    WINDOW_START,
    DateRange,
    today,
)
from ledgerfold.operators.merge import filter_unprocessed_dates
from ledgerfold.operators.rollup import merchant_summaries, summarise_by_window
from ledgerfold.plans.defaults import (
    merchant_path_settings,
    output_table,
    with_load_date,
)
from ledgerfold.plans.loader import Job
from ledgerfold.schemas import DOCUMENTS_SCHEMA, ENRICHMENT_COLUMNS, MERCHANTS_SCHEMA
from ledgerfold.settings import JobSettings
from ledgerfold.sources.delimited import (
    read_delimited,
    next_available_path,
    write_lines,
)
from ledgerfold.sources.sql_template import SqlTemplate
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import materialize, output_folder

STAGING_EXPORT_SETTINGS = Path(__file__).with_name("staging_export.toml")
WINDOWED_EXPORT_SETTINGS = Path(__file__).with_name("windowed_export.toml")
FILE_LOAD_SETTINGS = Path(__file__).with_name("merchant_file_load.toml")


def _as_target_rows(summaries: DataFrame, run_date: date) -> DataFrame:
    # The enrichment columns are all null and need no casts for text output.
    return with_load_date(summaries, run_date).withColumns(
        dict.fromkeys(ENRICHMENT_COLUMNS, lit(None))
    )


def _rollup_lines(
    transactions: DataFrame, dates: DateRange, run_date: date, dialect: Dialect
) -> DataFrame:
    summaries = merchant_summaries(transactions, dates)
    target_rows = _as_target_rows(summaries, run_date).select(MERCHANTS_SCHEMA.names)
    return target_rows.select(encode_record(target_rows.schema, dialect).alias("line"))


def _new_export_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return next_available_path(spark, f"{output_folder(spark, output_dir)}/{name}")


def merchant_rollup_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = 50,
    dates: DateRange = FULL_REFRESH_DATES,
    run_date: date | None = None,
) -> DataFrame:
    """Write the merchant rollup to ``shards`` files in the default format; return its records."""
    transactions = read_table(spark, data_dir, "card_trans")
    run_date = run_date or today()
    lines = materialize(_rollup_lines(transactions, dates, run_date, DEFAULT_DIALECT))
    write_lines(
        lines,
        _new_export_folder(spark, output_dir, f"merchant_rollup_{run_date}"),
        shards,
    )
    return lines


def exported_files_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = 16,
    settings_file: str | Path = FILE_LOAD_SETTINGS,
    run_date: date | None = None,
) -> DataFrame:
    """Export the merchant rollup as delimited files, then load the target from only those files.

    Attribute values equal to the null token are read back as null.
    """
    output_dir = output_folder(spark, output_dir)
    overrides = {
        **merchant_path_settings(spark, data_dir, output_dir),
        "job.run_date": run_date,
    }
    settings = JobSettings.from_file(settings_file, overrides)
    job = Job(spark, settings)
    transactions = job.tables["card_trans"]
    dialect = settings.target.dialect
    folder = _new_export_folder(
        spark, output_dir, f"merchant_rollup_{settings.run_date}"
    )
    lines = _rollup_lines(transactions, settings.dates, settings.run_date, dialect)
    write_lines(lines, folder, shards, settings.target.records_per_file)
    return job.load_files(folder)


def windowed_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings_file: str | Path = WINDOWED_EXPORT_SETTINGS,
    run_date: date | None = None,
) -> DataFrame:
    """Export each week's merchant summaries to a folder of delimited files; return the records.

    All weeks are computed in one scan. Records are staged in a table before export, so a rerun
    resumes an interrupted export and the result always matches the files. Reruns add new weeks but
    never modify exported ones; late-arriving rows require a new ``output_dir``.
    """
    output_dir = output_folder(spark, output_dir)
    overrides = {
        "job.run_date": run_date,
        "source.folder": data_dir,
        "target.folder": f"{output_dir}/merchant_windows",
    }
    job = Job(spark, JobSettings.from_file(settings_file, overrides))
    windows = job.pending_windows()
    summaries = summarise_by_window(job.tables["card_trans"], windows)
    target_rows = _as_target_rows(summaries, job.settings.run_date)
    lines = job.window_lines(target_rows, windows, WINDOW_ID, MERCHANTS_SCHEMA.names)
    records_table = output_table(spark, output_dir, "merchant_window_records").create(
        lines.schema
    )
    records_table.append(
        filter_unprocessed_dates(lines, records_table.read(), WINDOW_START)
    )
    job.export_windows(records_table.read())
    return records_table.read()


def custom_dialect_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings_file: str | Path = STAGING_EXPORT_SETTINGS,
) -> DataFrame:
    """Export the full staging table in the dialect set by ``settings_file``; return the records."""
    overrides = {
        "source.folder": data_dir,
        "target.folder": _new_export_folder(spark, output_dir, "card_trans_export"),
    }
    job = Job(spark, JobSettings.from_file(settings_file, overrides))
    return job.run(SqlTemplate("SELECT * FROM card_trans")).select("trans_id", "line")


def text_export_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shards: int = 0,
    records_per_file: int = 5_000,
) -> DataFrame:
    """Export a table of long multiline documents as delimited files, then read it back."""
    lines = read_table(spark, data_dir, "documents").select(
        encode_record(DOCUMENTS_SCHEMA).alias("line")
    )
    folder = _new_export_folder(spark, output_dir, "documents_export")
    write_lines(lines, folder, shards, records_per_file)
    return read_delimited(spark, folder, DOCUMENTS_SCHEMA)
