"""Refreshes by date window.

The window is an extra grouping column, so staging is scanned once regardless of the window count.
"""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_from_unix_date, lit, unix_date

from ledgerfold.functions.periods import (
    WINDOW_ID,
    WINDOW_START,
    WindowPlan,
    date_literal,
    to_epoch_day,
)
from ledgerfold.operators.changes import changed_groups, checksums_by
from ledgerfold.operators.rollup import (
    merge_partials,
    build_partial_aggregates,
    valid_transactions_with_party_id,
    deduplicate_by_party,
    aggregate_metrics,
    filter_valid_transactions,
    summarise_by_window,
    with_party_id,
)
from ledgerfold.plans.defaults import (
    REPORTING_WEEKS,
    merchant_path_settings,
    merchant_target,
    output_table,
    with_load_date,
)
from ledgerfold.plans.loader import Job
from ledgerfold.plans.refresh.full import FULL_REFRESH_SETTINGS
from ledgerfold.schemas import (
    ATTRIBUTES,
    LOAD_DATE,
    METRICS,
    PARTY_ID,
    POSTED_DATE,
    SUMMARY_SCHEMA,
)
from ledgerfold.settings import APPEND, JobSettings
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import output_folder, small_tasks

_RESTATED_ROWS_KEY = "late rows restated"


def load_merchant_windows(job: Job, columns: list[str]) -> DataFrame:
    """Summarise the job's pending windows, load the given ``columns`` and return the target."""
    with job.audited():
        windows = job.pending_windows()
        summaries = summarise_by_window(job.tables["card_trans"], windows)
        job.load_windows(
            with_load_date(summaries, job.settings.run_date),
            windows,
            WINDOW_ID,
            columns,
        )
    return job.target.read()


def _weekly_job(spark: SparkSession, overrides: Mapping[str, Any]) -> Job:
    """Create a full refresh job configured to run over the reporting weeks."""
    weekly_settings = {
        "dates.start": REPORTING_WEEKS.dates.start,
        "dates.end": REPORTING_WEEKS.dates.end,
        "windows.days": REPORTING_WEEKS.days,
    }
    return Job(
        spark,
        JobSettings.from_file(FULL_REFRESH_SETTINGS, {**weekly_settings, **overrides}),
    )


def windowed_refresh_last_wins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Upsert weekly summaries, keeping only the latest week for each party.

    For totals over all weeks, use ``windowed_refresh_staged_merge``.
    """
    overrides = {
        **merchant_path_settings(spark, data_dir, output_dir),
        "job.name": "windowed_refresh_last_wins",
        "job.run_date": run_date,
    }
    return load_merchant_windows(_weekly_job(spark, overrides), SUMMARY_SCHEMA.names)


def windowed_append_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append daily merchant summaries to an unkeyed table, skipping days already loaded."""
    overrides = {
        "job.name": "windowed_append_load",
        "source.folder": data_dir,
        "windows.days": 1,
        "windows.resume": True,
        "target.folder": f"{output_folder(spark, output_dir)}/daily_summaries",
        "target.mode": APPEND,
    }
    columns = [WINDOW_START, PARTY_ID, *ATTRIBUTES, *METRICS]
    return load_merchant_windows(_weekly_job(spark, overrides), columns)


def windowed_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_limit: int = 20,
) -> DataFrame:
    """Load ``first_limit`` weeks, then resume for the rest; return the target after each run."""
    overrides = {
        "job.name": "windowed_refresh_resume",
        "source.folder": data_dir,
        "windows.resume": True,
        "target.folder": f"{output_folder(spark, output_dir)}/latest_weeks",
    }

    def run_refresh(run_no: int, limit: int) -> DataFrame:
        job = _weekly_job(spark, {**overrides, "windows.limit": limit})
        target = load_merchant_windows(job, [PARTY_ID, WINDOW_ID, *METRICS])
        return target.select(lit(run_no).alias("run_no"), "*")

    return run_refresh(1, first_limit).unionByName(run_refresh(2, limit=0))


def stage_windows(
    partials_table: StoredTable, transactions: DataFrame, windows: WindowPlan
) -> None:
    """Write losslessly mergeable partial aggregates, overwriting each window's partition."""
    date_range = windows.covered
    window_start = windows.start_of(POSTED_DATE).alias(WINDOW_START)
    partials = build_partial_aggregates(
        filter_valid_transactions(transactions, date_range), [window_start, *ATTRIBUTES]
    )
    epoch_days = range(to_epoch_day(date_range.start), to_epoch_day(date_range.end))
    with small_tasks(transactions):
        partials_table.replace_parts(partials, unix_date(WINDOW_START), epoch_days)


def windowed_refresh_staged_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    windows: WindowPlan = REPORTING_WEEKS,
    run_date: date | None = None,
) -> DataFrame:
    """Stage partial aggregates per window, then merge all staged windows into exact totals."""
    output_dir = output_folder(spark, output_dir)
    partials_table = output_table(spark, output_dir, "window_partials")
    stage_windows(partials_table, read_table(spark, data_dir, "card_trans"), windows)

    partials = partials_table.read()
    summaries = with_party_id(merge_partials(partials, ATTRIBUTES))
    target = merchant_target(spark, data_dir, output_dir)
    with small_tasks(partials):
        target.upsert(
            with_load_date(deduplicate_by_party(summaries), run_date), [PARTY_ID]
        )
    return target.read()


def close_windows(
    totals_table: StoredTable,
    transactions: DataFrame,
    windows: WindowPlan,
    closed_on: date,
) -> None:
    """Write party totals for windows starting before ``closed_on``, using rows loaded before it."""
    rows = _filter_to_closed_windows(transactions, windows, closed_on)
    on_time_rows = rows.where(col(LOAD_DATE) < date_literal(closed_on))
    totals_table.replace_parts(
        aggregate_metrics(on_time_rows, [WINDOW_START, PARTY_ID]),
        unix_date(WINDOW_START),
        (),
    )


def restate_windows(
    totals_table: StoredTable,
    transactions: DataFrame,
    windows: WindowPlan,
    closed_on: date,
) -> None:
    """Recompute closed windows with late-arriving rows and overwrite their partitions.

    Windows unchanged since they were closed or last restated are not aggregated or rewritten.
    """
    rows = _filter_to_closed_windows(transactions, windows, closed_on)
    partition_key = unix_date(WINDOW_START)
    late_checksums = checksums_by(
        rows.where(col(LOAD_DATE) >= date_literal(closed_on)), partition_key
    )
    changed_starts = changed_groups(
        totals_table.note(_RESTATED_ROWS_KEY, {}), late_checksums
    )
    if changed_starts:
        min_date_filter = col(POSTED_DATE) >= date_from_unix_date(
            lit(min(changed_starts))
        )
        restated = aggregate_metrics(
            rows.where(min_date_filter & partition_key.isin(changed_starts)),
            [WINDOW_START, PARTY_ID],
        )
        totals_table.replace_parts(
            restated,
            partition_key,
            changed_starts,
            {_RESTATED_ROWS_KEY: late_checksums},
        )


def _filter_to_closed_windows(
    transactions: DataFrame, windows: WindowPlan, closed_on: date
) -> DataFrame:
    """Return valid rows in all windows starting before ``closed_on``, with no lower date bound."""
    first_open_window_id = -((windows.dates.start - closed_on).days // windows.days)
    is_closed = col(POSTED_DATE) < date_literal(
        windows.window(first_open_window_id).start
    )
    rows = valid_transactions_with_party_id(transactions).where(is_closed)
    return rows.withColumn(WINDOW_START, windows.start_of(POSTED_DATE))


def late_window_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    closed_on: date = date(2026, 10, 1),
) -> DataFrame:
    """Restate closed weeks with late-arriving rows; return affected parties' old and new totals."""
    transactions = read_table(spark, data_dir, "card_trans")
    totals_table = output_table(spark, output_dir, f"weeks_closed_on_{closed_on}")
    if not totals_table.exists():
        close_windows(totals_table, transactions, REPORTING_WEEKS, closed_on)
    restate_windows(totals_table, transactions, REPORTING_WEEKS, closed_on)

    return (
        totals_table.read()
        .alias("new")
        .join(totals_table.read(0).alias("old"), [WINDOW_START, PARTY_ID], "left")
        .select(
            WINDOW_START,
            PARTY_ID,
            coalesce("old.total_tnx_count", lit(0)).alias("old_tnx_count"),
            col("new.total_tnx_count").alias("new_tnx_count"),
            coalesce("old.counter_party_cnt", lit(0)).alias("old_counter_party_cnt"),
            col("new.counter_party_cnt").alias("new_counter_party_cnt"),
            col("old.total_usd_amount").alias("old_usd_amount"),
            col("new.total_usd_amount").alias("new_usd_amount"),
        )
        .where("new_tnx_count > old_tnx_count")
    )
