"""Tests for the tables that jobs persist and for their behaviour on reruns."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from ledgerfold import jobs
from ledgerfold.functions.periods import DateRange, WindowPlan, to_epoch_day
from ledgerfold.plans.defaults import REPORTING_WEEKS
from ledgerfold.plans.loads.batches import get_batch_days
from ledgerfold.plans.refresh import expected_sql, incremental
from ledgerfold.plans.staging.keys import find_invalid_keys
from ledgerfold.schemas import MERCHANTS_SCHEMA
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    with_failing_column,
    row_counts,
    collect_rows,
    collect_values,
)


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a function that runs a job on the edge-case tables with a fixed output directory."""
    return lambda job, **options: job(spark, awkward_dir, str(tmp_path), **options)


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: StoredTable(spark, str(tmp_path / name))


def test_staged_merge_is_independent_of_window_boundaries(run, awkward_dir):
    date_range = REPORTING_WEEKS.covered
    initial_windows = WindowPlan(DateRange(date_range.start, date(2026, 5, 21)), days=3)
    overlapping_windows = WindowPlan(
        DateRange(date(2026, 1, 7), date_range.end), 30, cut_last=True
    )

    run(jobs.windowed_refresh_staged_merge, windows=initial_windows)
    merged_df = run(jobs.windowed_refresh_staged_merge, windows=overlapping_windows)

    assert_matches_sql(
        merged_df, awkward_dir, expected_sql.WINDOWED_REFRESH_STAGED_MERGE
    )


def test_restatement_writes_only_weeks_with_late_arriving_rows(
    spark, sample_dir, tmp_path, output
):
    deltas_df = jobs.late_window_restatement(spark, sample_dir, str(tmp_path))

    totals_table = output("weeks_closed_on_2026-10-01")
    before, after = (set(totals_table.version(version).folders) for version in (0, 1))
    closed, restated, unchanged = (
        set(collect_values(spark.read.parquet(*paths), "win_start"))
        for paths in (before, after - before, after & before)
    )
    assert unchanged == closed - restated
    assert restated == set(collect_values(deltas_df, "win_start"))
    # A week with only late-arriving rows is restated even though it was never closed.
    assert closed - restated and closed & restated


def test_rerun_after_failure_archives_retired_rows_exactly_once(
    spark, run, output, awkward_dir, monkeypatch
):
    def simulate_failure(*_):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(StoredTable, "append", simulate_failure)
        run(jobs.refresh_retire_vanished)
    for _ in range(2):
        assert set(collect_values(run(jobs.refresh_retire_vanished), "action")) == {
            "replaced"
        }

    original_df = read_table(spark, awkward_dir, "card_merchants")
    retired_df = original_df.join(
        output("card_merchants").read(), "party_id", "left_anti"
    )
    assert retired_df.count() > 0
    assert row_counts(output("retired_merchants").read()) == row_counts(retired_df)


def test_incremental_refresh_logs_failure_and_success(run, output, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            incremental,
            "incrementally_refreshed",
            lambda df, *_: with_failing_column(df, "url"),
        )
        run(jobs.legacy_incremental_refresh)
    initial_count = output("card_merchants").row_count()
    final_count = run(jobs.legacy_incremental_refresh).count()

    audit_df = output("job_audit").read().orderBy("audit_id")
    assert collect_rows(
        audit_df.select("run_status", "initial_record_count", "count_delta")
    ) == [
        ("FAILED", initial_count, None),
        ("SUCCESS", initial_count, final_count - initial_count),
    ]


@pytest.mark.parametrize(
    "job", [jobs.touched_party_refresh, jobs.changed_party_refresh]
)
def test_partial_refresh_preserves_unaffected_parties(
    spark, run, output, awkward_dir, job
):
    affected_df = run(job)

    def count_unaffected_rows(df):
        return row_counts(df.join(affected_df, "party_id", "left_anti"))

    original_df = read_table(spark, awkward_dir, "card_merchants")
    assert count_unaffected_rows(
        output("card_merchants").read()
    ) == count_unaffected_rows(original_df)
    assert run(job).count() == 0


def test_affected_party_summary_is_unchanged_when_broadcast_limit_is_exceeded(
    spark, awkward_dir
):
    transactions_df = read_table(spark, awkward_dir, "card_trans")
    watermark = date(2026, 12, 31)

    assert row_counts(
        incremental.summarise_affected_parties(
            transactions_df, watermark, max_broadcast=0
        )
    ) == (
        row_counts(incremental.summarise_affected_parties(transactions_df, watermark))
    )


def test_gated_load_publishes_and_quarantines_whole_batches(run, output):
    report = run(jobs.gated_batch_load).collect()

    target = output("card_merchants")
    published_counts = {
        get_batch_days(version)[-1]: target.read(version.number).count()
        for version in target.history()
        if version.number > 0
    }
    rejected_counts_df = (
        output("refused_batches").read().groupBy("record_load_date").count()
    )
    assert published_counts == {
        to_epoch_day(batch.record_load_date): batch.target_rows
        for batch in report
        if batch.published
    }
    assert dict(collect_rows(rejected_counts_df)) == {
        batch.record_load_date: batch.row_count
        for batch in report
        if not batch.published
    }
    assert len(published_counts) == 2


def test_loads_quarantine_rejected_records(spark, run, output, awkward_dir):
    run(jobs.replace_upsert_load)
    run(jobs.delimited_replace_load)

    null_key_sql = "FROM merchant_loads WHERE party_id IS NULL"
    assert_matches_sql(output("rejected_loads").read(), awkward_dir, null_key_sql)
    rejected_df = output("rejected_lines").read().where("reason IS NOT NULL")
    stream_rejected_df = jobs.stream_line_ingest(spark, awkward_dir).where(
        "verdict != 'accepted'"
    )
    assert sorted(collect_values(rejected_df, "line_id")) == sorted(
        collect_values(stream_rejected_df, "line_id")
    )


def test_reject_split_preserves_all_rows(spark, run, output, awkward_dir):
    run(jobs.staging_reject_split)

    rejected_df = output("card_trans_rejected").read().drop("verdict")
    combined_df = output("card_trans_accepted").read().unionByName(rejected_df)
    assert row_counts(combined_df) == row_counts(
        read_table(spark, awkward_dir, "card_trans")
    )


def test_key_repair_changes_only_keys(spark, run, output, awkward_dir):
    run(jobs.stored_key_repair)

    repaired_df = output("card_trans_repaired").read()
    original_df = read_table(spark, awkward_dir, "card_trans_keyed")
    assert find_invalid_keys(repaired_df).count() == 0
    assert row_counts(repaired_df.drop("party_id")) == row_counts(
        original_df.drop("party_id")
    )


def test_key_migration_writes_surviving_records_with_new_keys(
    spark, run, output, awkward_dir
):
    survivors_df = run(jobs.legacy_key_migration).where("survives")

    original_df = read_table(spark, awkward_dir, "card_merchants")
    expected_df = original_df.join(
        survivors_df, original_df.party_id == survivors_df.old_party_id
    ).select("new_party_id", *MERCHANTS_SCHEMA.names[1:])
    assert row_counts(output("card_merchants").read()) == row_counts(expected_df)
