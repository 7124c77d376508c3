"""Tests for partition pruning, predicate pushdown, scan counts and result ordering."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col

from ledgerfold import jobs
from ledgerfold.functions.periods import DateRange
from ledgerfold.functions.slices import CutSlices
from ledgerfold.operators.rollup import summarise_by_window
from ledgerfold.plans.defaults import REPORTING_WEEKS
from ledgerfold.sources import layouts
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import read_table
from tests import awkward_data
from tests.event_log import rows_read
from tests.support import physical_plan, row_counts, collect_values


def corrupt_other_partitions(table_dir, preserved_partitions):
    """Corrupt the Parquet files outside ``preserved_partitions`` so that reading them fails."""
    other_files = [
        file
        for file in table_dir.rglob("*.parquet")
        if file.parent.name not in preserved_partitions
    ]
    assert other_files
    for file in other_files:
        file.write_bytes(b"not Parquet")


def test_date_range_read_prunes_month_partitions(spark, sample_dir, tmp_path):
    transactions_df = read_table(spark, sample_dir, "card_trans")
    table = StoredTable(spark, str(tmp_path))
    layouts.write_by_month(table, transactions_df)
    corrupt_other_partitions(
        tmp_path, {"posted_month=2026-03-01", "posted_month=2026-04-01"}
    )
    date_range = DateRange(date(2026, 3, 10), date(2026, 5, 1))

    result_df = layouts.read_by_posted_date(table, date_range).drop(
        layouts.POSTED_MONTH
    )

    assert row_counts(result_df) == row_counts(
        transactions_df.where(date_range.holds("transaction_posted_dt"))
    )


def test_party_lookup_prunes_bucket_partitions(spark, sample_dir, tmp_path):
    keyed_df = read_table(spark, sample_dir, "card_trans_keyed")
    table = StoredTable(spark, str(tmp_path))
    layouts.write_by_party(table, keyed_df, buckets=16)
    party = table.read().where("party_id IS NOT NULL").first()
    corrupt_other_partitions(tmp_path, {f"party_bucket={party.party_bucket}"})
    expected_df = keyed_df.where(col("party_id") == party.party_id)

    for result_df in (
        layouts.read_party(table, party.party_id),
        layouts.read_parties(table, expected_df),
    ):
        assert row_counts(result_df.select(keyed_df.columns)) == row_counts(expected_df)


@pytest.mark.parametrize(
    "job",
    [
        jobs.legacy_incremental_refresh,
        jobs.legacy_parity_report,
        jobs.normalized_party_rollup,
    ],
)
def test_staging_is_scanned_once(spark, tmp_path, job):
    tables = awkward_data.make_tables()
    tables["card_trans"] *= 30
    awkward_data.write_tables(tmp_path, tables)

    rows_scanned = rows_read(spark, lambda: job(spark, str(tmp_path)).toArrow())

    assert 1 <= rows_scanned / len(tables["card_trans"]) < 1.5


def test_all_windows_share_one_scan(spark, sample_dir):
    weekly_df = summarise_by_window(
        read_table(spark, sample_dir, "card_trans"), REPORTING_WEEKS
    )

    assert physical_plan(weekly_df).count("card_trans.parquet") == 1


def test_month_histogram_is_sorted_with_nulls_last(spark, sample_dir):
    *months, last = collect_values(
        jobs.month_histogram(spark, sample_dir), "posted_month"
    )

    assert months == sorted(months) and last is None


def test_range_slices_cover_all_rows_and_push_down_filters(spark, sample_dir):
    transactions_df = read_table(spark, sample_dir, "card_trans")
    slices = CutSlices("transaction_posted_dt", [date(2026, 3, 1), date(2026, 9, 15)])

    slice_dfs = [transactions_df.where(slices.holds(slice_id)) for slice_id in range(3)]

    assert sum(df.count() for df in slice_dfs) == transactions_df.count()
    assert [set(collect_values(df, slices.slice_id())) for df in slice_dfs] == [
        {0},
        {1},
        {2},
    ]
    assert all(
        re.search("PushedFilters: .*2026-", physical_plan(df)) for df in slice_dfs
    )
