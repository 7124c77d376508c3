"""Tests that compare approximate aggregates and samples with exact counts."""

import math
from bisect import bisect_left, bisect_right

from ledgerfold import jobs
from ledgerfold.plans.expected_sql_parts import (
    ALL_VALID_ROWS,
    METRIC_AGGREGATES,
    FULL_REFRESH_ROWS,
    PARTY_KEY,
    REPORTING_WEEK_ROWS,
)
from ledgerfold.sources.sandbox import Sandbox
from tests.support import query, collect_rows, collect_sorted_rows


def assert_close(estimates_and_counts):
    pairs = list(estimates_and_counts)
    assert all((estimate == 0) == (count == 0) for estimate, count in pairs)
    assert all(
        abs(estimate - count) <= max(2, 0.05 * count) for estimate, count in pairs
    )


def test_rollup_approximates_only_account_counts(spark, data_dir):
    sql = f"SELECT party_id, {METRIC_AGGREGATES} FROM {FULL_REFRESH_ROWS} GROUP BY ALL ORDER BY ALL"
    exact = collect_rows(query(data_dir, sql))

    estimated = collect_sorted_rows(jobs.approx_counterparty_rollup(spark, data_dir))

    assert [(row[0], *row[2:]) for row in estimated] == [
        (row[0], *row[2:]) for row in exact
    ]
    assert_close(
        (actual[1], expected[1])
        for actual, expected in zip(estimated, exact, strict=True)
    )


def test_weekly_sketches_merge_over_each_trailing_window(spark, data_dir):
    sql = f"""
        SELECT party_id, weeks, count(*), count(DISTINCT business_card_account_nbr)
        FROM {REPORTING_WEEK_ROWS} JOIN (VALUES (4), (13), (53)) spans (weeks)
            ON transaction_posted_dt >= DATE '2027-01-07' - 7 * weeks
        GROUP BY ALL ORDER BY ALL"""
    exact = collect_rows(query(data_dir, sql))

    estimated = collect_sorted_rows(jobs.approx_window_merge(spark, data_dir))

    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert_close(
        (actual[3], expected[3])
        for actual, expected in zip(estimated, exact, strict=True)
    )


def test_slice_bounds_are_existing_ids_within_quantile_tolerance(spark, data_dir):
    ids = query(data_dir, "SELECT trans_id FROM card_trans ORDER BY 1")[0].to_pylist()

    bounds = collect_sorted_rows(jobs.approx_slice_bounds(spark, data_dir))

    assert [index for index, _ in bounds] == (list(range(1, 64)) if ids else [])
    for index, value in bounds:
        lower_rank = bisect_left(ids, value)
        upper_rank = bisect_right(ids, value)
        assert lower_rank < upper_rank
        assert lower_rank <= (index / 64 + 0.001) * len(ids) + 1
        assert upper_rank >= (index / 64 - 0.001) * len(ids) - 1


def test_hot_parties_include_all_heavy_hitters_and_exclude_low_volume_parties(
    spark, data_dir
):
    sql = f"SELECT party_id, count(*) FROM {ALL_VALID_ROWS} GROUP BY ALL"
    counts = dict(collect_rows(query(data_dir, sql)))
    total = sum(counts.values())

    estimates = dict(collect_rows(jobs.approx_hot_parties(spark, data_dir)))

    assert estimates.keys() >= {
        party for party, count in counts.items() if count >= 0.01 * total
    }
    for party, estimate in estimates.items():
        assert counts[party] >= 0.005 * total
        assert abs(estimate - counts[party]) <= 0.0025 * total + 1


def test_staging_expectations_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT count(*), sum(usd_amt), count(DISTINCT party_id), count(DISTINCT account),
               count(DISTINCT (party_id, account)) FILTER (account IS NOT NULL)
        FROM (SELECT *, business_card_account_nbr AS account FROM {ALL_VALID_ROWS})"""
    (exact,) = collect_rows(query(data_dir, sql))

    (estimated,) = collect_rows(jobs.approx_staging_expectations(spark, data_dir))

    assert estimated[:2] == exact[:2]
    assert_close(zip(estimated[2:], exact[2:], strict=True))


def test_sample_contains_all_rows_for_ten_percent_of_parties(spark, data_dir, tmp_path):
    sql = f"""
        SELECT party_id, count(trans_id), bool_or(card_merchants.party_id IS NOT NULL)
        FROM (SELECT trans_id, {PARTY_KEY} AS party_id FROM card_trans)
        FULL JOIN card_merchants USING (party_id) GROUP BY ALL"""
    parties = set(collect_rows(query(data_dir, sql)))

    sampled = collect_sorted_rows(
        jobs.sandbox_party_sample(spark, data_dir, str(tmp_path))
    )

    assert set(sampled) <= parties
    assert abs(len(sampled) - len(parties) / 10) <= 1.2 * math.sqrt(len(parties)) + 1
    assert collect_sorted_rows(jobs.sandbox_party_sample(spark, data_dir)) == sampled
    sandbox = Sandbox.open(spark, str(tmp_path / "sandbox"))
    assert sandbox.staging.row_count() == sum(row_count for _, row_count, _ in sampled)
    assert sandbox.working.row_count() == sum(in_target for _, _, in_target in sampled)
