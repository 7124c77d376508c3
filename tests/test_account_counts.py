"""Test that one shuffle yields exact distinct account counts per party and per attribute tuple."""

from datetime import date
from decimal import Decimal

from ledgerfold import jobs
from ledgerfold.operators.rollup import (
    count_accounts,
    merge_partials,
    build_partial_aggregates,
    aggregate_metrics,
    with_party_id,
)
from ledgerfold.plans.reports.expected_sql import LEGACY_PARITY_REPORT
from ledgerfold.schemas import ACCOUNT, ATTRIBUTES, LOAD_DATE, PARTY_ID, POSTED_DATE
from ledgerfold.sources.tables import read_table
from tests import awkward_data
from tests.event_log import shuffled_rows_per_task
from tests.support import (
    FIXED_SHUFFLE_SETTINGS,
    assert_matches_sql,
    row_counts,
    session_settings,
)

ROWS = 3000

# This sale and all accounts in these tests are synthetic.
SALE = {
    "trans_id": 1,
    "merchant_nbr": "1",
    "merchant_sic_cde": "5411",
    "usd_amt": Decimal("9999999999999999.99"),
    POSTED_DATE: date(2026, 3, 1),
    LOAD_DATE: date(2026, 3, 2),
}


def count_parity_report_shuffle_rows(spark, data_dir, sales):
    awkward_data.write_tables(data_dir, {"card_trans": sales})

    def run_report():
        result = jobs.legacy_parity_report(spark, str(data_dir))
        assert_matches_sql(result, data_dir, LEGACY_PARITY_REPORT)

    return sum(shuffled_rows_per_task(spark, run_report))


def test_parity_report_shuffles_each_account_once(spark, tmp_path):
    sales = [{**SALE, ACCOUNT: f"made up {i}"} for i in range(ROWS)]

    assert ROWS <= count_parity_report_shuffle_rows(spark, tmp_path, sales) < 1.1 * ROWS


def test_parity_report_aggregates_duplicate_rows_before_shuffle(spark, tmp_path):
    assert (
        0
        < count_parity_report_shuffle_rows(spark, tmp_path, [SALE] * ROWS)
        < 0.1 * ROWS
    )


def test_counts_distinct_accounts_per_party_and_attribute_tuple(spark, tmp_path):
    overrides = [
        {"mvv_id": "7"},
        {"merchant_ica_nbr": "7"},
        {"merchant_nbr": "7|1"},
        {"mvv_id": ""},
    ]
    sales = [
        {**SALE, **attributes, ACCOUNT: account, LOAD_DATE: date(2026, 3, day)}
        for i, attributes in enumerate(overrides)
        for account in ("shared", f"own {i}", "", None)
        for day in (2, 2, 3)
    ]
    sale_with_nulls = {**SALE, "usd_amt": None, POSTED_DATE: None}
    awkward_data.write_tables(
        tmp_path, {"card_trans": [*sales, sale_with_nulls, sale_with_nulls] * 2}
    )
    transactions = read_table(spark, str(tmp_path), "card_trans")
    small_batch_conf = {
        **FIXED_SHUFFLE_SETTINGS,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }

    with session_settings(spark, small_batch_conf):
        per_account = build_partial_aggregates(
            transactions, [*ATTRIBUTES, LOAD_DATE], by_party=True
        )
        partials = with_party_id(count_accounts(per_account, ATTRIBUTES))
        for keys, count_column in (
            ([PARTY_ID], "party_accounts"),
            (ATTRIBUTES, "group_accounts"),
        ):
            expected = aggregate_metrics(with_party_id(transactions), keys)
            assert row_counts(
                merge_partials(partials, keys, count_column)
            ) == row_counts(expected)
