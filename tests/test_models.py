"""Tests that evaluate model predictions against held-out ground truth."""

import math
from collections import Counter
from datetime import date

import pytest

from ledgerfold import jobs
from ledgerfold.plans.expected_sql_parts import (
    ALL_VALID_ROWS,
    IS_VALID,
    select_valid_transactions,
)
from ledgerfold.schemas import ENRICHMENT_COLUMNS
from tests import awkward_data
from tests.support import (
    assert_matches_sql,
    query,
    collect_rows,
    collect_sorted_rows,
    collect_values,
)


def fraction_true(flags):
    flags = list(flags)
    return sum(flags) / len(flags)


def make_transaction(name, category, load_month):
    return {
        "trans_id": 1,
        "merchant_nbr": f"number of {name}",
        "merchant_nm": name,
        "merchant_sic_cde": category,
        "record_load_date": date(2026, load_month, 1),
    }


def test_category_prediction_meets_accuracy_threshold_on_unseen_names(
    spark, sample_dir
):
    unseen_names_sql = f"""
        SELECT merchant_nm, first(code ORDER BY code IS NULL, rows DESC, code) AS actual_sic
        FROM (SELECT merchant_nm, if({IS_VALID}, merchant_sic_cde, NULL) AS code, count(*) AS rows
              FROM card_trans WHERE merchant_nm IS NOT NULL GROUP BY ALL)
        ANTI JOIN (FROM {ALL_VALID_ROWS} WHERE record_load_date < '2026-10-01') USING (merchant_nm)
        GROUP BY merchant_nm"""

    result_df = jobs.sic_code_prediction(spark, sample_dir)

    assert_matches_sql(
        result_df.select("merchant_nm", "actual_sic"), sample_dir, unseen_names_sql
    )
    rows = collect_sorted_rows(result_df)
    assert (
        fraction_true(predicted == actual for _, predicted, _, actual in rows if actual)
        >= 0.85
    )
    assert all(0 <= confidence <= 1 for _, _, confidence, _ in rows)
    assert collect_sorted_rows(jobs.sic_code_prediction(spark, sample_dir)) == rows


def test_category_prediction_has_no_label_leakage(spark, tmp_path):
    training = [make_transaction(f"{brand} FUEL", "fuel", 1) for brand in "ABC"]
    training += [
        make_transaction("D HOTEL", "hotel", 1),
        make_transaction(None, "hotel", 1),
    ]
    holdout = [
        make_transaction("E HOTEL", "fuel", 11),
        make_transaction("", "0000", 1),
        make_transaction("?", "other", 11),
    ]
    awkward_data.write_tables(tmp_path, {"card_trans": training + holdout})

    result_df = jobs.sic_code_prediction(spark, str(tmp_path)).drop("confidence")

    assert collect_sorted_rows(result_df) == [
        ("", "fuel", None),
        ("?", "fuel", "other"),
        ("E HOTEL", "hotel", "fuel"),
    ]


def test_category_prediction_is_null_without_training_data(spark, tmp_path):
    awkward_data.write_tables(
        tmp_path, {"card_trans": [make_transaction("A FUEL", "fuel", 11)]}
    )

    result_df = jobs.sic_code_prediction(spark, str(tmp_path))

    assert collect_rows(result_df) == [("A FUEL", None, None, "fuel")]


def test_registry_match_meets_recall_and_precision_thresholds(spark, sample_dir):
    training_sql = "FROM card_merchants WHERE duns_match_validation_date < '2026-09-01'"
    known_duns = set(query(sample_dir, training_sql)["duns_number"].to_pylist())

    rows = collect_sorted_rows(jobs.registry_match_model(spark, sample_dir))

    pairs = [(actual, predicted) for _, actual, predicted, _ in rows]
    assert (
        fraction_true(
            actual == predicted for actual, predicted in pairs if actual in known_duns
        )
        >= 0.8
    )
    assert (
        fraction_true(
            actual == predicted for actual, predicted in pairs if actual and predicted
        )
        >= 0.85
    )
    assert collect_sorted_rows(jobs.registry_match_model(spark, sample_dir)) == rows


def test_registry_match_returns_one_row_per_holdout_party(spark, data_dir):
    holdout_sql = """
        SELECT party_id, duns_number AS actual_duns_number FROM card_merchants
        WHERE (duns_number IS NOT NULL AND duns_match_validation_date < '2026-09-01') IS NOT TRUE"""

    result_df = jobs.registry_match_model(spark, data_dir)

    assert_matches_sql(
        result_df.select("party_id", "actual_duns_number"), data_dir, holdout_sql
    )
    for duns_number, confidence in collect_rows(
        result_df.select("predicted_duns_number", "confidence")
    ):
        assert confidence is None if duns_number is None else 0 <= confidence <= 1


def test_forecast_covers_every_trained_category_and_day(spark, data_dir):
    grid_sql = f"""
        SELECT merchant_sic_cde, posted_day, count(trans_id) AS actual_rows, baseline_rows
        FROM (SELECT merchant_sic_cde, count(*) / 365 AS baseline_rows
              FROM {select_valid_transactions("2025-12-01", "2026-12-01")} GROUP BY ALL)
        CROSS JOIN (SELECT DATE '2026-12-01' + range::INT AS posted_day FROM range(28))
        LEFT JOIN (SELECT *, transaction_posted_dt AS posted_day FROM {ALL_VALID_ROWS})
            USING (merchant_sic_cde, posted_day)
        GROUP BY ALL"""

    forecast_df = jobs.posting_volume_forecast(spark, data_dir)

    assert_matches_sql(forecast_df.drop("predicted_rows"), data_dir, grid_sql)
    assert all(
        0 <= predicted < math.inf
        for predicted in collect_values(forecast_df, "predicted_rows")
    )


def test_forecast_outperforms_daily_mean_baseline(spark, sample_dir):
    rows = collect_sorted_rows(jobs.posting_volume_forecast(spark, sample_dir))

    error = sum(abs(predicted - actual) for *_, predicted, actual, _ in rows)
    baseline_error = sum(abs(baseline - actual) for *_, actual, baseline in rows)
    assert error <= 0.7 * baseline_error
    assert collect_sorted_rows(jobs.posting_volume_forecast(spark, sample_dir)) == rows


def test_enrichment_only_fills_nulls(spark, data_dir):
    before = query(data_dir, "FROM card_merchants ORDER BY party_id").to_pylist()

    after = (
        jobs.merchant_enrichment_fill(spark, data_dir)
        .orderBy("party_id")
        .toArrow()
        .to_pylist()
    )

    for old, new in zip(before, after, strict=True):
        changed_columns = {name for name in old if old[name] != new[name]}
        assert all(
            old[name] is None and name in ENRICHMENT_COLUMNS for name in changed_columns
        )


@pytest.fixture(scope="module")
def wiped_and_refilled(spark, sample_dir, tmp_path_factory):
    """Null out every fifth party's enrichment columns and return (original, imputed) row pairs."""
    merchants = query(sample_dir, "FROM card_merchants ORDER BY party_id").to_pylist()
    masked_rows = list(merchants)
    masked_rows[::5] = [
        {**row, **dict.fromkeys(ENRICHMENT_COLUMNS)} for row in merchants[::5]
    ]
    input_dir = tmp_path_factory.mktemp("wiped")
    awkward_data.write_tables(input_dir, {"card_merchants": masked_rows})
    imputed_df = jobs.merchant_enrichment_fill(spark, str(input_dir)).orderBy(
        "party_id"
    )
    return list(zip(merchants[::5], imputed_df.toArrow().to_pylist()[::5], strict=True))


@pytest.mark.parametrize(
    ("column", "least_share"),
    [
        ("merchant_party_name_clean", 0.85),
        ("merchant_party_abbriviation", 0.85),
        ("party_name_array", 0.85),
        ("fnstrip_party_name_clean", 0.9),
        ("merchant_city_nm_clean", 0.9),
        ("merchant_nbr_clean", 0.95),
        ("merchant_acquirer_duns_number", 0.9),
        ("duns_number", 0.6),
    ],
)
def test_enrichment_restores_values_cleared_by_refresh(
    wiped_and_refilled, column, least_share
):
    matches = [
        old[column] == new[column] for old, new in wiped_and_refilled if old[column]
    ]

    assert fraction_true(matches) >= least_share


@pytest.mark.parametrize("column", ["duns_number", "spgid"])
def test_enrichment_restores_ids_shared_with_other_parties(
    sample_dir, wiped_and_refilled, column
):
    ids = query(
        sample_dir, f"SELECT {column} FROM card_merchants WHERE {column} IS NOT NULL"
    )
    masked_ids = [old[column] for old, _ in wiped_and_refilled]
    remaining_ids = Counter(ids[column].to_pylist()) - Counter(masked_ids)

    matches = [
        old[column] == new[column]
        for old, new in wiped_and_refilled
        if old[column] in remaining_ids
    ]

    assert fraction_true(matches) >= 0.9
