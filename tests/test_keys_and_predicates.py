"""Tests for key generation, validation and sampling predicates, and name cleansing."""

import itertools
import re
import unicodedata

import pytest
from pyspark.sql.functions import col

from ledgerfold.functions.keys import collision_free_key, legacy_key, party_key
from ledgerfold.functions.predicates import in_sample, is_valid, staging_status
from ledgerfold.functions.text import clean_company_name, company_words
from ledgerfold.operators.rollup import with_normalized_party_id
from tests.awkward_data import TEXTS
from tests.support import make_df, collect_values

KEY_COLUMNS = ["a", "b"]


def test_party_key_skips_nulls_but_keeps_empty_strings(spark):
    df = make_df(
        spark, "a string, b string", ("A", None), (None, "A"), ("", "A"), (None, None)
    )

    assert collect_values(df, party_key(KEY_COLUMNS)) == ["A", "A", "|A", ""]
    assert collect_values(df, legacy_key(KEY_COLUMNS)) == ["A", "A", "A", ""]


def test_collision_free_key_is_unique_per_tuple(spark):
    pairs = list(itertools.product([*TEXTS, "A\\", "\\|", "|B"], repeat=2))
    df = make_df(spark, "a string, b string", *pairs)

    assert len(set(collect_values(df, collision_free_key(KEY_COLUMNS)))) == len(pairs)
    assert len(set(collect_values(df, party_key(KEY_COLUMNS)))) < len(pairs)


def test_normalized_key_applies_unicode_normalization(spark):
    def normalize(text):
        collapsed = re.sub(r"[ \t\r\n]+", " ", text or "").strip(" ")
        return unicodedata.normalize("NFC", collapsed.upper())

    edge_cases = ["ŉ", "ǰ", "ΐ", "ﬁ", "\u0338x", "Å", "ı", "a b"]
    pairs = list(itertools.product(TEXTS + edge_cases, repeat=2))
    expected = ["|".join(filter(None, map(normalize, pair))) for pair in pairs]

    keyed_df = with_normalized_party_id(
        make_df(spark, "a string, b string", *pairs), KEY_COLUMNS
    )

    assert collect_values(keyed_df, "normal_party_id") == expected


def test_validation_uses_exact_matches_and_never_returns_null(spark):
    statuses = {
        (None, None): "null_merchant",
        ("0" * 15, None): "zero_merchant",
        ("1", None): "null_category",
        ("1", "0000"): "zero_category",
        ("0" * 14, "0000 "): "accepted",
        ("", ""): "accepted",
    }
    df = make_df(spark, "merchant_nbr string, merchant_sic_cde string", *statuses)

    assert collect_values(df, staging_status()) == list(statuses.values())
    assert collect_values(df, is_valid()) == [
        status == "accepted" for status in statuses.values()
    ]


def test_samples_are_nested_for_same_seed_and_differ_across_seeds(spark):
    def sample_ids(fraction, seed):
        return set(
            collect_values(
                spark.range(5000).where(in_sample("id", fraction, seed)), "id"
            )
        )

    assert 400 < len(sample_ids(0.1, seed=1)) < 600
    assert (
        sample_ids(0.1, seed=1)
        < sample_ids(0.2, seed=1)
        < sample_ids(1, seed=1)
        == set(range(5000))
    )
    assert sample_ids(0.1, seed=1) != sample_ids(0.1, seed=2)
    with pytest.raises(ValueError, match="fraction"):
        in_sample("id", 0, seed=1)


def test_clean_company_name_strips_tags_and_outlet_details(spark):
    expected_names = {
        "WEB*CORNER CAFE LTD #12": "CORNER CAFE LTD",
        ' "CORNER"\tCAFE, DEPT. 4': "CORNER CAFE",
        "\U0001f6d2 SMITH & SONS REF 61;\nREF 70": "SMITH & SONS",
        "#1 PIZZA": "1 PIZZA",
        "***": None,
        None: None,
    }
    df = make_df(spark, "name string", *zip(expected_names))

    assert collect_values(df, clean_company_name(col("name"))) == list(
        expected_names.values()
    )
    assert collect_values(df, company_words("name"))[0] == ["corner", "cafe"]
