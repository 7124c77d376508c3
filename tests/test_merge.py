"""Tests for schema conformance, merging by key, and salted joins on hot keys."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerfold.operators import skew
from ledgerfold.operators.conform import conform_to_schema
from ledgerfold.operators.merge import (
    greatest_per_key,
    filter_unprocessed_dates,
    update_matched,
    upsert,
)
from ledgerfold.operators.reconcile import verify_copy
from ledgerfold.operators.skew import salted_join
from tests.support import (
    FIXED_SHUFFLE_SETTINGS,
    make_df,
    row_counts,
    session_settings,
    collect_sorted_rows,
    collect_values,
)


@pytest.fixture
def target(spark):
    return make_df(
        spark, "note string, key int, total bigint", ("kept", 1, 10), ("old", 2, 20)
    )


@pytest.fixture
def incoming(spark):
    return make_df(spark, "total int, key int", (None, 2), (30, 3))


def test_conform_matches_by_name_widens_types_and_adds_missing_columns(
    target, incoming
):
    conformed_df = conform_to_schema(incoming.toDF("TOTAL", "key"), target.schema)

    assert conformed_df.dtypes == target.dtypes
    assert collect_sorted_rows(conformed_df, "key") == [(None, 2, None), (None, 3, 30)]
    with pytest.raises(ValueError, match="totl"):
        conform_to_schema(incoming.toDF("totl", "key"), target.schema)


def test_upsert_replaces_whole_rows(target, incoming):
    merged_df = upsert(target, incoming, ["key"])

    assert collect_sorted_rows(merged_df, "key") == [
        ("kept", 1, 10),
        (None, 2, None),
        (None, 3, 30),
    ]
    assert row_counts(upsert(merged_df, incoming, ["KEY"])) == row_counts(merged_df)


def test_upsert_can_preserve_columns_missing_from_source(target, incoming):
    merged_df = upsert(target, incoming, ["key"], keep_other_columns=True)

    assert collect_sorted_rows(merged_df, "key") == [
        ("kept", 1, 10),
        ("old", 2, None),
        (None, 3, 30),
    ]


def test_update_matched_allows_null_overwrites_and_fills_only_nulls(spark):
    target_df = make_df(
        spark, "key int, total int, since int", (1, 1, 1), (2, 2, None), (3, 3, None)
    )
    source_df = make_df(
        spark, "key int, total int, since int", (1, None, 9), (2, 9, 9), (4, 9, 9)
    )

    updated_df = update_matched(
        target_df, source_df, ["key"], overwrite=["total"], fill=["since"]
    )

    assert collect_sorted_rows(updated_df) == [(1, None, 1), (2, 9, 9), (3, 3, None)]


def test_greatest_per_key_ranks_nulls_lowest_and_uses_binary_ordering(spark):
    df = make_df(
        spark, "key int, text string", (1, None), (1, ""), (2, "Ａ"), (2, "\U0001f6d2")
    )

    assert collect_sorted_rows(greatest_per_key(df, ["key"], ["text"])) == [
        (1, ""),
        (2, "\U0001f6d2"),
    ]


def test_filter_unprocessed_dates_returns_no_rows_when_target_has_null_date(spark):
    first, second = date(2026, 1, 1), date(2026, 1, 2)
    df = make_df(spark, "day date", (first,), (second,))

    def get_unprocessed_dates(*processed_dates):
        target_df = make_df(spark, "day date", *zip(processed_dates))
        return collect_values(filter_unprocessed_dates(df, target_df, "day"), "day")

    assert get_unprocessed_dates() == [first, second]
    assert get_unprocessed_dates(first) == [second]
    assert get_unprocessed_dates(first, None) == []


def test_verify_copy_compares_rows_as_multisets(spark):
    source_df = make_df(
        spark, "day int, text string", (1, None), (2, "a"), (2, "a"), (2, "b ")
    )
    copy_df = make_df(
        spark, "text string, day int", (None, 1), ("a", 2), ("b", 2), ("c", 3)
    )

    assert collect_sorted_rows(verify_copy(source_df, copy_df, ["day"])) == [
        (1, 1, 1, 0, 0, True),
        (2, 3, 2, 2, 1, False),
        (3, 0, 1, 0, 1, False),
    ]


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, hot_key):
    skewed_df = spark.range(6000).selectExpr(
        "id", f"IF(id % 2 = 0, {hot_key}, id % 900) AS key"
    )
    lookup_df = spark.range(800).selectExpr("id AS key", "id * 2 AS value")

    with session_settings(spark, FIXED_SHUFFLE_SETTINGS):
        joined_df = salted_join(
            skewed_df, lookup_df, ["key"], "id", "left", rows_per_piece=50
        )
        partition_sizes = collect_values(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )

    assert max(partition_sizes) < 6000 / 4
    assert row_counts(joined_df) == row_counts(skewed_df.join(lookup_df, "key", "left"))


def test_salt_bucket_size_increases_with_too_many_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_PIECES", 20)
    skewed_df = spark.range(900).selectExpr("if(id < 300, -1, id % 100) AS key")

    assert collect_sorted_rows(
        skew.find_hot_keys(skewed_df, ["key"], rows_per_piece=1)
    ) == [(-1, 7)]
