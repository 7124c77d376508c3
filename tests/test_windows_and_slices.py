"""Tests for date windows and the range slices that partition a read."""

from datetime import date, timedelta
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerfold.functions.aggregates import count_distinct_in_range
from ledgerfold.functions.periods import DateRange, WindowPlan
from ledgerfold.functions.slices import DateSlices, NumericSlices, choose_slices
from ledgerfold.operators.slicing import bisect_date_range
from tests.support import make_df, collect_rows, collect_values


def january(day: int) -> date:
    return date(2026, 1, day)


def test_last_window_extends_past_end_date_unless_truncated():
    date_range = DateRange(january(1), january(5))

    assert WindowPlan(date_range, 3).covered == DateRange(january(1), january(7))
    assert WindowPlan(date_range, 3, cut_last=True).window(1) == DateRange(
        january(4), january(5)
    )


@pytest.mark.parametrize(
    ("end", "limit", "count"),
    [(9, 0, 4), (9, -1, 4), (9, 3, 3), (9, 9, 4), (5, 0, 0), (1, 2, 0)],
)
def test_number_of_windows(end, limit, count):
    assert (
        len(WindowPlan(DateRange(january(5), january(end)), limit=limit).numbers)
        == count
    )


@settings(database=None, deadline=None)
@given(st.integers(0, 90), st.integers(1, 20), st.integers(1, 7), st.booleans())
def test_resumed_runs_load_every_window_once(
    total_days, window_days, limit, truncate_last
):
    date_range = DateRange(january(1), january(1) + timedelta(days=total_days))
    capped_plan = run_plan = WindowPlan(date_range, window_days, limit, truncate_last)
    loaded_windows = []
    while run_plan.numbers:
        loaded_windows += [
            run_plan.up_to(index + 1).numbers[-1] for index in run_plan.numbers
        ]
        run_plan = capped_plan.after(run_plan.covered.end)

    assert loaded_windows == list(WindowPlan(date_range, window_days).numbers)


@settings(database=None, deadline=None)
@given(st.integers(1, 800), st.integers(1, 130))
def test_date_slices_cover_range_without_gaps_or_overlaps(total_days, max_slices):
    date_range = DateRange(january(1), january(1) + timedelta(days=total_days))
    plan = DateSlices("day", date_range, max_slices).plan
    slices = [plan.window(index) for index in plan.numbers]

    assert len(slices) <= max_slices
    assert (slices[0].start, slices[-1].end) == (date_range.start, date_range.end)
    assert all(
        prev_slice.end == next_slice.start
        for prev_slice, next_slice in pairwise(slices)
    )


def test_count_distinct_in_range_counts_each_window_once_for_any_range_size(spark):
    numbers_df = make_df(
        spark, "n int", *zip([None, 4, 5, 5, 68, 69, 69, 133, 199, 900])
    )

    assert collect_values(
        numbers_df, count_distinct_in_range(range(5, 200), col("n"))
    ) == [5]
    assert collect_values(
        numbers_df, count_distinct_in_range(range(5, 6), col("n"))
    ) == [1]


def test_date_slices_drop_out_of_range_rows_but_numeric_slices_do_not(spark):
    dates_df = make_df(spark, "x date", *zip([None, *map(january, (1, 2, 11, 12))]))
    by_date = DateSlices("x", DateRange(january(2), january(12)), 6)
    numbers_df = make_df(
        spark, "x bigint", *zip([None, -(2**63), 10, 19, 20, 50, 2**63 - 1])
    )
    by_number = NumericSlices("x", 10, 50, 4)

    assert collect_values(dates_df.where(by_date.keeps()), by_date.slice_id()) == [0, 4]
    assert collect_values(
        numbers_df.where(by_number.keeps()), by_number.slice_id()
    ) == [0] * 4 + [1, 3, 3]
    assert set(collect_values(numbers_df, NumericSlices("x", 5, 5, 4).slice_id())) == {
        0
    }


def test_slice_type_is_inferred_from_bounds():
    date_range = DateRange(january(1), january(9))

    assert choose_slices("x", "-5", " 7 ", 2) == NumericSlices("x", -5, 7, 2)
    assert choose_slices("x", january(1), "2026-01-09", 4) == DateSlices(
        "x", date_range, 4
    )
    assert choose_slices("x", 0, 7, 1) is None
    assert choose_slices("x", 0, " ", 4) is None
    assert choose_slices(None, 0, 7, 4) is None
    with pytest.raises(ValueError, match="two whole numbers or two days"):
        choose_slices("x", 0, "2026-01-09", 4)


def test_bisect_date_range_skips_unnecessary_splits(spark):
    one_day_df = make_df(spark, "day date, row_count bigint", (january(3), 500))
    two_days_df = make_df(
        spark, "day date, row_count bigint", (january(3), 5), (january(9), 5)
    )

    assert collect_rows(bisect_date_range(one_day_df, 64)) == [
        (january(3), january(4), 0, 500)
    ]
    assert collect_rows(bisect_date_range(two_days_df, 1)) == [
        (january(3), january(10), 0, 10)
    ]
