"""Tests that compare the change history of hot keys with a pure Python reference."""

import random
from datetime import date
from itertools import groupby

import pytest

from ledgerfold.operators.history import build_change_history
from tests.support import (
    FIXED_SHUFFLE_SETTINGS,
    make_df,
    session_settings,
    collect_sorted_rows,
)


@pytest.mark.parametrize(
    ("rows_per_piece", "partitions"), [(1, 100), (7, 30), (1000, 8)]
)
def test_change_history_is_independent_of_partitioning(
    spark, rows_per_piece, partitions
):
    rng = random.Random(rows_per_piece)
    states = {
        "steady": [None],
        "slow": [1] * 12 + [None],
        "busy": [1, 2, None],
        "rare": [1, 2],
    }
    records = []
    for sequence in rng.sample(range(-400, 400), 500):
        (key,) = rng.choices(list(states), weights=[30, 30, 30, 1])
        day = date(2026, 1, rng.randint(1, 9))
        records.append((key, day, sequence, rng.choice(states[key])))

    expected = []
    for key, rows in groupby(sorted(records), key=lambda row: row[0]):
        changes = [next(run) for _, run in groupby(rows, key=lambda row: row[3])]
        end_dates = [row[1] for row in changes[1:]] + [None]
        for version, (row, end_date) in enumerate(
            zip(changes, end_dates, strict=True), start=1
        ):
            expected.append((key, version, row[1], end_date, row[3]))

    rows = make_df(spark, "key string, day date, sequence bigint, total int", *records)
    with session_settings(
        spark, {**FIXED_SHUFFLE_SETTINGS, "spark.sql.shuffle.partitions": partitions}
    ):
        history_df = build_change_history(
            rows, "key", "day", "sequence", ["total"], rows_per_piece
        )
    assert collect_sorted_rows(history_df) == expected
