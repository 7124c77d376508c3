"""The rows that one task groups do not grow with the table."""

from datetime import date

import pytest

from ledgerfold import jobs, workspace
from ledgerfold.plans.refresh import expected_sql as refresh_sql
from ledgerfold.plans.reports import expected_sql as reports_sql
from ledgerfold.plans.staging import expected_sql as staging_sql
from ledgerfold.schemas import (
    ACCOUNT,
    LOAD_DATE,
    MERCHANTS_SCHEMA,
    POSTED_DATE,
    TRANSACTIONS_SCHEMA,
)
from tests.event_log import rows_per_sort_or_hash_task
from tests.support import assert_matches_sql, session_settings, write_rows

FILES = 12
ROWS_PER_FILE = 500

# A cluster that is small for this data: left to itself, one task would group all rows.
SINGLE_TASK_SETTINGS = {
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory):
    """Made-up sales that no task can combine, since each has its own id and account."""
    folder = tmp_path_factory.mktemp("sales")
    sale = {
        "merchant_nbr": "1",
        "merchant_sic_cde": "5411",
        LOAD_DATE: date(2026, 12, 2),
    }
    for file in range(FILES):
        rows = [
            {
                **sale,
                "trans_id": n,
                ACCOUNT: f"made up {n}",
                POSTED_DATE: date(2026, file + 1, 1),
            }
            for n in range(file * ROWS_PER_FILE, (file + 1) * ROWS_PER_FILE)
        ]
        write_rows(
            folder / "card_trans.parquet" / f"{file}.parquet", rows, TRANSACTIONS_SCHEMA
        )
    write_rows(folder / "card_merchants.parquet", [], MERCHANTS_SCHEMA)
    return str(folder)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.legacy_parity_report, reports_sql),
        (jobs.normalized_party_rollup, reports_sql),
        (jobs.redelivery_dedup, staging_sql),
        (jobs.windowed_refresh_staged_merge, refresh_sql),
    ],
)
def test_no_task_groups_much_of_the_table(spark, sales_dir, monkeypatch, job, sql):
    monkeypatch.setattr(workspace, "FILE_BYTES_PER_TASK", 64 << 10, raising=False)

    def work():
        assert_matches_sql(
            job(spark, sales_dir), sales_dir, getattr(sql, job.__name__.upper())
        )

    with session_settings(spark, SINGLE_TASK_SETTINGS):
        assert (
            0
            < max(rows_per_sort_or_hash_task(spark, work))
            <= FILES * ROWS_PER_FILE / 4
        )


@pytest.mark.parametrize(("split", "expected"), [("1m", 1 << 20), ("1g", 16 << 20)])
def test_finer_settings_are_kept_and_all_are_restored(spark, split, expected):
    settings = {
        "spark.sql.files.maxPartitionBytes": split,
        "spark.sql.shuffle.partitions": "900",
    }

    with session_settings(spark, settings):
        with pytest.raises(RuntimeError), workspace.small_tasks(spark.range(1)):
            assert [int(spark.conf.get(name)) for name in settings] == [expected, 900]
            raise RuntimeError("made-up failure")

        assert {name: spark.conf.get(name) for name in settings} == settings
