"""Tests that job results exactly match their reference SQL queries."""

import pytest

from ledgerfold import jobs
from ledgerfold.plans.catalogue import expected_sql as catalogue_sql
from ledgerfold.plans.entities import expected_sql as entities_sql
from ledgerfold.plans.loads import expected_sql as loads_sql
from ledgerfold.plans.refresh import expected_sql as refresh_sql
from ledgerfold.plans.reports import expected_sql as reports_sql
from ledgerfold.plans.staging import expected_sql as staging_sql
from ledgerfold.streaming import expected_sql as streaming_sql
from tests import awkward_data
from tests.support import assert_matches_sql

SQL_MODULES = [
    catalogue_sql,
    entities_sql,
    loads_sql,
    refresh_sql,
    reports_sql,
    staging_sql,
    streaming_sql,
]
EXPECTED = {
    job: getattr(module, job.upper())
    for job in jobs.__all__
    for module in SQL_MODULES
    if hasattr(module, job.upper())
}


@pytest.mark.parametrize(
    "job",
    [
        "legacy_incremental_refresh",
        "legacy_key_migration",
        "touched_party_refresh",
        "unprocessed_load_backlog",
    ],
)
@pytest.mark.parametrize("target", ["one undated row", "only undated rows", "no rows"])
def test_jobs_handle_missing_target_load_dates(spark, tmp_path, job, target):
    tables = awkward_data.make_tables()
    merchants = tables["card_merchants"]
    null_date_rows = [{**row, "record_load_date": None} for row in merchants]
    tables["card_merchants"] = {
        "one undated row": null_date_rows[:1] + merchants[1:],
        "only undated rows": null_date_rows,
        "no rows": [],
    }[target]
    awkward_data.write_tables(tmp_path, tables)

    assert_matches_sql(
        getattr(jobs, job)(spark, str(tmp_path)), tmp_path, EXPECTED[job]
    )
