"""Test that incremental jobs pick up input changes and store data independently of source files."""

from datetime import date, timedelta

import pytest

from ledgerfold import jobs
from ledgerfold.functions.periods import TODAY_VARIABLE, to_epoch_day
from ledgerfold.plans.loads import expected_sql as loads_sql
from ledgerfold.plans.loads.batches import get_batch_days
from ledgerfold.plans.refresh import expected_sql as refresh_sql
from ledgerfold.sources import delimited
from ledgerfold.sources.audit import AuditLog
from ledgerfold.sources.stored import StoredTable
from tests import awkward_data
from tests.awkward_data import BATCH_DATES
from tests.support import assert_matches_sql, row_counts, collect_rows, collect_values


class MutableDataset:
    """A mutable copy of the edge-case tables, with its own input and output directories."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.data_dir = folder / "in"
        self.output_dir = folder / "out"
        self.tables = awkward_data.make_tables()

    def write(self):
        awkward_data.write_tables(self.data_dir, self.tables)

    def run(self, job):
        self.write()
        return job(self.spark, str(self.data_dir), str(self.output_dir))

    def output(self, name):
        return StoredTable(self.spark, str(self.output_dir / name))

    def add_load(self, party_id, batch):
        row = {"load_seq": 1000 + batch, "party_id": party_id}
        self.tables["merchant_loads"].append(
            {**row, "record_load_date": BATCH_DATES[batch]}
        )

    def add_transaction(self, merchant_nbr, posted_date, load_date):
        row = {"trans_id": 1, "merchant_nbr": merchant_nbr, "merchant_sic_cde": "1"}
        dates = {"transaction_posted_dt": posted_date, "record_load_date": load_date}
        self.tables["card_trans"].append({**row, **dates})


@pytest.fixture
def site(spark, tmp_path):
    return MutableDataset(spark, tmp_path)


def test_gated_load_applies_corrected_batches_and_late_arriving_rows(spark, site):
    site.run(jobs.gated_batch_load)
    site.tables["merchant_loads"][0]["party_id"] = "corrected"
    site.add_load("late", batch=1)
    site.add_load(None, batch=3)

    report = site.run(jobs.gated_batch_load)

    assert_matches_sql(report, site.data_dir, loads_sql.GATED_BATCH_LOAD)
    target = site.output("card_merchants")
    assert {"corrected", "late"} <= set(collect_values(target.read(), "party_id"))
    assert max(collect_values(report, "target_rows")) == target.row_count()
    full_reload_dir = f"{site.output_dir}/afresh"
    jobs.gated_batch_load(spark, str(site.data_dir), full_reload_dir)
    for name in ("card_merchants", "refused_batches"):
        expected = StoredTable(spark, f"{full_reload_dir}/{name}").read()
        assert row_counts(site.output(name).read()) == row_counts(expected)


def test_rerun_never_republishes_rolled_back_batch(site):
    site.run(jobs.load_rollback)
    restored_version = site.output("card_merchants").version().number
    site.run(jobs.load_rollback)
    assert site.output("card_merchants").version().number == restored_version
    site.add_load("late", batch=1)
    site.add_load("late and bad", batch=4)

    assert_matches_sql(
        site.run(jobs.load_rollback), site.data_dir, loads_sql.LOAD_ROLLBACK
    )

    recent_versions = [
        v
        for v in site.output("card_merchants").history()
        if v.number >= restored_version
    ]
    latest_batch_day = max(
        day for version in recent_versions for day in get_batch_days(version)
    )
    assert latest_batch_day == to_epoch_day(BATCH_DATES[2])


def test_touched_party_refresh_picks_up_new_rows_with_any_load_date(site, monkeypatch):
    monkeypatch.delenv(TODAY_VARIABLE)
    today = date.today()
    site.run(jobs.touched_party_refresh)
    site.add_transaction("tomorrow's", date(2026, 5, 5), today + timedelta(days=1))
    site.add_transaction("backdated", date(2026, 5, 5), date(2026, 5, 6))

    refreshed = site.run(jobs.touched_party_refresh)

    assert set(collect_values(refreshed.where("is_new"), "party_id")) == {
        "tomorrow's|1",
        "backdated|1",
    }
    stored = (
        site.output("card_merchants").read().join(refreshed, "party_id", "left_semi")
    )
    assert set(collect_values(stored, "record_load_date")) <= {today, date.today()}


def test_restatement_overwrites_only_affected_weeks_even_with_extreme_dates(site):
    site.run(jobs.late_window_restatement)
    totals = site.output("weeks_closed_on_2026-10-01")
    before = set(totals.version().folders)
    for posted_date in (date.min, date(2026, 1, 1), date.max):
        site.add_transaction("late", posted_date, date(2026, 12, 1))

    restated = site.run(jobs.late_window_restatement).where("party_id = 'late|1'")

    window_counts = collect_rows(
        restated.selectExpr("string(win_start)", "old_tnx_count", "new_tnx_count")
    )
    assert sorted(window_counts) == [("0000-12-28", 0, 1), ("2026-01-01", 0, 1)]
    after = set(totals.version().folders)
    assert (len(after - before), len(before - after)) == (2, 1)


def test_restaging_picks_up_new_rows_without_increasing_file_count(site):
    site.run(jobs.windowed_refresh_staged_merge)
    file_count = len(site.output("window_partials").read().inputFiles())
    site.run(jobs.windowed_refresh_staged_merge)
    site.add_transaction("late", date(2026, 1, 1), date(2026, 12, 1))

    merged = site.run(jobs.windowed_refresh_staged_merge)

    assert_matches_sql(merged, site.data_dir, refresh_sql.WINDOWED_REFRESH_STAGED_MERGE)
    assert len(site.output("window_partials").read().inputFiles()) == file_count


def test_interrupted_windowed_export_resumes_and_result_matches_files(
    site, monkeypatch
):
    original_rename = delimited.rename_folder

    def rename_then_fail(*args):
        original_rename(*args)
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(delimited, "rename_folder", rename_then_fail)
        site.run(jobs.windowed_export)
    assert len(list(site.output_dir.glob("merchant_windows/win_start=*"))) == 1
    site.add_transaction("in a new week", date(2040, 1, 1), date(2026, 12, 1))
    site.add_transaction("late", date(2026, 1, 1), date(2026, 12, 1))

    lines = collect_values(site.run(jobs.windowed_export), "line")

    files = site.output_dir.glob("merchant_windows/win_start=*/part-*")
    exported_text = "".join(file.read_bytes().decode() for file in files)
    assert sorted(exported_text.split("\n")) == sorted(
        "\n".join([*lines, ""]).split("\n")
    )
    assert "in a new week" in exported_text


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.append_load, "appended_merchants"),
        (jobs.changed_party_refresh, "card_merchants"),
        (jobs.gated_batch_load, "card_merchants"),
        (jobs.load_rollback, "card_merchants"),
        (jobs.stream_replace_upsert, "card_merchants"),
        (jobs.touched_party_refresh, "card_merchants"),
    ],
)
def test_overwriting_input_leaves_stored_versions_unchanged(site, job, table):
    site.run(job)
    stored = site.output(table)
    before = [row_counts(stored.read(version)) for version in (0, None)]

    site.tables["card_merchants"] = []
    site.write()

    assert [row_counts(stored.read(version)) for version in (0, None)] == before


def test_audit_log_keeps_independent_copy_of_earlier_entries(spark, site):
    site.write()
    log = AuditLog(
        spark, str(site.output_dir), earlier=f"{site.data_dir}/job_audit.parquet"
    )
    entry_count = len(site.tables["job_audit"])

    site.tables["job_audit"] = []
    site.write()

    assert log.read().count() == entry_count > 0
