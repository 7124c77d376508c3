"""Test that catalogue jobs share scans but fail and restart independently."""

from datetime import date

from pyspark.sql.functions import lit, raise_error

from ledgerfold import jobs
from ledgerfold.functions.periods import DEFAULT_DATES, DateRange
from ledgerfold.plans.catalogue import expected_sql
from ledgerfold.plans.catalogue.runner import (
    CatalogueRun,
    SummaryJob,
    summarise_jobs_in_one_scan,
)
from ledgerfold.sources.stored import StoredTable
from ledgerfold.sources.tables import read_table
from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    physical_plan,
    row_counts,
    collect_values,
)

SPRING = DateRange(date(2026, 2, 1), date(2026, 6, 1))
THREE_JOBS = [
    SummaryJob("names", "merchant_nm", DEFAULT_DATES, "summary"),
    SummaryJob("cities", "merchant_city_nm", SPRING, "summary"),
    SummaryJob(
        "nothing", "merchant_nm", DateRange(SPRING.end, SPRING.start), "summary"
    ),
]


def test_jobs_share_one_scan_with_column_pruning(spark, sample_dir):
    summaries = summarise_jobs_in_one_scan(
        read_table(spark, sample_dir, "card_trans"), THREE_JOBS
    )

    plan = physical_plan(summaries)
    assert plan.count("card_trans.parquet") == 1
    assert "merchant_postal_cde" not in plan


def test_results_are_independent_of_jobs_per_scan(spark, awkward_dir, tmp_path):
    def run_catalogue(jobs_per_scan):
        transactions = read_table(spark, awkward_dir, "card_trans")
        catalogue = CatalogueRun(
            transactions, str(tmp_path / str(jobs_per_scan)), RUN_DATE
        )
        assert catalogue.run(THREE_JOBS, jobs_per_scan) == {}
        return [row_counts(catalogue.output(job).read()) for job in THREE_JOBS]

    names, cities, empty_result = run_catalogue(jobs_per_scan=1)

    assert names and cities and not empty_result
    assert run_catalogue(jobs_per_scan=3) == [names, cities, empty_result]


def test_failure_is_isolated_and_restart_reruns_only_failed_job(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_key_value = SummaryJob.key_value

    def fail_one_job(job):
        error_expr = raise_error(lit("made-up failure")).cast("string")
        return error_expr if job.name == "job 0" else original_key_value(job)

    def get_failed_jobs():
        statuses = StoredTable(spark, str(tmp_path / "job_status")).read()
        return set(collect_values(statuses.where("run_status = 'FAILED'"), "job_name"))

    with monkeypatch.context() as patch:
        patch.setattr(SummaryJob, "key_value", fail_one_job)
        jobs.multi_job_run(spark, awkward_dir, str(tmp_path))
    initial_failures = get_failed_jobs()
    published = set(tmp_path.glob("summaries/*/versions/*.json"))

    result = jobs.multi_job_run(spark, awkward_dir, str(tmp_path))

    assert initial_failures - get_failed_jobs() == {"job 0"}
    assert len(set(tmp_path.glob("summaries/*/versions/*.json")) - published) == 1
    assert {folder.name for folder in tmp_path.iterdir()} == {"summaries", "job_status"}
    assert_matches_sql(result, awkward_dir, expected_sql.MULTI_JOB_RUN)
