"""Run every job in the catalogue, writing each to its own table.

Jobs are batched into shared scans, so hundreds of jobs need only a few passes over staging.
"""

import hashlib
import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, lit, posexplode, when

from ledgerfold.functions.identifiers import quoted
from ledgerfold.functions.periods import DateRange, today
from ledgerfold.operators.frames import create_small_dataframe, union_by_name
from ledgerfold.operators.rollup import aggregate_metrics, filter_valid_transactions
from ledgerfold.plans.catalogue.specs import read_job_specs
from ledgerfold.plans.defaults import output_table
from ledgerfold.schemas import (
    DATE,
    METRICS,
    POSTED_DATE,
    TEXT,
    merchant_column_types,
    schema_of,
)
from ledgerfold.sources.audit import FAILED, SUCCESS, format_error
from ledgerfold.sources.stored import StoredTable, write_partitioned
from ledgerfold.sources.tables import read_table
from ledgerfold.workspace import output_folder

logger = logging.getLogger(__name__)

JOBS_PER_SCAN = 32

JOB_STATUS_SCHEMA = schema_of(
    job_name=TEXT, run_date=DATE, run_status=TEXT, audit_text=TEXT
)
_SUMMARY_SCHEMA = schema_of(key_value=TEXT, **merchant_column_types(*METRICS))
_RESULT_SCHEMA = schema_of(
    job_name=TEXT, key_value=TEXT, run_status=TEXT, **merchant_column_types(*METRICS)
)

_FINISHED_RUN_KEY = "finished run"


@dataclass(frozen=True)
class SummaryJob:
    """A catalogue entry that aggregates the transactions posted in ``dates`` by one string column."""

    name: str
    key_column: str | None
    dates: DateRange
    target_table: str

    def key_value(self) -> Column:
        """Return a transaction's grouping key, or null if the job excludes the transaction."""
        return when(self.dates.holds(POSTED_DATE), col(quoted(self.key_column)))


def summarise_jobs_in_one_scan(
    transactions: DataFrame, jobs: Sequence[SummaryJob]
) -> DataFrame:
    """Compute several jobs' summaries in one scan; ``job_no`` is the job's index in ``jobs``."""
    dates = DateRange(
        min(job.dates.start for job in jobs), max(job.dates.end for job in jobs)
    )
    keys = posexplode(array(*(job.key_value() for job in jobs))).alias(
        "job_no", "key_value"
    )
    keyed_df = (
        filter_valid_transactions(transactions, dates)
        .select("*", keys)
        .where(isnotnull("key_value"))
    )
    return aggregate_metrics(keyed_df, ["job_no", "key_value"])


class CatalogueRun:
    """A daily run of summary jobs that reads ``transactions`` and writes tables to ``output_dir``."""

    def __init__(
        self, transactions: DataFrame, output_dir: str, run_date: date
    ) -> None:
        self._spark = transactions.sparkSession
        self._transactions = transactions
        self._output_dir = output_dir
        self._run_date = run_date

    def output(self, job: SummaryJob) -> StoredTable:
        """Return a job's output table, named to prevent path traversal and collisions."""
        sanitised_name = re.sub(r"[^A-Za-z0-9]+", "_", job.target_table)[:100].strip(
            "_"
        )
        name_hash = hashlib.sha256(job.name.encode()).hexdigest()[:12]
        return output_table(
            self._spark, self._output_dir, f"summaries/{sanitised_name}-{name_hash}"
        )

    def run(
        self, jobs: Sequence[SummaryJob], jobs_per_scan: int = JOBS_PER_SCAN
    ) -> dict[str, str]:
        """Run the jobs, record their statuses and return error messages keyed by job name.

        A failed job does not stop the others, and a restart runs only the unfinished jobs.
        """
        errors = {
            job.name: f"key_column must name a text column, not {job.key_column!r}"
            for job in jobs
            if (job.key_column, "string") not in self._transactions.dtypes
        }
        pending = [
            job for job in jobs if job.name not in errors and not self._is_finished(job)
        ]
        for offset in range(0, len(pending), jobs_per_scan):
            errors |= self._attempt(pending[offset : offset + jobs_per_scan])
        self._record(jobs, errors)
        return errors

    def _attempt(self, jobs: Sequence[SummaryJob]) -> dict[str, str]:
        """Run the jobs in one scan. On failure, bisect and retry to isolate the failing jobs."""
        try:
            self._write(jobs)
        except Exception as error:
            if len(jobs) == 1:
                return {jobs[0].name: format_error(error)}
            midpoint = len(jobs) // 2
            return self._attempt(jobs[:midpoint]) | self._attempt(jobs[midpoint:])
        return {}

    def _write(self, jobs: Sequence[SummaryJob]) -> None:
        scan_dir = f"{self._output_dir}/summaries/scans/{uuid.uuid4().hex}"
        partitions = write_partitioned(
            summarise_jobs_in_one_scan(self._transactions, jobs), "job_no", scan_dir
        )
        for job_no, job in enumerate(jobs):
            partition = partitions.get(str(job_no))
            metadata = {_FINISHED_RUN_KEY: self._this_run(job)}
            self.output(job).adopt(
                _SUMMARY_SCHEMA, [partition] if partition else [], metadata
            )

    def _this_run(self, job: SummaryJob) -> str:
        return f"{self._run_date} by {job.key_column} from {job.dates.start} to {job.dates.end}"

    def _is_finished(self, job: SummaryJob) -> bool:
        return self.output(job).note(_FINISHED_RUN_KEY) == self._this_run(job)

    def _record(self, jobs: Sequence[SummaryJob], errors: dict[str, str]) -> None:
        for name, error in errors.items():
            logger.warning("Job %s failed: %s", name, error)
        statuses = [
            {
                "job_name": job.name,
                "run_date": self._run_date,
                "run_status": FAILED if job.name in errors else SUCCESS,
                "audit_text": errors.get(job.name),
            }
            for job in jobs
        ]
        table = output_table(self._spark, self._output_dir, "job_status")
        table.upsert(
            create_small_dataframe(self._spark, statuses, JOB_STATUS_SCHEMA),
            ["job_name", "run_date"],
        )


def multi_job_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Run every catalogue job and return all summaries, plus one row per failed job."""
    # Safe to collect: the catalogue has one config row per job and does not grow with the data.
    jobs = [
        SummaryJob(
            spec.job_name,
            spec.key_column,
            DateRange(spec.start_date, spec.end_date),
            spec.target_table,
        )
        for spec in read_job_specs(spark, data_dir).collect()
    ]
    transactions = read_table(spark, data_dir, "card_trans")
    catalogue = CatalogueRun(
        transactions, output_folder(spark, output_dir), run_date or today()
    )
    errors = catalogue.run(jobs)

    failures = [{"job_name": name, "run_status": FAILED} for name in errors]
    summaries = [
        catalogue.output(job)
        .read()
        .withColumns({"job_name": lit(job.name), "run_status": lit(SUCCESS)})
        for job in jobs
        if job.name not in errors
    ]
    return union_by_name(
        [create_small_dataframe(spark, failures, _RESULT_SCHEMA), *summaries]
    )
