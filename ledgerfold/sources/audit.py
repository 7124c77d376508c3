"""Audit logging for job runs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.operators.frames import create_small_dataframe
from ledgerfold.schemas import JOB_AUDIT_SCHEMA
from ledgerfold.sources.journal import ConcurrentWriteError
from ledgerfold.sources.stored import StoredTable

SUCCESS = "SUCCESS"
FAILED = "FAILED"


class AuditLog:
    """Audit table at ``path``, optionally seeded from the existing Parquet log at ``earlier``."""

    def __init__(
        self, spark: SparkSession, path: str, earlier: str | None = None
    ) -> None:
        self._table = StoredTable(spark, path).create(JOB_AUDIT_SCHEMA, initial=earlier)

    def read(self) -> DataFrame:
        """Return all audit entries."""
        return self._table.read()

    @contextmanager
    def attempt(
        self, job_name: str, count_target_rows: Callable[[], int]
    ) -> Iterator[None]:
        """Log the enclosed run with its timestamps, row counts and status.

        On failure, log the error message without final counts and re-raise the exception.
        """
        entry = {"job_name": job_name, "initial_ts": _now(), "run_status": FAILED}
        try:
            initial_count = entry["initial_record_count"] = count_target_rows()
            yield
            final_count = count_target_rows()
            entry.update(
                run_status=SUCCESS,
                final_record_count=final_count,
                count_delta=final_count - initial_count,
            )
        except Exception as error:
            entry["audit_text"] = format_error(error)
            raise
        finally:
            self._add({**entry, "final_ts": _now()})

    def _add(self, entry: dict[str, object]) -> None:
        """Append an entry with the next audit ID, retrying on concurrent write conflicts."""
        while True:
            read_version = self._table.version().number
            last_id = (
                self._table.read(read_version).agg(F.max("audit_id")).first()[0] or 0
            )
            entry_df = create_small_dataframe(
                self._table.spark,
                [{**entry, "audit_id": last_id + 1}],
                JOB_AUDIT_SCHEMA,
            )
            try:
                return self._table.append(entry_df, after=read_version)
            except ConcurrentWriteError:
                if self._table.version().number == read_version:
                    raise


def format_error(error: Exception) -> str:
    """Format an exception's type and message for logging."""
    return f"{type(error).__name__}: {error}"


def _now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the audit schema."""
    return datetime.now(UTC).replace(tzinfo=None)
